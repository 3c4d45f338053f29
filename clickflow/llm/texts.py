"""Vectorized text and word operations over a contiguous byte buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickflow.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    lengths_to_parent_indices,
    ranges,
    slices,
)

# Sized so that arrays with one element per byte of text fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes of ``text`` each, never splitting a text."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slices(lengths, size):
            yield batch[row_slice]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset of ``data`` as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, ending: bytes = b"") -> Texts:
        """Build from an Arrow column, treating nulls as empty and appending ``ending`` to each text."""
        binary_type = pa.large_binary()
        filled = column.cast(binary_type).fill_null(b"")
        terminated = pc.binary_join_element_wise(
            filled, pa.scalar(b"", binary_type), pa.scalar(ending, binary_type)
        )
        _, offsets, data = terminated.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(terminated) + 1)
        return cls(np.frombuffer(data, np.uint8, bounds[-1]), bounds)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte offset."""
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)

    def is_digit(self) -> np.ndarray:
        return self.data - ord("0") < 10

    def is_letter(self) -> np.ndarray:
        """Return a mask of the bytes that are part of a Unicode letter."""
        is_letter = (self.data | 0x20) - ord("a") < 26
        non_ascii_offsets = np.flatnonzero(self.data >= 0x80)
        non_ascii = self.data[non_ascii_offsets]
        characters = Texts(
            non_ascii, np.append(np.flatnonzero(non_ascii >= 0xC0), len(non_ascii))
        )
        matches = pc.match_substring_regex(
            characters.to_arrow().view(pa.string()), r"^\pL"
        )
        char_byte_offsets = non_ascii_offsets[characters.bounds[0] :]
        is_letter[char_byte_offsets] = np.repeat(
            np.asarray(matches), characters.lengths
        )
        return is_letter


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``j`` is ``texts.data[starts[j]:ends[j]]``, and text ``i`` starts at word ``bounds[i]``.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, column: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        texts = Texts.of(column, ending=b" ")
        return cls._runs(
            texts, (texts.data != 0x20) & (texts.data - 0x09 > 0x0D - 0x09)
        )

    @classmethod
    def normalized(cls, column: pa.Array) -> Words:
        """Lowercase texts and split them into alphanumeric words."""
        texts = Texts.of(pc.utf8_lower(column), ending=b" ")
        return cls._runs(texts, texts.is_letter() | texts.is_digit())

    @classmethod
    def _runs(cls, texts: Texts, in_word: np.ndarray) -> Words:
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``width``-word window in each text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_parent_indices(counts), ranges(self.bounds[:-1], counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word. ``seed`` selects the hash function."""
        blocks = sliding_uint64(self.texts.data)
        lengths = self.ends - self.starts
        salt = np.uint64((seed + 1) * GOLDEN_RATIO_64 % 2**64)
        sums = mix(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ salt)
        long_indices = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, tail_counts)
        offsets = 8 * ranges(1, tail_counts)
        tail_blocks = (
            blocks[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        sums[long_indices] += np.add.reduceat(
            mix(tail_blocks ^ (mix(offsets) + salt)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return mix(sums + lengths.view(np.uint64))

    def spelled(self, indices: np.ndarray) -> Texts:
        """Return the words at ``indices`` as separate texts, each with a trailing space."""
        lengths = self.ends[indices] - self.starts[indices] + 1
        data = self.texts.data[ranges(self.starts[indices], lengths)]
        bounds = lengths_to_offsets(lengths)
        data[bounds[1:] - 1] = ord(" ")
        return Texts(data, bounds)
