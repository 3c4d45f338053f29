"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickflow.llm.arrays import (
    build_records,
    lengths_to_offsets,
    ranges,
    hash_to_slots,
)
from clickflow.llm.texts import Words

# The concatenated token ids of a batch of texts, and the token count of each text.
EncodedBatch = tuple[np.ndarray, np.ndarray]

# Pipeline steps of word-level BPE tokenizers that lowercase, drop whitespace and never merge a
# letter and the punctuation after it into one token.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LETTERS_THEN_PUNCTUATION = "^([A-Za-zÀ-ÖØ-öø-ÿ]+)([[:punct:]]*) $"
_STEM_PATTERN = "^[a-zß-öø-ÿ]+ $"

_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23
_CACHE_ENTRY_DTYPE = np.dtype([("key", "u8"), ("start", "i4"), ("count", "i4")])


class Encoder:
    """Produces the same ids as ``tokenizers`` with no added special tokens, truncation or padding.

    The library takes about a second per megabyte. If the tokenizer encodes words independently,
    each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self.is_by_word = _supports_per_word_encoding(json.loads(definition))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _stem_tokenizer(self) -> Tokenizer:
        """A tokenizer with the same model, minus the steps that are no-ops for lowercase letters."""
        minimal_tokenizer = Tokenizer(self.tokenizer.model)
        minimal_tokenizer.pre_tokenizer = self.tokenizer.pre_tokenizer[1]
        return minimal_tokenizer

    @cached_property
    def _cache(self) -> _WordCache:
        return _WordCache()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts, treating nulls as empty strings."""
        if not self.is_by_word:
            return _flatten_ids(
                list(_encode_texts(self.tokenizer, texts.fill_null("")))
            )
        self._cache.clear_if_full()
        return self._cache.encode(texts, self._by_stems)

    def _by_stems(self, words: pa.Array) -> EncodedBatch:
        """Retry cache misses in lowercase with punctuation split off, as that form is usually cached."""
        split_words = pc.replace_substring_regex(
            words, _LETTERS_THEN_PUNCTUATION, r"\1 \2 "
        )
        normalized = pc.if_else(
            pc.not_equal(split_words, words), pc.ascii_lower(split_words), words
        )
        return self._cache.encode(normalized, self._by_library)

    def _by_library(self, words: pa.Array) -> EncodedBatch:
        is_stem = pc.match_substring_regex(words, _STEM_PATTERN)
        stem_ids = _encode_texts(
            self._stem_tokenizer, pc.ascii_rtrim(words.filter(is_stem), " ")
        )
        other_ids = _encode_texts(self.tokenizer, words.filter(pc.invert(is_stem)))
        return _flatten_ids(
            [next(stem_ids if stem else other_ids) for stem in is_stem.to_pylist()]
        )


class _WordCache:
    """Bounded, direct-mapped cache of token ids per word, with separate hashes for slot and key."""

    def __init__(self) -> None:
        self.entries = np.zeros(_CACHE_SLOTS, _CACHE_ENTRY_DTYPE)
        self.ids = np.empty(_CACHE_IDS, np.uint32)
        self.used = 0

    def clear_if_full(self) -> None:
        if self.used > 0.9 * _CACHE_IDS:
            self.entries[:], self.used = 0, 0

    def encode(
        self, texts: pa.Array, encode_misses: Callable[[pa.Array], EncodedBatch]
    ) -> EncodedBatch:
        words = Words.between_spaces(texts)
        slots = hash_to_slots(words.hashes(0), _CACHE_SLOTS)
        keys = words.hashes(1)
        entries = self.entries.take(slots)
        misses = np.flatnonzero(entries["key"] != keys)
        _, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        ids, counts = encode_misses(
            words.spelled(unique_misses).to_arrow().view(pa.string())
        )
        starts = self._store(ids) + lengths_to_offsets(counts)[:-1]
        new_entries = build_records(
            _CACHE_ENTRY_DTYPE,
            len(unique_misses),
            key=keys[unique_misses],
            start=starts,
            count=counts,
        )
        self.entries[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        all_ids = self.ids[ranges(entries["start"], entries["count"])]
        return all_ids, np.diff(lengths_to_offsets(entries["count"])[words.bounds])

    def _store(self, ids: np.ndarray) -> int:
        start, self.used = self.used, self.used + len(ids)
        if self.used > len(self.ids):
            self.ids = np.resize(self.ids, self.used)
        self.ids[start : self.used] = ids
        return start


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[int]]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return (encoding.ids for encoding in encodings)


def _flatten_ids(ids: list[list[int]]) -> EncodedBatch:
    return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
        map(len, ids), np.int64
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizers = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    added_tokens = definition.get("added_tokens", [])
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
        and pre_tokenizers[0] == _WORD_SPLIT
        and all(
            re.fullmatch(r"<\|\w+\|>", t["content"]) and not t["single_word"]
            for t in added_tokens
        )
        and not definition["model"].get("dropout")
    )
