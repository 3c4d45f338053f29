"""Word shingle sets and sketches for estimating their Jaccard similarity."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickflow.llm.arrays import (
    lengths_to_offsets,
    mix,
    lengths_to_parent_indices,
    ranges,
    rolling_hashes,
    mark_run_starts,
    hash_to_slots,
)
from clickflow.llm.texts import Words

_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and the set sizes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size``
    words yields a single shingle of all its words, and a text without words yields none.
    """
    words = Words.between_spaces(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_size)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    doc_indices = lengths_to_parent_indices(counts)
    shingles = rolling_hashes(
        words.hashes(), ranges(words.bounds[:-1], counts), widths[doc_indices]
    )
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    is_first = mark_run_starts(doc_indices, shingles)
    return shingles[is_first], np.bincount(doc_indices[is_first], minlength=len(counts))


def compute_similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a sketch of ``num_bins`` values for each set.

    Two sketches match in a bin with probability equal to the Jaccard similarity of their sets.

    Implements "Fast Similarity Sketching" (Dahlgaard, Knudsen and Thorup, 2017). Each pass hashes
    every element to a bin and a value. A bin keeps its minimum value, and earlier passes produce
    smaller values than later ones. The first ``num_bins`` passes assign elements to random bins;
    pass ``num_bins + j`` assigns them all to bin ``j``, so every bin of a non-empty set is filled.
    The fraction of matching bins satisfies Chernoff bounds, even for very small sets.

    A set is finished once all its bins are filled, which takes a single pass for a large set.
    Small sets run their passes in batches of doubling size.
    """
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN, np.uint64)
    set_ids = lengths_to_parent_indices(sizes)
    next_pass = 0
    while len(elements):
        passes = np.arange(next_pass, min(2 * next_pass + 1, 2 * num_bins))[:, None]
        hashes = mix(elements ^ mix(passes))
        bin_ids = np.where(
            passes < num_bins, hash_to_slots(hashes, num_bins), passes - num_bins
        )
        values = passes.astype(np.uint64) << 32 | hashes & 0xFFFFFFFF
        np.minimum.at(
            sketches.ravel(), (set_ids * num_bins + bin_ids).ravel(), values.ravel()
        )
        is_unfilled = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[is_unfilled]
        set_ids = set_ids[is_unfilled]
        next_pass = next_pass + len(passes)
    return sketches


def band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per set and band. Sketches that match across a band share its key."""
    salted = mix(sketches ^ mix(np.arange(sketches.shape[1])))
    return salted.reshape(len(sketches), num_bands, -1).sum(axis=2).view(np.int64)
