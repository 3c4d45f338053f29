"""A BM25 index over short entries, with batched query evaluation using block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011. Blocks are
aligned to the same entry ranges across posting lists, so all query cursors can advance in
lockstep (Dimopoulos et al., "Optimizing Top-k Document Retrieval Strategies for Block-Max Indexes").
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from clickflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    mark_run_starts,
    slices,
)

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_K1 = 1.2
_B = 0.75

# A block covers eight entries, so a term's membership bitmask fits in one byte.
_BLOCK_SIZE = 8
_LOWEST_SET_BIT = np.array(
    [_BLOCK_SIZE, *((mask & -mask).bit_length() - 1 for mask in range(1, 256))]
)
_CURSOR_BATCH_SIZE = 1 << 18
_SCORE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CollectionStatistics:
    """A collection's entry count, mean entry length and document frequencies (``holders``)."""

    entries: int
    mean_length: float
    holders: np.ndarray


def compute_word_weights(
    terms: np.ndarray, lengths: np.ndarray, stats: CollectionStatistics | None = None
) -> np.ndarray:
    """Compute each word's BM25 weight, normalized by its entry's self-match score.

    ``terms`` holds the flattened, zero-based term IDs of entries with the given ``lengths``.
    Repeated words split their term's weight evenly. Pass ``stats`` to weight against a larger
    collection; by default, statistics are computed from these entries.
    """
    entry_ids = lengths_to_parent_indices(lengths)
    posting_keys, posting_indices = np.unique(
        terms * len(lengths) + entry_ids, return_inverse=True
    )
    stats = stats or CollectionStatistics(
        len(lengths), lengths.mean(), np.bincount(posting_keys // len(lengths))
    )
    doc_freqs = stats.holders[terms]
    idf = np.log1p((stats.entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
    saturation = np.bincount(posting_indices)[posting_indices] + _K1 * (
        1 - _B + _B * lengths[entry_ids] / stats.mean_length
    )
    weights = idf * (_K1 + 1) / saturation
    return weights / np.bincount(entry_ids, weights)[entry_ids]


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index whose posting lists are split into blocks.

    The blocks for term ``t`` are ``list_bounds[t]:list_bounds[t + 1]``. An entry's score is the
    total weight of its words that match a query term.
    """

    list_bounds: np.ndarray
    block_numbers: np.ndarray
    block_members: np.ndarray
    block_maxima: np.ndarray
    block_weights: np.ndarray
    blocks: int

    @classmethod
    def build(
        cls, terms: np.ndarray, lengths: np.ndarray, weights: np.ndarray | None = None
    ) -> BlockMaxIndex:
        """Build an index from flattened, zero-based term IDs and per-entry ``lengths``.

        ``weights`` defaults to ``compute_word_weights``, in which case a full match scores 1.
        """
        posting_keys, posting_indices = np.unique(
            terms * len(lengths) + lengths_to_parent_indices(lengths),
            return_inverse=True,
        )
        term_ids, entry_ids = np.divmod(posting_keys, len(lengths))
        weights = np.bincount(
            posting_indices,
            compute_word_weights(terms, lengths) if weights is None else weights,
        )

        is_block_start = mark_run_starts(term_ids, entry_ids // _BLOCK_SIZE)
        block_weights = np.zeros((is_block_start.sum(), _BLOCK_SIZE))
        block_weights[np.cumsum(is_block_start) - 1, entry_ids % _BLOCK_SIZE] = weights
        return cls(
            list_bounds=lengths_to_offsets(np.bincount(term_ids[is_block_start])),
            block_numbers=entry_ids[is_block_start] // _BLOCK_SIZE,
            block_members=np.packbits(
                block_weights > 0, axis=1, bitorder="little"
            ).ravel(),
            block_maxima=block_weights.max(axis=1),
            block_weights=block_weights,
            blocks=-(-len(lengths) // _BLOCK_SIZE),
        )

    def search(
        self, terms: np.ndarray, lengths: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, entry, score) arrays for all pairs that reach a positive ``threshold``.

        ``terms`` holds each query's distinct terms, flattened; ``lengths`` is the count per query.
        """
        offsets = lengths_to_offsets(lengths)
        list_sizes = np.diff(self.list_bounds)[terms]
        cursor_counts = np.diff(lengths_to_offsets(list_sizes)[offsets])
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query_slice in slices(cursor_counts + self.blocks, _CURSOR_BATCH_SIZE):
            term_slice = slice(offsets[query_slice.start], offsets[query_slice.stop])
            blocks = ranges(self.list_bounds[terms[term_slice]], list_sizes[term_slice])
            lanes = (
                lengths_to_parent_indices(cursor_counts[query_slice]) * self.blocks
                + self.block_numbers[blocks]
            )
            for lane, entry_offset, score in self._wand(
                lanes, blocks, threshold - _SCORE_TOLERANCE
            ):
                query, block = np.divmod(lane, self.blocks)
                results.append(
                    (
                        query_slice.start + query,
                        block * _BLOCK_SIZE + entry_offset,
                        score,
                    )
                )
        return tuple(map(np.concatenate, zip(*results)))

    def _wand(
        self, lanes: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Yield lane IDs, in-block offsets and scores that reach ``threshold``, one pivot at a time.

        A lane is a (query, entry range) pair, with one cursor per query term's block. Lanes whose
        block maxima sum to less than the threshold are pruned. In the rest, the pivot is the first
        entry at which the cursors' cumulative maxima reach the threshold. No earlier entry can
        qualify, so the cursors skip to the pivot, score it and advance past it.
        """
        lane_ids = np.arange(lanes.max(initial=-1) + 1)
        remaining_bits = self.block_members[blocks]
        while len(lanes):
            maxima = self.block_maxima[blocks] * (remaining_bits > 0)
            is_active = np.bincount(lanes, maxima, len(lane_ids)) >= threshold
            active_indices = np.flatnonzero(is_active[lanes] & (remaining_bits > 0))
            lane_ids = lane_ids[is_active]
            lanes = (np.cumsum(is_active) - 1)[lanes[active_indices]]
            blocks = blocks[active_indices]
            remaining_bits = remaining_bits[active_indices]
            maxima = maxima[active_indices]

            cursors = lanes * _BLOCK_SIZE + _LOWEST_SET_BIT[remaining_bits]
            upper_bounds = np.bincount(
                cursors, maxima, len(lane_ids) * _BLOCK_SIZE
            ).reshape(-1, _BLOCK_SIZE)
            pivots = (
                upper_bounds.cumsum(axis=1) >= threshold - _SCORE_TOLERANCE
            ).argmax(axis=1)
            scores = np.bincount(
                lanes, self.block_weights[blocks, pivots[lanes]], len(lane_ids)
            )
            hits = np.flatnonzero(scores >= threshold)
            yield lane_ids[hits], pivots[hits], scores[hits]
            remaining_bits = remaining_bits & (0xFE << pivots).astype(np.uint8)[lanes]
