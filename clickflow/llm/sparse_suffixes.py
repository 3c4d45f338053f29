"""Minimizer-based suffix sampling and comparison for finding duplicate windows in a corpus.

Each window of ``length`` bytes selects its *minimizer*, the ``lead``-byte substring with the
smallest hash (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015).
Identical windows select the same minimizer, as do most adjacent windows. Only suffixes that start
at a minimizer are sorted. Each carries the bytes of the windows that selected it, so every window
is still covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from clickflow.llm.arrays import (
    GOLDEN_RATIO_64,
    build_records,
    aggregate_over_runs,
    lengths_to_parent_indices,
    ranges,
    mark_run_starts,
    slices,
)
from clickflow.llm.corpus import KEY
from clickflow.llm.spans import SPAN_FIELDS, build_spans
from clickflow.llm.string_sort import multikey_quicksort
from clickflow.llm.texts import Texts, sliding_uint64

_MAX_LEAD_BYTES = 16
_WINDOW_BATCH_SIZE = 1 << 17
_POSITION_BITS = 20


@dataclass(frozen=True)
class SparseSuffixes:
    """Builds and compares suffix records for windows of ``length`` bytes.

    A record's ``text`` holds document bytes from ``start``, with the suffix at offset ``slack``.
    The windows that selected it start at offsets ``first`` through ``last``; bytes outside them are
    zeroed. ``settled`` is set once all these windows are known to be duplicates.
    """

    length: int

    @property
    def lead(self) -> int:
        return min(_MAX_LEAD_BYTES, (self.length + 1) // 2)

    @property
    def slack(self) -> int:
        return self.length - self.lead

    @property
    def windows_per_suffix(self) -> int:
        """Average number of windows per sampled suffix on typical text."""
        return self.slack // 2 + 1

    @property
    def dtype(self) -> np.dtype:
        scalar_fields = [
            *SPAN_FIELDS[:3],
            ("first", "i2"),
            ("last", "i2"),
            ("settled", "?"),
        ]
        return np.dtype([*scalar_fields, ("text", "u1", (self.slack + self.length,))])

    def of_documents(self, chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield batches of suffix records that cover every document window exactly once."""
        texts = Texts.of(chunk["text"])
        width = self.slack + self.length
        contexts = sliding_window_view(np.pad(texts.data, (self.slack, width)), width)
        stops = np.maximum(texts.bounds[1:] - self.length + 1, texts.bounds[:-1])
        for low in range(0, len(texts.data) - self.length + 1, _WINDOW_BATCH_SIZE):
            high = low + _WINDOW_BATCH_SIZE
            starts = np.clip(texts.bounds[:-1], low, high)
            ends = np.clip(stops, low, high)
            windows = ranges(starts, ends - starts)
            minimizers = (
                low
                + self.picked_places(texts.data[low : high + self.length])[
                    windows - low
                ]
            )
            run_starts = np.flatnonzero(mark_run_starts(minimizers))
            positions, doc_indices = minimizers[run_starts], texts.owners(
                minimizers[run_starts]
            )
            first = windows[run_starts] - positions + self.slack
            last = first + np.diff(run_starts, append=len(windows)) - 1
            yield build_records(
                self.dtype,
                len(run_starts),
                **{name: chunk[name].to_numpy()[doc_indices] for name in KEY},
                start=positions - self.slack - texts.bounds[doc_indices],
                first=first,
                last=last,
                text=self._blanked(contexts[positions], first, last),
            )

    def of_window(self, doc_id: int, window: np.ndarray) -> np.ndarray:
        """Build the suffix record for a document consisting of a single window."""
        row = {"doc_id": [doc_id], "version": [0], "text": [window.tobytes()]}
        return next(self.of_documents(pa.record_batch(row)))

    def picked_places(self, data: np.ndarray) -> np.ndarray:
        """Return the position of the leftmost minimizer for each window of ``data``."""
        packed = sliding_uint64(data)
        hashes = (packed << 8 * max(8 - self.lead, 0))[
            : len(data) - self.lead + 1
        ] * GOLDEN_RATIO_64
        hashes ^= hashes >> 29
        if self.lead > 8:
            hashes += packed[self.lead - 8 :][: len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes &= 2**64 - 2**_POSITION_BITS
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered <= self.slack:
            step = min(covered, self.slack + 1 - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return (hashes & 2**_POSITION_BITS - 1).view(np.int64)

    def leads(self, records: np.ndarray) -> np.ndarray:
        return records["text"][:, self.slack : self.length]

    def first_windows(self, records: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(records["text"], self.length, axis=1)
        return windows[np.arange(len(records)), records["first"]]

    def one_per_window(self, records: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Explode the first ``counts`` windows of each record into single-window records."""
        exploded = records.take(lengths_to_parent_indices(counts))
        exploded["first"] = exploded["last"] = ranges(records["first"], counts)
        exploded["text"] = self._blanked(
            exploded["text"], exploded["first"], exploded["last"]
        )
        return exploded

    def sort_and_settle(self, records: np.ndarray) -> np.ndarray:
        """Sort records by suffix and mark those also seen in an earlier document as ``settled``."""
        offsets = np.column_stack([records["first"], records["last"]]).view(np.uint8)
        left_context, suffixes = np.hsplit(records["text"], [self.slack])
        return _resolve_duplicates(
            records, np.hstack([suffixes, left_context, offsets])
        )

    def repeats(self, records: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the spans of all windows that also occur in an earlier document in ``records``.

        Comparing whole records finds most duplicates. A remaining window can only be a duplicate
        if it ends within the longest common prefix (LCP) of its suffix and an adjacent suffix.
        Those few windows are sorted individually.
        """
        yield self._settled_spans(records)
        records = self.sort_and_settle(
            records.take(np.flatnonzero(~records["settled"]))
        )
        yield self._settled_spans(records)
        records = records.take(np.flatnonzero(~records["settled"]))
        if not len(records):
            return
        suffixes = records["text"][:, self.slack :]
        is_mismatch = np.ones((len(records) + 1, self.length + 1), bool)
        is_mismatch[1:-1, :-1] = suffixes[1:] != suffixes[:-1]
        lcp = is_mismatch.argmax(axis=1)
        last = np.minimum(records["last"], np.maximum(lcp[:-1], lcp[1:]) - self.lead)
        counts = np.maximum(last - records["first"] + 1, 0)
        group_offsets = np.flatnonzero(lcp < self.lead)
        for batch in slices(
            np.add.reduceat(counts, group_offsets[:-1]), _WINDOW_BATCH_SIZE
        ):
            rows = slice(group_offsets[batch.start], group_offsets[batch.stop])
            exploded = self.one_per_window(records[rows], counts[rows])
            yield self._settled_spans(
                _resolve_duplicates(exploded, self.first_windows(exploded))
            )

    def _settled_spans(self, records: np.ndarray) -> np.ndarray:
        duplicates = records.take(np.flatnonzero(records["settled"]))
        start = duplicates["start"]
        return build_spans(
            duplicates,
            start + duplicates["first"],
            start + duplicates["last"] + self.length,
        )

    def _blanked(
        self, text: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        width = text.shape[1]
        suffix_masks = sliding_window_view(np.repeat(np.uint8([0, 255]), width), width)[
            ::-1
        ]
        return text & suffix_masks[first] & ~suffix_masks[last + self.length]


def _resolve_duplicates(records: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    order, is_run_start = multikey_quicksort(sort_keys)
    records = records.take(order)
    records["settled"] = records["doc_id"] > aggregate_over_runs(
        np.minimum, records["doc_id"], is_run_start
    )
    return records
