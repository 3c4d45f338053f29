"""Cross-document substring deduplication using fixed-size blocks as anchors.

1. **Index.** Split each document into non-overlapping blocks of half the window size, so every
   window fully contains at least one block.
2. **Probe.** Look up every block-length rolling window in the hash-partitioned index. A window
   that matches a block from an earlier document is a hit.
3. **Extend.** Extend hits and their matched blocks left and right to every full window that
   contains them. Extensions that still match are duplicates and are merged into maximal spans.

A passage found in a million documents produces a million hits, each matching thousands of blocks.
To avoid pairwise comparisons, extensions are grouped by a 128-bit fingerprint in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickflow.llm.arrays import (
    build_records,
    lengths_to_offsets,
    find_in_sorted,
    aggregate_over_runs,
    rolling_hashes,
    mark_run_starts,
    hash_to_slots,
)
from clickflow.llm.corpus import KEY, Corpus
from clickflow.llm.parcels import Shuffle
from clickflow.llm.spans import (
    SPAN_FIELDS,
    SPANS_TYPE,
    assign_document_buckets,
    merge_spans,
    mask_outside_spans,
    find_spans_by_document,
    build_spans,
    with_spans,
)
from clickflow.llm.stages import run_stage
from clickflow.llm.tasks import Batches, map_batches
from clickflow.llm.texts import Texts, Words, iter_chunks

# ``settled`` marks records already resolved on the map side. They can pass through any bucket.
_PROBE_DTYPE = np.dtype(
    [*SPAN_FIELDS[:3], ("bucket", "u4"), ("key", "u4"), ("settled", "?")]
)
_EXTENSION_DTYPE = np.dtype(
    [*SPAN_FIELDS, ("key", "u8"), ("check", "u8"), ("settled", "?")]
)

# Windows that occur more than this many times in one task's buffer are pre-aggregated.
_HOT_WINDOW_THRESHOLD = 8


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are ignored.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal
    removed spans, as word offsets) and ``kept_text`` (remaining words joined by single spaces).
    Other columns are ignored. Null text has no words. Rows that share an id are processed
    independently and are not deduplicated against each other. Rows with a null id keep all their
    words and cause no removals from other rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = Corpus.of(docs)

    def find_duplicate_spans() -> DataFrame:
        anchors_df = run_stage(
            corpus.spark, "anchors", lambda: _probe_blocks(corpus, min_words)
        )
        return _extend_hits(corpus, anchors_df, min_words)

    return map_batches(
        with_spans(
            corpus.rows,
            run_stage(corpus.spark, "repeats", find_duplicate_spans),
            "left",
        ),
        _remove_word_spans,
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, kept_text string",
    )


def _probe_blocks(corpus: Corpus, min_words: int) -> DataFrame:
    """Return per-document ``spans`` of start offsets for windows around hits or matched blocks."""
    block = (min_words + 1) // 2
    buckets = corpus.buckets
    shuffle = Shuffle(
        _PROBE_DTYPE, buckets, partial(_route_probes, block=block, buckets=buckets)
    )

    def build_probes(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = Words.between_spaces(chunk["text"])
        doc_indices, starts = words.windows(block)
        hashes = rolling_hashes(words.hashes(), starts, block)
        records = _build_window_records(
            _PROBE_DTYPE, chunk, doc_indices, starts - words.bounds[doc_indices]
        )
        records["bucket"], records["key"] = hash_to_slots(hashes, buckets), hashes
        yield records

    def find_anchor_spans(_: int, windows: np.ndarray) -> Iterator[np.ndarray]:
        pending = windows[~windows["settled"]]
        for anchors in (
            windows[windows["settled"]],
            *_find_hits_and_blocks(pending, block),
        ):
            leftmost = np.maximum(anchors["start"] - (min_words - block), 0)
            yield build_spans(anchors, leftmost, anchors["start"] + 1)

    return find_spans_by_document(
        corpus.documents, build_probes, shuffle, find_anchor_spans
    )


def _find_hits_and_blocks(
    windows: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows that match a block from an earlier document, and the matched blocks."""
    blocks = windows[windows["start"] % block == 0]
    blocks = blocks[np.lexsort([blocks["doc_id"], blocks["key"]])]
    index = blocks["key"].copy()
    positions = find_in_sorted(index, windows["key"])
    matches = windows[positions >= 0]
    positions = positions[positions >= 0]
    max_doc_ids = blocks["doc_id"].copy()
    np.maximum.at(max_doc_ids, positions, matches["doc_id"])
    is_matched = blocks["doc_id"] < max_doc_ids[find_in_sorted(index, index)]
    return matches[matches["doc_id"] > blocks["doc_id"][positions]], blocks[is_matched]


def _route_probes(
    windows: np.ndarray, block: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign probes to buckets, pre-aggregating hot keys to avoid skew.

    Every occurrence of a hot window is treated as a hit; the extend step discards any false
    positives. Only the two occurrences that other documents depend on are sent to the index: the
    earliest block and the latest probe.
    """
    keys = windows["bucket"].astype(np.uint64) << 32 | windows["key"]
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[_HOT_WINDOW_THRESHOLD:][
            sorted_keys[_HOT_WINDOW_THRESHOLD:] == sorted_keys[:-_HOT_WINDOW_THRESHOLD]
        ]
    )
    hot_indices = np.flatnonzero(
        (find_in_sorted(hot_keys, keys) >= 0) & ~windows["settled"]
    )
    hot_indices = hot_indices[
        np.lexsort([windows["doc_id"][hot_indices], keys[hot_indices]])
    ]
    block_indices = hot_indices[windows["start"][hot_indices] % block == 0]
    reversed_indices = hot_indices[::-1]
    earliest = block_indices[mark_run_starts(keys[block_indices])]
    latest = reversed_indices[mark_run_starts(keys[reversed_indices])]
    routed = np.concatenate([windows, windows[earliest], windows[latest]])
    routed["settled"][hot_indices] = True
    return _choose_buckets(routed, routed["bucket"], buckets), routed


def _extend_hits(corpus: Corpus, anchors_df: DataFrame, min_words: int) -> DataFrame:
    """Return each document's maximal ``spans`` where extended hits match earlier documents."""
    buckets = corpus.buckets
    shuffle = Shuffle(
        _EXTENSION_DTYPE, buckets, partial(_route_extensions, buckets=buckets)
    )

    def build_extensions(chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = Words.between_spaces(chunk["text"])
        doc_indices, starts = words.windows(min_words)
        is_anchored = ~mask_outside_spans(chunk["spans"], words.bounds)[0][starts]
        doc_indices = doc_indices[is_anchored]
        starts = starts[is_anchored]
        records = _build_window_records(
            _EXTENSION_DTYPE, chunk, doc_indices, starts - words.bounds[doc_indices]
        )
        records["end"] = records["start"] + min_words
        for seed, hash_field in enumerate(("key", "check")):
            records[hash_field] = rolling_hashes(words.hashes(seed), starts, min_words)
        yield records

    def find_duplicate_spans(_: int, records: np.ndarray) -> Iterator[np.ndarray]:
        resolved = _resolve_extensions(records)
        duplicates = resolved[resolved["settled"]]
        yield build_spans(duplicates, duplicates["start"], duplicates["end"])

    anchored_docs_df = with_spans(corpus.documents, anchors_df, "inner")
    return find_spans_by_document(
        anchored_docs_df, build_extensions, shuffle, find_duplicate_spans
    )


def _resolve_extensions(extensions: np.ndarray) -> np.ndarray:
    """Mark duplicates of earlier documents in this batch as ``settled`` and merge overlaps."""
    pending = merge_spans(extensions[~extensions["settled"]], "key", "check", *KEY)
    run_starts = mark_run_starts(pending["key"], pending["check"])
    pending["settled"] = pending["doc_id"] > aggregate_over_runs(
        np.minimum, pending["doc_id"], run_starts
    )
    duplicates = np.concatenate(
        [extensions[extensions["settled"]], pending[pending["settled"]]]
    )
    return np.concatenate([pending[~pending["settled"]], merge_spans(duplicates, *KEY)])


def _route_extensions(
    extensions: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    routed = _resolve_extensions(extensions)
    return (
        _choose_buckets(routed, hash_to_slots(routed["key"], buckets), buckets),
        routed,
    )


def _choose_buckets(
    records: np.ndarray, key_buckets: np.ndarray, buckets: int
) -> np.ndarray:
    bucket_ids = key_buckets.astype(np.int64)
    resolved_indices = np.flatnonzero(records["settled"])
    bucket_ids[resolved_indices] = assign_document_buckets(
        records.take(resolved_indices), buckets
    )
    return bucket_ids


def _build_window_records(
    dtype: np.dtype, chunk: pa.RecordBatch, doc_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    keys = {name: chunk[name].to_numpy()[doc_indices] for name in KEY}
    return build_records(dtype, len(doc_indices), start=starts, **keys)


def _remove_word_spans(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words = Words.between_spaces(chunk["text"])
        keep_mask, kept_counts = mask_outside_spans(chunk["spans"], words.bounds)
        kept_words = words.spelled(np.flatnonzero(keep_mask))
        joined = Texts(
            kept_words.data, kept_words.bounds[lengths_to_offsets(kept_counts)]
        ).to_arrow()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - kept_counts,
                "spans": chunk["spans"],
                "kept_text": pc.ascii_rtrim(joined.view(pa.string()), " "),
            }
        )
