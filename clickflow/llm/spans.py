"""Utilities for finding text spans across tasks and regrouping them by document."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from clickflow.llm.arrays import build_records, mix, mark_run_starts, hash_to_slots
from clickflow.llm.corpus import KEY
from clickflow.llm.parcels import PACKED_RECORDS_SCHEMA, Buckets, Shuffle
from clickflow.llm.stages import rebalance_partitions, run_stage
from clickflow.llm.tasks import Batches, map_batches
from clickflow.llm.texts import iter_chunks
from clickflow.operators.columns import stack
from clickflow.session import get_shuffle_partitions

# A span is a half-open range [start, end) of word or byte offsets within one document.
SPAN_FIELDS = [("doc_id", "i8"), ("version", "i8"), ("start", "i4"), ("end", "i4")]
SPAN_DTYPE = np.dtype(SPAN_FIELDS)
SPANS_TYPE = "array<struct<start: int, end: int>>"


def build_spans(records: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Build one span per record, keyed by that record's document."""
    doc_id = records["doc_id"]
    version = records["version"]
    return build_records(
        SPAN_DTYPE, len(records), doc_id=doc_id, version=version, start=start, end=end
    )


def merge_spans(spans: np.ndarray, *keys: str) -> np.ndarray:
    """Sort spans by ``keys`` and start, and merge adjacent or overlapping spans with equal keys."""
    spans = spans.take(np.lexsort([spans[name] for name in ("start", *reversed(keys))]))
    group_offsets = np.cumsum(mark_run_starts(*(spans[name] for name in keys))) << 32
    running_max_end = np.maximum.accumulate(group_offsets + spans["end"])
    run_starts = np.flatnonzero(
        group_offsets + spans["start"] > np.append(-1, running_max_end)[:-1]
    )
    merged = spans.take(run_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], run_starts)
    return merged


def find_spans_by_document(
    documents: DataFrame,
    make_records: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shuffle: Shuffle,
    find_spans: Callable[[int, np.ndarray], Iterable[np.ndarray]],
    get_group_key: Callable[[np.ndarray], np.ndarray] = itemgetter("key"),
) -> DataFrame:
    """Shuffle records built from keyed ``documents`` and run ``find_spans`` on each bucket.

    Returns one row per document that has spans, with its key and its sorted, merged ``spans``.

    Each shuffle hop writes the records to disk again. They are therefore split by group key into
    as many passes as there are hops, which caps disk usage at one copy of the records at any scale.
    """
    num_passes = shuffle.hops
    num_buckets = max(shuffle.buckets, get_shuffle_partitions(documents.sparkSession))
    doc_shuffle = Shuffle(
        SPAN_DTYPE,
        num_buckets,
        lambda spans: (assign_document_buckets(spans, num_buckets), spans),
    )

    def search_buckets(received: Buckets) -> Batches:
        return doc_shuffle.send(
            spans for bucket in received for spans in find_spans(*bucket)
        )

    def run_pass(pass_id: int) -> DataFrame:
        def filter_to_pass(records: np.ndarray) -> np.ndarray:
            return (
                records[mix(get_group_key(records)) % num_passes == pass_id]
                if num_passes > 1
                else records
            )

        def send(batches: Batches) -> Batches:
            return shuffle.send(
                map(
                    filter_to_pass,
                    chain.from_iterable(map(make_records, iter_chunks(batches))),
                )
            )

        packed_df = map_batches(
            documents.sortWithinPartitions(*KEY), send, PACKED_RECORDS_SCHEMA
        )
        return rebalance_partitions(
            shuffle.receive(packed_df, search_buckets, PACKED_RECORDS_SCHEMA)
        )

    pass_dfs = (
        run_stage(documents.sparkSession, "spans", partial(run_pass, n))
        for n in range(num_passes)
    )
    schema = f"doc_id long, version long, spans {SPANS_TYPE}"
    return rebalance_partitions(
        doc_shuffle.receive(stack(*pass_dfs), _spans_to_batches, schema)
    )


def assign_document_buckets(records: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each record to a bucket by hashing its document key."""
    return hash_to_slots(mix(records["doc_id"] ^ records["version"]), buckets)


def with_spans(rows: DataFrame, spans_df: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to their ``spans`` on the document key, defaulting to an empty array.

    Always uses a sort-merge join. Spans on disk are a tenth of their in-memory size, so the
    planner's size estimate is not a safe basis for broadcasting them.
    """
    joined = rows.join(spans_df.hint("merge"), list(KEY), how)
    return joined.withColumn("spans", coalesce("spans", array()))


def mask_outside_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the batch's words or bytes outside ``spans``, and their count per text."""
    doc_indices = np.asarray(spans.value_parent_indices())
    flat = spans.flatten()
    starts, ends = (
        offsets[doc_indices] + np.asarray(flat.field(name)) for name in ("start", "end")
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=offsets[-1]
    )
    is_outside = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    covered_counts = np.bincount(doc_indices, ends - starts, len(spans)).astype(
        np.int64
    )
    return is_outside, np.diff(offsets) - covered_counts


def _spans_to_batches(received: Buckets) -> Batches:
    for _, bucket_spans in received:
        spans = merge_spans(bucket_spans, *KEY)
        doc_starts = np.flatnonzero(mark_run_starts(spans["doc_id"], spans["version"]))
        pairs = pa.StructArray.from_arrays(
            [spans["start"], spans["end"]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": spans["doc_id"][doc_starts],
                "version": spans["version"][doc_starts],
                "spans": pa.ListArray.from_arrays(
                    np.append(doc_starts, len(spans)), pairs
                ),
            }
        )
