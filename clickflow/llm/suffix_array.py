"""Cross-document byte-level deduplication using a distributed suffix sort.

Sampled splitters range-partition the suffixes into buckets of bounded size. Each suffix is routed
by its prefix, and each bucket is sorted with multikey quicksort so that duplicates are adjacent.
The result is exact because it compares bytes rather than hashes.

Suffixes with a hot prefix span several buckets. Their windows are routed individually, ordered by
content and then by document. Each splitter is itself a window, the last in the preceding bucket,
so a bucket detects duplicates across its boundary by including the splitter in its sort.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from clickflow.llm.arrays import lengths_to_offsets, find_in_sorted, mix
from clickflow.llm.corpus import Corpus
from clickflow.llm.parcels import Shuffle
from clickflow.llm.spans import (
    SPANS_TYPE,
    assign_document_buckets,
    mask_outside_spans,
    find_spans_by_document,
    with_spans,
)
from clickflow.llm.sparse_suffixes import SparseSuffixes
from clickflow.llm.stages import join_aggregate, run_stage
from clickflow.llm.tasks import Batches, map_batches
from clickflow.llm.texts import Texts, iter_chunks
from clickflow.session import get_shuffle_partitions
from clickflow.storage import materialize, materialize_with_metrics

# Caps the splitter broadcast at 75 MB for 50-byte windows. Past this limit, buckets grow instead.
MAX_SPLITTERS = 1_000_000

_MAX_LENGTH = 4096
_SAMPLES_PER_BUCKET = 64
_SIGN_BIT = np.uint64(1 << 63)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 160_000
) -> DataFrame:
    """Remove substrings of ``min_bytes`` UTF-8 bytes that also occur in a document with a lower id.

    Substrings never cross document boundaries and are matched against the original input. Repeats
    within a single document are ignored. ``bucket_suffixes`` sets how many suffixes a task sorts
    at once and does not affect the result.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal
    removed spans, as byte offsets) and ``kept_bytes`` (binary, since a removal may split a
    character). Other columns are ignored. Null text is treated as empty. Rows that share an id are
    processed independently and are not deduplicated against each other. Rows with a null id are
    left intact and cause no removals from other rows.
    """
    if not 1 <= min_bytes <= _MAX_LENGTH:
        raise ValueError(f"min_bytes must be between 1 and {_MAX_LENGTH}")
    corpus = Corpus.of(docs)
    suffixes = SparseSuffixes(min_bytes)
    spans_df = run_stage(
        corpus.spark,
        "repeats",
        lambda: _find_repeated_spans(corpus, suffixes, bucket_suffixes),
    )
    return map_batches(
        with_spans(corpus.rows, spans_df, "left"),
        _remove_byte_spans,
        f"doc_id long, n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary",
    )


@dataclass(frozen=True)
class _Splitters:
    """Sorted keys of actual corpus windows. Key ``i`` is bucket ``i``'s inclusive upper bound."""

    suffixes: SparseSuffixes
    keys: np.ndarray

    def route(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign records to buckets. Boundary records are pre-aggregated and routed per window."""
        suffixes = self.suffixes
        splitter_prefixes = _to_byte_strings(self.keys[:, : self.suffixes.lead])
        record_prefixes = _to_byte_strings(suffixes.leads(records))
        on_boundary = (
            find_in_sorted(splitter_prefixes, record_prefixes) >= 0
        ) & ~records["settled"]
        interior_indices = np.flatnonzero(~on_boundary)
        boundary_records = suffixes.sort_and_settle(records[on_boundary])
        resolved = boundary_records[boundary_records["settled"]]
        pending = boundary_records[~boundary_records["settled"]]
        resolved["text"] = 0
        window_records = suffixes.one_per_window(
            pending, pending["last"] - pending["first"] + 1
        )
        keys = _build_sort_keys(
            suffixes.leads(window_records),
            suffixes.first_windows(window_records),
            window_records["doc_id"],
        )
        routed = np.concatenate(
            [records.take(interior_indices), window_records, resolved]
        )
        range_buckets = np.concatenate(
            [
                np.searchsorted(splitter_prefixes, record_prefixes[interior_indices]),
                np.searchsorted(_to_byte_strings(self.keys), _to_byte_strings(keys)),
                np.zeros(len(resolved), np.int64),
            ]
        )
        doc_buckets = assign_document_buckets(routed, len(self.keys) + 1)
        return np.where(routed["settled"], doc_buckets, range_buckets), routed

    def repeats(self, bucket: int, records: np.ndarray) -> Iterator[np.ndarray]:
        """Find the duplicate spans in a bucket, including matches against preceding buckets."""
        if bucket:
            _, window, doc_id_bytes = np.split(
                self.keys[bucket - 1], [self.suffixes.lead, -8]
            )
            doc_id = int.from_bytes(doc_id_bytes.tobytes(), "big") - int(_SIGN_BIT)
            records = np.concatenate([self.suffixes.of_window(doc_id, window), records])
        return self.suffixes.repeats(records)


def _find_repeated_spans(
    corpus: Corpus, suffixes: SparseSuffixes, bucket_suffixes: int
) -> DataFrame:
    keys = _sample_splitters(corpus, suffixes, bucket_suffixes)
    splitters_bc = corpus.spark.sparkContext.broadcast(_Splitters(suffixes, keys))
    shuffle = Shuffle(
        suffixes.dtype, len(keys) + 1, lambda records: splitters_bc.value.route(records)
    )

    def find_duplicate_spans(bucket: int, records: np.ndarray) -> Iterator[np.ndarray]:
        return splitters_bc.value.repeats(bucket, records)

    def sum_prefix_bytes(records: np.ndarray) -> np.ndarray:
        return suffixes.leads(records).sum(axis=1)

    return find_spans_by_document(
        corpus.documents,
        suffixes.of_documents,
        shuffle,
        find_duplicate_spans,
        sum_prefix_bytes,
    )


def _sample_splitters(
    corpus: Corpus, suffixes: SparseSuffixes, bucket_suffixes: int
) -> np.ndarray:
    """Sort a sample of windows in Spark and return evenly spaced keys as a byte matrix.

    Windows with a hot prefix are shuffled individually, so each is weighted like a whole suffix.
    """
    suffixes_per_task = (
        corpus.text_bytes
        // suffixes.windows_per_suffix
        // get_shuffle_partitions(corpus.spark)
    )
    sample_interval = max(
        min(bucket_suffixes, suffixes_per_task) // _SAMPLES_PER_BUCKET, 1
    )
    sample_df = materialize(
        _sample_windows(corpus, suffixes, sample_interval), "sample"
    )
    hot_prefixes_df = (
        sample_df.groupBy("lead").count().where(col("count") > _SAMPLES_PER_BUCKET // 4)
    )
    in_subsample = pmod(xxhash64("key"), suffixes.windows_per_suffix) == 0
    weighted_df = join_aggregate(sample_df, hot_prefixes_df, ["lead"], "left").where(
        isnotnull("count") | in_subsample
    )
    candidates_df, metrics = materialize_with_metrics(
        weighted_df.select("key"), "drawn", size=count("*")
    )
    step = max(_SAMPLES_PER_BUCKET, -(-metrics["size"] // MAX_SPLITTERS))
    partitioned_df = candidates_df.repartitionByRange(
        metrics["size"] // MAX_SPLITTERS + 1, "key"
    )
    row_index = monotonically_increasing_id() % 2**33
    indexed_df = partitioned_df.sortWithinPartitions("key").withColumn(
        "place", row_index
    )
    keys = (
        indexed_df.where(col("place") % step == step - 1).select("key").toArrow()["key"]
    )
    sorted_keys = Texts.of(keys.unique().sort())
    return sorted_keys.data.reshape(-1, suffixes.lead + suffixes.length + 8)


def _sample_windows(
    corpus: Corpus, suffixes: SparseSuffixes, sample_interval: int
) -> DataFrame:
    """Sample one in ``sample_interval`` windows and return their prefix (``lead``) and sort ``key``."""

    def sample_partition(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            texts = Texts.of(chunk["text"])
            doc_ids = chunk["doc_id"].to_numpy()
            rng = np.random.default_rng(mix(doc_ids[:1]))
            sample_size = rng.binomial(len(texts.data), 1 / sample_interval)
            offsets = rng.integers(max(len(texts.data), 1), size=sample_size)
            offsets = offsets[
                offsets + suffixes.length <= texts.bounds[texts.owners(offsets) + 1]
            ]
            if not len(offsets):
                continue
            windows = sliding_window_view(texts.data, suffixes.length)[offsets]
            ids = doc_ids[texts.owners(offsets)]
            window_batch = pa.record_batch(
                {"doc_id": ids, "version": ids, "text": _to_arrow(windows)}
            )
            for records in suffixes.of_documents(window_batch):
                prefixes = suffixes.leads(records)
                keys = _build_sort_keys(
                    prefixes, suffixes.first_windows(records), records["doc_id"]
                )
                yield pa.record_batch(
                    {"lead": _to_arrow(prefixes), "key": _to_arrow(keys)}
                )

    return map_batches(corpus.documents, sample_partition, "lead binary, key binary")


def _build_sort_keys(
    prefixes: np.ndarray, windows: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Build binary keys that sort windows by prefix, content and document id."""
    sortable_ids = (doc_ids.astype(np.uint64) ^ _SIGN_BIT).astype(">u8")
    return np.hstack([prefixes, windows, sortable_ids.view(np.uint8).reshape(-1, 8)])


def _to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}").ravel()


def _to_arrow(matrix: np.ndarray) -> pa.Array:
    return Texts(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()


def _remove_byte_spans(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        keep_mask, kept_counts = mask_outside_spans(chunk["spans"], texts.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": texts.lengths,
                "n_removed": texts.lengths - kept_counts,
                "spans": chunk["spans"],
                "kept_bytes": Texts(
                    texts.data[keep_mask], lengths_to_offsets(kept_counts)
                ).to_arrow(),
            }
        )
