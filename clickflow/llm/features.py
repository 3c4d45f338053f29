"""Sparse text features and size-limited training samples for classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    octet_length,
    struct,
    xxhash64,
)

from clickflow.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    hash_to_slots,
)
from clickflow.llm.tasks import with_text_columns
from clickflow.operators.columns import alias_columns


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix: row ``i`` has ``counts[i]`` entries in ``indices`` and ``values``."""

    counts: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of_hashes(
        cls, counts: np.ndarray, hashes: np.ndarray, num_columns: int
    ) -> SparseRows:
        """Count each row's hashes in ``num_columns`` buckets (feature hashing)."""
        cells = lengths_to_parent_indices(counts) * num_columns + hash_to_slots(
            hashes, num_columns
        )
        cells, values = np.unique(cells, return_counts=True)
        rows, indices = np.divmod(cells, num_columns)
        return cls(
            np.bincount(rows, minlength=len(counts)), indices, values.astype(np.float32)
        )

    def __len__(self) -> int:
        return len(self.counts)

    def take(self, rows: np.ndarray) -> SparseRows:
        entries = ranges(lengths_to_offsets(self.counts)[rows], self.counts[rows])
        return SparseRows(
            self.counts[rows], self.indices[entries], self.values[entries]
        )

    def keep(self, mask: np.ndarray) -> SparseRows:
        """Filter entries by a boolean mask, preserving the number of rows."""
        selected = np.flatnonzero(mask)
        counts = np.diff(np.searchsorted(selected, lengths_to_offsets(self.counts)))
        return SparseRows(counts, self.indices[selected], self.values[selected])

    def extend(self, indices: np.ndarray, values: np.ndarray) -> SparseRows:
        """Append each row of the dense matrix ``values`` to the corresponding sparse row."""
        ends = np.repeat(np.cumsum(self.counts), values.shape[1])
        return SparseRows(
            self.counts + values.shape[1],
            np.insert(
                self.indices, ends, np.broadcast_to(indices, values.shape).ravel()
            ),
            np.insert(self.values, ends, values.ravel()),
        )

    def reduce(self, per_entry: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate each row's entries along the last axis. Empty rows reduce to zero."""
        result = np.zeros((*per_entry.shape[:-1], len(self)), per_entry.dtype)
        non_empty = np.flatnonzero(self.counts)
        result[..., non_empty] = ufunc.reduceat(
            per_entry, lengths_to_offsets(self.counts)[non_empty], axis=-1
        )
        return result


@dataclass(frozen=True)
class SampleLimit:
    """Training sample limits: sampling stops once ``rows`` or ``text_bytes`` is reached."""

    rows: int = 16_000
    text_bytes: int = 48 << 20


def collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    featurize: Callable[[pa.RecordBatch], SparseRows],
    limit: SampleLimit,
    **inputs: Column,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and ``targets`` of labelled documents, sampled by ``doc_id`` hash.

    Features are computed on the executors from the full text and ``inputs``. Multiple labels for a
    document are averaged and missing labels become NaN. Rows with the same id are deduplicated,
    keeping the text that sorts last.
    """
    averages = array(*(avg(col(name).cast("double")) for name in targets)).alias(
        "marks"
    )
    doc_labels = labels.dropna("all", subset=targets).groupBy("doc_id").agg(averages)
    texts = docs.select("doc_id", "text", *alias_columns(inputs)).dropna(
        subset=["doc_id", "text"]
    )
    sizes = texts.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    order = [xxhash64("doc_id"), "doc_id"]
    byte_offset = F.sum("size").over(Window.orderBy(*order)) - col("size")
    selected = sizes.join(doc_labels, "doc_id").orderBy(*order).limit(limit.rows)
    selected = selected.withColumn("before", byte_offset).where(
        col("before") < limit.text_bytes
    )
    sample = (
        texts.join(broadcast(selected), "doc_id")
        .groupBy("doc_id")
        .agg(F.max(struct("text", "marks", *inputs)).alias("row"))
        .select("doc_id", "row.*")
    )

    def featurize_chunk(chunk: pa.RecordBatch) -> dict:
        rows = featurize(chunk)
        flat = {"indices": rows.indices.astype(np.int32), "values": rows.values}
        return {
            name: pa.ListArray.from_arrays(lengths_to_offsets(rows.counts), flat[name])
            for name in flat
        }

    schema = "indices array<int>, values array<float>"
    featurized = with_text_columns(
        sample, featurize_chunk, schema, **{n: col(n) for n in inputs}
    )
    table = (
        featurized.select("doc_id", "marks", "indices", "values")
        .toArrow()
        .sort_by("doc_id")
    )
    list_columns = [column.combine_chunks() for column in table.columns[1:]]
    label_values, indices, values = (
        np.asarray(column.flatten()) for column in list_columns
    )
    rows = SparseRows(np.asarray(list_columns[1].value_lengths()), indices, values)
    return rows, label_values.astype(np.float32).reshape(-1, len(targets))
