"""A document table prepared for cross-document comparison operators."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    xxhash64,
)

from clickflow.operators.columns import ensure_parallelism
from clickflow.session import get_shuffle_partitions

KEY = ("doc_id", "version")

# Sized so that the records derived from one bucket fit comfortably in a task's memory.
_TEXT_BYTES_PER_BUCKET = 6 << 20


@dataclass(frozen=True)
class Corpus:
    """Documents keyed by ``doc_id`` and a ``version`` that distinguishes texts sharing an ID."""

    docs: DataFrame
    text_bytes: int
    ids_repeat: bool

    @classmethod
    def of(cls, docs_df: DataFrame) -> Corpus:
        """Build a corpus by profiling a DataFrame with an integer ``doc_id`` and a ``text`` column."""
        duplicate_count_expr = count("doc_id") - count_distinct("doc_id")
        text_bytes, duplicate_count = docs_df.select(
            F.sum(octet_length("text")), duplicate_count_expr
        ).first()
        return cls(docs_df, text_bytes or 0, duplicate_count > 0)

    @property
    def spark(self) -> SparkSession:
        return self.docs.sparkSession

    @property
    def key_columns(self) -> list[Column]:
        # A constant version adds almost nothing to the shuffle size.
        version = xxhash64("text") if self.ids_repeat else lit(0).cast("long")
        return [col("doc_id").cast("long").alias("doc_id"), version.alias("version")]

    @property
    def rows(self) -> DataFrame:
        """The key columns and ``text`` of every row."""
        keyed_df = self.docs.select(*self.key_columns, col("text").cast("string"))
        return ensure_parallelism(keyed_df, col("doc_id"))

    @property
    def documents(self) -> DataFrame:
        """The rows with a non-null ID and text, deduplicated by key."""
        non_null_df = self.rows.dropna()
        return non_null_df.distinct() if self.ids_repeat else non_null_df

    @property
    def buckets(self) -> int:
        """The number of buckets needed to limit bucket size and fully utilize the cluster."""
        return max(
            get_shuffle_partitions(self.spark),
            -(-self.text_bytes // _TEXT_BYTES_PER_BUCKET),
        )
