"""Streaming deduplication for skewed data, where a single key may have many duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, xxhash64

from clickflow.operators.columns import alias_columns


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first appears. Requires update mode.

    ``dropDuplicates`` shuffles every duplicate and keeps an arbitrary one. This uses an aggregation,
    so duplicates are combined before the shuffle and ``aggregates`` determine the output values.
    """
    # In a stream this is the batch timestamp, which is checkpointed and stable across retries.
    batch_time = current_timestamp()
    is_new_key = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", batch_time)
        # A leading hash lets Spark sort numerically; the keys guard against hash collisions.
        .groupBy(xxhash64(*keys).alias("_hash"), *keys)
        .agg(is_new_key.alias("_is_new"), *alias_columns(aggregates))
        .where("_is_new")
        .drop("_hash", "_is_new")
    )
