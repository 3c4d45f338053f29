"""Aggregates over a trailing time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, explode, floor, sequence

_SPANS_PER_BLOCK = 32


def with_trailing_aggregates(
    df: DataFrame, keys: Sequence[str], time_col: str, span: int, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates over each row and the rows up to ``span`` time units before it.

    ``df`` must have one row per key and integer ``time_col`` value, such as counts per second.
    Time is split into blocks, and rows near the end of a block are replicated into the next. This
    bounds the size of each window partition, regardless of a key's volume or lifetime.
    """
    block_length = _SPANS_PER_BLOCK * max(span, 1)
    source_block = floor(col(time_col) / block_length)
    last_block = floor((col(time_col) + span) / block_length)
    window = (
        Window.partitionBy(*keys, "_block").orderBy(time_col).rangeBetween(-span, 0)
    )
    return (
        df.withColumn("_block", explode(sequence(source_block, last_block)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .where(col("_block") == source_block)
        .drop("_block")
    )
