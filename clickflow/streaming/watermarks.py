"""Watermarked aggregation of event streams."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from clickflow.functions.times import DAY, EPOCH, to_epoch_day, add_seconds


def aggregate_with_watermark(
    events: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    delay_seconds: int,
    earliest: date = EPOCH,
    alignment_seconds: int = 1,
) -> DataFrame:
    """Apply ``aggregate`` with a watermark of ``delay_seconds`` on ``event_time``.

    Spark's watermark starts at the epoch, so pre-epoch events are late even in the first batch. To
    accept dates back to ``earliest``, event times are shifted forward by a multiple of
    ``alignment_seconds`` and shifted back in the output. Progress reports show the shifted times.
    """
    offset_seconds = (
        math.ceil(max(-to_epoch_day(earliest), 0) * DAY / alignment_seconds)
        * alignment_seconds
    )
    shifted_df = events.withColumn(
        "event_time", add_seconds("event_time", offset_seconds)
    )
    aggregated_df = aggregate(
        shifted_df.withWatermark("event_time", f"{delay_seconds} seconds")
    )
    timestamp_columns = [
        name for name, dtype in aggregated_df.dtypes if dtype == "timestamp"
    ]
    return aggregated_df.withColumns(
        {name: add_seconds(name, -offset_seconds) for name in timestamp_columns}
    )
