"""Detect traffic spikes and source outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, timestamp_seconds, try_divide

from clickflow.functions.branches import has_source_site
from clickflow.functions.times import MINUTE, period_number, seconds_between
from clickflow.operators.trailing import with_trailing_aggregates
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import timed_events


def detect_spikes(
    logs: DataFrame, baseline_minutes: int = 60, factor: int = 4, min_events: int = 10
) -> DataFrame:
    """Find minutes with at least ``factor`` times the trailing mean (empty minutes count as 0)."""
    minute_counts = (
        timed_events(logs)
        .groupBy(period_number("event_time", MINUTE).alias("minute"))
        .agg(F.count("*").alias("event_count"))
    )
    count = col("event_count")
    preceding_count = col("recent") - count
    baseline = preceding_count / baseline_minutes
    return (
        with_trailing_aggregates(
            minute_counts, [], "minute", baseline_minutes, recent=F.sum(count)
        )
        .where(
            (count >= min_events)
            & (count * baseline_minutes >= preceding_count * factor)
        )
        .select(
            timestamp_seconds(col("minute") * MINUTE).alias("minute_start"),
            count,
            baseline.alias("baseline"),
            try_divide(count, baseline).alias("ratio"),
        )
    )


def detect_source_gaps(logs: DataFrame, threshold_seconds: int = 1800) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive events of each source.

    Such a gap cannot fit inside a bucket of ``threshold_seconds``, so only each bucket's first and
    last events matter. By default, this caps each source at 48 rows per day before the shuffle.
    """
    buckets = (
        timed_events(logs.where(has_source_site()))
        .groupBy("event_source", period_number("event_time", threshold_seconds))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    source_window = Window.partitionBy("event_source").orderBy("first_time")
    return (
        buckets.select(
            "event_source",
            lag("last_time").over(source_window).alias("silent_from"),
            col("first_time").alias("silent_until"),
        )
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .where(col("silent_seconds") > threshold_seconds)
    )


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minutes with at least ten events and four times the rate of the preceding hour."""
    return detect_spikes(SERVER_LOGS.read(spark, data_dir))


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps longer than 30 minutes in which a source logged no events."""
    return detect_source_gaps(SERVER_LOGS.read(spark, data_dir))
