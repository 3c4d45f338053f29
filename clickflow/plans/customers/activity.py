"""Customer activity metrics: peak event rates and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from clickflow.functions.times import MINUTE, utc_date
from clickflow.operators.trailing import with_trailing_aggregates
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import customer_events


def find_high_rate_customers(
    logs: DataFrame, min_events: int = 30, within_seconds: int = MINUTE
) -> DataFrame:
    """Return customers who reach ``min_events`` in any ``within_seconds`` window, with their peak."""
    per_second_counts = (
        customer_events(logs)
        .groupBy("customer_id", unix_seconds("event_time").alias("second"))
        .agg(count("*").alias("events"))
    )
    rolling_count = col("load")
    return (
        with_trailing_aggregates(
            per_second_counts,
            ["customer_id"],
            "second",
            within_seconds - 1,
            load=F.sum("events"),
        )
        .groupBy("customer_id")
        .agg(
            F.max(rolling_count).alias("peak_events"),
            timestamp_seconds(F.min(struct(-rolling_count, "second")).second).alias(
                "peak_time"
            ),
            F.sum(when(rolling_count >= min_events, col("events"))).alias(
                "rapid_events"
            ),
            F.sum("events").alias("total_events"),
        )
        .where(col("peak_events") >= min_events)
    )


def compute_cohort_retention(logs: DataFrame) -> DataFrame:
    """Compute daily retention for customer cohorts defined by first active day."""
    # Window partitions stay small: each customer or cohort has at most one row per date.
    active_days = customer_events(logs).select(
        "customer_id", utc_date("event_time").alias("day")
    )
    return (
        active_days.distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("customer_id")))
        .groupBy("cohort_day", datediff("day", "cohort_day").alias("days_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_day")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def rapid_fire_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely scrapers and shared accounts, with 30 or more events in any 60-second window."""
    return find_high_rate_customers(SERVER_LOGS.read(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of customers active on each day since they were first seen, by cohort."""
    return compute_cohort_retention(SERVER_LOGS.read(spark, data_dir))
