"""Running totals per event-time window.

These streams have no watermark, so arbitrarily late events still update their windows. State size
grows with the number of windows and sources, not with event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    size,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import is_add, is_purchase, purchase_list
from clickflow.functions.money import MONEY, total_quantity, usable_lines, total_amount
from clickflow.functions.sketches import distinct_sketch
from clickflow.functions.times import HOUR, period_start
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import customer_events, timed_events
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import KeyedTable

SOURCE_TRAFFIC = KeyedTable(
    "source_traffic",
    "window_start timestamp, window_end timestamp, event_source string, event_count bigint,"
    " cart_adds bigint, purchases bigint",
    keys=["window_start", "event_source"],
)
HOURLY_REVENUE = KeyedTable(
    "hourly_revenue",
    "hour_start timestamp, event_source string, purchases bigint, usable_lines bigint,"
    f" unusable_lines bigint, units bigint, revenue {MONEY}",
    keys=["hour_start", "event_source"],
)
HOURLY_VISITORS = KeyedTable(
    "hourly_visitors",
    "hour_start timestamp, event_count bigint, visitors bigint",
    keys=["hour_start"],
)


def source_traffic(logs: DataFrame) -> DataFrame:
    """Count events, cart adds and purchases per source in 5-minute windows sliding every minute."""
    return (
        timed_events(logs)
        .groupBy(window("event_time", "5 minutes", "1 minute"), "event_source")
        .agg(
            count("*").alias("event_count"),
            count_if(is_add()).alias("cart_adds"),
            count_if(is_purchase()).alias("purchases"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*SOURCE_TRAFFIC.columns)
    )


def hourly_revenue(logs: DataFrame) -> DataFrame:
    """Compute exact revenue and counts of valid and invalid line items per hour and source."""
    return (
        timed_events(logs.where(is_purchase()))
        .withColumn("usable", usable_lines(purchase_list()))
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "event_source")
        .agg(
            count("*").alias("purchases"),
            F.sum(size("usable")).alias("usable_lines"),
            F.sum(size(purchase_list()) - size("usable")).alias("unusable_lines"),
            F.sum(total_quantity(col("usable"))).alias("units"),
            F.sum(total_amount(col("usable"))).alias("revenue"),
        )
    )


def hourly_visitors(logs: DataFrame) -> DataFrame:
    """Count events and estimate distinct customers per hour with a fixed-size HLL sketch."""
    return (
        customer_events(logs)
        .groupBy(period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_estimate(distinct_sketch("customer_id")).alias("visitors"),
        )
    )


def start_source_traffic(run: StreamRun) -> list[StreamingQuery]:
    """Upsert five-minute sliding window counts per source into the ``source_traffic`` table."""
    return [run.update(source_traffic(run.feed.server_logs()), SOURCE_TRAFFIC)]


def start_hourly_revenue(run: StreamRun) -> list[StreamingQuery]:
    """Upsert revenue per hour and source into the ``hourly_revenue`` table."""
    return [run.update(hourly_revenue(run.feed.server_logs()), HOURLY_REVENUE)]


def start_hourly_visitors(run: StreamRun) -> list[StreamingQuery]:
    """Upsert estimated visitors per hour into the ``hourly_visitors`` table."""
    return [run.update(hourly_visitors(run.feed.server_logs()), HOURLY_VISITORS)]


def sliding_source_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute sliding window counts of events, cart adds and purchases per source."""
    replay = Replay(spark, data_dir, SERVER_LOGS)
    return SOURCE_TRAFFIC.read(replay.in_any_order(start_source_traffic))


def hourly_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact revenue per hour and source from purchase price and quantity strings."""
    replay = Replay(spark, data_dir, SERVER_LOGS)
    return HOURLY_REVENUE.read(replay.in_any_order(start_hourly_revenue))


def hourly_visitors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct customer count per hour."""
    replay = Replay(spark, data_dir, SERVER_LOGS)
    return HOURLY_VISITORS.read(replay.in_any_order(start_hourly_visitors))
