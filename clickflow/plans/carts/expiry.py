"""Cart expiry: carts with no recent adds are archived and evicted to keep state bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    count,
    session_window,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.money import finite_sum
from clickflow.functions.times import DAY
from clickflow.plans.carts.totals import filter_cart_adds
from clickflow.sources.archive import SERVER_LOGS
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable

EXPIRED_CARTS = AppendTable(
    "expired_carts",
    "customer_id string, opened_at timestamp, expired_at timestamp, total_items bigint,"
    " total_price double",
)


def start_cart_expiry(run: StreamRun, idle_seconds: int = DAY) -> list[StreamingQuery]:
    """Move each cart to ``expired_carts`` once the adds' arrival-time watermark passes its expiry."""
    # An add exactly at the expiry time still extends the cart, so the watermark lags by one unit.
    # Watermarks have millisecond precision, so the stream treats microseconds as milliseconds.
    adds = filter_cart_adds(run.feed.server_logs())
    rescaled_adds = adds.withColumn(
        "clock", timestamp_millis(unix_micros("arrived_at"))
    )
    carts = (
        rescaled_adds.withWatermark("clock", "1 millisecond")
        .groupBy(
            "customer_id", session_window("clock", f"{1000 * idle_seconds} seconds")
        )
        .agg(count("*").alias("total_items"), finite_sum("price").alias("total_price"))
        .withColumn("opened_at", timestamp_micros(unix_millis("session_window.start")))
        .withColumn("expired_at", timestamp_micros(unix_millis("session_window.end")))
    )
    return [run.append(carts, EXPIRED_CARTS)]


def cart_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts that expired after a day without an add."""
    replay = Replay(spark, data_dir, SERVER_LOGS, unread=["time_text", "event_source"])
    return EXPIRED_CARTS.read(replay.in_order(start_cart_expiry))
