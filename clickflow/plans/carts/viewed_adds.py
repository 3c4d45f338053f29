"""Streaming attribution of cart adds to the product views that preceded them.

A stream-stream join would pair every add with every recent view, which is quadratic in an account's
traffic, and would drop events that arrive behind the watermark. Instead, views are counted per
second and summed over a trailing window. Both sides are persisted, so a late-arriving view updates
the adds it precedes. Each batch reads only the day partitions near its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.times import DAY, period_number
from clickflow.operators.columns import stack
from clickflow.operators.joins import skew_join
from clickflow.operators.trailing import with_trailing_aggregates
from clickflow.plans.carts.movements import CART_LINE_KEYS
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import customer_events, views_and_adds
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, KeyedTable

MATCH_SECONDS = 300

VIEWED_ADDS = KeyedTable(
    "viewed_adds",
    "file_id bigint, line_no int, customer_id string, product_id string, add_time timestamp,"
    " matching_views bigint, seconds_since_view bigint",
    keys=["file_id", "line_no"],
)
VIEWS_AND_ADDS = AppendTable(
    "views_and_adds",
    "file_id bigint, line_no int, customer_id string, day bigint, second bigint,"
    " is_add boolean, product_id string",
    partition_by=["day"],
)


def extract_views_and_adds(logs: DataFrame) -> DataFrame:
    """Return one row per view and per add, with its event time in epoch days and epoch seconds."""
    time_columns = {
        "day": period_number("event_time", DAY),
        "second": unix_seconds("event_time"),
    }
    return (
        views_and_adds(customer_events(logs))
        .withColumns(time_columns)
        .select(*VIEWS_AND_ADDS.columns)
    )


def join_adds_to_views(
    events: DataFrame, within_seconds: int = MATCH_SECONDS
) -> DataFrame:
    """Return the adds whose customer viewed the product at most ``within_seconds`` earlier."""
    join_keys = [*CART_LINE_KEYS, "second"]
    per_second_counts = events.groupBy(*join_keys).agg(
        count_if(~col("is_add")).alias("views"), bool_or("is_add").alias("has_add")
    )
    recent_views = with_trailing_aggregates(
        per_second_counts,
        CART_LINE_KEYS,
        "second",
        within_seconds,
        matching_views=F.sum("views"),
        last_view=F.max(when(col("views") > 0, col("second"))),
    ).where(col("has_add") & (col("matching_views") > 0))
    return (
        skew_join(events.where("is_add"), recent_views, join_keys)
        .withColumn("add_time", timestamp_seconds("second"))
        .withColumn("seconds_since_view", col("second") - col("last_view"))
        .select(*VIEWED_ADDS.columns)
    )


def start_viewed_adds(
    run: StreamRun, within_seconds: int = MATCH_SECONDS
) -> list[StreamingQuery]:
    """Upsert cart adds that follow a view of the same product into ``viewed_adds``."""
    events = extract_views_and_adds(run.feed.numbered_server_logs())
    return [
        run.each_batch(
            events,
            VIEWED_ADDS.name,
            lambda batch: _write_viewed_adds(batch, within_seconds),
        )
    ]


def _write_viewed_adds(batch: Batch, within_seconds: int) -> None:
    metrics = batch.write_measured(VIEWS_AND_ADDS, batch.rows, days=collect_set("day"))
    new_events = batch.written(VIEWS_AND_ADDS)
    join_keys = [*CART_LINE_KEYS, "period"]
    period = floor(col("second") / within_seconds)

    def filter_near_new_events(
        df: DataFrame, min_offset: int, max_offset: int
    ) -> DataFrame:
        exploded = new_events.withColumn(
            "period", explode(sequence(period + min_offset, period + max_offset))
        )
        lookup_keys = exploded.select(*join_keys).distinct()
        return skew_join(
            df.withColumn("period", period), lookup_keys, join_keys, "semi"
        ).drop("period")

    # A new event can affect adds in its own period and the next, and those look back one period.
    margin_days = 2 * within_seconds // DAY + 1
    days = {
        day + offset
        for day in metrics["days"]
        for offset in range(-margin_days, margin_days + 1)
    }
    stored_events = batch.before(VIEWS_AND_ADDS).where(col("day").isin(days))
    adds = filter_near_new_events(stored_events.where("is_add"), 0, 1)
    views = filter_near_new_events(stored_events.where(~col("is_add")), -1, 1)
    batch.write(
        VIEWED_ADDS, join_adds_to_views(stack(new_events, adds, views), within_seconds)
    )


def view_to_cart_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart adds made within five minutes after a view of the same product."""
    return VIEWED_ADDS.read(
        Replay(spark, data_dir, SERVER_LOGS).in_any_order(start_viewed_adds)
    )
