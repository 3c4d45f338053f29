"""Abandonment alerts, one per cart add whose product is not purchased within the timeout."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline_outer, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.times import (
    HOUR,
    timestamp_literal,
    parse_event_time,
    period_number,
    add_seconds,
)
from clickflow.operators.columns import stack
from clickflow.operators.joins import skew_join
from clickflow.plans.carts.movements import CART_LINE_KEYS, movement_list
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import EVENT_ORDER, customer_events
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, SnapshotTable

ABANDONMENT_TIMEOUT_SECONDS = 1800

CART_ALERTS = AppendTable(
    "cart_alerts",
    "file_id bigint, line_no int, customer_id string, product_id string, price double,"
    " alert_time timestamp",
)
# Adds that have not timed out yet, and purchases that may still match a late-arriving add.
PENDING_MOVEMENTS = SnapshotTable(
    "pending_movements",
    "customer_id string, event_time timestamp, file_id bigint, line_no int, product_id string,"
    " is_purchase boolean, price double",
)


def find_unpurchased_adds(
    movements: DataFrame, patience_seconds: int = ABANDONMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return adds with no purchase between their event time and ``alert_time``, inclusive.

    Events are bucketed into periods as long as the timeout. Only the last purchase in an add's
    period and the first in the next need checking, which avoids joining adds to every purchase.
    """
    event_time = col("event_time")
    period = period_number(event_time, patience_seconds)
    in_own_period = col("period") == period
    purchases = (
        movements.where("is_purchase")
        .withColumn("period", explode(array(period - 1, period)))
        .groupBy(*CART_LINE_KEYS, "period")
        .agg(
            F.max(when(in_own_period, event_time)).alias("last_in_period"),
            F.min(when(~in_own_period, event_time)).alias("first_in_next"),
        )
    )
    adds = movements.where(~col("is_purchase")).withColumns(
        {"period": period, "alert_time": add_seconds(event_time, patience_seconds)}
    )
    is_purchased = (col("last_in_period") >= event_time) | (
        col("first_in_next") <= col("alert_time")
    )
    return (
        skew_join(adds, purchases, [*CART_LINE_KEYS, "period"], "left")
        .where(~is_purchased.eqNullSafe(True))
        .select(*movements.columns, "alert_time")
    )


def start_cart_alerts(
    run: StreamRun,
    patience_seconds: int = ABANDONMENT_TIMEOUT_SECONDS,
    delay_seconds: int = HOUR,
) -> list[StreamingQuery]:
    """Append an alert to ``cart_alerts`` once the watermark passes an unpurchased add's deadline.

    ``delay_seconds`` is the watermark delay and must cover the maximum lateness of the input.
    """

    def write_alerts(batch: Batch) -> None:
        # Observe the max event time while populating the cache, so only movements need caching.
        observation = Observation()
        events = batch.rows.observe(
            observation, unix_micros(F.max("event_time")).alias("newest")
        )
        with cached(events.where(col("product_id").isNotNull())) as new_movements:
            watermark = add_seconds(
                timestamp_literal(observation.get["newest"]), -delay_seconds
            )
            is_due, is_before_watermark = (
                (col(time_col) < watermark).eqNullSafe(True)
                for time_col in ("alert_time", "event_time")
            )
            movements = stack(batch.before(PENDING_MOVEMENTS), new_movements)
            recent_purchases = movements.where(
                col("is_purchase") & ~is_before_watermark
            )
            with cached(
                find_unpurchased_adds(movements, patience_seconds)
            ) as unpurchased_adds:
                batch.write_all(
                    (CART_ALERTS, unpurchased_adds.where(is_due)),
                    (
                        PENDING_MOVEMENTS,
                        stack(unpurchased_adds.where(~is_due), recent_purchases),
                    ),
                )

    # Keep events with no cart movement as null-product rows, because they advance the watermark.
    stream = customer_events(run.feed.numbered_server_logs()).select(
        "customer_id", *EVENT_ORDER, inline_outer(movement_list())
    )
    return [run.each_batch(stream, CART_ALERTS.name, write_alerts)]


def abandoned_cart_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs in event-time order and return cart adds not purchased within 30 minutes."""
    replay = Replay(spark, data_dir, SERVER_LOGS, unread=["event_source"])
    job = partial(start_cart_alerts, delay_seconds=0)
    return CART_ALERTS.read(replay.in_order(job, parse_event_time("time_text")))
