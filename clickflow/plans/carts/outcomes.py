"""Cart outcomes per session: purchased, partially purchased or abandoned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, inline, when

from clickflow.functions.money import finite_sum
from clickflow.plans.carts.movements import (
    get_latest_purchases,
    mark_purchased,
    movement_list,
)
from clickflow.plans.sessions.history import session_events
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import EVENT_ORDER
from clickflow.storage import materialize

_SESSION_KEYS = ("customer_id", "session_no")


def compute_cart_outcomes(logs: DataFrame) -> DataFrame:
    """For each session with an add, compute how much was added and then purchased in that session."""
    events = session_events(logs, moved=movement_list()).rows()
    movements = materialize(
        events.select(*_SESSION_KEYS, *EVENT_ORDER, inline("moved")), "movements"
    )
    line_keys = [*_SESSION_KEYS, "product_id"]
    purchases = get_latest_purchases(movements, line_keys)
    adds = mark_purchased(movements.where(~col("is_purchase")), purchases, line_keys)
    is_purchased = col("bought")
    outcome = (
        when(bool_and(is_purchased), "bought")
        .when(bool_or(is_purchased), "partial")
        .otherwise("abandoned")
    )
    return adds.groupBy(*_SESSION_KEYS).agg(
        count("*").alias("total_items"),
        count_if(is_purchased).alias("bought_items"),
        finite_sum("price").alias("total_price"),
        finite_sum(when(~is_purchased, col("price"))).alias("abandoned_price"),
        outcome.alias("outcome"),
    )


def session_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's cart totals and how much was purchased or abandoned."""
    return compute_cart_outcomes(SERVER_LOGS.read(spark, data_dir))
