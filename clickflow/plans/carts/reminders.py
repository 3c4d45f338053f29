"""Cart reminder analysis: which carts to target and how long to wait before sending a reminder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from clickflow.functions.money import finite
from clickflow.operators.joins import skew_join
from clickflow.operators.ordered import OrderedGroups, RunningMax
from clickflow.plans.carts.movements import (
    CART_LINE_KEYS,
    extract_cart_movements,
    get_latest_purchases,
    mark_purchased,
)
from clickflow.plans.products.prices import get_current_prices
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import customer_events
from clickflow.storage import materialize

CANDIDATE_WAIT_SECONDS = (60, 300, 1800, 3600, 86400)


def find_price_drops(logs: DataFrame) -> DataFrame:
    """Summarize unpurchased adds priced above the current price, per customer and product."""
    movements = materialize(extract_cart_movements(logs), "movements")
    adds = movements.where(~col("is_purchase"))
    purchases = get_latest_purchases(movements, CART_LINE_KEYS)
    unpurchased_adds = mark_purchased(adds, purchases, CART_LINE_KEYS).where(
        ~col("bought")
    )
    return (
        skew_join(
            unpurchased_adds, get_current_prices(logs), ["product_id"], sized_by=adds
        )
        .where(finite("price") > col("current_price"))
        .groupBy(*CART_LINE_KEYS, "current_price")
        .agg(
            F.max("price").alias("highest_price"),
            count("*").alias("open_items"),
            F.max("event_time").alias("last_added"),
        )
    )


def count_alerts_by_wait(
    logs: DataFrame, wait_times: Sequence[int] = CANDIDATE_WAIT_SECONDS
) -> DataFrame:
    """Count alerts (adds not purchased in time) and false positives (purchased later) per wait time.

    As in the streaming job, an add that has not timed out by the end of the log raises no alert.
    """
    max_event_seconds = (
        customer_events(logs).select(unix_seconds(F.max("event_time"))).first()[0]
    )
    # Sort in reverse time order so the running max gives each add the next purchase at or after it.
    reverse_order = {"age": -unix_seconds("event_time"), "is_add": ~col("is_purchase")}
    movements = materialize(
        extract_cart_movements(logs).withColumns(reverse_order), "movements"
    )
    adds = (
        OrderedGroups.of(
            movements, CART_LINE_KEYS, [*reverse_order, "file_id", "line_no"]
        )
        .annotate(purchase_age=RunningMax(when(col("is_purchase"), col("age"))))
        .where(col("is_add"))
        .rows()
    )
    purchase_delay = col("age") - col("purchase_age")

    def build_alert_metrics(wait_seconds: int) -> Column:
        is_due = wait_seconds - col("age") < lit(max_event_seconds)
        alerts = count_if(
            is_due & (purchase_delay.isNull() | (purchase_delay > wait_seconds))
        )
        false_positives = count_if(is_due & (purchase_delay > wait_seconds))
        return struct(
            lit(wait_seconds).alias("wait_seconds"),
            alerts.alias("alerts"),
            false_positives.alias("needless_alerts"),
            try_divide(false_positives, alerts).alias("needless_share"),
        )

    return adds.agg(
        array(*map(build_alert_metrics, wait_times)).alias("outcomes")
    ).select(inline("outcomes"))


def cart_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products still in carts whose price has dropped since they were added."""
    return find_price_drops(SERVER_LOGS.read(spark, data_dir))


def cart_alert_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abandonment alert and false positive counts for each candidate wait time."""
    return count_alerts_by_wait(SERVER_LOGS.read(spark, data_dir))
