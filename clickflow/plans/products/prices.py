"""Product prices observed in views and cart adds, and prices charged in purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, posexplode, struct, when

from clickflow.functions.branches import is_purchase, purchase_list
from clickflow.functions.money import finite, is_usable
from clickflow.operators.columns import stack
from clickflow.operators.ordered import (
    Lead,
    OrderedGroups,
    Lag,
    RunningMax,
    running_count,
)
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import (
    EVENT_ORDER,
    explode_product_ids,
    timed_events,
    views_and_adds,
)

# A view sorts before a cart add from the same log row.
_PRICE_OBSERVATION_ORDER = (*EVENT_ORDER, "is_add")


def sightings(logs: DataFrame) -> DataFrame:
    """Return price observations from views and cart adds with a finite, positive price."""
    observations = timed_events(views_and_adds(logs).where(finite("price") > 0))
    return observations.select("product_id", "price", *_PRICE_OBSERVATION_ORDER)


def get_current_prices(logs: DataFrame) -> DataFrame:
    """Return each product's latest observed price as ``current_price``."""
    latest_price = max_by("price", struct(*_PRICE_OBSERVATION_ORDER))
    return (
        sightings(logs).groupBy("product_id").agg(latest_price.alias("current_price"))
    )


def build_price_history(logs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product. The current version has null ``valid_to``."""
    has_next_version = count("next_time") == count("*")

    def aggregate_versions(df: DataFrame) -> DataFrame:
        return df.groupBy("product_id", "version_no", "price").agg(
            F.min("event_time").alias("valid_from"),
            when(has_next_version, F.max("next_time")).alias("valid_to"),
            count("*").alias("sightings"),
        )

    product_groups = OrderedGroups.of(
        sightings(logs),
        ["product_id"],
        _PRICE_OBSERVATION_ORDER,
        sized_by=views_and_adds(logs),
    )
    return (
        product_groups.annotate(last_price=Lag("price"), next_time=Lead("event_time"))
        .annotate(version_no=running_count(~col("price").eqNullSafe(col("last_price"))))
        .transform(aggregate_versions)
        .rows()
    )


def find_mispriced_lines(logs: DataFrame) -> DataFrame:
    """Return purchase lines whose paid price differs from the product's last observed price.

    This is an as-of join: lines are sorted with the observations and the price is forward-filled.
    """
    purchase_lines = (
        timed_events(logs.where(is_purchase()))
        .select(
            "customer_id",
            *EVENT_ORDER,
            posexplode(purchase_list()).alias("index", "line"),
        )
        .where(col("line.product_id").isNotNull() & is_usable(col("line")))
        .select(
            "customer_id",
            *EVENT_ORDER,
            (col("index") + 1).alias("element_no"),
            "line.product_id",
            col("line.price").try_cast("double").alias("paid_price"),
        )
    )
    order_by = [*EVENT_ORDER, "element_no", "is_add"]
    observation = when(
        col("element_no").isNull(), struct(*_PRICE_OBSERVATION_ORDER, "price")
    )
    product_groups = OrderedGroups.of(
        stack(sightings(logs), purchase_lines),
        ["product_id"],
        order_by,
        sized_by=explode_product_ids(logs),
    )
    return (
        product_groups.annotate(shown=RunningMax(observation))
        .where(col("paid_price") != col("shown.price"))
        .rows()
        .select(
            "file_id",
            "line_no",
            "element_no",
            "customer_id",
            "product_id",
            col("event_time").alias("paid_at"),
            "paid_price",
            col("shown.event_time").alias("shown_at"),
            col("shown.price").alias("shown_price"),
        )
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's prices with their validity intervals."""
    return build_price_history(SERVER_LOGS.read(spark, data_dir))


def purchase_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase lines whose paid price differs from the last displayed price."""
    return find_mispriced_lines(SERVER_LOGS.read(spark, data_dir))
