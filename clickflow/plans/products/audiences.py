"""Product audience metrics: reach, conversion rate and audience similarity."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    unix_date,
)

from clickflow.functions.branches import viewed_product
from clickflow.functions.sketches import distinct_sketch
from clickflow.functions.times import utc_date
from clickflow.operators.similarity import find_similar_sets
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import customer_events, explode_product_ids
from clickflow.storage import Folder, scratch_folder
from clickflow.streaming.tables import SnapshotTable

DAILY_VIEWERS = SnapshotTable(
    "daily_viewers",
    "product_id string, view_day date, view_count bigint, viewers binary",
)


def compute_conversion_rates(logs: DataFrame) -> DataFrame:
    """Return each product's views, cart adds, purchases and fraction of viewers who bought it."""
    event_kinds = {"view_count": "view", "cart_adds": "add", "purchases": "purchase"}
    counts_by_customer = (
        explode_product_ids(logs)
        .groupBy("product_id", "customer_id")
        .agg(
            *(
                count_if(col("kind") == kind).alias(name)
                for name, kind in event_kinds.items()
            )
        )
    )
    is_viewer = col("customer_id").isNotNull() & (col("view_count") > 0)
    return (
        counts_by_customer.groupBy("product_id")
        .agg(
            *(F.sum(name).alias(name) for name in event_kinds),
            count_if(is_viewer).alias("viewers"),
            count_if(is_viewer & (col("purchases") > 0)).alias("converted_viewers"),
        )
        .withColumn("conversion_rate", try_divide("converted_viewers", "viewers"))
    )


def build_daily_viewer_sketches(logs: DataFrame) -> DataFrame:
    """Return the exact view count and a HyperLogLog sketch of viewers per product and day."""
    return (
        customer_events(logs.where(viewed_product().isNotNull()))
        .groupBy(
            viewed_product().alias("product_id"),
            utc_date("event_time").alias("view_day"),
        )
        .agg(
            count("*").alias("view_count"),
            distinct_sketch("customer_id").alias("viewers"),
        )
    )


def reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct viewers per product for each day and the ``window_days`` ending on it."""
    product_window = Window.partitionBy("product_id").orderBy(unix_date("view_day"))
    trailing_window = product_window.rangeBetween(1 - window_days, 0)
    return sketches.select(
        "product_id",
        "view_day",
        "view_count",
        hll_sketch_estimate("viewers").alias("day_viewers"),
        hll_sketch_estimate(hll_union_agg("viewers").over(trailing_window)).alias(
            "week_viewers"
        ),
    )


def find_similar_products(
    logs: DataFrame, threshold: Fraction = Fraction(1, 2), min_viewers: int = 5
) -> DataFrame:
    """Return product pairs whose audiences have a Jaccard similarity of at least ``threshold``."""
    views = logs.select(
        viewed_product().alias("set_id"), col("customer_id").alias("member")
    )
    pairs = find_similar_sets(views.dropna(), threshold, min_viewers)
    return pairs.toDF("product_a", "product_b", "shared_viewers", "similarity")


def load_daily_viewers(spark: SparkSession, data_dir: str, output: str) -> None:
    """Overwrite the table ``daily_viewers`` with a viewer sketch per product and day."""
    sketches = build_daily_viewer_sketches(SERVER_LOGS.read(spark, data_dir))
    DAILY_VIEWERS.replace(Folder(spark, output), sketches)


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's views, cart adds, purchases and conversion rate."""
    return compute_conversion_rates(SERVER_LOGS.read(spark, data_dir))


def product_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's daily and seven-day viewers using only the stored daily sketches."""
    output = scratch_folder(spark, "reach")
    load_daily_viewers(spark, data_dir, output.path)
    return reach(DAILY_VIEWERS.read(output))


def similar_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with largely overlapping audiences and their exact similarities."""
    return find_similar_products(SERVER_LOGS.read(spark, data_dir))
