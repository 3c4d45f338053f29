"""Customer segmentation by view, cart add and purchase counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, log1p

from clickflow.operators.clustering import refine_clusters
from clickflow.operators.columns import alias_columns
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import filter_known_customers
from clickflow.storage import materialize

_EVENT_TYPE_BY_COUNT_COLUMN = {
    "view_count": "product_view",
    "cart_adds": "add_to_cart",
    "purchases": "purchase",
}


def cluster_customers(logs: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return each customer's event counts, k-means ``segment`` and ``distance`` to its centroid.

    Counts are log-scaled so that a few outlier accounts do not get segments of their own.
    Customers with identical counts are collapsed into one weighted point to fit the centroids.
    """
    count_exprs = {
        name: count(f"event_type.{event_type}")
        for name, event_type in _EVENT_TYPE_BY_COUNT_COLUMN.items()
    }
    customers = (
        filter_known_customers(logs)
        .groupBy("customer_id")
        .agg(*alias_columns(count_exprs))
    )
    customers = materialize(customers, "customers")
    features = {f"log_{name}": log1p(name) for name in _EVENT_TYPE_BY_COUNT_COLUMN}
    points = (
        customers.groupBy(*_EVENT_TYPE_BY_COUNT_COLUMN)
        .agg(count("*").alias("weight"))
        .withColumns(features)
    )
    model = refine_clusters(
        materialize(points, "points"),
        list(features),
        _view_quantile(customers, num_clusters),
        num_clusters,
    )
    return customers.withColumns(features).select(
        *customers.columns,
        model.cluster.alias("segment"),
        model.distance.alias("distance"),
    )


def _view_quantile(customers: DataFrame, num_buckets: int) -> Column:
    # Exact quantiles keep one counter per distinct view count, and n views in total produce
    # fewer than sqrt(2n) distinct nonzero counts.
    quantile_exprs = [
        f"percentile_disc({i / num_buckets}) WITHIN GROUP (ORDER BY view_count)"
        for i in range(1, num_buckets)
    ]
    boundaries = customers.selectExpr(*quantile_exprs).first()
    return sum(
        (col("view_count") > lit(boundary)).cast("int") for boundary in boundaries
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all customers into four segments by views, cart adds and purchases."""
    return cluster_customers(SERVER_LOGS.read(spark, data_dir))
