"""Materialization and cleanup of intermediate operator results in shared scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickflow.session import scoped_settings
from clickflow.storage import materialize, scratch_folder, scratch_scope

_STAGE_SETTINGS = {
    # A stage no longer needs its shuffle files once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def run_stage(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` in scratch storage and clean up its intermediate data."""
    folder = scratch_folder(spark, label)
    with scratch_scope(), scoped_settings(spark, _STAGE_SETTINGS):
        df = build()
        folder.fill(df)
    return spark.read.schema(df.schema).parquet(folder.path)


def rebalance_partitions(df: DataFrame) -> DataFrame:
    """Rebalance partitions based on the output size rather than the input size.

    Without this, a stage that greatly reduces its input would write one small file per task.
    """
    return df.hint("rebalance")


def materialize_compacted(df: DataFrame, label: str) -> DataFrame:
    """Rebalance and materialize a result that is much smaller than its input."""
    return materialize(rebalance_partitions(df), label)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame, where one key may hold a third of the rows, to a per-key aggregate.

    Spark splits skewed join partitions across tasks, but not when one side comes directly from an
    aggregation, so the aggregate is materialized first.
    """
    return df.join(materialize_compacted(agg_df, "summary"), list(join_keys), how)
