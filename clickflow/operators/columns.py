"""General-purpose DataFrame helpers."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, struct

from clickflow.session import get_shuffle_partitions


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter, which would run a parser
    once per reference. Spark does not push these filters below a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def share_via_shuffle(df: DataFrame) -> DataFrame:
    """Shuffle a narrow DataFrame so that it is computed once for all branches of a plan.

    A stream cannot be cached, but Spark reuses an exchange shared by several branches. The
    generator blocks per-branch predicate pushdown and column pruning, which would prevent reuse.
    """
    shuffled = df.select(struct("*").alias("row")).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    return shuffled.select(inline(array("row")))


def ensure_parallelism(df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Repartition a DataFrame that has too few partitions to use even half of the cores.

    Intended for expensive per-row work on small inputs. Larger inputs are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *(partition_cols or df.columns))


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())
