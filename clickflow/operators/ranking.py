"""Top-N per group, global rankings and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from clickflow.operators.ordered import (
    GroupSum,
    OrderedGroups,
    Lag,
    RunningMax,
    RunningSum,
)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1000, Spark applies the limit in every task before the shuffle, so a hot group
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def with_rank_totals(
    df: DataFrame,
    by: Column,
    identity: str,
    within: Sequence[str] = (),
    **weights: Column,
) -> DataFrame:
    """Rank all rows by the non-null expression ``by`` without moving them to a single partition.

    For each weight, which must be non-negative, adds ``<name>_ahead`` (its sum over rows with a
    strictly smaller value) and ``<name>_in_all`` (its total). ``identity`` is a unique tiebreaker
    column that lets large ties span tasks. ``within`` lists group keys with fixed, low cardinality.
    """
    is_new_value = ~col("_by").eqNullSafe(col("_before"))
    running_sums = {
        f"_{name}_so_far": RunningSum(weight) for name, weight in weights.items()
    }
    totals = {f"{name}_in_all": GroupSum(weight) for name, weight in weights.items()}
    preceding_sums = {
        f"{name}_ahead": RunningMax(when(is_new_value, col(f"_{name}_so_far") - weight))
        for name, weight in weights.items()
    }
    return (
        OrderedGroups.of_few(df.withColumn("_by", by), within, ["_by", identity])
        .annotate(_before=Lag("_by"), **running_sums, **totals)
        .annotate(**preceding_sums)
        .rows()
        .drop("_by", "_before", *running_sums)
    )


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``size`` and exact ``median``, taking the lower median for even sizes.

    Unlike Spark's ``median``, this never holds a group's distinct values in one buffer.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("tally"))
    cumulative = (
        OrderedGroups.of(value_counts, keys, [value_col], sized_by=df)
        .annotate(up_to=RunningSum("tally"), size=GroupSum("tally"))
        .rows()
    )
    median_rank = floor((col("size") + 1) / 2)
    is_median = median_rank.between(col("up_to") - col("tally") + 1, col("up_to"))
    return cumulative.where(is_median).select(
        *keys, "size", col(value_col).alias("median")
    )
