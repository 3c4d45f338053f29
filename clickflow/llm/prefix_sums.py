"""Global running totals, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, zeroifnull

from clickflow.storage import materialize


def with_exclusive_prefix_sums(
    rows: DataFrame, order: Sequence[Column | str], **sums: Column
) -> DataFrame:
    """Add a column for each of ``sums`` with its total over all preceding rows in ``order``.

    Rows are range-partitioned and materialized to fix the partition boundaries. A row's total is
    the sum of earlier partitions plus the sum of earlier rows in its own. Only one row per range
    partition (as many as there are shuffle partitions) is collected and broadcast.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    def sum_preceding(value: Column, window: Window) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    by_range = Window.orderBy("_range")
    in_range = Window.partitionBy("_range").orderBy(*order)
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    offsets = totals.withColumns(
        {name: sum_preceding(col(name), by_range) for name in sums}
    )
    joined = partitioned.join(broadcast(offsets), "_range")
    return joined.withColumns(
        {name: col(name) + sum_preceding(sums[name], in_range) for name in sums}
    )
