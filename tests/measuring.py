"""Measure input and shuffle-write metrics for the Spark tasks run in a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COUNTERS = ("bytesRead", "recordsRead", "shuffleBytesWritten", "shuffleRecordsWritten")


@contextmanager
def task_costs(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield a dictionary that is populated with task metric deltas when the block exits."""
    baseline = _read_counter_totals(spark)
    metrics = {}
    yield metrics
    metrics.update(
        {
            name: total - baseline[name]
            for name, total in _read_counter_totals(spark).items()
        }
    )


def _read_counter_totals(spark: SparkSession) -> dict[str, int]:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    registry = (
        sc.env().metricsSystem().getSourcesByName("executor").head().metricRegistry()
    )
    return {name: registry.counter(name).getCount() for name in _COUNTERS}
