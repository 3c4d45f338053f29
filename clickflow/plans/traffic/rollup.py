"""Minute, hour and day rollups with peak five-second load, updated as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    pmod,
    size,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.times import DAY, HOUR, MINUTE, period_number, period_start
from clickflow.operators.columns import stack
from clickflow.plans.traffic.window_counts import WINDOW_SECONDS
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import timed_events
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import Batch, KeyedTable

TRAFFIC_ROLLUP = KeyedTable(
    "traffic_rollup",
    "grain string, period_start timestamp, event_count bigint, active_windows bigint,"
    " peak_count bigint, peak_start timestamp",
    keys=["grain", "period_start"],
)

_GRAIN_SECONDS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
_WINDOWS_PER_MINUTE = MINUTE // WINDOW_SECONDS


def aggregate_minute_totals(logs: DataFrame) -> DataFrame:
    """Aggregate events to one row per minute, using a counter for each five-second window."""
    slot = pmod(period_number("event_time", WINDOW_SECONDS), lit(_WINDOWS_PER_MINUTE))
    counters = array(*(count_if(col("slot") == i) for i in range(_WINDOWS_PER_MINUTE)))
    counts = col("counts")
    peak_offset = (array_position(counts, array_max(counts)) - 1) * WINDOW_SECONDS
    return (
        timed_events(logs)
        .withColumn("slot", slot)
        .groupBy(period_start("event_time", MINUTE).alias("period_start"))
        .agg(count("*").alias("event_count"), counters.alias("counts"))
        .select(
            "period_start",
            "event_count",
            size(array_remove(counts, 0)).alias("active_windows"),
            array_max(counts).alias("peak_count"),
            timestamp_seconds(unix_seconds("period_start") + peak_offset).alias(
                "peak_start"
            ),
        )
    )


def start_traffic_rollup(run: StreamRun) -> list[StreamingQuery]:
    """Upsert the minutes, hours and days affected by each batch into ``traffic_rollup``."""
    minute_totals = aggregate_minute_totals(run.feed.server_logs())
    return [
        run.each_batch(
            minute_totals, TRAFFIC_ROLLUP.name, _write_rollups, mode="update"
        )
    ]


def _write_rollups(batch: Batch) -> None:
    day = period_number("period_start", DAY).alias("day")
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("period_start", seconds).alias("start"),
        )
        for grain, seconds in _GRAIN_SECONDS.items()
    ]
    with cached(batch.rows) as changed_minutes:
        unchanged_minutes = (
            batch.before(TRAFFIC_ROLLUP)
            .where(col("grain") == "minute")
            .select(*changed_minutes.columns, day)
            .join(changed_minutes.select(day).distinct(), "day", "left_semi")
            .join(changed_minutes, "period_start", "left_anti")
        )
        totals = (
            stack(changed_minutes.withColumn("changed", lit(True)), unchanged_minutes)
            .select("*", inline(array(*periods)))
            .groupBy("grain", col("start").alias("period_start"))
            .agg(
                F.sum("event_count").alias("event_count"),
                F.sum("active_windows").alias("active_windows"),
                F.max("peak_count").alias("peak_count"),
                F.min(struct(-col("peak_count"), "peak_start")).peak_start.alias(
                    "peak_start"
                ),
                bool_or("changed").alias("changed"),
            )
        )
        batch.write(TRAFFIC_ROLLUP, totals.where("changed"))


def traffic_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event totals and peak load per minute, hour and day."""
    replay = Replay(spark, data_dir, SERVER_LOGS)
    return TRAFFIC_ROLLUP.read(replay.in_any_order(start_traffic_rollup))
