"""Measure event arrival delays and the late data dropped by watermarks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.times import (
    HOUR,
    period_start,
    add_seconds,
    seconds_between,
    utc_date,
)
from clickflow.operators.ordered import OrderedGroups, RunningMax
from clickflow.plans.traffic.window_counts import WATERMARK_SECONDS, WINDOW_SECONDS
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import timed_events
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch

CANDIDATE_DELAY_SECONDS = (5, 60, 300, 3600, 86400)

LATE_EVENTS = AppendTable(
    "late_events",
    "file_id bigint, line_no int, customer_id string, event_time timestamp,"
    " window_start timestamp, watermark_time timestamp, seconds_behind bigint",
)
DELIVERY_REPORTS = AppendTable(
    "delivery_reports",
    "delivery_day date, events bigint, late_events bigint, next_watermark timestamp",
)

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def _window_end() -> Column:
    return add_seconds(period_start("event_time", WINDOW_SECONDS), WINDOW_SECONDS)


def start_late_events(
    run: StreamRun, delay_seconds: int = WATERMARK_SECONDS
) -> list[StreamingQuery]:
    """Append the events dropped by the streaming window count to the ``late_events`` table.

    Spark reports only the number of dropped rows, so this job tracks the same watermark itself.
    The watermark is stored in ``delivery_reports`` along with each delivery's late event count.
    """

    def write_late_events(batch: Batch) -> None:
        previous_report = DELIVERY_REPORTS.read_latest(
            batch.output, before=batch.batch_id
        )
        watermark = previous_report.select("next_watermark").scalar()
        is_late = _window_end() <= col("watermark_time")
        with cached(batch.rows):
            events = batch.rows.withColumn("watermark_time", watermark)
            late_events = events.where(is_late).select(
                "*",
                period_start("event_time", WINDOW_SECONDS).alias("window_start"),
                seconds_between("event_time", "watermark_time").alias("seconds_behind"),
            )
            report = events.agg(
                utc_date(F.max("arrived_at")).alias("delivery_day"),
                count("*").alias("events"),
                count_if(is_late).alias("late_events"),
                add_seconds(F.max("event_time"), -delay_seconds).alias("reached"),
            ).withColumn("next_watermark", greatest("reached", watermark))
            batch.write_all((LATE_EVENTS, late_events), (DELIVERY_REPORTS, report))

    stream = timed_events(run.feed.numbered_server_logs())
    projected = stream.select(
        "file_id", "line_no", "arrived_at", "customer_id", "event_time"
    )
    return [run.each_batch(projected, LATE_EVENTS.name, write_late_events)]


def compute_watermark_losses(
    logs: DataFrame, delays: Sequence[int] = CANDIDATE_DELAY_SECONDS
) -> DataFrame:
    """Count dropped events and affected windows per watermark delay, in actual arrival order."""
    sort_keys = ["arrived_at", "event_time"]
    arrivals = timed_events(logs).groupBy(*sort_keys).agg(count("*").alias("events"))
    # The running maximum includes events with the same arrival time, but only those with an equal
    # or earlier event time, which cannot have closed the current row's window.
    annotated = OrderedGroups.of_few(arrivals, [], sort_keys).annotate(
        frontier=RunningMax("event_time")
    )
    lateness = seconds_between(_window_end(), "frontier")
    per_window = (
        annotated.rows()
        .groupBy(_window_end())
        .agg(
            F.sum("events").alias("events"),
            *(
                F.sum(when(lateness >= d, col("events"))).alias(f"late_{d}")
                for d in delays
            ),
        )
    )

    def aggregate_losses(delay: int) -> Column:
        late_events = coalesce(F.sum(f"late_{delay}"), lit(0))
        return struct(
            lit(delay).alias("delay_seconds"),
            late_events.alias("late_events"),
            count(f"late_{delay}").alias("affected_windows"),
            (late_events / F.sum("events")).alias("late_share"),
        )

    return per_window.agg(array(*map(aggregate_losses, delays)).alias("losses")).select(
        inline("losses")
    )


def compute_hourly_delay_quantiles(logs: DataFrame) -> DataFrame:
    """Compute approximate delay quantiles and the exact maximum, in seconds, per arrival hour."""
    delay = (unix_micros("arrived_at") - unix_micros("event_time")) / 1e6
    quantiles = percentile_approx(delay, [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        timed_events(logs)
        .groupBy(period_start("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            count("*").alias("event_count"),
            quantiles[0].alias("p50_delay"),
            quantiles[1].alias("p95_delay"),
            quantiles[2].alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def late_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events a five-second watermark drops when logs are replayed in daily batches."""
    replay = Replay(spark, data_dir, SERVER_LOGS, unread=["event_type", "event_source"])
    return LATE_EVENTS.read(replay.daily(start_late_events))


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare data loss across watermark delays from five seconds to one day."""
    return compute_watermark_losses(SERVER_LOGS.read(spark, data_dir))


def arrival_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 arrival delay per hour."""
    return compute_hourly_delay_quantiles(SERVER_LOGS.read(spark, data_dir))
