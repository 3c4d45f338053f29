"""Track each customer's active session, using log arrival time as the clock.

A customer's events with the same arrival time produce one update with the session's running total.
A logout among them ends the session. Inactivity longer than the timeout also ends it, and emits an
extra update with a total of 0. Lines without a customer ID are grouped as one customer.

Because the clock comes from the data, a replay produces the same updates as the live run, and a
micro-batch may cover any time range. Sessions still open after a batch are saved to a state table
and prepended to the next batch. Unlike a keyed state function, this lets a hot key be
pre-aggregated before the shuffle and distributed across tasks.

The clock is also persisted and is monotonic: lines with an arrival time at or before the clock are
treated as arriving one microsecond after it. A customer never gets two updates at one timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import is_logout
from clickflow.functions.times import timestamp_literal, add_seconds
from clickflow.operators.columns import stack
from clickflow.operators.ordered import Lead, OrderedGroups, RunningMax, RunningSum
from clickflow.operators.sessions import mark_session_starts
from clickflow.plans.logs.validation import UNTIMED_LINES
from clickflow.sources.archive import LOG_LINES
from clickflow.sources.log_formats import decode_timed_lines
from clickflow.storage import cached, materialize_with_metrics
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, SnapshotTable

# An active session times out when inactivity exceeds this duration.
TIMEOUT_SECONDS = 5

SESSION_UPDATES = AppendTable(
    "session_updates",
    "customer_id string, update_time timestamp, total_events bigint, logged_in boolean,"
    " reason string",
)
OPEN_SESSIONS = SnapshotTable(
    "open_sessions", "customer_id string, arrived_at timestamp, total_events bigint"
)
# The tracker's clock and the latest arrival time recorded in the input, both in microseconds.
SESSION_CLOCK = SnapshotTable("session_clock", "clock bigint, newest bigint")


def start_session_tracker(
    run: StreamRun, timeout_seconds: int = TIMEOUT_SECONDS
) -> list[StreamingQuery]:
    """Append every session update to ``session_updates`` and maintain ``open_sessions``.

    Lines without a valid timestamp go to ``untimed_lines``. The job fails if archived input is not
    in arrival order, since its updates would not match those of the live run.
    """

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as lines:
            advance_sessions(
                batch, lines, SESSION_UPDATES, timeout_seconds, run.archived
            )

    return [
        run.each_batch(
            parse_tracker_lines(run.feed.lines()), SESSION_UPDATES.name, process_batch
        )
    ]


def parse_tracker_lines(lines: DataFrame) -> DataFrame:
    """Parse the tracker's input columns, keeping raw text only for lines without an event time."""
    is_event = col("event_time").isNotNull()
    return decode_timed_lines(lines).select(
        "customer_id",
        "arrived_at",
        is_logout().alias("is_logout"),
        is_event.alias("is_event"),
        when(~is_event, col("line_text")).alias("line_text"),
    )


def advance_sessions(
    batch: Batch,
    lines: DataFrame,
    updates_table: AppendTable,
    timeout_seconds: int,
    enforce_order: bool,
    now_micros: int | None = None,
) -> None:
    """Write a batch's updates and advance the clock to its latest arrival or ``now_micros``."""
    clock_rows = batch.before(SESSION_CLOCK).collect()
    clock, latest_arrival = clock_rows[0] if clock_rows else (None, None)
    effective_arrival = greatest(
        "arrived_at", timestamp_literal(None if clock is None else clock + 1)
    )
    arrivals, metrics = materialize_with_metrics(
        lines.where("is_event")
        .withColumn("recorded", unix_micros("arrived_at"))
        .groupBy("customer_id", effective_arrival.alias("arrived_at"))
        .agg(
            count("*").alias("events"),
            bool_or("is_logout").alias("is_logout"),
            F.min("recorded").alias("recorded"),
        ),
        "arrivals",
        clock=unix_micros(
            greatest(
                F.max("arrived_at"),
                timestamp_literal(clock),
                timestamp_literal(now_micros),
            )
        ),
        newest=greatest(F.max("recorded"), lit(latest_arrival)),
        out_of_order=count_if(col("recorded") < lit(latest_arrival)),
    )
    if enforce_order and metrics["out_of_order"]:
        raise ValueError(
            f"batch {batch.batch_id} holds lines that arrived before earlier batches"
        )
    running_totals = _compute_running_totals(
        batch.before(OPEN_SESSIONS), arrivals.drop("recorded"), timeout_seconds
    )
    deadline = add_seconds("arrived_at", timeout_seconds)
    idle_until = coalesce("next_arrival", timestamp_literal(metrics["clock"]))
    is_expired = ~col("is_logout") & (idle_until > deadline).eqNullSafe(True)
    is_open = ~col("is_logout") & ~is_expired & col("next_arrival").isNull()
    clock_columns = (lit(metrics[name]).alias(name) for name in SESSION_CLOCK.columns)
    with cached(running_totals):
        batch.write_all(
            (
                updates_table,
                _build_session_updates(running_totals, is_expired, deadline),
            ),
            (OPEN_SESSIONS, running_totals.where(is_open)),
            (
                SESSION_CLOCK,
                batch.output.spark.range(1, numPartitions=1).select(*clock_columns),
            ),
            (UNTIMED_LINES, lines.where(~col("is_event"))),
        )


def _compute_running_totals(
    open_sessions: DataFrame, arrivals: DataFrame, timeout_seconds: int
) -> DataFrame:
    """Return one row per open session and per new arrival, with the session's running total."""
    previous_state = open_sessions.withColumnRenamed(
        "total_events", "events"
    ).withColumns({"is_logout": lit(False), "is_new": lit(False)})
    combined = stack(previous_state, arrivals.withColumn("is_new", lit(True)))
    timelines = mark_session_starts(
        OrderedGroups.of(combined, ["customer_id"], ["arrived_at", "is_new"]),
        timeout_seconds,
        "is_logout",
        so_far=RunningSum("events"),
        next_arrival=Lead("arrived_at"),
    )
    session_offset = when(col("starts_session"), col("so_far") - col("events"))
    total = (col("so_far") - col("before_session")).alias("total_events")
    return (
        timelines.annotate(before_session=RunningMax(session_offset))
        .rows()
        .select(
            "customer_id", "arrived_at", "is_new", "is_logout", "next_arrival", total
        )
    )


def _build_session_updates(
    running_totals: DataFrame, is_expired: Column, deadline: Column
) -> DataFrame:
    arrivals = running_totals.where("is_new").select(
        "customer_id",
        col("arrived_at").alias("update_time"),
        "total_events",
        when(col("is_logout"), "logout").otherwise("active").alias("reason"),
    )
    timeouts = running_totals.where(is_expired).select(
        "customer_id",
        deadline.alias("update_time"),
        lit(0).alias("total_events"),
        lit("timeout").alias("reason"),
    )
    return stack(arrivals, timeouts).withColumn("logged_in", col("reason") == "active")


def session_updates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all updates to customer sessions, which end on logout or a five-second timeout."""
    return SESSION_UPDATES.read(
        Replay(spark, data_dir, LOG_LINES).in_order(start_session_tracker)
    )
