"""Streaming jobs that emit each event-time session once, after it is finalized."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import is_logout
from clickflow.functions.times import (
    EPOCH,
    HOUR,
    timestamp_literal,
    parse_event_time,
    add_seconds,
)
from clickflow.operators.columns import alias_columns, stack
from clickflow.operators.ordered import OrderedGroups
from clickflow.operators.sessions import number_sessions
from clickflow.plans.sessions.history import GAP_SECONDS
from clickflow.sources.archive import SERVER_LOGS, last_arrival
from clickflow.sources.events import EVENT_ORDER, customer_events, event_sort_key
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, SnapshotTable
from clickflow.streaming.watermarks import aggregate_with_watermark

GAP_SESSIONS = AppendTable(
    "gap_sessions",
    "customer_id string, session_start timestamp, session_end timestamp, total_events bigint",
)
CLOSED_SESSIONS = AppendTable(
    "closed_sessions",
    "first_file_id bigint, first_line_no int, customer_id string, session_start timestamp,"
    " session_end timestamp, total_events bigint, end_reason string",
)
# Each row is a segment: one event, or consecutive events that no late event can fall between.
WAITING_STRETCHES = SnapshotTable(
    "waiting_stretches",
    "customer_id string, event_time timestamp, file_id bigint, line_no int, last_time timestamp,"
    " total_events bigint, is_logout boolean",
)


def activity_bursts(
    events: DataFrame,
    gap_seconds: int,
    within: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Sessionize batch or streaming events by inactivity gap only.

    Each session ends ``gap_seconds`` after its last event. ``within`` lists additional grouping
    keys, so events that differ in any of them never share a session.
    """
    session_window = F.session_window("event_time", f"{gap_seconds} seconds")
    return (
        events.groupBy("customer_id", *within, session_window)
        .agg(count("*").alias("total_events"), *alias_columns(aggregates))
        .select(
            "customer_id",
            col("session_window.start").alias("session_start"),
            col("session_window.end").alias("session_end"),
            "total_events",
            *aggregates,
        )
    )


def start_gap_sessions(
    run: StreamRun,
    gap_seconds: int = GAP_SECONDS,
    delay_seconds: int = 5,
    earliest: date = EPOCH,
) -> list[StreamingQuery]:
    """Append each session window to ``gap_sessions`` once the watermark has passed its end.

    ``delay_seconds`` must cover how far the input is out of event-time order. ``earliest`` sets the
    initial watermark date, if it is before the epoch.
    """
    events = customer_events(run.feed.server_logs())
    sessionize = partial(activity_bursts, gap_seconds=gap_seconds)
    return [
        run.append(
            aggregate_with_watermark(events, sessionize, delay_seconds, earliest),
            GAP_SESSIONS,
        )
    ]


def start_closed_sessions(
    run: StreamRun, gap_seconds: int = GAP_SECONDS, wait_seconds: int = HOUR
) -> list[StreamingQuery]:
    """Append exact sessions, ended by logout or inactivity, to ``closed_sessions``.

    ``wait_seconds`` is the allowed lateness: events may arrive in any order within it, and later
    ones are dropped. Only events within that window are stored individually, so state stays small
    even for a session that never ends.
    """
    events = (
        customer_events(run.feed.numbered_server_logs())
        .where(col("arrived_at") <= add_seconds("event_time", wait_seconds))
        .select(
            "customer_id", *EVENT_ORDER, "arrived_at", is_logout().alias("is_logout")
        )
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows, eager=False) as new_events:
            watermark = add_seconds(
                timestamp_literal(last_arrival(new_events)), -wait_seconds
            )
            pending = batch.before(WAITING_STRETCHES)
            is_closed = add_seconds("last_time", gap_seconds) < watermark
            with cached(
                _compact_finalized_events(pending, new_events, watermark, gap_seconds)
            ) as segments:
                batch.write_all(
                    (CLOSED_SESSIONS, _segments_to_sessions(segments.where(is_closed))),
                    (WAITING_STRETCHES, segments.where(~is_closed.eqNullSafe(True))),
                )

    return [run.each_batch(events, CLOSED_SESSIONS.name, process_batch)]


def _compact_finalized_events(
    pending: DataFrame, events: DataFrame, watermark: Column, gap_seconds: int
) -> DataFrame:
    """Compact each session's events before the watermark into one segment, leaving the rest as is."""
    new_segments = events.withColumns(
        {"last_time": col("event_time"), "total_events": lit(1)}
    )
    timelines = OrderedGroups.of(
        stack(pending, new_segments), ["customer_id"], EVENT_ORDER
    )
    sessionized = number_sessions(
        timelines, gap_seconds, "is_logout", last_time="last_time"
    )
    segment_key = when(col("last_time") < watermark, None).otherwise(event_sort_key())
    compacted = sessionized.transform(
        lambda df: df.groupBy("customer_id", "session_no", segment_key).agg(
            F.min(event_sort_key()).alias("first"),
            F.max("last_time").alias("last_time"),
            F.sum("total_events").alias("total_events"),
            bool_or("is_logout").alias("is_logout"),
        )
    )
    return compacted.rows().select(
        "customer_id", "first.*", "last_time", "total_events", "is_logout"
    )


def _segments_to_sessions(segments: DataFrame) -> DataFrame:
    return segments.select(
        col("file_id").alias("first_file_id"),
        col("line_no").alias("first_line_no"),
        "customer_id",
        col("event_time").alias("session_start"),
        col("last_time").alias("session_end"),
        "total_events",
        when(col("is_logout"), "logout").otherwise("timeout").alias("end_reason"),
    )


def gap_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logs in event-time order and return sessions closed by a five-minute inactivity gap."""
    replay = Replay(spark, data_dir, SERVER_LOGS, unread=["event_type", "event_source"])
    job = partial(start_gap_sessions, earliest=date.min)
    return GAP_SESSIONS.read(replay.in_order(job, parse_event_time("time_text")))


def closed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logs in arrival order and return exact sessions, allowing one hour of lateness."""
    replay = Replay(spark, data_dir, SERVER_LOGS, unread=["event_type"])
    return CLOSED_SESSIONS.read(replay.in_order(start_closed_sessions))
