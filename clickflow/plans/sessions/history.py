"""Batch sessionization of archived logs by event time.

A customer's session ends with a logout event, which is included in the session, or before an
inactivity gap of over five minutes. Rows without a customer or a valid timestamp are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from clickflow.functions.branches import is_logout
from clickflow.functions.times import seconds_between
from clickflow.operators.ordered import (
    Lead,
    WindowMeasure,
    OrderedGroups,
    RunningMax,
    running_count,
)
from clickflow.operators.sessions import (
    mark_session_starts,
    number_sessions,
    aggregate_sessions,
)
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import build_customer_timelines

GAP_SECONDS = 300


def session_events(
    logs: DataFrame, gap_seconds: int = GAP_SECONDS, **columns: Column
) -> OrderedGroups:
    """Return each customer's events with ``is_logout``, a session number and extra ``columns``."""
    timelines = build_customer_timelines(logs, is_logout=is_logout(), **columns)
    return number_sessions(timelines, gap_seconds, closes="is_logout")


def index_session_events(
    logs: DataFrame,
    columns: Mapping[str, Column],
    measures: Mapping[str, WindowMeasure],
    gap_seconds: int = GAP_SECONDS,
) -> OrderedGroups:
    """Sessionize events like ``session_events`` and add row numbers.

    ``place`` numbers events per customer and ``event_no`` per session. Additional window
    ``measures`` are computed per customer.
    """
    timelines = build_customer_timelines(logs, is_logout=is_logout(), **columns)
    is_start = col("starts_session")
    row_number = col("place")
    return (
        mark_session_starts(
            timelines, gap_seconds, "is_logout", place=running_count(), **measures
        )
        .annotate(
            session_no=running_count(is_start),
            first_place=RunningMax(when(is_start, row_number)),
        )
        .with_columns(event_no=row_number - col("first_place") + 1)
    )


def summarize_sessions(events: OrderedGroups, **aggregates: Column) -> DataFrame:
    """Return each session's start, end, event count, logout flag and extra ``aggregates``."""
    return aggregate_sessions(
        events,
        session_start=F.min("event_time"),
        session_end=F.max("event_time"),
        total_events=count("*"),
        logged_out=bool_or("is_logout"),
        **aggregates,
    )


def sessions(logs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return all sessions, including those that are still open."""
    return summarize_sessions(session_events(logs, gap_seconds))


def number_events(logs: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return events with session and event numbers, and seconds until the session's next event."""
    events = index_session_events(
        logs, {}, {"next_time": Lead("event_time")}, gap_seconds
    )
    gap_after = seconds_between("event_time", "next_time")
    logged_in = ~col("is_logout")
    return events.rows().select(
        "file_id",
        "line_no",
        "customer_id",
        "event_time",
        "session_no",
        "event_no",
        when(logged_in & (gap_after <= gap_seconds), gap_after).alias("dwell_seconds"),
        logged_in.alias("logged_in"),
    )


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer sessions, split on logout or a five-minute inactivity timeout."""
    return sessions(SERVER_LOGS.read(spark, data_dir))


def session_event_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its session number, position in the session and dwell time."""
    return number_events(SERVER_LOGS.read(spark, data_dir))
