"""Sessionization of ordered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from clickflow.functions.times import add_seconds
from clickflow.operators.columns import alias_columns
from clickflow.operators.ordered import WindowMeasure, OrderedGroups, Lag, running_count


def mark_session_starts(
    groups: OrderedGroups,
    gap_seconds: int,
    closes: str,
    last_time: str | None = None,
    **measures: WindowMeasure,
) -> OrderedGroups:
    """Add a ``starts_session`` flag marking the first row of each session.

    A row starts a session if it is the first in its group, the previous row closed its session, or
    the inactivity gap exceeds ``gap_seconds``.

    Groups must be ordered by time first. ``closes`` names the boolean column marking rows that end
    a session. If a row represents several events, ``last_time`` names the column with the last
    event's time, from which the gap is measured. Extra ``measures`` are computed in the same pass.
    """
    time_col = groups.order[0]
    expires_at = when(~col(closes), add_seconds(last_time or time_col, gap_seconds))
    is_session_start = coalesce(col(time_col) > col("_open_until"), lit(True))
    return groups.annotate(_open_until=Lag(expires_at), **measures).transform(
        lambda df: df.withColumn("starts_session", is_session_start).drop("_open_until")
    )


def number_sessions(
    groups: OrderedGroups, gap_seconds: int, closes: str, last_time: str | None = None
) -> OrderedGroups:
    """Add ``starts_session`` and ``session_no``, the 1-based session number within each group."""
    marked = mark_session_starts(groups, gap_seconds, closes, last_time)
    return marked.annotate(session_no=running_count(col("starts_session")))


def aggregate_sessions(sessionized: OrderedGroups, **aggregates: Column) -> DataFrame:
    """Aggregate to one row per session. Unsliced groups need no additional shuffle."""
    return sessionized.transform(
        lambda df: df.groupBy(*sessionized.keys, "session_no").agg(
            *alias_columns(aggregates)
        )
    ).rows()


def at_session_start(column: str) -> Column:
    """Return an aggregate expression for the column's value on the session's first row."""
    return F.max(when(col("starts_session"), col(column)))
