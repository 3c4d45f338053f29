"""Incrementally maintain a session table as late events extend, merge or split sessions.

A batch can only affect sessions within one inactivity gap of its events. Those sessions are reduced
to start and end markers, sorted together with the new events and re-sessionized. Only a late logout
can split a session, so stored events are re-read only for sessions that may contain one.
Sessions and events are partitioned by day, and each batch reads only the affected partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    exists,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import is_logout
from clickflow.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    period_number,
    add_seconds,
)
from clickflow.operators.columns import stack
from clickflow.operators.ordered import Lead, OrderedGroups, Lag, RunningSum
from clickflow.plans.sessions.history import GAP_SECONDS
from clickflow.session import PARQUET_DEFAULTS, scoped_settings
from clickflow.sources.archive import SERVER_LOGS, arrived_on
from clickflow.sources.events import EVENT_ORDER, customer_events
from clickflow.storage import (
    Folder,
    materialize,
    materialize_with_metrics,
    scratch_folder,
    scratch_scope,
)
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import DELETED, AppendTable, Batch, KeyedTable, staged

_KEY_SCHEMA = "first_file_id bigint, first_line_no int"
_VALUE_SCHEMA = "customer_id string, session_start timestamp, session_end timestamp, total_events bigint"

SESSIONS = KeyedTable(
    "sessions",
    f"{_KEY_SCHEMA}, {_VALUE_SCHEMA}, last_file_id bigint, last_line_no int, logged_out boolean,"
    " change_kind string, start_day bigint, end_day bigint",
    keys=["first_file_id", "first_line_no"],
    partition_by=["start_day", "end_day"],
)
SESSION_CHANGES = AppendTable(
    "session_changes",
    f"delivery_day date, {_KEY_SCHEMA}, change_kind string, {_VALUE_SCHEMA}",
)
SESSION_EVENTS = AppendTable(
    "session_events",
    "customer_id string, day bigint, event_time timestamp, file_id bigint, line_no int,"
    " is_logout boolean",
    partition_by=["day"],
)

_CUSTOMER_HOUR_KEYS = ["customer_id", "hour"]
_START_COLUMNS = ["session_start", "first_file_id", "first_line_no"]
_END_COLUMNS = ["session_end", "last_file_id", "last_line_no"]


def start_session_table(run: StreamRun) -> list[StreamingQuery]:
    """Merge each micro-batch into ``sessions`` and log the changes to ``session_changes``."""

    def process_batch(batch: Batch) -> None:
        last_day = period_number(F.max("arrived_at"), DAY)
        events = batch.rows.withColumn("near", _affected_day_range())
        metrics = batch.write_measured(
            SESSION_EVENTS, events, day=last_day, near=collect_set("near")
        )
        _merge_batch(batch, metrics["day"], metrics["near"])

    return [
        run.each_batch(
            _extract_events(run.feed.numbered_server_logs()),
            SESSIONS.name,
            process_batch,
        )
    ]


def load_session_table(
    spark: SparkSession, data_dir: str, output: str, day: date
) -> None:
    """Merge one complete UTC day of arrivals into ``sessions`` and ``session_changes``."""
    logs = SERVER_LOGS.read(spark, data_dir).where(arrived_on(day))
    merge_deliveries(logs, Folder(spark, output))


def merge_deliveries(logs: DataFrame, output: Folder) -> None:
    """Merge complete UTC days of arrivals in order. Merging a day is idempotent."""
    merged_days = SESSION_CHANGES.batch_ids(output)
    stored_days = SESSION_EVENTS.batch_ids(output)
    events = _extract_events(logs).withColumn(
        "delivery", period_number("arrived_at", DAY)
    )
    with _stage_deliveries(output, events.drop("arrived_at")) as (
        staging_dir,
        staged_ranges,
    ):
        # Also resume interrupted days, whose events were stored but not merged.
        delivery_days = {*stored_days, *staging_dir.numbers("delivery")}
        for day in sorted(delivery_days.difference(merged_days)):
            if day < max(merged_days, default=day):
                raise ValueError(
                    "days must be merged in order, and a later one is in the table"
                )
            SESSION_EVENTS.publish(output, staging_dir / f"delivery={day}", day)
            batch = Batch(SESSION_EVENTS.read_batches(output, [day]), day, output)
            if day in stored_days:
                day_ranges = batch.rows.select(
                    collect_set(_affected_day_range())
                ).first()[0]
            else:
                day_ranges = [row for row in staged_ranges if row.delivery == day]
            with scratch_scope():
                _merge_batch(batch, day, day_ranges)


def _extract_events(logs: DataFrame) -> DataFrame:
    return (
        customer_events(logs)
        .withColumns(
            {"day": period_number("event_time", DAY), "is_logout": is_logout()}
        )
        .select("arrived_at", *SESSION_EVENTS.columns)
    )


@contextmanager
def _stage_deliveries(
    output: Folder, events: DataFrame
) -> Iterator[tuple[Folder, list[Row]]]:
    """Stage events by ``delivery`` and yield the folder and each delivery's affected day ranges.

    Events are sorted by time to allow data skipping when reading late events or specific days.
    """
    observation = Observation()
    sorted_events = (
        events.withColumn("near", _affected_day_range("delivery"))
        .observe(observation, collect_set("near").alias("near"))
        .drop("near")
        .sortWithinPartitions("delivery", "event_time")
    )
    settings = {
        key: output.spark.conf.get(key, value)
        for key, value in PARQUET_DEFAULTS.items()
    }
    with scoped_settings(output.spark, settings), staged(
        output, sorted_events, ["delivery"]
    ) as staging_dir:
        yield staging_dir, observation.get["near"]


def _affected_day_range(*extra_columns: str) -> Column:
    """Return a struct with the ``first`` and ``last`` day within one inactivity gap of an event.

    The number of distinct pairs is bounded by the date range, regardless of event volume.
    """
    first, last = (period_number(bound, DAY) for bound in _gap_bounds())
    return struct(*extra_columns, first.alias("first"), last.alias("last"))


def _merge_batch(batch: Batch, delivery_day: int, day_ranges: list[Row]) -> None:
    """Apply the inserts, updates and deletes caused by the batch's stored events."""
    new_events = batch.written(SESSION_EVENTS)
    stored_events = batch.before(SESSION_EVENTS)
    partition_filter, is_late = _build_pruning_filters(batch, day_ranges)
    hours = materialize(_get_affected_hours(new_events.where(is_late)), "late-hours")
    sessions = batch.before(
        SESSIONS, where=partition_filter, matching=hours.select("customer_id")
    )
    affected = materialize(
        _find_affected_sessions(sessions, hours), "sessions-in-reach"
    )
    spans, days = _get_hourly_spans(affected.where("may_split"))
    reloaded_events = _filter_events_in_spans(
        stored_events.where(col("day").isin(days)), spans
    )
    old_markers = stack(
        _sessions_to_markers(affected.where(~col("may_split"))),
        _events_to_markers(reloaded_events),
    )
    # Detecting and splitting hot keys takes several passes. Materialize to scan stored days once.
    markers = stack(
        materialize(old_markers, "old-marks"), _events_to_markers(new_events)
    )
    timelines = OrderedGroups.of(markers, ["customer_id"], [*EVENT_ORDER, "opens"])
    batch.write(SESSIONS, _diff_sessions(affected, _sessionize_markers(timelines)))
    changes = batch.written(SESSIONS.changes).where(col("change_kind").isNotNull())
    dated_changes = changes.withColumn(
        "delivery_day", date_from_unix_date(lit(delivery_day))
    )
    batch.write(SESSION_CHANGES, dated_changes)


def _build_pruning_filters(
    batch: Batch, day_ranges: list[Row]
) -> tuple[Column, Column]:
    """Return predicates that prune stored sessions and new events that cannot affect each other.

    The first selects the start days of sessions that overlap an affected day. The second selects
    events no later than one inactivity gap after the latest end of those sessions.
    Only the start is stable across versions of a session, so it alone is safe to prune on.
    """
    start, end = col("start_day"), col("end_day")
    days = sorted(
        {day for day_range in day_ranges for day in (day_range.first, day_range.last)}
    )
    overlaps = exists(
        lit(days).cast("array<long>"), lambda day: day.between(start, end)
    )
    versions = stack(batch.before(SESSIONS.snapshots), batch.before(SESSIONS.changes))
    start_days_agg = collect_set(start)
    max_end_agg = unix_micros(F.max("session_end"))
    start_days, max_end_micros = (
        versions.where(overlaps).select(start_days_agg, max_end_agg).first()
    )
    is_late = col("event_time") <= add_seconds(
        timestamp_literal(max_end_micros), GAP_SECONDS
    )
    return start.isin(start_days), is_late


def _gap_bounds() -> list[Column]:
    return [
        add_seconds("event_time", seconds) for seconds in (-GAP_SECONDS, GAP_SECONDS)
    ]


def _explode_hours(df: DataFrame, start: Column | str, end: Column | str) -> DataFrame:
    hours = sequence(period_number(start, HOUR), period_number(end, HOUR))
    return df.withColumn("hour", explode(hours))


def _get_affected_hours(events: DataFrame) -> DataFrame:
    """Return each customer's hours within one gap of an event, with first and last logout times."""
    logout_time = when(col("is_logout"), col("event_time"))
    return (
        _explode_hours(events, *_gap_bounds())
        .groupBy(*_CUSTOMER_HOUR_KEYS)
        .agg(
            F.min(logout_time).alias("first_logout"),
            F.max(logout_time).alias("last_logout"),
        )
    )


def _find_affected_sessions(sessions: DataFrame, hours: DataFrame) -> DataFrame:
    """Return sessions overlapping ``hours``, flagged ``may_split`` if a logout could split them."""
    overlaps_logouts = expr(
        "first_logout <= session_end AND last_logout >= session_start"
    )
    return (
        _explode_hours(sessions, "session_start", "session_end")
        .join(hours, _CUSTOMER_HOUR_KEYS)
        .groupBy(
            "customer_id", *_START_COLUMNS, *_END_COLUMNS, "logged_out", "total_events"
        )
        .agg((count_if(overlaps_logouts) > 0).alias("may_split"))
    )


def _get_hourly_spans(sessions: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the event spans and day partitions to re-read for sessions a logout may split.

    Sessions contained in a single hour are consecutive, so they share one span. Each customer-hour
    therefore has at most three spans: that one, plus one for a session crossing either boundary.
    """
    hour_bounds = [
        period_number(column, HOUR) for column in ("session_start", "session_end")
    ]
    spans, metrics = materialize_with_metrics(
        _explode_hours(sessions, "session_start", "session_end")
        .groupBy(*_CUSTOMER_HOUR_KEYS, *hour_bounds)
        .agg(
            F.min(struct(*_START_COLUMNS)).alias("first"),
            F.max(struct(*_END_COLUMNS)).alias("last"),
        )
        .select(col("customer_id").alias("owner"), "hour", "first", "last"),
        "session-spans",
        days=collect_set(floor(col("hour") * HOUR / DAY)),
    )
    return spans, metrics["days"]


def _filter_events_in_spans(events: DataFrame, spans: DataFrame) -> DataFrame:
    join_conditions = [
        col("customer_id") == col("owner"),
        period_number("event_time", HOUR) == col("hour"),
        expr("(event_time, file_id, line_no) BETWEEN first AND last"),
    ]
    return events.join(spans, join_conditions, "left_semi")


def _events_to_markers(events: DataFrame) -> DataFrame:
    """Convert each event to a standalone marker with an event count of one."""
    return events.selectExpr(
        "customer_id", *EVENT_ORDER, "is_logout", "1L AS events", "0 AS opens"
    )


def _sessions_to_markers(sessions: DataFrame) -> DataFrame:
    """Convert each session to a start marker and an end marker that holds its event count.

    A single-event session produces only the end marker.
    """
    is_multi_event = f"(({', '.join(_START_COLUMNS)}) != ({', '.join(_END_COLUMNS)}))"
    start_markers = sessions.where(is_multi_event).selectExpr(
        "customer_id", *_START_COLUMNS, "false", "0L", "1"
    )
    end_markers = sessions.selectExpr(
        "customer_id",
        *_END_COLUMNS,
        "logged_out",
        "total_events",
        f"-int{is_multi_event}",
    )
    return start_markers.union(end_markers).toDF(
        "customer_id", *EVENT_ORDER, "is_logout", "events", "opens"
    )


def _sessionize_markers(markers: OrderedGroups) -> DataFrame:
    """Split markers into sessions at logouts and gaps, except between paired start and end markers."""
    event_time = col("event_time")
    depth = col("depth")
    expires_at = when(~col("is_logout"), add_seconds(event_time, GAP_SECONDS))
    has_previous = (depth > col("opens")) | (event_time <= col("was_open_until"))
    has_next = (depth > 0) | (col("next_time") <= expires_at)
    marker = struct(*EVENT_ORDER, (col("so_far") - col("events")).alias("ahead"))
    end_markers = (
        markers.annotate(
            was_open_until=Lag(expires_at),
            next_time=Lead(event_time),
            depth=RunningSum("opens"),
            so_far=RunningSum("events"),
        )
        .with_columns(
            starts=~has_previous.eqNullSafe(True), ends=~has_next.eqNullSafe(True)
        )
        .where(col("starts") | col("ends"))
        .annotate(first=Lag(marker))
        .rows()
        .where("ends")
        .withColumn("first", when(col("starts"), marker).otherwise(col("first")))
    )
    start_fields = [f"first.{name}" for name in EVENT_ORDER]
    return end_markers.selectExpr(
        "customer_id", *start_fields, *EVENT_ORDER, "is_logout", "so_far - first.ahead"
    ).toDF("customer_id", *_START_COLUMNS, *_END_COLUMNS, "logged_out", "total_events")


def _diff_sessions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return changed sessions. ``change_kind`` is null if end time and event count are unchanged."""
    values = struct(
        "customer_id", "session_start", *_END_COLUMNS, "logged_out", "total_events"
    )
    before, after = col("before"), col("after")
    change_kind = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .when(before.session_end != after.session_end, "update")
        .when(before.total_events != after.total_events, "update")
    )
    return (
        old.select(*SESSIONS.keys, values.alias("before"))
        .join(
            new.select(*SESSIONS.keys, values.alias("after")),
            list(SESSIONS.keys),
            "full",
        )
        .where(~before.eqNullSafe(after))
        .withColumns({"shown": coalesce(after, before), DELETED: after.isNull()})
        .select(*SESSIONS.keys, "shown.*", change_kind.alias("change_kind"), DELETED)
        .withColumn("start_day", period_number("session_start", DAY))
        .withColumn("end_day", period_number("session_end", DAY))
    )


def session_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes each daily batch applies to the session table."""
    output = scratch_folder(spark, "session-table")
    merge_deliveries(SERVER_LOGS.read(spark, data_dir), output)
    return SESSION_CHANGES.read(output)
