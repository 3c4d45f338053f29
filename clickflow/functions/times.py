"""Event time parsing and UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
EPOCH = date(1970, 1, 1)

# Log timestamp format: day:month:year hour:minute:second, e.g. "01:03:2024 7:05:09".
_LOG_TIME_PATTERN = r"\A(\d{1,2}):(\d{1,2}):(?!0000)(\d{4}) (\d{1,2}:\d{1,2}:\d{1,2})\z"


def parse_event_time(text: Column | str) -> Column:
    """Parse a log timestamp as UTC; null if it is malformed or not a valid date and time."""
    # Validate and reorder in one regex pass. Non-matching text loses its digits and parses to null.
    iso_text = regexp_replace(text, _LOG_TIME_PATTERN + r"|(?s).+", "$3-$2-$1 $4Z")
    return try_to_timestamp(iso_text)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the period containing ``timestamp``, counted from the epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    return timestamp_micros(unix_micros(timestamp) + round(seconds * 1_000_000))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, avoiding local-time Python datetimes."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def to_epoch_day(day: date) -> int:
    """Return the number of days since the epoch."""
    return (day - EPOCH).days


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(lit(to_epoch_day(day) * DAY))
