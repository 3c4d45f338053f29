"""A typed event table, partitioned by event day and loaded incrementally by arrival day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from clickflow.functions.times import DAY, period_number, utc_date
from clickflow.sources.archive import SERVER_LOGS, arrived_on
from clickflow.sources.events import with_event_time
from clickflow.storage import Folder, scratch_folder
from clickflow.streaming.tables import AppendTable, staged

EVENTS = AppendTable(
    "events",
    "file_id bigint, line_no int, event_day date, event_time timestamp, customer_id string,"
    " kind string, event_source string",
    partition_by=["event_day"],
)
REJECTED_EVENTS = AppendTable(
    "rejected_events",
    "file_id bigint, line_no int, time_text string, customer_id string, kind string,"
    " event_source string",
)

# In order of precedence: a row with multiple event types gets the first match.
_EVENT_KINDS = ("purchase", "add_to_cart", "product_view")


def to_typed_events(logs: DataFrame) -> DataFrame:
    """Replace ``event_type`` with ``kind`` and add the event time and day (null if invalid)."""
    kind_exprs = [
        when(col("event_type")[kind].isNotNull(), kind) for kind in _EVENT_KINDS
    ]
    flattened = logs.withColumn("kind", coalesce(*kind_exprs, lit("other"))).drop(
        "event_type"
    )
    return with_event_time(flattened).withColumn("event_day", utc_date("event_time"))


def append_daily_events(logs: DataFrame, output: Folder) -> None:
    """Load complete UTC arrival days, oldest first. Loading a day is idempotent.

    Late-arriving rows are appended as new files in their event day's partition.
    The logs are read once, regardless of how many days are backfilled.
    """
    staging_cols = {
        "delivery": period_number("arrived_at", DAY),
        "valid": col("event_time").isNotNull(),
    }
    partition_cols = [*staging_cols, "event_day"]
    events = (
        to_typed_events(logs)
        .withColumns(staging_cols)
        .withColumn("time_text", when(~col("valid"), col("time_text")))
        .drop("arrived_at")
        # Avoid small files: otherwise each task writes a file for every day it has a late row for.
        .hint("rebalance", *partition_cols)
    )
    with staged(output, events, partition_cols) as staging_dir:
        for day in staging_dir.numbers("delivery"):
            EVENTS.publish(output, staging_dir / f"delivery={day}/valid=true", day)
            REJECTED_EVENTS.publish(
                output, staging_dir / f"delivery={day}/valid=false", day
            )


def load_event_table(
    spark: SparkSession, data_dir: str, output: str, day: date
) -> None:
    """Append the rows from one completed UTC arrival day to ``events`` and ``rejected_events``."""
    append_daily_events(
        SERVER_LOGS.read(spark, data_dir).where(arrived_on(day)), Folder(spark, output)
    )


def event_table_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every arrival day and return the resulting event table."""
    output = scratch_folder(spark, "event-table")
    append_daily_events(SERVER_LOGS.read(spark, data_dir), output)
    return EVENTS.read(output)
