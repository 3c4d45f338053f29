"""Raw log validation. Invalid lines are quarantined with a reason so they cannot fail other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from clickflow.functions.json_text import parse_object, string_value
from clickflow.functions.times import parse_event_time
from clickflow.operators.columns import ensure_parallelism, with_computed_once
from clickflow.plans.quarantine import (
    REJECTED_LINE_SCHEMA,
    write_clean_and_quarantined,
    first_failed_check,
)
from clickflow.sources.archive import LOG_LINES
from clickflow.sources.log_formats import is_blank
from clickflow.storage import Folder, scratch_folder
from clickflow.streaming.tables import AppendTable, SnapshotTable

CLEAN_LOG_LINES = SnapshotTable("clean_log_lines", LOG_LINES.schema)
QUARANTINED_LOG_LINES = SnapshotTable("quarantined_log_lines", REJECTED_LINE_SCHEMA)

# Dead-letter table for lines without an event time, used by the streams that require one.
UNTIMED_LINES = AppendTable("untimed_lines", "arrived_at timestamp, line_text string")

_VALIDATION_SCHEMA = """timestamp string, CustomerId variant,
    EventType struct<ProductView string, AddToCart string, Purchase string>"""


def validate_log_lines(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed check, or null if the line is valid."""
    record = col("record")
    event = record.EventType
    reason = first_failed_check(
        blank=is_blank(col("line_text")),
        malformed=record.isNull(),
        bad_time=parse_event_time(record.timestamp).isNull(),
        no_customer=coalesce(string_value(record.CustomerId), lit("")) == "",
        unknown_event=coalesce(
            event.ProductView, event.AddToCart, event.Purchase
        ).isNull(),
    )
    decoded = with_computed_once(
        lines, "record", parse_object("line_text", _VALIDATION_SCHEMA)
    )
    return decoded.withColumn("reason", reason).drop("record")


def load_clean_log_lines(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, int]:
    """Split the log into ``clean_log_lines`` and ``quarantined_log_lines``.

    Return the number of rejected lines per reason.
    """
    validated = validate_log_lines(ensure_parallelism(LOG_LINES.read(spark, data_dir)))
    return write_clean_and_quarantined(
        validated, Folder(spark, output), CLEAN_LOG_LINES, QUARANTINED_LOG_LINES
    )


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined log lines, each with its first failed check."""
    output = scratch_folder(spark, "log-quarantine")
    load_clean_log_lines(spark, data_dir, output.path)
    return QUARANTINED_LOG_LINES.read(output)
