"""Streaming deduplication of log records, with no limit on how late a duplicate can arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.columns import stack
from clickflow.sources.archive import ARRIVAL_ORDER, SERVER_LOGS
from clickflow.streaming.dedup import deduplicate_stream
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch

UNIQUE_LOGS = AppendTable("unique_logs", SERVER_LOGS.schema)

# Events have no ID, so records are duplicates when all of their content columns match.
_CONTENT_COLUMNS = ("time_text", "customer_id", "event_type", "event_source")

# Nearly every record is new, and tracking the state row count would cost a second lookup for each.
_DISABLE_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def content_digest() -> Column:
    """Return the 32-byte SHA-256 digest of a record's content.

    Serializing to JSON distinguishes nulls from empty values and preserves array order.
    """
    content_json = to_json(struct(*_CONTENT_COLUMNS), {"ignoreNullFields": "false"})
    normalized_json = replace(content_json, lit('"price":-0.0}'), lit('"price":0.0}'))
    return unhex(sha2(normalized_json, 256))


def start_log_dedup(run: StreamRun) -> list[StreamingQuery]:
    """Append the first arrival of each log record to the table ``unique_logs``.

    The state store holds only each record's digest and first arrival position, not the full record.
    """
    is_record = col("is_origin").isNull()
    is_first = bool_or("is_origin").over(Window.partitionBy(*ARRIVAL_ORDER))

    def write_first_arrivals(batch: Batch) -> None:
        # Use a window: a join would read the batch twice, and caching the batch takes many times
        # the size of its source files.
        flagged = batch.rows.dropna(subset=ARRIVAL_ORDER).withColumn(
            "is_first", is_first
        )
        batch.write(UNIQUE_LOGS, flagged.where(is_record & col("is_first")))

    records = run.feed.numbered_server_logs()
    hashed = records.withColumn("digest", content_digest())
    first_arrivals = deduplicate_stream(
        hashed, ["digest"], origin=F.min(struct(*ARRIVAL_ORDER))
    )
    combined = stack(
        first_arrivals.select("origin.*", lit(True).alias("is_origin")), records
    )
    configured_run = run.with_settings(_DISABLE_STATE_ROW_TRACKING_CONF)
    return [
        configured_run.each_batch(
            combined, UNIQUE_LOGS.name, write_first_arrivals, "update"
        )
    ]


def log_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the server logs, keeping the first arrival of each record."""
    output = Replay(spark, data_dir, SERVER_LOGS).in_order(start_log_dedup)
    return UNIQUE_LOGS.read(output).drop("event_type")
