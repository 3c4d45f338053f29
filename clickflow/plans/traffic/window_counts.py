"""Event counts per five-second window, as a watermarked stream and as a batch backfill."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.times import EPOCH
from clickflow.operators.columns import share_via_shuffle, stack
from clickflow.plans.logs.validation import UNTIMED_LINES
from clickflow.sources.archive import LOG_LINES, SERVER_LOGS
from clickflow.sources.events import timed_events
from clickflow.sources.log_formats import decode_timed_lines
from clickflow.storage import Folder, cached, scratch_folder
from clickflow.streaming.replay import JSON_LINES, Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, SnapshotTable
from clickflow.streaming.watermarks import aggregate_with_watermark

# Window duration, and the watermark delay relative to the latest event time.
WINDOW_SECONDS = 5
WATERMARK_SECONDS = 5

_WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp, window_end timestamp, event_count bigint"
)
CLOSED_WINDOWS = AppendTable("closed_windows", _WINDOW_COUNTS_SCHEMA)
RECOUNTED_WINDOWS = SnapshotTable("recounted_windows", _WINDOW_COUNTS_SCHEMA)

# By default, Spark drops late rows using the previous batch's watermark, so lateness would
# depend on whether a no-data batch happened to run between two deliveries.
_CURRENT_WATERMARK_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def count_per_window(
    events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Count events per epoch-aligned tumbling window in a batch or streaming DataFrame."""
    return (
        events.groupBy(window("event_time", f"{window_seconds} seconds"))
        .count()
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            col("count").alias("event_count"),
        )
    )


def start_window_counts(
    run: StreamRun,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_SECONDS,
    earliest: date = EPOCH,
) -> list[StreamingQuery]:
    """Append each window to the ``closed_windows`` table once the watermark has passed its end.

    Late events for closed windows are dropped; lines with no valid time go to ``untimed_lines``.
    ``earliest`` sets the initial watermark date if it is before the epoch.
    """
    has_time = col("event_time").isNotNull()
    is_window = col("event_count").isNotNull()

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as rows:
            windows = rows.where(is_window)
            untimed = rows.where(~is_window).select("untimed.*")
            batch.write_all((CLOSED_WINDOWS, windows), (UNTIMED_LINES, untimed))

    untimed = when(~has_time, struct(*UNTIMED_LINES.columns)).alias("untimed")
    lines = share_via_shuffle(
        decode_timed_lines(run.feed.lines()).select("event_time", untimed)
    )
    count_events = partial(count_per_window, window_seconds=window_seconds)
    counts = aggregate_with_watermark(
        lines.where(has_time), count_events, delay_seconds, earliest, window_seconds
    )
    combined = stack(counts, lines.where(~has_time).select("untimed"))
    return [
        run.with_settings(_CURRENT_WATERMARK_CONF).each_batch(
            combined, CLOSED_WINDOWS.name, write_batch
        )
    ]


def load_window_recount(spark: SparkSession, data_dir: str, output: str) -> None:
    """Overwrite the ``recounted_windows`` table with window counts of all archived events."""
    counts = count_per_window(timed_events(SERVER_LOGS.read(spark, data_dir)))
    RECOUNTED_WINDOWS.replace(Folder(spark, output), counts)


def events_per_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs in daily batches and return counts for the closed five-second windows."""
    replay = Replay(spark, data_dir, LOG_LINES, JSON_LINES)
    return CLOSED_WINDOWS.read(
        replay.daily(partial(start_window_counts, earliest=date.min))
    )


def events_per_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill five-second counts, including the late events and open windows the stream omits."""
    output = scratch_folder(spark, "window-recount")
    load_window_recount(spark, data_dir, output.path)
    return RECOUNTED_WINDOWS.read(output)
