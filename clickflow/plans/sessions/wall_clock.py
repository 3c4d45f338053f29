"""Processing-time session tracker that expires sessions even when no input arrives.

Uses the same rules and plan as ``tracker``, with a different clock. A raw line's arrival time is
the start of its micro-batch, and a heartbeat stream triggers otherwise empty batches that advance
the clock to wall-clock time. Archived lines keep their original arrival time.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, unix_micros
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.times import timestamp_literal, add_seconds
from clickflow.operators.columns import stack
from clickflow.plans.sessions.tracker import (
    OPEN_SESSIONS,
    SESSION_UPDATES,
    TIMEOUT_SECONDS,
    advance_sessions,
    parse_tracker_lines,
)
from clickflow.sources.archive import LOG_LINES
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch

LIVE_SESSION_UPDATES = AppendTable("live_session_updates", SESSION_UPDATES.schema)

_HEARTBEATS_PER_TIMEOUT = 5


def start_wall_clock_sessions(
    run: StreamRun, timeout_seconds: int = TIMEOUT_SECONDS
) -> list[StreamingQuery]:
    """Append session updates to ``live_session_updates``, using processing-time timeouts.

    With ``drain``, sessions still open at the end remain open until a later run expires them.
    """

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            line_count, now_micros = batch_df.select(
                count("is_event"), unix_micros(F.max("now"))
            ).first()
            is_expired = add_seconds("arrived_at", timeout_seconds) < timestamp_literal(
                now_micros
            )
            # Most heartbeat batches have no input or expired sessions, so skip their writes.
            if (
                line_count
                or not batch.before(OPEN_SESSIONS).where(is_expired).isEmpty()
            ):
                clock = None if line_count and run.archived else now_micros
                advance_sessions(
                    batch,
                    batch_df,
                    LIVE_SESSION_UPDATES,
                    timeout_seconds,
                    run.archived,
                    clock,
                )

    # In a stream this is the batch timestamp, which is checkpointed and stable across retries.
    now = current_timestamp()
    lines = (
        run.feed.lines()
        if run.archived
        else run.feed.lines().withColumn("arrived_at", now)
    )
    stream_df = stack(
        parse_tracker_lines(lines), _read_heartbeat_stream(run.spark)
    ).withColumn("now", now)
    interval = run.trigger_seconds or timeout_seconds / _HEARTBEATS_PER_TIMEOUT
    heartbeat_run = replace(run, trigger_seconds=interval)
    return [
        heartbeat_run.each_batch(stream_df, LIVE_SESSION_UPDATES.name, process_batch)
    ]


def _read_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream of one zero-column row per batch, since Spark skips batches without input."""
    reader = spark.readStream.format("rate-micro-batch")
    return reader.load(rowsPerBatch=1, numPartitions=1).select()


def session_wall_clock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logs and return the live tracker's updates through the last session timeout."""
    replay = Replay(spark, data_dir, LOG_LINES, idle_run=True)
    return LIVE_SESSION_UPDATES.read(replay.in_order(start_wall_clock_sessions))
