"""Start streaming queries and await their termination."""

from __future__ import annotations

import signal
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickflow.session import (
    PARQUET_DEFAULTS,
    SHUFFLE_PARTITIONS,
    scoped_settings,
    get_shuffle_partitions,
)
from clickflow.sources.feeds import Feed
from clickflow.storage import Folder, scratch_scope
from clickflow.streaming.tables import AppendTable, Batch, KeyedTable, Table

# Applied unless overridden in the session config.
_STREAM_DEFAULTS = {
    # Store state on disk rather than on the heap, and upload only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge events into sessions before the shuffle to reduce skew from high-volume customers.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    **PARQUET_DEFAULTS,
}

# On local paths, Spark's default checkpoint manager spawns several processes per committed file.
_LOCAL_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamRun:
    """Input, output, checkpoint and trigger configuration for a streaming job.

    A job runs until stopped or, with ``drain``, until it has read all input available at startup.
    Restarting with the same locations resumes from the checkpoint. ``output`` and ``checkpoint``
    must stay paired and belong to a single job; each query has its own subdirectory in both.
    """

    spark: SparkSession
    input: str
    output: str
    checkpoint: str
    drain: bool = False
    archived: bool = False
    trigger_seconds: float = 0
    reader_options: Mapping[str, str] = field(default_factory=dict)
    settings: Mapping[str, str] = field(default_factory=dict)

    @property
    def feed(self) -> Feed:
        return Feed(self.spark, self.input, self.archived, self.reader_options)

    @property
    def output_folder(self) -> Folder:
        return Folder(self.spark, self.output)

    def with_settings(self, settings: Mapping[str, str]) -> StreamRun:
        """Return a copy of this run with additional Spark settings for its queries."""
        return replace(self, settings={**self.settings, **settings})

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append each finalized row of the stream to ``table`` exactly once.

        A stream with a watermark requires an ``AppendTable``. Spark's file sink skips an already
        committed batch without executing it, which loses that batch's watermark progress.
        """
        if isinstance(table, AppendTable):
            return self._write_batches(df, table, "append")
        path = (self.output_folder / table.name).path
        writer = (
            df.select(*table.columns).writeStream.format("parquet").option("path", path)
        )
        return self._start(writer.partitionBy(*table.partition_by), table.name)

    def update(self, df: DataFrame, table: AppendTable | KeyedTable) -> StreamingQuery:
        """Write each micro-batch's updated rows, either as a changelog or as upserts by key."""
        return self._write_batches(df, table, "update")

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[Batch], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. Spark cannot prune columns; keep ``df`` narrow."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(
                    Batch(
                        batch_df, batch_id, Folder(batch_df.sparkSession, self.output)
                    )
                )

        return self._start(
            df.writeStream.outputMode(mode).foreachBatch(handle_batch), name
        )

    def _write_batches(
        self, df: DataFrame, table: AppendTable | KeyedTable, mode: str
    ) -> StreamingQuery:
        def write_batch(batch: Batch) -> None:
            batch.write(table, batch.rows)

        return self.each_batch(df.select(*table.columns), table.name, write_batch, mode)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        if self.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.trigger_seconds:.3f} seconds"
            )
        checkpoint = self._paired_checkpoint(name)
        with scoped_settings(self.spark, self._query_settings(checkpoint)):
            return writer.start(
                queryName=checkpoint.path, checkpointLocation=checkpoint.path
            )

    def _paired_checkpoint(self, name: str) -> Folder:
        """Validate the checkpoint/output pairing, then get or create the checkpoint directory.

        With a fresh checkpoint, an existing output would treat new batches as already committed.
        """
        checkpoint = Folder(self.spark, self.checkpoint) / name
        marker = self.output_folder / "_queries" / name
        if marker.exists() and not checkpoint.exists():
            raise ValueError(
                f"{self.output} was written with another checkpoint folder"
            )
        if not marker.exists() and checkpoint.names():
            raise ValueError(f"{self.checkpoint} belongs to another output folder")
        checkpoint.make()
        marker.make()
        return checkpoint

    def _query_settings(self, checkpoint: Folder) -> dict[str, str]:
        defaults = _STREAM_DEFAULTS | (
            _LOCAL_CHECKPOINT_DEFAULTS if checkpoint.is_local() else {}
        )
        resolved = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        return {
            **resolved,
            SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark)),
            **self.settings,
        }


StreamJob = Callable[[StreamRun], list[StreamingQuery]]


def await_all(
    queries: Sequence[StreamingQuery], until: Callable[[], bool] = lambda: False
) -> None:
    """Wait for all queries to terminate or for ``until`` to return true, then stop them all.

    Any query failure is raised immediately, without waiting for earlier queries to terminate.
    """
    active_queries = list(queries)
    try:
        while active_queries and not until():
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


@contextmanager
def stop_requests() -> Iterator[Callable[[], bool]]:
    """Trap SIGINT and SIGTERM inside the block, yielding a stop predicate for ``await_all``."""
    stop_event = Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event.is_set
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
