"""Streaming progress logging, especially for late rows that a watermark silently drops."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

log = logging.getLogger(__name__)

_FINAL_REPORT_TIMEOUT_SECONDS = 5


def late_rows(progress: StreamingQueryProgress) -> int:
    """Count the late rows dropped in a batch. Aggregations count them after merging by key."""
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def count_state_rows(progress: StreamingQueryProgress) -> int:
    """Count the rows in Spark's state store after a batch."""
    return sum(operator.numRowsTotal for operator in progress.stateOperators)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log one line per micro-batch for queries that start and terminate inside the block."""
    listener = _ProgressLoggingListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # A query's final listener events arrive shortly after it terminates.
        for termination_event in list(listener.ended.values()):
            termination_event.wait(_FINAL_REPORT_TIMEOUT_SECONDS)
        spark.streams.removeListener(listener)


class _ProgressLoggingListener(StreamingQueryListener):
    def __init__(self) -> None:
        self.ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        log.info("%s: started as %s", event.name, event.runId)
        self.ended[event.runId] = Event()

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        log.info(
            "%s: batch %d read %d rows in %d ms; %d in state, %d dropped as late",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            count_state_rows(progress),
            late_rows(progress),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        log.info("%s: %s", event.runId, "failed" if event.exception else "ended")
        self.ended.get(event.runId, Event()).set()
