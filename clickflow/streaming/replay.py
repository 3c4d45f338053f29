"""Replay an archived table through a streaming job, for backfills or testing on historical data.

The job is the same one that runs in production, and receives exactly the archived rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    least,
    lit,
    regexp_replace,
    unix_seconds,
)

from clickflow.functions.csv_text import CSV_DIALECT
from clickflow.functions.times import DAY, period_number
from clickflow.operators.columns import ensure_parallelism
from clickflow.session import (
    SHUFFLE_PARTITIONS,
    scoped_settings,
    get_shuffle_partitions,
)
from clickflow.sources.archive import ArchivedTable, arrived_before
from clickflow.sources.sales_formats import HEADER_LINE_NO, SALES_HEADER
from clickflow.storage import Folder, scratch_folder
from clickflow.streaming.runs import StreamJob, StreamRun, await_all

LEAST_DELIVERIES = 2

_DELIVERY_COLUMN = "delivery"
_BATCH_BYTES_PER_CORE = 512 * 2**20
_MIN_BYTES_PER_PARTITION = 8 * 2**20
_NO_DATA_BATCHES_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"
# Lets a task write to multiple delivery partitions without sorting its rows first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
# Many jobs cache their micro-batch, and a split is many times larger in the cache than on disk.
_DEFAULT_SPLIT_SIZE = "32m"


@dataclass(frozen=True)
class FileFormat:
    """The file format used to write replayed rows as job input."""

    archived: bool
    write: Callable[[DataFrame, str], None]


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy(_DELIVERY_COLUMN).parquet(path)


def _write_json_lines(lines: DataFrame, path: str) -> None:
    writer = lines.select(_DELIVERY_COLUMN, _replace_line_breaks()).write
    writer.partitionBy(_DELIVERY_COLUMN).text(path, compression="lz4")


def _write_sales_csv(lines: DataFrame, path: str) -> None:
    # An output file combines many archived files under a single header. With quoting disabled,
    # the CSV writer copies lines verbatim and writes the column name as the header.
    data_lines_df = lines.where(col("line_no") != HEADER_LINE_NO)
    writer = data_lines_df.select(
        _DELIVERY_COLUMN, _replace_line_breaks().alias(SALES_HEADER)
    ).write
    writer.partitionBy(_DELIVERY_COLUMN).options(**CSV_DIALECT).csv(
        path,
        header=True,
        quote="",
        escapeQuotes=False,
        emptyValue="",
        sep="\r",
        compression="lz4",
    )


def _replace_line_breaks() -> Column:
    # JSON treats tabs and line breaks alike: whitespace between tokens, invalid inside one.
    return regexp_replace("line_text", r"[\r\n]", "\t")


PARQUET = FileFormat(archived=True, write=_write_parquet)
JSON_LINES = FileFormat(archived=False, write=_write_json_lines)
SALES_CSV = FileFormat(archived=False, write=_write_sales_csv)


@dataclass(frozen=True)
class Replay:
    """Replay an archived table as job input. Each method returns the job's output directory.

    Data the job never streams need not be copied: ``unread`` lists columns to drop, and ``since``
    excludes rows that arrived before that date. With ``idle_run``, ``in_order`` ends with an extra
    run without input, for jobs that react to inactivity.
    """

    spark: SparkSession
    data_dir: str
    table: ArchivedTable
    files: FileFormat = PARQUET
    unread: Sequence[str] = ()
    since: date | None = None
    idle_run: bool = False

    def in_any_order(self, job: StreamJob) -> Folder:
        """Replay for an order-independent job. Parquet is streamed in place, without a copy."""
        options = {"maxBytesPerTrigger": str(self._batch_bytes())}
        if not self.files.archived:
            return replay_deliveries(
                job, ensure_parallelism(self._rows()), lit(0), self.files, options
            )
        location = self.table.location(self.spark, self.data_dir)
        run = _build_drain_run(location, location.path, self.files, options)
        _run_to_completion(job, run)
        return run.output_folder

    def daily(self, job: StreamJob) -> Folder:
        """Replay one delivery per UTC arrival date."""
        day = period_number("arrived_at", DAY)
        return replay_deliveries(
            job, ensure_parallelism(self._rows(), day), day, self.files
        )

    def in_order(self, job: StreamJob, clock: Column | str = "arrived_at") -> Folder:
        """Replay in ascending ``clock`` order, in two or more deliveries depending on table size.

        Rows with the same timestamp share a delivery. Null timestamps go in the first delivery.
        """
        df = self._rows()
        table_bytes = self.table.location(self.spark, self.data_dir).size_in_bytes()
        num_deliveries = max(
            LEAST_DELIVERIES, math.ceil(table_bytes / self._batch_bytes())
        )
        arrival_ts = unix_seconds("arrived_at")
        min_ts, max_ts = (
            bound or 0
            for bound in df.select(F.min(arrival_ts), F.max(arrival_ts)).first()
        )
        bucket = floor(
            (unix_seconds(clock) - min_ts) * num_deliveries / (max_ts - min_ts + 1)
        )
        delivery_id = least(greatest(bucket, lit(0)), lit(num_deliveries - 1))
        return replay_deliveries(
            job, ensure_parallelism(df), delivery_id, self.files, idle_run=self.idle_run
        )

    def _rows(self) -> DataFrame:
        df = self.table.read(self.spark, self.data_dir).drop(*self.unread)
        return df.where(~arrived_before(self.since)) if self.since else df

    def _batch_bytes(self) -> int:
        return _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism


def replay_deliveries(
    job: StreamJob,
    rows: DataFrame,
    delivery_col: Column,
    file_format: FileFormat = PARQUET,
    reader_options: dict[str, str] | None = None,
    idle_run: bool = False,
) -> Folder:
    """Stage ``rows`` and move them to the job's input directory by ascending ``delivery_col``.

    The job drains each delivery and stops, then resumes from its checkpoint for the next, as it
    would on a schedule. Returns the job's output directory.
    """
    spark = rows.sparkSession
    staging_dir = scratch_folder(spark, "waiting")
    input_dir = scratch_folder(spark, "inbox")
    with scoped_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        file_format.write(
            rows.withColumn(_DELIVERY_COLUMN, delivery_col), (staging_dir / "rows").path
        )
    delivery_ids = (staging_dir / "rows").numbers(_DELIVERY_COLUMN)
    run = _build_drain_run(
        staging_dir, input_dir.path, file_format, reader_options or {}
    )
    for delivery_id in delivery_ids:
        (staging_dir / "rows" / f"{_DELIVERY_COLUMN}={delivery_id}").move_to(
            input_dir / str(delivery_id)
        )
        # Results finalized by the watermark are emitted with the next delivery, so only the last
        # delivery needs a no-data micro-batch.
        _run_to_completion(
            job,
            run.with_settings(
                {_NO_DATA_BATCHES_SETTING: str(delivery_id == delivery_ids[-1]).lower()}
            ),
        )
    if idle_run:
        _run_to_completion(job, run)
    input_dir.discard_if_own()
    staging_dir.discard_if_own()
    return run.output_folder


def _run_to_completion(job: StreamJob, run: StreamRun) -> None:
    # The split size comes from the reading session's config, not the streaming query's.
    split_size = run.spark.conf.get(_MAX_PARTITION_BYTES_SETTING, _DEFAULT_SPLIT_SIZE)
    with scoped_settings(run.spark, {_MAX_PARTITION_BYTES_SETTING: split_size}):
        await_all(job(run))


def _build_drain_run(
    dataset_dir: Folder,
    input_path: str,
    file_format: FileFormat,
    reader_options: dict[str, str],
) -> StreamRun:
    spark = dataset_dir.spark
    work_dir = scratch_folder(spark, "replay")
    # Spark never coalesces small partitions in a stateful stream, and each opens a state store.
    partitions_by_size = dataset_dir.size_in_bytes() // _MIN_BYTES_PER_PARTITION
    num_partitions = min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )
    return StreamRun(
        spark,
        input=input_path,
        output=(work_dir / "output").path,
        checkpoint=(work_dir / "checkpoint").path,
        drain=True,
        archived=file_format.archived,
        reader_options=reader_options,
        settings={SHUFFLE_PARTITIONS: str(num_partitions)},
    )
