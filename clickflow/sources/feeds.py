"""Streaming sources for watched directories and Kafka topics.

A feed is either raw, in its producer's format, or archived as Parquet. Both expose the same
columns, so every job runs on either.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, trim, when, xxhash64
from pyspark.sql.streaming import DataStreamReader

from clickflow.operators.columns import with_computed_once
from clickflow.sources import archive
from clickflow.sources.log_formats import decode_server_logs
from clickflow.sources.sales_formats import (
    HEADER_LINE_NO,
    read_customer_list,
    split_sales_line,
    cast_transaction_fields,
)
from clickflow.storage import Folder

# Maps Kafka connector column names to archive column names.
_KAFKA_COLUMNS = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
}


@dataclass(frozen=True)
class Feed:
    """A source directory or Kafka broker list. ``options`` are passed to Spark's stream reader."""

    spark: SparkSession
    location: str
    archived: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def lines(self) -> DataFrame:
        """Stream ``line_text`` and ``arrived_at`` (the modification time for raw files)."""
        lines_df = self._parquet(archive.LOG_LINES) if self.archived else self._text()
        return lines_df.select("arrived_at", "line_text")

    def numbered_lines(self) -> DataFrame:
        """Stream lines with ``file_id`` and ``line_no``.

        Spark reads a large raw file in splits. Each split is treated as a separate file, with IDs
        ordered by split offset.
        """
        return (
            self._parquet(archive.LOG_LINES)
            if self.archived
            else _add_line_numbers(self._text())
        )

    def server_logs(self) -> DataFrame:
        """Stream log records with ``arrived_at`` and all event types decoded."""
        if self.archived:
            return self.numbered_server_logs().drop("file_id", "line_no")
        return decode_server_logs(self.lines()).drop("line_text")

    def numbered_server_logs(self) -> DataFrame:
        """Stream log records with file ID and line number as unique key and time tiebreaker."""
        if self.archived:
            return self._parquet(archive.SERVER_LOGS)
        return decode_server_logs(self.numbered_lines()).drop("line_text")

    def transactions(self) -> DataFrame:
        """Stream the four typed sales fields, skipping headers and blank lines."""
        if self.archived:
            return self._parquet(archive.TXN_RECORDS).drop(*archive.ARRIVAL_ORDER)
        # Use the CSV reader only to drop headers and blank lines. Splitting a line with too many
        # fields would fail the stream permanently, so use a delimiter that no line can contain.
        reader = (
            self._files()
            .options(header=True, sep="\r", quote="")
            .schema("line_text string")
        )
        return _with_sales_fields(reader.csv(self.location))

    def numbered_transactions(self) -> DataFrame:
        """Stream transactions with file ID, line number and arrival time to order restatements."""
        if self.archived:
            return self._parquet(archive.TXN_RECORDS)
        data_lines_df = self.numbered_lines().where(
            (col("line_no") != HEADER_LINE_NO) & (trim("line_text") != "")
        )
        return _with_sales_fields(data_lines_df, "file_id", "line_no", "arrived_at")

    def customer_list(self, path: str) -> DataFrame:
        """Read the static customer list: CSV for a raw feed, Parquet for an archived one."""
        if self.archived:
            return archive.CUSTOMER_NAMES.read_at(self.spark, path)
        return read_customer_list(self.spark, path)

    def topic(self, name: str) -> DataFrame:
        """Stream the messages of one topic, starting from the earliest offset."""
        if self.archived:
            return self._parquet(archive.TOPIC_MESSAGES).where(col("topic") == name)
        reader = self.spark.readStream.format("kafka").options(
            **self.kafka_options(name)
        )
        return from_kafka_columns(reader.load())

    def kafka_options(self, topic: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.location,
            "subscribe": topic,
            "startingOffsets": "earliest",
            **self.options,
        }

    def _files(self) -> DataStreamReader:
        return self.spark.readStream.option("recursiveFileLookup", True).options(
            **self.options
        )

    def _parquet(self, table: archive.ArchivedTable) -> DataFrame:
        path = self.location
        if Folder(self.spark, path).is_file():
            # The file stream source rejects a single file path, but accepts a glob that matches it.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        return self._files().schema(table.schema).parquet(path)

    def _text(self) -> DataFrame:
        """Stream raw lines with their split's initial ``line_no``.

        Only the first split of a file starts at the header's line number.
        """
        split_offset = col("_metadata.file_block_start")
        lines_df = self._files().text(self.location)
        return lines_df.select(
            (shiftright(xxhash64("_metadata.file_path"), 1) + split_offset).alias(
                "file_id"
            ),
            when(split_offset == 0, HEADER_LINE_NO)
            .otherwise(HEADER_LINE_NO + 1)
            .alias("line_no"),
            col("_metadata.file_modification_time").alias("arrived_at"),
            col("value").alias("line_text"),
        )


def _with_sales_fields(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    parsed_df = with_computed_once(
        lines_df, "fields", split_sales_line(col("line_text"))
    )
    return parsed_df.select(*passthrough_cols, *cast_transaction_fields(col("fields")))


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Increment ``line_no`` within each file, which no Spark expression can do on a stream."""

    def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_file_id, lines_read = None, 0
        for batch in filter(len, batches):
            file_ids = batch["file_id"].to_numpy()
            indices = np.arange(len(batch))
            is_file_start = np.append(
                file_ids[0] != last_file_id, file_ids[1:] != file_ids[:-1]
            )
            line_offsets = indices - np.maximum.accumulate(
                np.where(is_file_start, indices, -lines_read)
            )
            last_file_id = file_ids[-1]
            lines_read = line_offsets[-1] + 1
            line_numbers = pa.array(
                batch["line_no"].to_numpy() + line_offsets, pa.int32()
            )
            yield batch.set_column(
                batch.column_names.index("line_no"), "line_no", line_numbers
            )

    return lines_df.mapInArrow(number_lines, archive.LOG_LINES.schema)


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the archived topic schema."""
    return kafka_df.select(
        *(col(source).alias(target) for source, target in _KAFKA_COLUMNS.items())
    )
