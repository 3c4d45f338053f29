"""Schemas and readers for the archive, a directory with one Parquet table per feed.

Archived files have one row per line. ``file_id`` and ``line_no`` identify the line, and
``arrived_at`` records when it became visible. All other columns contain raw data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from clickflow.functions.times import EPOCH, utc_midnight, utc_date
from clickflow.storage import Folder

ARRIVAL_ORDER = ("arrived_at", "file_id", "line_no")

LINE_METADATA_SCHEMA = "file_id bigint, line_no int, arrived_at timestamp"
EVENT_TYPE = """struct<
    product_view struct<product_id string, price double>,
    add_to_cart struct<product_id string, price double>,
    purchase array<struct<product_id string, price string, quantity string>>>"""
TRANSACTION_SCHEMA = (
    "transaction_id bigint, customer_id string, item_id bigint, amount double"
)


@dataclass(frozen=True)
class ArchivedTable:
    name: str
    schema: str

    @property
    def stored_name(self) -> str:
        """The table's file or directory name in the archive."""
        return f"{self.name}.parquet"

    def location(self, spark: SparkSession, data_dir: str) -> Folder:
        return Folder(spark, str(data_dir)) / self.stored_name

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read_at(spark, self.location(spark, data_dir).path)

    def read_at(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(path)


LOG_LINES = ArchivedTable("log_lines", f"{LINE_METADATA_SCHEMA}, line_text string")
SERVER_LOGS = ArchivedTable(
    "server_logs",
    f"{LINE_METADATA_SCHEMA}, time_text string, customer_id string, event_type {EVENT_TYPE},"
    " event_source string",
)
TXN_LINES = ArchivedTable("txn_lines", f"{LINE_METADATA_SCHEMA}, line_text string")
TXN_RECORDS = ArchivedTable(
    "txn_records", f"{LINE_METADATA_SCHEMA}, {TRANSACTION_SCHEMA}"
)
CUSTOMER_NAMES = ArchivedTable(
    "customer_names", "customer_id string, customer_name string"
)
TOPIC_MESSAGES = ArchivedTable(
    "topic_messages",
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint,"
    " msg_time timestamp, msg_time_type int",
)


def last_arrival(df: DataFrame) -> int | None:
    """Return the latest ``arrived_at`` in microseconds since the epoch."""
    return df.select(unix_micros(F.max("arrived_at"))).first()[0]


def get_last_arrival_day(df: DataFrame) -> date:
    """Return the UTC date of the latest ``arrived_at``, or the epoch date if ``df`` is empty."""
    return df.select(utc_date(F.max("arrived_at"))).first()[0] or EPOCH


def arrived_before(day: date) -> Column:
    return col("arrived_at") < utc_midnight(day)


def arrived_on(day: date) -> Column:
    return ~arrived_before(day) & arrived_before(day + timedelta(days=1))
