"""Builders for small test archives and streaming input directories. All data is synthetic."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickflow import Folder, StreamRun, await_all
from clickflow.streaming.tables import Table
from tests.comparing import sorted_rows

START = datetime(2024, 3, 1)

_STRING = pa.string()
_TIMESTAMP = pa.timestamp("us", "UTC")
_INGESTION_FIELDS = {
    "file_id": pa.int64(),
    "line_no": pa.int32(),
    "arrived_at": _TIMESTAMP,
}
_PRODUCT_EVENT = pa.struct({"product_id": _STRING, "price": pa.float64()})
_PURCHASE = pa.list_(
    pa.struct({"product_id": _STRING, "price": _STRING, "quantity": _STRING})
)
_EVENT = pa.struct(
    {
        "product_view": _PRODUCT_EVENT,
        "add_to_cart": _PRODUCT_EVENT,
        "purchase": _PURCHASE,
    }
)
_SCHEMAS = {
    "server_logs": {
        **_INGESTION_FIELDS,
        "time_text": _STRING,
        "customer_id": _STRING,
        "event_type": _EVENT,
        "event_source": _STRING,
    },
    "log_lines": {**_INGESTION_FIELDS, "line_text": _STRING},
    "txn_records": {
        **_INGESTION_FIELDS,
        "transaction_id": pa.int64(),
        "customer_id": _STRING,
        "item_id": pa.int64(),
        "amount": pa.float64(),
    },
    "txn_lines": {**_INGESTION_FIELDS, "line_text": _STRING},
    "customer_names": {"customer_id": _STRING, "customer_name": _STRING},
    "topic_messages": {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "topic": _STRING,
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_time": _TIMESTAMP,
        "msg_time_type": pa.int32(),
    },
}


def at(second: float) -> datetime:
    return START + timedelta(seconds=second)


def time_text(second: int) -> str:
    timestamp = at(second)
    return f"{timestamp.day:02}:{timestamp.month:02}:{timestamp.year:04} {timestamp.hour}:{timestamp:%M:%S}"


def make_log_row(
    customer_id: str | None,
    second: int,
    *,
    view: str | None = None,
    add: str | None = None,
    buy: list[str] | None = None,
    price: float | None = 1.0,
    source: str | None = "web",
    arrived: float | None = None,
) -> dict:
    """Build a server log row. The arrival time defaults to the event time."""
    purchase = [
        {"product_id": product_id, "price": str(price), "quantity": "1"}
        for product_id in buy or []
    ]
    return {
        "arrived_at": at(second if arrived is None else arrived),
        "time_text": time_text(second),
        "customer_id": customer_id,
        "event_type": {
            "product_view": view and {"product_id": view, "price": price},
            "add_to_cart": add and {"product_id": add, "price": price},
            "purchase": None if buy is None else purchase,
        },
        "event_source": source,
    }


def make_log_line(
    customer_id: str | None, second: int, source: str = "web", **event_type: object
) -> str:
    """Build a raw JSON log line. Extra keyword arguments become the ``EventType`` fields."""
    record = {
        "timestamp": time_text(second),
        "CustomerId": customer_id,
        "Source": source,
    }
    return json.dumps({**record, "EventType": event_type})


def write_archive(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables, empty unless provided. Rows default to consecutive lines of one file."""
    for name, schema in _SCHEMAS.items():
        numbered_rows = enumerate(tables.get(name, []), start=1)
        rows = [
            {"file_id": 1, "line_no": n, "arrived_at": START, **row}
            for n, row in numbered_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class StreamHarness:
    """Input, output and checkpoint directories for testing one file-based streaming job."""

    def __init__(self, spark: SparkSession, base_dir: Path) -> None:
        self.spark = spark
        self.input = base_dir / "input"
        self.checkpoint = base_dir / "checkpoint"
        self.output = Folder(spark, str(base_dir / "output"))
        self.input.mkdir()

    def drop(self, filename: str, lines: list[str], arrived: int = 0) -> None:
        path = self.input / filename
        path.write_text("\n".join(lines), encoding="utf-8")
        mtime = at(arrived).replace(tzinfo=timezone.utc).timestamp()
        os.utime(path, (mtime, mtime))

    def run(self, drain: bool = True, **reader_options: str) -> StreamRun:
        paths = str(self.input), self.output.path, str(self.checkpoint)
        return StreamRun(self.spark, *paths, drain=drain, reader_options=reader_options)

    def drain(self, job, **job_kwargs: object) -> list[StreamingQuery]:
        queries = job(self.run(), **job_kwargs)
        await_all(queries)
        return queries

    def rows(self, table: Table) -> list[tuple]:
        return sorted_rows(table.read(self.output))
