"""Jobs that build the archive read by the queries. Each uses the archive as its output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickflow.plans.topics.persons import PERSON_TOPIC
from clickflow.sources import archive
from clickflow.sources.sales_formats import read_customer_list
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import Table


def start_log_archive(run: StreamRun) -> list[StreamingQuery]:
    """Archive a directory of JSON logs, raw in ``log_lines`` and parsed in ``server_logs``."""
    return [
        _start_append_stream(run, run.feed.numbered_lines(), archive.LOG_LINES),
        _start_append_stream(run, run.feed.numbered_server_logs(), archive.SERVER_LOGS),
    ]


def start_sales_archive(run: StreamRun) -> list[StreamingQuery]:
    """Archive a directory of CSV sales, raw in ``txn_lines`` and parsed in ``txn_records``."""
    return [
        _start_append_stream(run, run.feed.numbered_lines(), archive.TXN_LINES),
        _start_append_stream(
            run, run.feed.numbered_transactions(), archive.TXN_RECORDS
        ),
    ]


def start_topic_archive(
    run: StreamRun, topic: str = PERSON_TOPIC
) -> list[StreamingQuery]:
    """Archive the messages of a topic in ``topic_messages``."""
    return [_start_append_stream(run, run.feed.topic(topic), archive.TOPIC_MESSAGES)]


def load_customer_list(spark: SparkSession, customers: str, output: str) -> None:
    """Archive the CSV customer list as ``customer_names``, which must not exist yet."""
    location = archive.CUSTOMER_NAMES.location(spark, output)
    read_customer_list(spark, customers).write.parquet(location.path)


def _start_append_stream(
    run: StreamRun, df: DataFrame, table: archive.ArchivedTable
) -> StreamingQuery:
    return run.append(df, Table(table.stored_name, table.schema))
