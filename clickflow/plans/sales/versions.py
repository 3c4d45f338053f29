"""Versioning of transactions restated by later files. The latest version by arrival is current."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.columns import alias_columns
from clickflow.operators.ordered import OrderedGroups, Lag, running_count
from clickflow.sources.archive import ARRIVAL_ORDER, TXN_RECORDS
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, MergedTable

_VALUE_COLUMNS = ("customer_id", "item_id", "amount")

TRANSACTION_VERSION_TYPE = (
    "struct<arrived_at timestamp, file_id bigint, line_no int,"
    " customer_id string, item_id bigint, amount double>"
)
TRANSACTIONS = MergedTable(
    "transactions",
    "transaction_id bigint, first_arrival timestamp, versions bigint,"
    f" current {TRANSACTION_VERSION_TYPE}",
    keys=["transaction_id"],
    merge={"first_arrival": F.min, "versions": F.sum, "current": F.max},
)
UNIDENTIFIED_TRANSACTIONS = AppendTable("unidentified_transactions", TXN_RECORDS.schema)


def _drop_null_transaction_ids(records: DataFrame) -> DataFrame:
    return records.where(col("transaction_id").isNotNull())


def summarize_versions(records: DataFrame, **aggregates: Column) -> DataFrame:
    """Return each transaction's first arrival time, version count and ``current`` version."""
    return (
        _drop_null_transaction_ids(records)
        .groupBy("transaction_id")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            count("*").alias("versions"),
            F.max(struct(*ARRIVAL_ORDER, *_VALUE_COLUMNS)).alias("current"),
            *alias_columns(aggregates),
        )
    )


def flatten_current(summaries: DataFrame) -> DataFrame:
    return summaries.select(
        "transaction_id",
        *(col("current")[name].alias(name) for name in _VALUE_COLUMNS),
        "first_arrival",
        col("current.arrived_at").alias("last_arrival"),
        "versions",
    )


def get_current_transactions(records: DataFrame) -> DataFrame:
    """Return the latest version of each transaction. Its nulls overwrite earlier values."""
    return flatten_current(summarize_versions(records))


def find_restatements(records: DataFrame) -> DataFrame:
    """Return every version that differs from the previous one, with the old and new values."""
    new_values = struct(*_VALUE_COLUMNS)
    versions = OrderedGroups.of(
        _drop_null_transaction_ids(records), ["transaction_id"], ARRIVAL_ORDER
    ).annotate(version_no=running_count(), old=Lag(new_values))
    values_by_prefix = {"old": col("old"), "new": new_values}
    return (
        versions.where(col("old") != new_values)
        .rows()
        .select(
            "transaction_id",
            "version_no",
            col("arrived_at").alias("changed_at"),
            *(
                row[name].alias(f"{prefix}_{name}")
                for name in _VALUE_COLUMNS
                for prefix, row in values_by_prefix.items()
            ),
        )
    )


def start_transaction_upsert(run: StreamRun) -> list[StreamingQuery]:
    """Upsert records into ``transactions``, keeping one row per transaction.

    Rows without an id go to ``unidentified_transactions``.
    """

    def upsert(batch: Batch) -> None:
        with cached(batch.rows) as records:
            batch.write_all(
                (TRANSACTIONS, summarize_versions(records)),
                (
                    UNIDENTIFIED_TRANSACTIONS,
                    records.where(col("transaction_id").isNull()),
                ),
            )

    return [run.each_batch(run.feed.numbered_transactions(), TRANSACTIONS.name, upsert)]


def transaction_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's current row, with its version count and arrival times."""
    output = Replay(spark, data_dir, TXN_RECORDS).in_any_order(start_transaction_upsert)
    return flatten_current(TRANSACTIONS.read(output))


def transaction_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change a later record makes to a transaction's customer, item or amount."""
    return find_restatements(TXN_RECORDS.read(spark, data_dir))
