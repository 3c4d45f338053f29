"""Running spend per customer in the customer list, with retractions for restated transactions.

Each micro-batch retracts the previous version of every updated transaction and adds the current
one. Current versions come from Spark's state store, along with each transaction's arrival days. A
new transaction therefore needs no lookup, and a restated one reads only those day partitions.
Otherwise, a batch reads one balance and one name per customer, regardless of history size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.money import finite
from clickflow.functions.times import DAY, period_number
from clickflow.operators.columns import stack
from clickflow.plans.sales.enrichment import current_customers
from clickflow.plans.sales.versions import TRANSACTION_VERSION_TYPE, summarize_versions
from clickflow.sources.archive import CUSTOMER_NAMES, TXN_RECORDS
from clickflow.sources.sales_formats import deduplicate_customers
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import (
    DELETED,
    AppendTable,
    Batch,
    KeyedTable,
    MergedTable,
    build_day_filter,
)

CUSTOMER_SPEND = KeyedTable(
    "customer_spend",
    "customer_id string, customer_name string, transaction_count bigint, total_amount double",
    keys=["customer_id"],
)

# Amounts are summed as decimals so retractions leave no rounding error. Amounts too large for the
# decimal type are summed separately, so they cannot cause precision loss in the others.
_AMOUNT_DECIMAL_TYPE = "decimal(38,10)"
_DECIMAL_AMOUNT_LIMIT = 1e18
_BALANCE_COLUMNS = ("transaction_count", "exact_amount", "huge_amount")

BALANCES = MergedTable(
    "balances",
    f"customer_id string, transaction_count bigint, exact_amount {_AMOUNT_DECIMAL_TYPE}, huge_amount double",
    keys=["customer_id"],
    merge=dict.fromkeys(_BALANCE_COLUMNS, F.sum),
)
BOOKED_VERSIONS = AppendTable(
    "booked_versions",
    f"transaction_id bigint, current {TRANSACTION_VERSION_TYPE}, day bigint",
    partition_by=["day"],
)


def start_customer_spend(run: StreamRun, customers: str) -> list[StreamingQuery]:
    """Upsert changed customers into ``customer_spend``, and delete those left with no sales.

    ``customers`` is the customer list path: CSV for raw input, Parquet for archived input.
    """

    def upsert_spend(batch: Batch) -> None:
        _update_balances(batch)
        changed_customers = batch.written(BALANCES.changes).select("customer_id")
        total_amount = F.round("exact_amount", 2).cast("double") + col("huge_amount")
        spend = batch.after(BALANCES, matching=changed_customers).withColumns(
            {"total_amount": total_amount, DELETED: col("transaction_count") == 0}
        )
        customer_names = deduplicate_customers(current_customers(run, batch, customers))
        batch.write(CUSTOMER_SPEND, spend.join(customer_names, "customer_id"))

    arrival_days = collect_set(period_number("arrived_at", DAY))
    transactions = summarize_versions(
        run.feed.numbered_transactions(), days=arrival_days
    )
    return [
        run.each_batch(
            transactions.drop("first_arrival"),
            CUSTOMER_SPEND.name,
            upsert_spend,
            "update",
        )
    ]


def _update_balances(batch: Batch) -> None:
    """Update balances by retracting the last applied versions and adding the current ones."""
    with cached(batch.rows) as current_versions:
        restated = current_versions.where(col("versions") > 1)
        stored_versions = batch.before(BOOKED_VERSIONS).where(
            build_day_filter(restated, "days")
        )
        matched_versions = stored_versions.join(restated, "transaction_id", "semi")
        previous_versions = matched_versions.groupBy("transaction_id").agg(
            F.max("current").alias("current")
        )
        deltas = stack(
            _to_balance_deltas(previous_versions, sign=-1),
            _to_balance_deltas(current_versions, sign=1),
        )
        net_deltas = deltas.groupBy("customer_id").agg(
            *(F.sum(name).alias(name) for name in _BALANCE_COLUMNS)
        )
        versions_with_day = current_versions.withColumn(
            "day", period_number("current.arrived_at", DAY)
        )
        batch.write_all((BALANCES, net_deltas), (BOOKED_VERSIONS, versions_with_day))


def _to_balance_deltas(transactions: DataFrame, sign: int) -> DataFrame:
    amount = coalesce(finite("current.amount"), lit(0.0)) * sign
    fits_decimal = F.abs(amount) < _DECIMAL_AMOUNT_LIMIT
    return transactions.where(col("current.customer_id").isNotNull()).select(
        "current.customer_id",
        lit(sign).alias("transaction_count"),
        when(fits_decimal, amount)
        .otherwise(0)
        .cast(_AMOUNT_DECIMAL_TYPE)
        .alias("exact_amount"),
        when(fits_decimal, 0).otherwise(amount).alias("huge_amount"),
    )


def customer_spend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total amount of current transactions for each listed customer."""
    customers = CUSTOMER_NAMES.location(spark, data_dir).path
    output = Replay(spark, data_dir, TXN_RECORDS).in_any_order(
        lambda run: start_customer_spend(run, customers)
    )
    return CUSTOMER_SPEND.read(output)
