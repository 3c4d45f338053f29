"""Customer-level profiles built from the customer list, server logs and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    unix_seconds,
    when,
)

from clickflow.functions.branches import is_add, is_purchase, purchase_list
from clickflow.functions.money import MONEY, finite_sum, usable_lines, total_amount
from clickflow.functions.times import parse_event_time
from clickflow.operators.ranking import with_rank_totals
from clickflow.plans.sales.versions import get_current_transactions
from clickflow.sources.archive import CUSTOMER_NAMES, SERVER_LOGS, TXN_RECORDS
from clickflow.sources.events import customer_events
from clickflow.sources.sales_formats import deduplicate_customers
from clickflow.storage import materialize

# Customer IDs in the logs are the customer list IDs with this suffix appended.
LOG_ID_SUFFIX = "_CId"


def build_customer_profiles(
    customers: DataFrame, logs: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return activity and sales totals for every listed customer, aggregating before the joins."""
    activity = logs.groupBy(col("customer_id").alias("log_id")).agg(
        count("*").alias("log_events"),
        F.max(parse_event_time("time_text")).alias("last_seen"),
        count_if(is_add()).alias("cart_items"),
    )
    sales = transactions.groupBy("customer_id").agg(
        count("*").alias("transaction_count"),
        F.round(finite_sum("amount"), 2).alias("total_amount"),
    )
    return (
        deduplicate_customers(customers)
        .join(sales, "customer_id", "left")
        .join(
            activity, concat("customer_id", lit(LOG_ID_SUFFIX)) == col("log_id"), "left"
        )
        .fillna(0, ["log_events", "cart_items", "transaction_count", "total_amount"])
        .select(
            "customer_id",
            "customer_name",
            "log_events",
            "last_seen",
            "cart_items",
            "transaction_count",
            "total_amount",
        )
    )


def compute_rfm_scores(logs: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend (RFM) from 1 to ``num_buckets``.

    Each score is based on the fraction of buyers with a strictly lower value.
    """
    buyers = (
        customer_events(logs.where(is_purchase()))
        .groupBy("customer_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            count("*").alias("purchases"),
            F.sum(total_amount(usable_lines(purchase_list()))).alias("spend"),
        )
    )
    metrics = {
        "recency_score": unix_seconds("last_purchase"),
        "frequency_score": col("purchases"),
        "spend_score": col("spend"),
    }
    # Unpivot to one row per buyer and metric so that all three rankings share a single sort.
    metric_cols = [value.cast(MONEY).alias(name) for name, value in metrics.items()]
    unpivoted = materialize(buyers, "buyers").unpivot(
        buyers.columns, metric_cols, "score", "value"
    )
    ranked = with_rank_totals(
        unpivoted,
        by=col("value"),
        identity="customer_id",
        within=["score"],
        buyers=lit(1),
    )
    bucket = expr(f"int(1 + {num_buckets} * buyers_ahead div buyers_in_all)")
    return ranked.groupBy(*buyers.columns).agg(
        *(F.max(when(col("score") == name, bucket)).alias(name) for name in metrics)
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed customer's name, log activity, cart adds and sales."""
    return build_customer_profiles(
        CUSTOMER_NAMES.read(spark, data_dir),
        SERVER_LOGS.read(spark, data_dir),
        get_current_transactions(TXN_RECORDS.read(spark, data_dir)),
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and spend scores from 1 to 5 for every buyer."""
    return compute_rfm_scores(SERVER_LOGS.read(spark, data_dir))
