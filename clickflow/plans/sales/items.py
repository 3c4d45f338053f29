"""Item revenue ranking and transaction amount outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from clickflow.functions.money import MONEY, finite
from clickflow.operators.joins import skew_join
from clickflow.operators.ranking import compute_lower_medians, with_rank_totals
from clickflow.plans.sales.versions import get_current_transactions
from clickflow.sources.archive import TXN_RECORDS
from clickflow.storage import materialize

_PLAUSIBLE_AMOUNT_LIMIT = 1e12


def rank_items_by_revenue(
    transactions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items by revenue, excluding refunds, and assign ABC classes.

    An item's class depends on the cumulative revenue share of the items ranked above it.
    """
    amount = col("amount")
    item_revenue = (
        transactions.where(col("item_id").isNotNull())
        .where((amount > 0) & (amount < _PLAUSIBLE_AMOUNT_LIMIT))
        .groupBy("item_id")
        .agg(
            count("*").alias("transaction_count"),
            F.sum(amount.cast("decimal(15,2)")).alias("revenue"),
        )
    )
    ranked = with_rank_totals(
        materialize(item_revenue, "item-revenue"),
        by=-col("revenue"),
        identity="item_id",
        items=lit(1),
        revenue=col("revenue"),
    )
    scaled_preceding_revenue = col("revenue_ahead") * 100
    total_revenue = col("revenue_in_all")
    revenue_class = (
        when(
            (col("items_ahead") == 0)
            | (scaled_preceding_revenue < total_revenue * a_percent),
            "A",
        )
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "item_id",
        "transaction_count",
        col("revenue").cast(MONEY),
        (col("items_ahead") + 1).alias("revenue_rank"),
        revenue_class.alias("revenue_class"),
    )


def find_amount_outliers(
    transactions: DataFrame, factor: int = 10, min_sales: int = 5
) -> DataFrame:
    """Return sales whose amount is more than ``factor`` times above or below the item's median."""
    sales = transactions.where(col("item_id").isNotNull() & (finite("amount") > 0))
    sales = materialize(
        sales.select("transaction_id", "customer_id", "item_id", "amount"), "sales"
    )
    medians = compute_lower_medians(sales, ["item_id"], "amount").where(
        col("size") >= min_sales
    )
    amount, median = col("amount"), col("median")
    direction = when(amount > median * factor, "high").when(
        amount * factor < median, "low"
    )
    return (
        skew_join(sales, medians, ["item_id"])
        .select(
            *sales.columns, median.alias("median_amount"), direction.alias("direction")
        )
        .where(col("direction").isNotNull())
    )


def item_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items ranked by revenue, with ABC classes based on cumulative share."""
    return rank_items_by_revenue(
        get_current_transactions(TXN_RECORDS.read(spark, data_dir))
    )


def transaction_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions more than ten times above or below their item's median amount."""
    return find_amount_outliers(
        get_current_transactions(TXN_RECORDS.read(spark, data_dir))
    )
