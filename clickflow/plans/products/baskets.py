"""Market basket analysis. A basket is the set of products in one purchase, with no size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, desc, get, lit, size

from clickflow.functions.branches import purchased_products
from clickflow.operators.graphs import symmetrize_edges, connected_components
from clickflow.operators.itemsets import Baskets
from clickflow.operators.joins import skew_join
from clickflow.operators.ranking import top_n_per_group
from clickflow.sources.archive import SERVER_LOGS
from clickflow.storage import materialize


def extract_baskets(logs: DataFrame) -> Baskets:
    return Baskets.of(logs.select(purchased_products().alias("items")))


def rank_co_purchased_products(
    baskets: Baskets, places: int = 5, min_baskets: int = 3
) -> DataFrame:
    """Return the top ``places`` co-purchased products per product, with confidence and lift."""
    edges = baskets.frequent_pairs(min_baskets, best=places).toDF(
        "node", "neighbour", "baskets"
    )
    pairs = symmetrize_edges(edges).toDF("product_id", "partner_id", "shared_baskets")
    order_by = [desc("shared_baskets"), col("partner_id")]
    top_pairs = materialize(
        top_n_per_group(pairs, ["product_id"], order_by, places, "partner_rank"), "top"
    )
    item_counts = baskets.item_counts()
    confidence = col("shared_baskets") / col("product_baskets")
    return (
        skew_join(
            top_pairs, item_counts.toDF("partner_id", "partner_baskets"), ["partner_id"]
        )
        .join(item_counts.toDF("product_id", "product_baskets"), "product_id")
        .select(
            "product_id",
            "partner_rank",
            "partner_id",
            "shared_baskets",
            confidence.alias("confidence"),
            (confidence * baskets.total / col("partner_baskets")).alias("lift"),
        )
    )


def find_frequent_itemsets(
    baskets: Baskets, max_size: int = 4, min_baskets: int = 5
) -> DataFrame:
    """Return frequent itemsets with one column per product, in ascending product order."""
    return baskets.frequent_sets(min_baskets, max_size).select(
        *(
            get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / baskets.total).alias("support"),
    )


def find_connected_product_groups(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Assign each product to its connected component in the graph of frequent pairs.

    The group ID is the smallest product ID in the component.
    """
    edges = baskets.spanning_pairs(min_baskets).toDF("node", "neighbour")
    components = connected_components(edges).toDF("product_id", "root")
    products = (
        baskets.item_counts()
        .select(col("item").alias("product_id"))
        .join(components, "product_id", "left")
        .select("product_id", coalesce("root", "product_id").alias("group_id"))
    )
    non_root_members = components.select(col("root").alias("group_id"))
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return skew_join(
        products, group_sizes, ["group_id"], "left", sized_by=non_root_members
    ).select(
        "product_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased products for each product."""
    return rank_co_purchased_products(
        extract_baskets(SERVER_LOGS.read(spark, data_dir))
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four products that appear in at least five baskets."""
    return find_frequent_itemsets(extract_baskets(SERVER_LOGS.read(spark, data_dir)))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected, directly or transitively, by co-purchases."""
    return find_connected_product_groups(
        extract_baskets(SERVER_LOGS.read(spark, data_dir))
    )
