"""Graph analysis of product-to-product browsing transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from clickflow.functions.branches import is_purchase, is_view, viewed_product
from clickflow.functions.times import seconds_between
from clickflow.operators.columns import stack
from clickflow.operators.graphs import pagerank, propagate
from clickflow.operators.joins import skew_join
from clickflow.operators.ordered import Lead
from clickflow.plans.sessions.history import GAP_SECONDS
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import build_customer_timelines
from clickflow.storage import materialize


def _count_view_transitions(logs: DataFrame, product_id: Column) -> DataFrame:
    """Count views by product, whether the session continues (``goes_on``) and ``next_product``."""
    events = build_customer_timelines(logs, product_id=product_id).annotate(
        next_time=Lead("event_time"), next_product=Lead("product_id")
    )
    session_continues = (
        seconds_between("event_time", "next_time") <= GAP_SECONDS
    ).eqNullSafe(True)
    next_product = when(session_continues, col("next_product"))
    transition_counts = (
        events.rows()
        .where(col("product_id").isNotNull())
        .groupBy(
            "product_id",
            session_continues.alias("goes_on"),
            next_product.alias("next_product"),
        )
        .agg(count("*").alias("views"))
    )
    return materialize(transition_counts, "browsing-steps")


def compute_product_pagerank(
    logs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the product transition graph.

    Edges connect consecutive views of different products that are at most five minutes apart.
    """
    transitions = _count_view_transitions(logs.where(is_view()), viewed_product())
    edges = transitions.where(col("product_id") != col("next_product")).selectExpr(
        "product_id AS node", "next_product AS neighbour", "views AS weight"
    )
    node_weights = stack(
        transitions.selectExpr(
            "product_id AS node", "0 AS weight_in", "0 AS weight_out"
        ),
        edges.selectExpr("neighbour AS node", "weight AS weight_in"),
        edges.selectExpr("node", "weight AS weight_out"),
    )
    degree_exprs = [F.sum(name).alias(name) for name in ("weight_in", "weight_out")]
    products = materialize(node_weights.groupBy("node").agg(*degree_exprs), "products")
    scores = pagerank(products, edges, iterations, damping)
    return products.join(scores, "node").toDF(
        "product_id", "moves_in", "moves_out", "score"
    )


def compute_purchase_probabilities(logs: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute the probability of a purchase within ``max_steps`` steps of viewing each product.

    Browsing is modelled as a Markov chain: a view leads to another view, a purchase or an exit.
    """
    transitions = _count_view_transitions(
        logs.where(is_view() | is_purchase()), when(~is_purchase(), viewed_product())
    )
    ends_in_purchase = col("goes_on") & col("next_product").isNull()
    direct_prob = F.sum(when(ends_in_purchase, col("views")).otherwise(0)) / F.sum(
        "views"
    )
    products = transitions.groupBy("product_id").agg(
        F.sum("views").alias("view_count"), direct_prob.alias("direct_chance")
    )
    products = materialize(products, "products")
    # Reverse the edges so that probabilities propagate from each product to its predecessors.
    reversed_edges = skew_join(
        transitions.dropna(), products, ["product_id"]
    ).selectExpr(
        "next_product AS node",
        "product_id AS neighbour",
        "views / view_count AS weight",
    )
    one_step_probs = products.selectExpr("product_id AS node", "direct_chance AS value")
    purchase_probs = propagate(
        reversed_edges, one_step_probs, one_step_probs, max_steps - 1
    )
    return products.join(
        purchase_probs.toDF("product_id", "purchase_chance"), "product_id"
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every viewed product by its PageRank centrality in the browsing graph."""
    return compute_product_pagerank(SERVER_LOGS.read(spark, data_dir))


def product_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product page's purchase probability on the next step and within ten steps."""
    return compute_purchase_probabilities(SERVER_LOGS.read(spark, data_dir))
