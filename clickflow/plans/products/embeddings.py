"""Product embeddings learned from the sequence of views within sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, sqrt, struct, when

from clickflow.functions.branches import viewed_product
from clickflow.operators.graphs import symmetrize_edges, embed_nodes
from clickflow.operators.joins import skew_join
from clickflow.operators.neighbours import cosine_similarity, find_nearest_neighbours
from clickflow.operators.ordered import Lag
from clickflow.plans.sessions.history import session_events
from clickflow.sources.archive import SERVER_LOGS
from clickflow.storage import materialize

EMBEDDING_DIMENSIONS = 64


def view_links(logs: DataFrame) -> DataFrame:
    """Build undirected product edges, weighted by the count of consecutive views in a session.

    The first view of each session adds a self-loop, so every viewed product is in the graph.
    """
    previous_node = when(
        col("before.session_no") == col("session_no"), col("before.node")
    )
    transitions = (
        session_events(logs, node=viewed_product())
        .where(col("node").isNotNull())
        .annotate(before=Lag(struct("session_no", "node")))
        .rows()
        .where(~previous_node.eqNullSafe(col("node")))
        .select("node", coalesce(previous_node, "node").alias("neighbour"))
    )
    edges = (
        symmetrize_edges(transitions)
        .groupBy("node", "neighbour")
        .agg(count("*").alias("weight"))
    )
    return materialize(edges, "view-links")


def compute_product_embeddings(edges: DataFrame, iterations: int = 3) -> DataFrame:
    """Compute a unit-length embedding ``vector`` for each viewed product.

    High-traffic neighbours are down-weighted so best sellers do not make all embeddings similar.
    """
    traffic = edges.groupBy("neighbour").agg(F.sum("weight").alias("traffic"))
    normalized_edges = skew_join(edges, traffic, ["neighbour"]).select(
        "node", "neighbour", (col("weight") / sqrt("traffic")).alias("weight")
    )
    return embed_nodes(
        normalized_edges, EMBEDDING_DIMENSIONS, iterations
    ).withColumnRenamed("node", "product_id")


def find_nearest_products(
    embeddings: DataFrame, product_id: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` catalogue products by cosine similarity to ``product_id``."""
    query_vector = (
        embeddings.where(col("product_id") == product_id).select("vector").scalar()
    )
    return (
        embeddings.where(col("product_id") != product_id)
        .withColumn("own_vector", query_vector)
        .select(
            "product_id",
            cosine_similarity("vector", "own_vector", EMBEDDING_DIMENSIONS).alias(
                "similarity"
            ),
        )
        .dropna()
        .orderBy(desc("similarity"), "product_id")
        .limit(places)
    )


def find_substitutes(embeddings: DataFrame, places: int = 5) -> DataFrame:
    """Return each product's ``places`` nearest neighbours across the whole catalogue."""
    nodes = embeddings.withColumnRenamed("product_id", "node")
    neighbours = find_nearest_neighbours(nodes, EMBEDDING_DIMENSIONS, places)
    return neighbours.toDF(
        "product_id", "substitute_rank", "substitute_id", "similarity"
    )


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 64-dimensional embeddings that are similar for products viewed in similar contexts."""
    return compute_product_embeddings(view_links(SERVER_LOGS.read(spark, data_dir)))


def product_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five substitutes for each product, ranked by embedding similarity."""
    return find_substitutes(product_embeddings(spark, data_dir))
