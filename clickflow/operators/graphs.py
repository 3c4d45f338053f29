"""Iterative graph algorithms on edge-list DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    sqrt,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from clickflow.operators.columns import stack
from clickflow.operators.joins import salted_join, skew_join
from clickflow.operators.skew import build_hot_key_predicate
from clickflow.storage import materialize, materialize_with_metrics

# Periodic materialization bounds both the plan size and the recomputation after executor loss.
_ITERATIONS_PER_PLAN = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge from ``node`` to ``neighbour`` together with its reverse."""
    reverse = struct(col("neighbour").alias("node"), col("node").alias("neighbour"))
    other_cols = [name for name in edges.columns if name not in ("node", "neighbour")]
    return edges.select(
        inline(array(struct("node", "neighbour"), reverse)), *other_cols
    )


def propagate(
    edges: DataFrame, base: DataFrame, initial: DataFrame, iterations: int
) -> DataFrame:
    """Iteratively set each node's value to its base value plus the sum of incoming messages.

    Each edge sends ``weight`` times the value of its ``node`` to its ``neighbour``. ``base``,
    ``initial`` and the result have one ``value`` per ``node``.
    """
    edges = materialize(edges, "links")
    is_hot = build_hot_key_predicate(edges, ["node"])
    values = initial
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            values = materialize(values, "node-values")
        # Edges are shuffled once per plan; values are already partitioned by the join key.
        messages = salted_join(
            edges, values.hint("shuffle_hash"), ["node"], is_hot
        ).selectExpr("neighbour AS node", "weight * value AS value")
        values = (
            messages.unionByName(base)
            .groupBy("node")
            .agg(F.sum("value").alias("value"))
        )
    return values


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank ``score`` by running ``iterations`` steps from uniform scores.

    ``nodes`` must have a string ``node`` ID and ``weight_out``, the total outgoing edge weight.
    Dangling nodes (those with no outgoing edges) distribute their score evenly across all nodes.

    The total dangling score is a linear function of the previous scores, so it is tracked in a
    virtual ``pool`` node. This avoids a global aggregation in each iteration.
    """
    num_nodes, num_dangling = nodes.select(
        count("*"), count_if(col("weight_out") == 0)
    ).first()
    uniform_share = 1 / max(num_nodes, 1)
    dangling_share = num_dangling / max(num_nodes, 1)
    pool = lit("pool")

    def prefix_id(node: str) -> Column:
        return concat(lit("+"), node)

    def build_edge(
        node: Column, neighbour: Column, probability: Column | float
    ) -> list[Column]:
        weight = lit(damping) * probability
        return [
            node.alias("node"),
            neighbour.alias("neighbour"),
            weight.alias("weight"),
        ]

    out_edges = skew_join(edges, nodes.select("node", "weight_out"), ["node"])
    probability = col("weight") / col("weight_out")
    dangling_nodes = nodes.where(col("weight_out") == 0).select(
        col("node").alias("neighbour")
    )
    edges_to_dangling = skew_join(
        out_edges, dangling_nodes, ["neighbour"], sized_by=edges
    )
    one_row = nodes.sparkSession.range(1, numPartitions=1)
    transitions = stack(
        out_edges.select(
            *build_edge(prefix_id("node"), prefix_id("neighbour"), probability)
        ),
        edges_to_dangling.select(*build_edge(prefix_id("node"), pool, probability)),
        nodes.select(*build_edge(pool, prefix_id("node"), uniform_share)),
        one_row.select(*build_edge(pool, pool, dangling_share)),
    )
    initial = stack(
        nodes.select(
            prefix_id("node").alias("node"), lit(uniform_share).alias("value")
        ),
        one_row.select(pool.alias("node"), lit(dangling_share).alias("value")),
    )
    base = initial.withColumn("value", col("value") * (1 - damping))
    return (
        propagate(transitions, base, initial, iterations)
        .where(col("node") != pool)
        .select(substr("node", lit(2)).alias("node"), col("value").alias("score"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes have no row in the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a path graph converges in a number
    of iterations logarithmic in its length.
    """
    is_descending = col("node") > col("neighbour")
    edges, fingerprint = _materialize_edges(
        symmetrize_edges(edges).where(is_descending)
    )
    while True:
        is_hot = build_hot_key_predicate(symmetrize_edges(edges), ["node"])
        large_star = _with_min_neighbour(symmetrize_edges(edges), is_hot).where(
            ~is_descending
        )
        large_star_edges = large_star.selectExpr(
            "neighbour AS node", "least AS neighbour"
        ).distinct()
        small_star = _with_min_neighbour(large_star_edges, is_hot).selectExpr(
            "IF(neighbour = least, node, neighbour) AS node", "least AS neighbour"
        )
        previous_fingerprint = fingerprint
        edges, fingerprint = _materialize_edges(small_star)
        if fingerprint == previous_fingerprint:
            return edges.withColumnRenamed("neighbour", "root")


def _with_min_neighbour(edges: DataFrame, is_hot: Column | None) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("neighbour")).alias("least")
    )
    return salted_join(edges, min_neighbours, ["node"], is_hot)


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    distinct = edges.select("node", "neighbour").distinct()
    checksum = bit_xor(xxhash64("node", "neighbour"))
    return materialize_with_metrics(
        distinct, "star-links", size=count("*"), checksum=checksum
    )


def embed_nodes(edges: DataFrame, dimensions: int, iterations: int) -> DataFrame:
    """Compute a unit embedding ``vector`` for each ``node`` that has edges.

    Nodes with similar neighbourhoods get similar vectors. Each vector is initialized with signs
    hashed from the node ID, and each iteration replaces it with the weighted sum of its neighbours'
    vectors. This is a random projection of a power of the adjacency matrix (Chen et al., "Fast and
    Accurate Network Embeddings via Very Sparse Random Projection", 2019). Unlike Spark's Word2Vec,
    it never collects the vocabulary to the driver.
    """
    edges = materialize(edges, "links")
    is_hot = build_hot_key_predicate(edges, ["neighbour"])
    is_hub = build_hot_key_predicate(edges, ["node"])
    axes = range(dimensions)
    signs = [
        f"1 - 2 * bit_get(xxhash64(neighbour, {axis // 64}), {axis % 64})"
        for axis in axes
    ]
    vectors = _compute_normalized_sums(edges, signs, is_hub)
    for _ in range(iterations - 1):
        neighbour_vectors = materialize(vectors, "vectors").withColumnRenamed(
            "node", "neighbour"
        )
        with_vectors = salted_join(edges, neighbour_vectors, ["neighbour"], is_hot)
        vectors = _compute_normalized_sums(
            with_vectors, [f"vector[{axis}]" for axis in axes], is_hub
        )
    return vectors


def _compute_normalized_sums(
    edges: DataFrame, coordinate_exprs: list[str], is_hub: Column | None
) -> DataFrame:
    # Shuffle before aggregating: a partial sum is twice as wide as an edge row, and with many tasks
    # map-side aggregation would only combine rows for hub nodes.
    hub_salt = [] if is_hub is None else [when(is_hub, col("neighbour"))]
    sums = F.expr(
        f"array({', '.join(f'sum(weight * ({expr}))' for expr in coordinate_exprs)})"
    )
    norm = sqrt(aggregate("sums", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform("sums", lambda x: zeroifnull(try_divide(x, col("length"))))
    return (
        edges.repartition("node", *hub_salt)
        .groupBy("node")
        .agg(sums.alias("sums"))
        .select("node", "sums", explode(array(norm)).alias("length"))
        .select("node", unit_vector.cast("array<float>").alias("vector"))
    )
