"""Approximate nearest neighbour search over unit vectors, avoiding an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    xxhash64,
)

from clickflow.operators.columns import stack
from clickflow.operators.ordered import OrderedGroups, running_count
from clickflow.operators.ranking import top_n_per_group
from clickflow.storage import materialize, materialize_with_metrics

_NUM_LSH_ORDERINGS = 8
_MAX_DIRECTIONS = 1024
_SIGNATURE_BITS = 48
_QUERIES_PER_BUCKET = 256
_QUERY_BATCH_SIZE = 128
_SCORES_PER_LANE = 16
# The search stops once an iteration replaces less than this fraction of the neighbours.
_CONVERGENCE_THRESHOLD = 0.01


def cosine_similarity(
    unit_vector: str, other_unit_vector: str, dimensions: int
) -> Column:
    # The unrolled sum supports codegen, whereas higher-order array functions are interpreted.
    terms = (
        f"double({unit_vector}[{i}]) * {other_unit_vector}[{i}]"
        for i in range(dimensions)
    )
    return expr(" + ".join(terms))


def find_nearest_neighbours(
    vectors: DataFrame, dimensions: int, places: int, bucket_rows: int = 8192
) -> DataFrame:
    """Return ``rank``, ``neighbour`` and ``similarity`` rows for each ``node`` with a ``vector``.

    Vectors are sorted by several locality-sensitive hashes, and each ordering is split into
    equal-sized buckets. The top candidates from a node's buckets are then refined with NN-Descent,
    which checks neighbours of neighbours (Dong et al., "Efficient K-Nearest Neighbor Graph
    Construction for Generic Similarity Measures", 2011). Every node gets ``places`` neighbours,
    provided there are enough other nodes.
    """
    vectors, vector_metrics = materialize_with_metrics(
        vectors, "vectors", count=count("*")
    )
    num_candidates = 2 * places
    buckets = max(vector_metrics["count"] // max(bucket_rows, num_candidates + 1), 1)
    scored = _find_nearest_in_buckets(
        _assign_lsh_buckets(vectors, dimensions, vector_metrics["count"], buckets),
        num_candidates,
    )
    neighbours = materialize(
        _select_top_neighbours(scored, num_candidates), "neighbours"
    )
    while buckets > 1:
        two_hop = _find_nearest_in_buckets(
            _build_two_hop_buckets(neighbours, vectors), num_candidates
        )
        refined = _select_top_neighbours(
            stack(neighbours.withColumn("is_new", lit(False)), two_hop), num_candidates
        )
        neighbours, changes = materialize_with_metrics(
            refined, "neighbours", new=count_if("is_new")
        )
        if (
            changes["new"]
            < _CONVERGENCE_THRESHOLD * num_candidates * vector_metrics["count"]
        ):
            break
    return neighbours.where(col("rank") <= places).select(
        "node", "rank", "neighbour", "similarity"
    )


def _assign_lsh_buckets(
    vectors: DataFrame, dimensions: int, num_vectors: int, buckets: int
) -> DataFrame:
    """Assign vectors to equal-sized buckets in LSH signature order.

    A signature is the index of the nearest random direction followed by random hyperplane bits.
    """
    if buckets == 1:
        return vectors.withColumns({"bucket": lit(0), "seeks": lit(True)})

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shape = (
            _NUM_LSH_ORDERINGS,
            dimensions,
            _SIGNATURE_BITS + min(buckets, _MAX_DIRECTIONS),
        )
        directions = np.random.default_rng(0).standard_normal(shape, np.float32)
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        for batch in batches:
            matrix = np.asarray(batch["vector"].flatten()).reshape(-1, dimensions)
            for ordering in range(_NUM_LSH_ORDERINGS):
                projections, similarities = np.hsplit(
                    matrix @ directions[ordering], [_SIGNATURE_BITS]
                )
                bits = (projections > 0) @ (1 << np.arange(_SIGNATURE_BITS))
                signatures = similarities.argmax(axis=1) << _SIGNATURE_BITS | bits
                columns = [batch["node"], np.full(len(batch), ordering), signatures]
                yield pa.record_batch(columns, ["node", "ordering", "signature"])

    node_type = dict(vectors.dtypes)["node"]
    hashed = vectors.mapInArrow(
        compute_signatures, f"node {node_type}, ordering long, signature long"
    )
    ordered = OrderedGroups.of_few(hashed, [], ["ordering", "signature", "node"])
    ranked = ordered.annotate(place=running_count()).rows()
    bucket = expr(f"(place - 1) * {buckets} DIV {num_vectors}").alias("bucket")
    return ranked.select(bucket, "node", lit(True).alias("seeks")).join(vectors, "node")


def _build_two_hop_buckets(neighbours: DataFrame, vectors: DataFrame) -> DataFrame:
    """Bucket query nodes with the two-hop neighbours they reach via at least one new edge.

    Query nodes with shared neighbours are grouped by MinHash, so they reuse one copy of each
    vector. A hub appears at most once per bucket, so it does not become a hot key.
    """
    min_hash = F.min(least(xxhash64("node"), xxhash64("neighbour")))
    hashed = neighbours.groupBy("node").agg(min_hash.alias("signature"))
    ranked = OrderedGroups.of_few(hashed, [], ["signature", "node"]).annotate(
        place=running_count()
    )
    bucket = expr(f"(place - 1) DIV {_QUERIES_PER_BUCKET}").alias("bucket")
    queries = ranked.rows().select(bucket, "node", lit(True).alias("seeks"))
    candidates = (
        neighbours.join(queries, "node")
        .groupBy("bucket", col("neighbour").alias("node"))
        .agg(bool_or("is_new").alias("is_new_way"))
        .join(neighbours, "node")
        .where("is_new_way OR is_new")
        .select("bucket", col("neighbour").alias("node"), lit(False).alias("seeks"))
    )
    members = stack(queries, candidates).groupBy("bucket", "node")
    return members.agg(bool_or("seeks").alias("seeks")).join(vectors, "node")


def _find_nearest_in_buckets(df: DataFrame, num_candidates: int) -> DataFrame:
    """Find the nearest neighbours of each query node (``seeks`` is true) within its bucket."""

    def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
        """Return the column indices of the top ``k`` scores in each row.

        Columns are grouped into strided lanes. Lane maxima are cheap to compute, and only the
        ``k`` lanes with the highest maxima need to be searched.
        """
        lane_maxima = scores.reshape(len(scores), _SCORES_PER_LANE, -1).max(axis=1)
        lanes = np.argpartition(lane_maxima, -k)[:, -k:, None]
        columns = (lanes + lane_maxima.shape[1] * np.arange(_SCORES_PER_LANE)).reshape(
            len(scores), -1
        )
        top_k = np.argpartition(np.take_along_axis(scores, columns, 1), -k)[:, -k:]
        return np.take_along_axis(columns, top_k, 1)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        bucket, size = bucket.sort_by("node"), len(bucket)
        matrix = np.asarray(bucket["vector"].combine_chunks().flatten(), float).reshape(
            size, -1
        )
        queries = np.flatnonzero(bucket["seeks"].to_numpy())
        k = min(num_candidates, size - 1)
        padding = max(-size % _SCORES_PER_LANE, k * _SCORES_PER_LANE - size)
        matrix_f32 = np.pad(matrix.astype(np.float32), [(0, padding), (0, 0)])
        top_k, similarities = (
            np.empty((len(queries), k), dtype) for dtype in (int, float)
        )
        for start in range(0, len(queries) if k else 0, _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            scores = matrix_f32[queries[batch]] @ matrix_f32.T
            scores[:, size:] = scores[np.arange(len(scores)), queries[batch]] = -np.inf
            top_k[batch] = top_k_indices(scores, k)
            similarities[batch] = np.einsum(
                "sd,snd->sn", matrix[queries[batch]], matrix[top_k[batch]]
            )
        nodes = [
            bucket["node"].take(indices)
            for indices in (np.repeat(queries, k), top_k.ravel())
        ]
        return pa.table(
            [*nodes, similarities.ravel()], ["node", "neighbour", "similarity"]
        )

    node_type = dict(df.dtypes)["node"]
    schema = f"node {node_type}, neighbour {node_type}, similarity double"
    return (
        df.groupBy("bucket")
        .applyInArrow(search_bucket, schema)
        .withColumn("is_new", lit(True))
    )


def _select_top_neighbours(scored: DataFrame, num_candidates: int) -> DataFrame:
    """Deduplicate scored pairs and keep the top ``num_candidates`` neighbours per node.

    Ties favour existing neighbours so that duplicate vectors do not delay convergence.
    """
    pairs = scored.repartition("node").groupBy("node", "neighbour")
    deduplicated = pairs.agg(
        F.round(F.max("similarity"), 12).alias("similarity"),
        bool_and("is_new").alias("is_new"),
    )
    order_by = [desc("similarity"), "is_new", "neighbour"]
    return top_n_per_group(deduplicated, ["node"], order_by, num_candidates, "rank")
