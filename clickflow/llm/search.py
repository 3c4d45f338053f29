"""Exact top-k inner product search with MaxScore (Turtle and Flood, 1995).

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task
builds an inverted index for one shard and runs one block of queries against it. Spark merges the
per-shard results.

Each query term has an upper bound on its score contribution. Once k candidates are known, terms
whose bounds sum to less than the k-th score are *non-essential*: they cannot put a candidate in the
top k on their own. Only the postings of the essential terms are traversed. The others are probed in
descending order of bound, and only for candidates that can still reach that score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from clickflow.llm.arrays import find_in_sorted, mark_run_starts
from clickflow.llm.tasks import ship_package

# By Cauchy-Schwarz, inner products of vectors below this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 9e18

# After at most this many terms, the top candidates are fully scored to seed the k-th score.
_SEED_TERMS = 16
_MIN_SHARD_ROWS = 2048


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert ``embedding`` to ``terms`` (dimension indices) and ``weights`` (floor(scale * x)).

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    return embeddings.where(is_finite).select(
        "vec_id",
        transform(components, lambda _, index: index.cast("long")).alias("terms"),
        transform(components, lambda x: floor(scale * x)).alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_postings: int = 1 << 20,
    block_queries: int = 2048,
) -> DataFrame:
    """Return the top ``k`` candidates for each query by inner product.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id``, distinct integer ``terms`` and an equal number of signed integer
    ``weights``. Missing terms have weight zero, so an empty vector scores zero. Ties go to the
    smaller id. Vectors that contain a null or could overflow 64-bit scores are dropped. Candidates
    with duplicate ids are ranked separately. Queries with the same id share one result list, and
    identical queries are deduplicated. Other columns are ignored. Shard and block sizes do not
    affect the results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    ship_package(spark.sparkContext)
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    num_rows, num_postings = candidates.select(
        count("*"), F.sum(size("terms") + 1)
    ).first()
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // _MIN_SHARD_ROWS
    )
    num_shards = max(-(-(num_postings or 0) // shard_postings), min_parallelism, 1)
    num_blocks = queries.count() // block_queries + 1

    # Cap duplicate rows at k: they all hash to the same shard, and at most k can be returned.
    copies = explode(sequence(lit(1), F.least("count", lit(k))))
    candidates = (
        candidates.groupBy(*candidates.columns).count().withColumn("count", copies)
    )
    cells = _group_by_grid_cell(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(
        _group_by_grid_cell(
            candidates.drop("count"), "shard", num_shards, "block", num_blocks
        )
    )
    shard_results = cells.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    array_cols = [col(name).cast("array<long>") for name in ("terms", "weights")]
    squared_norm = aggregate("weights", lit(0.0), lambda acc, weight: acc + weight**2)
    is_well_formed = forall("terms", isnotnull) & (size("terms") == size("weights"))
    typed = vectors.select(col("vec_id").cast("long"), *array_cols).dropna()
    return typed.where(is_well_formed & (squared_norm < _MAX_SQUARED_NORM))


def _group_by_grid_cell(
    vectors: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash rows into buckets, replicate them per bucket of the other table, and group by both."""
    bucket_id = (
        pmod(xxhash64(*vectors.columns), num_buckets).cast("int").alias(bucket_col)
    )
    replica_id = explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col)
    return vectors.select("*", bucket_id, replica_id).groupBy("shard", "block")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        ids = shard["vec_id"].to_numpy()
        index = _build_inverted_index(shard)
        for query in block.to_pylist():
            weighted = zip(query["terms"], query["weights"])
            terms = [
                (index[term], weight)
                for term, weight in weighted
                if weight and term in index
            ]
            eligible_rows = np.flatnonzero((ids != query["vec_id"]) | (not skip_own_id))
            rows, scores = _search_max_score(terms, eligible_rows, len(ids), k)
            top_k = np.lexsort([ids[rows], -scores])[:k]
            results.append(
                [np.full(len(top_k), query["vec_id"]), ids[rows[top_k]], scores[top_k]]
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


@dataclass(frozen=True)
class _PostingList:
    """A term's weights by row. Dense (``rows`` is None) if it occurs in at least half the rows."""

    rows: np.ndarray | None
    weights: np.ndarray
    least: int
    greatest: int

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray, shard_size: int) -> _PostingList:
        weight_range = int(weights.min(initial=0)), int(weights.max(initial=0))
        if 2 * len(rows) < shard_size:
            return cls(rows, weights, *weight_range)
        dense_weights = np.zeros(shard_size, np.int64)
        dense_weights[rows] = weights
        return cls(None, dense_weights, *weight_range)

    def bound(self, query_weight: int) -> int:
        return max(query_weight * self.least, query_weight * self.greatest)

    def traverse(self, query_weight: int, scores: np.ndarray) -> None:
        scores[slice(None) if self.rows is None else self.rows] += (
            query_weight * self.weights
        )

    def probe(self, query_weight: int, rows: np.ndarray) -> np.ndarray:
        if self.rows is None:
            return query_weight * self.weights[rows]
        positions = find_in_sorted(self.rows, rows)
        return query_weight * self.weights[positions] * (positions >= 0)


def _build_inverted_index(shard: pa.Table) -> dict[int, _PostingList]:
    terms, weights = (shard[name].combine_chunks() for name in ("terms", "weights"))
    columns = terms.flatten(), terms.value_parent_indices(), weights.flatten()
    order = np.argsort(np.asarray(columns[0]), kind="stable")
    terms, rows, weights = (np.asarray(column)[order] for column in columns)
    return {
        int(terms[start]): _PostingList.of(
            rows[start:stop], weights[start:stop], len(shard)
        )
        for start, stop in pairwise(
            [*np.flatnonzero(mark_run_starts(terms)), len(terms)]
        )
    }


def _search_max_score(
    terms: list[tuple[_PostingList, int]], rows: np.ndarray, shard_size: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a scored subset of ``rows`` that includes every row reaching the k-th best score."""
    terms = sorted(terms, key=lambda term: -term[0].bound(term[1]))
    bounds = [postings.bound(weight) for postings, weight in terms]
    remaining_bounds = list(accumulate(reversed(bounds), initial=0))[::-1]
    scores, threshold, num_essential = np.zeros(shard_size, np.int64), -(2**63), 0
    while num_essential < len(terms) and remaining_bounds[num_essential] >= threshold:
        postings, weight = terms[num_essential]
        postings.traverse(weight, scores)
        num_essential += 1
        if num_essential == min(_SEED_TERMS, len(terms) // 3 + 1) and len(rows) > k:
            seeds = rows[
                np.argpartition(-scores[rows], min(8 * k, len(rows) - 1))[: 8 * k]
            ]
            rest = sum(
                postings.probe(weight, seeds)
                for postings, weight in terms[num_essential:]
            )
            threshold = int(np.partition(scores[seeds] + rest, -k)[-k])

    scores = scores[rows]
    for (postings, weight), bound in zip(
        terms[num_essential:], remaining_bounds[num_essential:]
    ):
        competitive = np.flatnonzero(scores >= threshold - bound)
        rows = rows[competitive]
        scores = scores[competitive] + postings.probe(weight, rows)
    return rows[scores >= threshold], scores[scores >= threshold]
