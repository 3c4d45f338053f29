"""Tests for MaxScore top-k search against a brute-force all-pairs reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clickflow.llm import search
from clickflow.llm.search import quantize_embeddings, search_top_k
from tests.llm.corpora import in_any_order

VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def find_top_k_brute_force(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, terms, weights in queries:
        query = dict(zip(terms, weights))
        scored = [
            (-sum(query.get(term, 0) * weight for term, weight in zip(*vector)), vec_id)
            for vec_id, *vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], start=1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return in_any_order(results)


@pytest.mark.parametrize(
    "vocabulary, length, weights",
    [
        (32, 32, range(-99, 99)),
        (300, 8, range(1, 50)),
        (6, 3, (-1, 0, 1)),
        (4, 4, (-(10**9), 10**9)),
    ],
    ids=["dense", "sparse", "tied", "huge"],
)
def test_top_k_matches_brute_force(spark, vocabulary, length, weights):
    rng = random.Random(vocabulary)
    rows = [
        (vec_id, rng.sample(range(vocabulary), length), rng.choices(weights, k=length))
        for vec_id in rng.sample(range(-100, 2000), 600)
    ]
    rows += [(5000, [], []), (5001, [0], [-5])]
    queries = rows[::20] + rows[-1:]
    candidates = rows + [rows[21]] * 300
    dfs = [
        spark.createDataFrame(data, VECTOR_SCHEMA) for data in (queries * 2, candidates)
    ]
    dfs = [df.withColumns({"score": lit(""), "shard": lit("")}) for df in dfs]
    result_df = search_top_k(
        *dfs, k=5, skip_own_id=True, shard_postings=300 * length, block_queries=20
    )
    assert in_any_order(result_df.collect()) == find_top_k_brute_force(
        queries, candidates, 5
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [0.5, -0.001]), (2, [1.0]), (3, [])]
    invalid_embeddings = [[1.0, None], None, [math.nan], [-math.inf, 1.0], [1e30]]
    rows = [*valid_rows, *enumerate(invalid_embeddings, start=4), (None, [1.0])]
    vectors_df = quantize_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    result_df = search_top_k(
        vectors_df.where("vec_id != 2 AND vec_id != 3"), vectors_df, k=5
    )
    expected = [(1, 1, 2, 128 * 256), (1, 2, 1, 128**2 + 1), (1, 3, 3, 0)]
    assert in_any_order(result_df.collect()) == expected


def test_handles_empty_tables(spark):
    empty_df, one_row_df = (
        spark.createDataFrame(rows, VECTOR_SCHEMA) for rows in ([], [(1, [1], [1])])
    )
    assert (
        search_top_k(empty_df, one_row_df, 5).collect()
        == search_top_k(one_row_df, empty_df, 5).collect()
        == []
    )


def test_postings_of_non_essential_terms_are_not_traversed(monkeypatch):
    size = 1000
    traversed_lengths = []
    original_traverse = search._PostingList.traverse
    rare = search._PostingList.of(np.arange(10), np.arange(100, 110), size)
    common = search._PostingList.of(np.arange(size), np.ones(size, np.int64), size)

    def traverse_spy(postings, *args):
        traversed_lengths.append(len(postings.weights))
        original_traverse(postings, *args)

    monkeypatch.setattr(search._PostingList, "traverse", traverse_spy)
    rows, scores = search._search_max_score(
        [(common, 1), (rare, 1)], np.arange(size), size, k=2
    )
    assert (rows.tolist(), scores.tolist(), traversed_lengths) == (
        [8, 9],
        [109, 110],
        [10],
    )
