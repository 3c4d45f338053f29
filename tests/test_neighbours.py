"""Test shuffle volume in nearest-neighbour search and skew handling in node embeddings."""

import numpy as np
import pytest

from clickflow.operators.graphs import symmetrize_edges, embed_nodes
from clickflow.operators.neighbours import find_nearest_neighbours
from clickflow.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparing import sorted_rows
from tests.measuring import task_costs


def test_vectors_are_not_shuffled_per_candidate_pair(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(0)
    points = (
        np.repeat(rng.normal(size=(50, 64)), 40, 0) + rng.normal(size=(2000, 64)) / 2
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nodes_df = spark.createDataFrame(
        enumerate(points.tolist()), "node long, vector array<float>"
    )
    with task_costs(spark) as metrics:
        actual = sorted_rows(
            find_nearest_neighbours(nodes_df, 64, places=5, bucket_rows=100)
        )
    expected = np.argsort(-points @ points.T)[:, 1:6]
    assert len(actual) == expected.size
    assert (
        np.mean([neighbour in expected[node] for node, _, neighbour, _ in actual])
        >= 0.99
    )
    assert metrics["shuffleRecordsWritten"] < 300 * len(points)


def test_hot_key_handling_does_not_change_embeddings(spark):
    directed_df = spark.range(1, 60).selectExpr(
        "id AS node", "explode(array(0, id + 1)) AS neighbour"
    )
    edges_df = symmetrize_edges(directed_df).selectExpr(
        "*", "1 / (1 + neighbour) AS weight"
    )
    expected = dict(sorted_rows(embed_nodes(edges_df, 8, 2)))
    spark.conf.set(HOT_KEY_ROWS_SETTING, "10")
    actual = dict(sorted_rows(embed_nodes(edges_df, 8, 2)))
    assert actual == {
        node: pytest.approx(vector, abs=1e-6) for node, vector in expected.items()
    }
