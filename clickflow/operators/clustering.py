"""K-means from an initial cluster assignment, which Spark's KMeans does not support.

Lloyd's algorithm never increases the sum of squared distances, so the result is at least as compact
as the initial assignment. The result is also deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, expr, get, sqrt

_ROUNDING_ERROR = 1e-24


@dataclass(frozen=True, eq=False)
class Clustering:
    """Column expressions for a point's cluster and its distance to that cluster's centroid."""

    cluster: Column
    distance: Column


def refine_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_assignment: Column,
    k: int,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> Clustering:
    """Run k-means on points with a ``weight`` column, assigning clusters 0 to ``k`` - 1.

    Converges when no empty cluster can be reseeded and at most a ``tolerance`` fraction of the
    total weight would be reassigned. Each iteration collects one row per cluster to the driver.
    """
    cluster = initial_assignment
    summaries = _summarize_clusters(points, feature_cols, cluster, cluster)
    for _ in range(max_iterations):
        centroids = _get_centroids(summaries, feature_cols)
        if len(centroids) < k:
            centroids |= _reseed_empty_cluster(points, feature_cols, centroids, k)
        distances = _squared_distances(feature_cols, centroids, k)
        nearest = (array_position(distances, array_min(distances)) - 1).cast("int")
        new_summaries = _summarize_clusters(points, feature_cols, nearest, cluster)
        moved, total = (
            sum(row[name] for row in new_summaries) for name in ("moved", "weight")
        )
        if moved <= tolerance * total and len(centroids) == len(summaries):
            break
        cluster, summaries = nearest, new_summaries
    distances = _squared_distances(
        feature_cols, _get_centroids(summaries, feature_cols), k
    )
    return Clustering(cluster, sqrt(get(distances, cluster)))


def _summarize_clusters(
    points: DataFrame,
    feature_cols: Sequence[str],
    cluster: Column,
    previous_cluster: Column,
) -> list[Row]:
    means = [
        expr(f"sum({col} * weight) / sum(weight) AS {col}") for col in feature_cols
    ]
    moved_weight = expr("sum(IF(cluster = former, 0, weight))")
    return (
        points.withColumns({"cluster": cluster, "former": previous_cluster})
        .groupBy("cluster")
        .agg(F.sum("weight").alias("weight"), moved_weight.alias("moved"), *means)
        .collect()
    )


def _get_centroids(
    summaries: list[Row], feature_cols: Sequence[str]
) -> dict[int, list[float]]:
    return {row.cluster: [row[col] for col in feature_cols] for row in summaries}


def _reseed_empty_cluster(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: dict[int, list[float]],
    k: int,
) -> dict[int, list[float]]:
    """Reseed one empty cluster with the point farthest from its nearest centroid.

    Returns an empty dict if every point coincides with a centroid.
    """
    min_dist = array_min(_squared_distances(feature_cols, centroids, k))
    farthest = (
        points.where(min_dist > _ROUNDING_ERROR)
        .orderBy(min_dist.desc(), *feature_cols)
        .select(*feature_cols)
        .first()
    )
    return {min(set(range(k)) - set(centroids)): list(farthest)} if farthest else {}


def _squared_distances(
    feature_cols: Sequence[str], centroids: dict[int, list[float]], k: int
) -> Column:
    """Return an array of squared distances to each centroid, with null for empty clusters."""

    def distance_sql(cluster: int) -> str:
        if cluster not in centroids:
            return "double(NULL)"
        return " + ".join(
            f"pow({col} - {coord!r}D, 2)"
            for col, coord in zip(feature_cols, centroids[cluster])
        )

    return expr(f"array({', '.join(map(distance_sql, range(k)))})")
