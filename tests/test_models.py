"""Test that the models beat simple baselines on holdout data and handle edge-case input."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from clickflow.functions.times import DAY, HOUR
from clickflow.operators.neighbours import find_nearest_neighbours
from clickflow.plans.customers.segments import customer_segments
from clickflow.plans.model_reports import MODEL_REPORTS
from clickflow.plans.products import recommendations
from clickflow.plans.products.embeddings import (
    find_nearest_products,
    product_embeddings,
    product_substitutes,
)
from clickflow.plans.products.recommendations import product_recommendations
from clickflow.plans.sessions.anomalies import session_anomaly_scores
from clickflow.plans.sessions.propensity import (
    PROPENSITY_SCORES,
    load_propensity_scores,
    purchase_propensity_model,
)
from clickflow.plans.traffic.forecast import traffic_forecast
from clickflow.sources.archive import SERVER_LOGS
from clickflow.storage import Folder, materialize
from tests.building import make_log_row, write_archive
from tests.comparing import sorted_rows, fetch_sql_rows

LAST_DAY = "(SELECT date_trunc('day', max(arrived_at)) FROM {{parsed_logs}})"


def roc_auc(scores, labels):
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    u_statistic = (
        sum(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
    )
    return u_statistic / len(positives) / len(negatives)


def check_propensity(spark, data_dir, is_learnable):
    sessions = fetch_sql_rows(
        """SELECT customer_id, session_no, bool_or(is_purchase),
                  min(event_time) > (SELECT max(arrived_at) - INTERVAL 2 DAY FROM {{parsed_logs}}),
                  count(event_type.add_to_cart) FILTER (opens)
           FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, session_no ORDER BY place)
                           <= 3 AS opens
                 FROM {{session_events}})
           GROUP BY customer_id, session_no
           HAVING count(*) >= 3 AND NOT bool_or(is_purchase AND opens)""",
        data_dir,
    )
    predictions = sorted_rows(purchase_propensity_model(spark, data_dir))
    assert [row[:4] for row in predictions] == [row[:4] for row in sessions]
    assert all(0 <= row[4] <= 1 for row in predictions)
    if is_learnable:
        model_auc, baseline_auc = (
            roc_auc(
                *zip(
                    *[
                        (score, label)
                        for *_, label, is_holdout, score in rows
                        if is_holdout
                    ]
                )
            )
            for rows in (predictions, sessions)
        )
        assert model_auc > baseline_auc


def check_recommendations(spark, data_dir, is_learnable):
    interactions = fetch_sql_rows(
        f"""SELECT DISTINCT * FROM (
                SELECT customer_id, unnest([viewed, added] || coalesce(purchased, [])) AS product,
                       arrived_at >= {LAST_DAY}
                FROM {{{{parsed_logs}}}})
            WHERE customer_id IS NOT NULL AND product IS NOT NULL""",
        data_dir,
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recs = defaultdict(list)
    for customer, product, is_holdout in interactions:
        (holdout if is_holdout else train)[customer].add(product)
    customer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    for customer, *rec in sorted_rows(product_recommendations(spark, data_dir)):
        recs[customer].append(rec)

    assert set(recs) <= set(train)
    hits = baseline_hits = 0
    for customer, seen in train.items():
        candidates = [product for product in popular if product not in seen]
        ranks, products, scores = ([rec[n] for rec in recs[customer]] for n in range(3))
        assert ranks == list(range(1, min(len(candidates), 10) + 1))
        assert len(set(products) & set(candidates)) == len(products)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += not holdout[customer].isdisjoint(products)
        baseline_hits += not holdout[customer].isdisjoint(candidates[:10])
    assert hits > baseline_hits or not is_learnable


def check_segments(spark, data_dir, is_learnable):
    expected_counts = fetch_sql_rows(
        """SELECT customer_id, count(event_type.product_view), count(event_type.add_to_cart),
                  count(event_type.purchase)
           FROM server_logs WHERE customer_id IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    rows = sorted_rows(customer_segments(spark, data_dir))
    assert [row[:4] for row in rows] == expected_counts
    if not rows:
        return
    points = np.log1p([row[1:4] for row in rows])
    segments, distances = (np.array([row[n] for row in rows]) for n in (4, 5))

    def compute_centroid_distances(labels):
        """Return each point's distance to its assigned centroid and to the nearest centroid."""
        clusters, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
        return distance_matrix[
            np.arange(len(points)), assignments
        ], distance_matrix.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(segments)
    quartiles = 4 * np.searchsorted(np.sort(points[:, 0]), points[:, 0]) // len(points)
    assert len(set(segments) & {0, 1, 2, 3}) == min(len(np.unique(points, axis=0)), 4)
    assert distances == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.95
    assert (
        np.sum(assigned_dist**2)
        <= np.sum(compute_centroid_distances(quartiles)[0] ** 2) + 1e-9
    )


def check_forecast(spark, data_dir, is_learnable):
    expected_counts = fetch_sql_rows(
        f"""SELECT event_source, hour_start,
                   count(*) FILTER (hour = hour_start),
                   count(*) FILTER (hour = hour_start - INTERVAL 1 DAY AND is_known)
            FROM (SELECT event_source, date_trunc('hour', event_time) AS hour,
                         arrived_at < {LAST_DAY} AS is_known,
                         {LAST_DAY} + to_hours(unnest(range(24))) AS hour_start
                  FROM {{{{timed_events}}}} WHERE event_source IS NOT NULL)
            GROUP BY event_source, hour_start HAVING count(*) FILTER (is_known) >= 100""",
        data_dir,
    )
    rows = sorted_rows(traffic_forecast(spark, data_dir))
    assert [row[:4] for row in rows] == expected_counts
    assert all(0 <= row[4] < math.inf for row in rows)
    naive_error, model_error = (
        sum(abs(row[n] - row[2]) for row in rows) for n in (3, 4)
    )
    assert model_error < naive_error or not is_learnable


def check_embeddings(spark, data_dir, is_learnable):
    vectors = dict(sorted_rows(product_embeddings(spark, data_dir)))
    assert all(
        np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        for vector in vectors.values()
    )
    if is_learnable:
        # Purchases are not used in training, but co-purchased products should still be similar.
        positives = fetch_sql_rows(
            """SELECT a.product_id, b.product_id
               FROM {{basket_items}} a JOIN {{basket_items}} b USING (file_id, line_no)
               WHERE a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 3""",
            data_dir,
        )
        positives = [pair for pair in positives if set(pair) <= set(vectors)]
        negatives = [
            Random(n).sample(sorted(vectors), 2) for n in range(len(positives))
        ]
        similarities = [
            np.dot(vectors[a], vectors[b]) for a, b in positives + negatives
        ]
        assert (
            roc_auc(similarities, [True] * len(positives) + [False] * len(negatives))
            > 0.8
        )


def compute_neighbor_recall(vectors, results):
    """Return the fraction of results that reach their product's exact fifth-best similarity."""
    matrix = np.array(list(vectors.values()))
    similarities = matrix @ matrix.T - 9 * np.eye(len(matrix))
    fifth_best = dict(zip(vectors, np.sort(similarities)[:, -min(len(matrix) - 1, 5)]))
    return np.mean(
        [similarity > fifth_best[node] - 1e-5 for node, _, _, similarity in results]
    )


def check_substitutes(spark, data_dir, is_learnable):
    vectors = dict(sorted_rows(product_embeddings(spark, data_dir)))
    results = sorted_rows(product_substitutes(spark, data_dir))
    ranks = range(1, min(len(vectors), 6))
    assert [row[:2] for row in results] == [
        (item, rank) for item in vectors for rank in ranks
    ]
    for product, _, substitute, similarity in results:
        assert similarity == pytest.approx(
            np.dot(vectors[product], vectors[substitute]), abs=1e-5
        )
    assert not vectors or compute_neighbor_recall(vectors, results) >= 0.95


def check_anomaly_scores(spark, data_dir, is_learnable):
    sessions = session_anomaly_scores(spark, data_dir).collect()
    assert len(
        {(s.customer_id, s.session_start, s.is_interim) for s in sessions}
    ) == len(sessions)
    assert all(0 <= session.anomaly_score < math.inf for session in sessions)
    if is_learnable:
        assert 0 < np.mean([session.is_anomaly for session in sessions]) < 0.05


@pytest.mark.parametrize("archive", ["medium", "odd", "empty"])
@pytest.mark.parametrize(
    "check",
    [
        check_propensity,
        check_recommendations,
        check_segments,
        check_forecast,
        check_embeddings,
        check_substitutes,
        check_anomaly_scores,
    ],
)
def test_models(check, archive, in_parallel, archives):
    in_parallel(
        lambda spark, check, archive: check(
            spark, archives[archive], archive == "medium"
        )
    )


def test_all_segments_are_used_when_customers_differ_only_in_cart_adds(spark, tmp_path):
    rows = [
        make_log_row(f"c{adds}", n, add="p")
        for adds in (1, 2, 5, 40)
        for n in range(adds)
    ]
    check_segments(spark, write_archive(tmp_path, server_logs=rows), is_learnable=True)


def test_substitutes_come_from_same_category(spark, tmp_path):
    rng = Random(1)
    rows = [
        make_log_row(f"c{session}", step, view=f"{'ab'[session % 2]}{rng.randrange(8)}")
        for session in range(80)
        for step in range(10)
    ]
    rows += [
        make_log_row("stray", step, view=f"{'ab'[step % 2]}{step // 2}")
        for step in range(16)
    ]
    data_dir = write_archive(tmp_path, server_logs=rows)
    substitutes = sorted_rows(product_substitutes(spark, data_dir))
    assert len(substitutes) == 16 * 5
    assert all(product[0] == substitute[0] for product, _, substitute, _ in substitutes)
    embeddings_df = materialize(product_embeddings(spark, data_dir), "vectors")
    nearest = sorted_rows(find_nearest_products(embeddings_df, "a0", places=7))
    assert [product for product, _ in nearest] == [f"a{n}" for n in range(1, 8)]


def test_only_scraper_is_flagged_as_anomaly(spark, tmp_path):
    rows = [
        make_log_row(
            f"c{session}",
            session * 600 + step * 40,
            view="p",
            add="p" if step == 2 else None,
        )
        for session in range(2 * DAY // 600)
        for step in range(2 + session % 6)
    ]
    rows += [
        make_log_row("scraper", DAY + HOUR + step, view=f"p{step}")
        for step in range(400)
    ]
    scores_df = session_anomaly_scores(spark, write_archive(tmp_path, server_logs=rows))
    assert sorted_rows(scores_df.where("is_anomaly").select("customer_id")) == [
        ("scraper",)
    ]


def test_forecast_has_no_leakage_from_target_day(spark, tmp_path_factory):
    history = [make_log_row("c", second) for second in range(0, 3 * DAY, 1200)]

    def run_forecast(events_on_last_day):
        rows = history + [
            make_log_row("c", 3 * DAY + n) for n in range(events_on_last_day)
        ]
        data_dir = write_archive(tmp_path_factory.mktemp("logs"), server_logs=rows)
        return [row[4] for row in sorted_rows(traffic_forecast(spark, data_dir))]

    assert run_forecast(1) == run_forecast(500) == pytest.approx([3.0] * 24)


def test_forecast_uses_full_history(spark, tmp_path_factory):
    old_rows = [
        make_log_row("c", second, source="old") for second in range(0, 3 * DAY, 600)
    ]
    recent_rows = [
        make_log_row("c", second) for second in range(33 * DAY, 40 * DAY, 600)
    ]

    def run_forecast(rows):
        logs = [*rows, make_log_row("c", 40 * DAY)]
        data_dir = write_archive(tmp_path_factory.mktemp("logs"), server_logs=logs)
        return [
            row[4]
            for row in sorted_rows(traffic_forecast(spark, data_dir))
            if row[0] == "old"
        ]

    assert run_forecast(old_rows) == pytest.approx([6.0] * 24)
    assert [0 < forecast < 1 for forecast in run_forecast(old_rows + recent_rows)] == [
        True
    ] * 24


def test_nearest_neighbour_recall_with_small_buckets(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 32))
    points[:1000] = points[0]
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    nodes_df = spark.createDataFrame(
        list(vectors.items()), "node long, vector array<float>"
    )
    results = sorted_rows(
        find_nearest_neighbours(nodes_df, 32, places=5, bucket_rows=24)
    )
    assert (
        len(results) == 5 * len(vectors)
        and compute_neighbor_recall(vectors, results) >= 0.95
    )


def test_recommendation_scores_match_brute_force(spark, small_archive, monkeypatch):
    monkeypatch.setattr(recommendations, "_FIRST_LINKS", 2)
    interactions_df = recommendations.extract_interactions(
        SERVER_LOGS.read(spark, small_archive)
    )
    interaction_counts = defaultdict(Counter)
    similarities = defaultdict(dict)
    actual = defaultdict(list)
    for customer, product in sorted_rows(
        interactions_df.select("customer_id", "product_id")
    ):
        interaction_counts[customer][product] += 1
    for product, neighbour, similarity in sorted_rows(
        recommendations.compute_item_similarities(interactions_df)
    ):
        similarities[product][neighbour] = similarity
    for customer, _, _, score in sorted_rows(
        recommendations.Recommender(interactions_df).by_model()
    ):
        actual[customer].append(score)
    customer_counts = Counter(
        product for seen in interaction_counts.values() for product in seen
    )
    popular = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    assert max(map(len, similarities.values())) > 33
    for customer, seen in interaction_counts.items():
        scores = [
            sum(
                similarities[item].get(product, 0) * math.sqrt(count)
                for item, count in seen.items()
            )
            + recommendations.POPULARITY_WEIGHT / rank
            for rank, product in enumerate(popular, start=1)
            if product not in seen
        ]
        assert actual[customer] == pytest.approx(
            sorted(scores, reverse=True)[:10], rel=1e-9
        )


def test_closed_sessions_are_scored_once_and_long_running_sessions_hourly(
    spark, tmp_path
):
    rows = [
        make_log_row("before", 0),
        *(make_log_row("endless", DAY + n) for n in range(0, 4 * HOUR, 200)),
    ]
    rows += [
        make_log_row("burst", DAY + HOUR + n - 50, source=f"site{n}")
        for n in range(100)
    ]
    scores_df = session_anomaly_scores(spark, write_archive(tmp_path, server_logs=rows))
    assert sorted_rows(
        scores_df.select("customer_id", "is_interim", "total_events", "sources")
    ) == [
        ("burst", False, 100, 100),
        *[("endless", True, 18, 1)] * 3,
    ]


def test_holdout_rows_affect_report_but_not_model(spark, tmp_path_factory):
    def train_and_evaluate(holdout_purchases_follow_adds):
        rows = []
        for session in range(120):
            customer, start, has_add = f"c{session}", session * HOUR, session % 3 == 0
            rows += [
                make_log_row(customer, start + n, view=f"p{(session + n) % 9}")
                for n in range(2)
            ]
            rows.append(
                make_log_row(
                    customer, start + 2, view="p0", add="p0" if has_add else None
                )
            )
            if has_add == (session < 96 or holdout_purchases_follow_adds):
                rows.append(make_log_row(customer, start + 3, buy=[f"p{session % 9}"]))
        data_dir = write_archive(tmp_path_factory.mktemp("logs"), server_logs=rows)
        output = Folder(spark, f"{data_dir}/output")
        report = load_propensity_scores(spark, data_dir, output.path)
        recommendations.load_recommendations(spark, data_dir, output.path)
        stored_reports = sorted_rows(MODEL_REPORTS.read(output))
        assert len(stored_reports) == 2 and tuple(report.values()) in stored_reports
        scores = [row[4] for row in sorted_rows(PROPENSITY_SCORES.read(output))]
        recs = [
            row[:3] for row in sorted_rows(recommendations.RECOMMENDATIONS.read(output))
        ]
        return report["model"], scores, recs

    (original_auc, *original), (flipped_auc, scores, recs) = train_and_evaluate(
        True
    ), train_and_evaluate(False)
    assert original_auc == 1 and flipped_auc < 0.6
    assert original == [pytest.approx(scores), recs]
