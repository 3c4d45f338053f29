"""Test on synthetic data that recommendations are exact without shuffling every candidate."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from clickflow.operators.skew import HOT_KEY_ROWS_SETTING
from clickflow.plans.products.recommendations import (
    POPULARITY_WEIGHT,
    Recommender,
    extract_interactions,
    compute_item_similarities,
)
from clickflow.sources.archive import SERVER_LOGS
from tests.building import make_log_row, write_archive
from tests.comparing import sorted_rows
from tests.measuring import task_costs


def verify_and_measure_recommendations(spark, data_dir, views):
    """Check recommendations against brute-force scores for all products and return task metrics."""
    rows = [
        make_log_row(customer, n, view=product)
        for n, (customer, product) in enumerate(views)
    ]
    interactions_df = extract_interactions(
        SERVER_LOGS.read(spark, write_archive(data_dir, server_logs=rows))
    )
    interaction_counts = defaultdict(Counter)
    similarities = defaultdict(dict)
    actual = defaultdict(dict)
    with task_costs(spark) as metrics:
        for customer, _, product, score in sorted_rows(
            Recommender(interactions_df).by_model()
        ):
            actual[customer][product] = score
    for customer, product in views:
        interaction_counts[customer][product] += 1
    for product, neighbour, similarity in sorted_rows(
        compute_item_similarities(interactions_df)
    ):
        similarities[product][neighbour] = similarity
    customer_counts = Counter(
        product for seen in interaction_counts.values() for product in seen
    )
    popular = sorted(
        customer_counts, key=lambda product: (-customer_counts[product], product)
    )
    for customer, seen in interaction_counts.items():
        scores = {
            product: POPULARITY_WEIGHT / rank for rank, product in enumerate(popular, 1)
        }
        for seen_product, count in seen.items():
            for neighbour, similarity in similarities[seen_product].items():
                scores[neighbour] += similarity * math.sqrt(count)
        top_k = sorted(set(scores) - set(seen), key=scores.get, reverse=True)[:10]
        assert list(actual[customer]) == top_k
        assert actual[customer] == pytest.approx(
            {item: scores[item] for item in top_k}, rel=1e-9
        )
    return metrics


def test_candidates_are_not_shuffled_individually(spark, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = Random(1)
    views = [(f"c{n % 500}", f"p{n % 5}-{rng.randrange(30)}") for n in range(6000)]
    assert verify_and_measure_recommendations(spark, tmp_path, views)[
        "shuffleRecordsWritten"
    ] < 22 * len(views)


def test_recommendations_are_exact_with_customer_and_product_skew(spark, tmp_path):
    spark.conf.set(HOT_KEY_ROWS_SETTING, "5")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    rng = Random(1)
    views = [("guest", f"p{n}") for n in range(60)]
    for customer in range(150):
        products = [f"p{rng.randrange(90)}", "best", f"p{50 + rng.randrange(12)}"]
        views += [(f"c{customer}", product) for product in products]
    verify_and_measure_recommendations(spark, tmp_path, views)
