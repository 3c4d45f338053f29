"""Test the operators against brute-force implementations on skewed input."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations
from random import Random
from statistics import median_low

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit

from clickflow.operators import similarity
from clickflow.operators.columns import stack
from clickflow.operators.graphs import connected_components, pagerank
from clickflow.operators.itemsets import Baskets
from clickflow.operators.joins import skew_join
from clickflow.operators.ordered import (
    Lead,
    GroupSum,
    OrderedGroups,
    Lag,
    RunningMax,
    RunningSum,
    running_count,
)
from clickflow.operators.ranking import compute_lower_medians, with_rank_totals
from clickflow.operators.similarity import find_similar_sets
from clickflow.operators.skew import HOT_KEY_ROWS_SETTING, build_hot_key_predicate
from clickflow.operators.trailing import with_trailing_aggregates
from clickflow.plans.products.baskets import (
    rank_co_purchased_products,
    find_connected_product_groups,
)
from clickflow.storage import materialize
from tests.comparing import assert_same_table, sorted_rows


@pytest.fixture(autouse=True)
def small_keys_count_as_hot(spark):
    spark.conf.set(HOT_KEY_ROWS_SETTING, "1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")


def table(spark, rows, schema):
    return materialize(spark.createDataFrame(list(rows), schema), "input")


def make_skewed_df(spark, num_rows=600):
    """Build a DataFrame where a third of the keys are 0, a third are null, and some values are null."""
    return spark.range(num_rows).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 + 1 END AS key",
        "id AS place",
        "nullif(pmod(hash(id), 7), 3) AS value",
    )


def get_max_partition_fraction(df):
    sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(sizes) / sum(sizes)


def test_hot_key_predicate_matches_only_skewed_keys(spark):
    df = make_skewed_df(spark)
    hot_keys_df = (
        df.where(build_hot_key_predicate(df, ["key"])).select("key").distinct()
    )
    assert sorted_rows(hot_keys_df) == [(None,), (0,)]
    assert build_hot_key_predicate(df, ["place"]) is None
    assert build_hot_key_predicate(df.limit(0), ["key"]) is None


def test_ordered_groups_match_native_window_functions(spark):
    df = make_skewed_df(spark)
    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.select(
        "*",
        lag("value").over(window).alias("before"),
        lead("value").over(window).alias("after"),
        F.sum("place").over(window).alias("sum"),
        F.max("value")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("greatest"),
        F.sum("value").over(Window.partitionBy("key")).alias("total"),
    )
    groups = OrderedGroups.of(df, ["key"], ["place"]).annotate(
        before=Lag("value"),
        after=Lead("value"),
        sum=RunningSum("place"),
        greatest=RunningMax("value", inclusive=False),
        total=GroupSum("value"),
    )
    assert_same_table(groups.rows(), expected_df)

    drop_middle_slices = ~col("place").between(100, 500)
    assert_same_table(
        groups.where(drop_middle_slices).annotate(earlier=Lag("sum")).rows(),
        expected_df.where(drop_middle_slices).withColumn(
            "earlier", lag("sum").over(window)
        ),
    )


def test_hot_keys_are_split_across_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(spark, 30_000).fillna(-1)
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["place"]).annotate(number=running_count()).rows()
    )
    assert get_max_partition_fraction(numbered_df) < 0.15
    joined_df = skew_join(df, df.groupBy("key").count(), ["key"])
    assert get_max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_native_joins(spark, how):
    left = make_skewed_df(spark)
    right = spark.sql("VALUES (0L, 'a'), (0L, 'b'), (2L, 'c'), (NULL, 'd')").toDF(
        "key", "name"
    )
    assert_same_table(
        skew_join(left, right, ["key"], how), left.join(right, "key", how)
    )


@pytest.mark.parametrize("span", [0, 3])
def test_trailing_sums_span_block_boundaries(spark, span):
    df = make_skewed_df(spark).withColumn("place", col("place") - 300)
    window = Window.partitionBy("key").orderBy("place").rangeBetween(-span, 0)
    assert_same_table(
        with_trailing_aggregates(df, ["key"], "place", span, recent=F.sum("value")),
        df.withColumn("recent", F.sum("value").over(window)),
    )


def test_ties_share_a_rank_across_slices(spark):
    df = make_skewed_df(spark).fillna(0).select("value", "place")
    ranked = sorted_rows(with_rank_totals(df, col("value"), "place", count=lit(1)))
    values = [row[0] for row in ranked]
    assert [row[2:] for row in ranked] == [
        (600, values.index(value)) for value in values
    ]


def test_lower_medians(spark):
    df = make_skewed_df(spark, 6000).dropna(subset="value")
    groups = defaultdict(list)
    for key, _, value in sorted_rows(df):
        groups[key].append(value)
    expected = [
        (key, len(values), median_low(values)) for key, values in groups.items()
    ]
    assert sorted_rows(compute_lower_medians(df, ["key"], "value")) == expected


def test_connected_components_on_path_and_star_graphs(spark):
    path = Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (500, 100),
    ]
    components_df = connected_components(table(spark, edges, "node int, neighbour int"))
    expected = dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert dict(sorted_rows(components_df)) == expected


def test_pagerank_redistributes_dangling_node_scores(spark):
    names = ["", "+pool", "a", "b", "pool"]
    weights = np.array(
        [[0, 1, 3, 0, 1], [0] * 5, [2, 0, 0, 0, 1], [0] * 5, [0, 5, 0, 0, 0]]
    )
    totals = weights.sum(axis=1, keepdims=True)
    expected = np.full(5, 0.2)
    for _ in range(7):
        expected = 0.15 / 5 + 0.85 * expected @ np.where(
            totals, weights / totals.clip(1), 0.2
        )
    nodes = table(
        spark, zip(names, totals.ravel().tolist()), "node string, weight_out long"
    )
    edges = [(names[a], names[b], int(weights[a, b])) for a, b in np.argwhere(weights)]
    edges = table(spark, edges, "node string, neighbour string, weight long")
    scores = dict(sorted_rows(pagerank(nodes, edges, 7, damping=0.85)))
    assert scores == pytest.approx(dict(zip(names, expected)))


def test_frequent_itemsets_count_large_and_duplicate_baskets(spark):
    rng = Random(1)
    baskets = [[0, *rng.sample(range(1, 12), rng.randrange(5))] for _ in range(60)]
    baskets += [rng.sample(range(90), 36) for _ in range(5)]
    baskets += [baskets[-1], []]
    support = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(sorted(basket), size)
    )
    actual_df = Baskets.of(
        table(spark, zip(baskets), "items array<int>")
    ).frequent_sets(3, max_size=4)
    assert sorted_rows(actual_df) == sorted(
        (list(s), n) for s, n in support.items() if n >= 3
    )


def test_large_baskets_avoid_pair_explosion(spark):
    large_basket = list(range(40_000))
    baskets = [large_basket, large_basket[1:], [1, 2], [0, 3], [0, 3, 4]]
    pairs_df = Baskets.of(
        table(spark, zip(baskets), "items array<int>")
    ).frequent_pairs(3)
    assert sorted_rows(pairs_df) == [(0, 3, 3), (1, 2, 3), (3, 4, 3)]


def test_co_purchase_ranking_is_exact_with_large_duplicate_baskets(spark):
    rng = Random(1)
    baskets = [rng.sample(range(200), rng.randrange(2, 6)) for _ in range(100)]
    for copies in (1, 1, 2, 3, 3, 7):
        baskets += [rng.sample(range(200), 40)] * copies
    support = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    expected = defaultdict(list)
    for (item, other), count in sorted(
        support.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if count >= 3 and len(expected[item]) < 5:
            expected[item].append((item, len(expected[item]) + 1, other, count))
    actual_df = rank_co_purchased_products(
        Baskets.of(table(spark, zip(baskets), "items array<int>"))
    )
    assert [row[:4] for row in sorted_rows(actual_df)] == sorted(
        sum(expected.values(), [])
    )


def test_large_duplicate_baskets_avoid_pair_explosion(spark):
    rows = [list(range(30_000))] * 3 + [[29_999, 30_000]] * 3 + [[7, 29_998], [30_001]]
    baskets = Baskets.of(table(spark, zip(rows), "items array<int>"))
    ranked = sorted_rows(
        rank_co_purchased_products(baskets, places=2).drop("confidence", "lift")
    )
    assert len(ranked) == 60_001
    assert [row for row in ranked if row[0] == 7] == [(7, 1, 29_998, 4), (7, 2, 0, 3)]
    groups_df = (
        find_connected_product_groups(baskets)
        .select("group_id", "group_size")
        .distinct()
    )
    assert sorted_rows(groups_df) == [(0, 30_001), (30_001, 1)]


def test_large_overlapping_baskets_scale_linearly_with_basket_size(spark):
    basket_size = 20_000
    rows = [list(range(offset, offset + basket_size)) for offset in range(3)] + [
        [500, 900]
    ]
    baskets = Baskets.of(table(spark, zip(rows), "items array<int>"))
    assert baskets.spanning_pairs(3).count() < 3 * basket_size
    ranked = sorted_rows(
        rank_co_purchased_products(baskets, places=2).drop("confidence", "lift")
    )
    assert len(ranked) == 2 * (basket_size - 2)
    assert [row for row in ranked if row[0] == 900] == [
        (900, 1, 500, 4),
        (900, 2, 2, 3),
    ]
    groups_df = (
        find_connected_product_groups(baskets)
        .where("group_size > 1")
        .select("group_id", "group_size")
    )
    assert sorted_rows(groups_df.distinct()) == [(2, basket_size - 2)]


def test_similar_sets_limits_candidate_pairs_for_frequent_members(spark, monkeypatch):
    rng, candidate_counts = Random(1), []
    sets = [set(rng.sample(range(200), 6)) for _ in range(4000)]
    sets += [
        {*sorted(members)[:4], *rng.sample(range(200), 2)} for members in sets[:200]
    ]
    matrix = np.array(
        [[member in members for member in range(200)] for members in sets], "f4"
    )
    sizes = matrix.sum(axis=1)
    expected = set(
        zip(*np.triu(3 * matrix @ matrix.T >= sizes + sizes[:, None], 1).nonzero())
    )

    def count_and_stack(*candidate_dfs):
        candidate_counts.extend(df.count() for df in candidate_dfs)
        return stack(*candidate_dfs)

    monkeypatch.setattr(similarity, "stack", count_and_stack)
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    pairs_df = find_similar_sets(
        table(spark, memberships, "set_id int, member int"), Fraction(1, 2)
    )
    actual = {row[:2] for row in sorted_rows(pairs_df)}
    assert actual <= expected and len(actual) > 0.95 * len(expected)
    assert candidate_counts[1] > len(actual) / 2 and sum(candidate_counts) < 10 * len(
        sets
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10)])
def test_similar_sets_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = Random(1)
    sets = [{-1, *rng.sample(range(n // 8, n // 8 + 12), n % 11)} for n in range(90)]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= 3
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    memberships = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    actual_df = find_similar_sets(
        table(spark, memberships * 2, "set_id int, member int"), threshold, 3
    )
    assert sorted_rows(actual_df) == expected
