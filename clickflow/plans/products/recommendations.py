"""Item-based recommendations learned from customers' product-to-product transitions.

A candidate's score is the weighted sum of its similarities to the products in a customer's history,
plus a small popularity term. The exact top K are found without scoring the whole catalogue: each
product's edges are scanned by descending similarity until the rest cannot change the result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from clickflow.operators.columns import stack
from clickflow.operators.graphs import symmetrize_edges
from clickflow.operators.joins import skew_join
from clickflow.operators.ordered import GroupSum, OrderedGroups, Lag, running_count
from clickflow.operators.ranking import top_n_per_group
from clickflow.operators.skew import build_hot_key_predicate
from clickflow.plans.model_reports import record_model_metric
from clickflow.session import (
    SHUFFLE_PARTITIONS,
    scoped_settings,
    get_shuffle_partitions,
)
from clickflow.sources.archive import (
    ARRIVAL_ORDER,
    SERVER_LOGS,
    arrived_before,
    get_last_arrival_day,
)
from clickflow.sources.events import filter_known_customers, explode_product_ids
from clickflow.storage import (
    Folder,
    materialize,
    materialize_with_metrics,
    scratch_folder,
)
from clickflow.streaming.tables import SnapshotTable

RECOMMENDATIONS = SnapshotTable(
    "recommendations",
    "customer_id string, product_rank int, product_id string, score double",
)

TOP_K = 10

_INTERACTION_KEYS = ["customer_id", "product_id"]
# Added to a product's transition count to shrink similarities that have little support.
_SHRINKAGE = 5
# Small enough that popularity only breaks ties in similarity.
POPULARITY_WEIGHT = 1e-6
# Edges scanned per product in the first pass, and the multiplier for each subsequent pass.
_FIRST_LINKS = 16
_DEPTH_GROWTH_FACTOR = 8
_ROUNDING_TOLERANCE = 1e-12
_PRODUCTS_PER_ROW = 1024
_PREFERENCES_PER_TASK = 200_000
# One row per product takes more space than an array, so only split arrays for very hot products.
_SPLIT_THRESHOLD = 10
# Products are shuffled as arrays and exploded afterwards, so partitions must be small and a join
# on the exploded rows must not trigger another shuffle.
_LIST_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def extract_interactions(logs: DataFrame) -> DataFrame:
    """Return one row per product view, cart add or purchase by a known customer."""
    product_events = explode_product_ids(filter_known_customers(logs))
    return product_events.select(*_INTERACTION_KEYS, *ARRIVAL_ORDER, "index")


def compute_item_similarities(interactions: DataFrame) -> DataFrame:
    """Compute ``closeness`` from the share of a product's transitions to or from each neighbour.

    The share is squared to down-weight chance co-occurrences.
    """
    transitions = (
        OrderedGroups.of(interactions, ["customer_id"], [*ARRIVAL_ORDER, "index"])
        .annotate(neighbour=Lag("product_id"))
        .rows()
        .select(col("product_id").alias("node"), "neighbour")
        .where(col("node") != col("neighbour"))
    )
    pair_counts = (
        symmetrize_edges(transitions)
        .groupBy("node", "neighbour")
        .agg(count("*").alias("steps"))
    )
    pair_counts = materialize(pair_counts, "steps")
    totals = pair_counts.groupBy("node").agg(F.sum("steps").alias("all_steps"))
    similarity = (col("steps") / (col("all_steps") + _SHRINKAGE)) ** 2
    return skew_join(pair_counts, totals, ["node"]).select(
        col("node").alias("product_id"), "neighbour", similarity.alias("closeness")
    )


class Recommender:
    """Recommend each customer's top new products, by item similarity or by popularity alone.

    Internally, the ``product`` and ``neighbour`` columns identify products by popularity rank.
    """

    def __init__(self, interactions: DataFrame, places: int = TOP_K) -> None:
        self.spark = interactions.sparkSession
        self.places = places
        preferences = interactions.groupBy(*_INTERACTION_KEYS).agg(
            sqrt(count("*")).alias("liking")
        )
        preferences, metrics = materialize_with_metrics(
            preferences, "tastes", count=count("*")
        )
        num_partitions = max(
            get_shuffle_partitions(self.spark),
            metrics["count"] // _PREFERENCES_PER_TASK,
        )
        self.settings = {**_LIST_CONF, SHUFFLE_PARTITIONS: str(num_partitions)}

        products = preferences.groupBy("product_id").agg((-count("*")).alias("rarity"))
        ordered_products = OrderedGroups.of_few(products, [], ["rarity", "product_id"])
        ranking = ordered_products.annotate(product=running_count()).rows()
        ranking = ranking.select("product_id", col("product").cast("int"))
        self.ranking, metrics = materialize_with_metrics(
            ranking, "popularity", count=count("*")
        )
        self.product_count = metrics["count"]
        preferences = skew_join(preferences, self.ranking, ["product_id"]).drop(
            "product_id"
        )
        self.tastes = materialize(preferences, "tastes")
        self.links = materialize(
            self._closest_first(compute_item_similarities(interactions)), "links"
        )

    def by_model(self) -> DataFrame:
        preferences = self.tastes
        depth = _FIRST_LINKS
        completed = []
        with scoped_settings(self.spark, self.settings):
            while True:
                pruned = self._judged(self._partial_scores(preferences, depth), depth)
                pruned, metrics = materialize_with_metrics(
                    pruned, "judged", done=bool_and("is_done")
                )
                completed.append(
                    pruned.where("is_done").withColumn("depth", lit(depth))
                )
                if metrics["done"] is not False:
                    return rank_recommendations(
                        self._named(self._full_scores(stack(*completed))), self.places
                    )
                preferences, depth = (
                    pruned.where("NOT is_done").select(preferences.columns),
                    depth * _DEPTH_GROWTH_FACTOR,
                )

    def by_popularity(self) -> DataFrame:
        with scoped_settings(self.spark, self.settings):
            scores = self._partial_scores(self.tastes, depth=0).where(
                col("score").isNotNull()
            )
            ranked = scores.annotate(place=running_count()).rows()
            top_products = ranked.where(col("place") <= self.places)
            recommendations = self._named(
                top_products.withColumn("product_rank", col("place").cast("int"))
            )
        return recommendations.select(*RECOMMENDATIONS.columns)

    def _closest_first(self, edges: DataFrame) -> DataFrame:
        edges = materialize(edges, "links").withColumn("distance", -col("closeness"))
        with_neighbour_rank = skew_join(
            edges, self.ranking.toDF("neighbour", "rank"), ["neighbour"]
        )
        groups = OrderedGroups.of(
            with_neighbour_rank, ["product_id"], ["distance", "rank"], sized_by=edges
        )
        numbered_edges = groups.annotate(link_no=running_count()).rows()
        with_product_rank = skew_join(
            numbered_edges, self.ranking, ["product_id"], sized_by=edges
        )
        return with_product_rank.select(
            "product", col("rank").alias("neighbour"), "closeness", "link_no"
        )

    def _partial_scores(self, preferences: DataFrame, depth: int) -> OrderedGroups:
        """Return each customer's history products, followed by candidates by descending score.

        Scores use only the first ``depth`` edges and popularity. Exploded candidates are shuffled
        only for hot customers; the rest are aggregated and pruned in the task that explodes them.
        """
        neighbour_lists = skew_join(preferences, self._link_lists(depth), ["product"])
        candidate_lists = stack(neighbour_lists, self._popular_products(preferences))
        keys = ["customer_id"]
        order_by = ["distance", "product"]
        is_hot_key = build_hot_key_predicate(preferences, keys)
        if is_hot_key is None:
            return OrderedGroups(
                keys,
                order_by,
                _aggregate_scores(candidate_lists.repartition(*keys)),
                None,
            )
        hot_groups = OrderedGroups.of_few(
            _aggregate_scores(candidate_lists.where(is_hot_key)), keys, order_by
        )
        return replace(
            hot_groups,
            whole=_aggregate_scores(
                candidate_lists.where(~is_hot_key).repartition(*keys)
            ),
        )

    def _link_lists(self, depth: int) -> DataFrame:
        """Build adjacency lists of the first ``depth`` edges, plus the next edge as a self-loop."""
        target = when(col("link_no") > depth, col("product")).otherwise(
            col("neighbour")
        )
        top_edges = self.links.where(col("link_no") <= depth + 1).withColumn(
            "neighbour", target
        )
        self_loops = self.ranking.selectExpr(
            "product", "product AS neighbour", "0 AS link_no"
        )
        return (
            stack(top_edges, self_loops)
            .groupBy("product", expr(f"link_no DIV {_PRODUCTS_PER_ROW}"))
            .agg(collect_list(struct("neighbour", "closeness")).alias("links"))
            .selectExpr("product", "links.neighbour AS neighbours", "links.closeness")
        )

    def _popular_products(self, preferences: DataFrame) -> DataFrame:
        """Return the n + ``places`` most popular products per customer with n history products."""
        first_ranks = sequence(lit(1), "needed", lit(_PRODUCTS_PER_ROW))
        last_rank = least(col("first_rank") + _PRODUCTS_PER_ROW - 1, "needed")
        num_candidates = least(count("*") + self.places, lit(self.product_count))
        return (
            preferences.groupBy("customer_id")
            .agg(num_candidates.cast("int").alias("needed"))
            .withColumn("first_rank", explode(first_ranks))
            .select(
                "customer_id", sequence("first_rank", last_rank).alias("neighbours")
            )
        )

    def _judged(self, scores: OrderedGroups, depth: int) -> DataFrame:
        """Return each customer's history products and, if ``is_done``, their candidate shortlist.

        The shortlist holds products that could reach the top K once unscanned edges are added. A
        customer is done when no unscored product can qualify and the shortlist is small enough
        for individual lookups.
        """
        score, rank = col("score"), col("place")
        ranked = scores.annotate(
            place=running_count(score.isNotNull()),
            known=GroupSum(col("liking").isNotNull().cast("int")),
            all_unread=GroupSum("unread"),
        )
        rows = ranked.annotate(
            to_beat=GroupSum(when(rank == self.places, score)),
            one_too_many=GroupSum(when(rank == self.places + depth + 1, score)),
        ).rows()
        threshold = col("to_beat") * (1 - _ROUNDING_TOLERANCE) - zeroifnull(
            "all_unread"
        )
        popularity_bound = POPULARITY_WEIGHT / (col("known") + self.places + 1)
        is_fully_scanned = col("all_unread").isNull()
        is_done = (
            is_fully_scanned
            | threshold.isNull()
            | (threshold > greatest(popularity_bound, "one_too_many"))
        )
        has_unread = when(score.isNull(), col("unread").isNotNull()).otherwise(
            ~is_fully_scanned
        )
        return (
            rows.where(score.isNull() | (is_done & (score >= zeroifnull(threshold))))
            .withColumns({"is_done": is_done, "has_unread": has_unread})
            .select(
                "customer_id", "product", "liking", "score", "has_unread", "is_done"
            )
        )

    def _full_scores(self, pruned: DataFrame) -> DataFrame:
        """Compute exact candidate scores by adding the contributions of unscanned edges."""
        candidates = pruned.where("score IS NOT NULL")
        history = pruned.where("score IS NULL")
        pending = candidates.where("has_unread").groupBy("customer_id")
        pending = pending.agg(collect_list("product").alias("wanted"))
        history = history.where("has_unread").select(
            "customer_id", "product", "liking", "depth"
        )
        remaining = self._links_among(
            skew_join(history, pending, ["customer_id"])
        ).where("link_no > depth")
        remaining = remaining.selectExpr(
            "customer_id", "neighbour AS product", "closeness * liking AS score"
        )
        contributions = stack(candidates, remaining)
        return contributions.groupBy("customer_id", "product").agg(
            F.sum("score").alias("score")
        )

    def _links_among(self, lookups: DataFrame) -> DataFrame:
        """Look up edges beyond the initial depth from each product to its ``wanted`` candidates."""
        edges = self.links.where(col("link_no") > _FIRST_LINKS)
        keys = ["product"]
        is_hot_key = build_hot_key_predicate(self.tastes, keys, _SPLIT_THRESHOLD)
        if is_hot_key is not None:
            # Partition hot products by neighbour to avoid replicating their many edges.
            singletons = transform("wanted", lambda product: array(product))
            candidate_lists = when(is_hot_key, singletons).otherwise(array("wanted"))
            lookups = lookups.withColumn("wanted", explode(candidate_lists))
            lookups = lookups.withColumn(
                "part", is_hot_key.cast("int") * col("wanted")[0]
            )
            edges = edges.withColumn("part", is_hot_key.cast("int") * col("neighbour"))
            keys = [*keys, "part"]
        pairs = lookups.repartition(*keys).withColumn("neighbour", explode("wanted"))
        return pairs.join(
            edges.repartition(*keys).hint("shuffle_hash"), [*keys, "neighbour"]
        )

    def _named(self, rows: DataFrame) -> DataFrame:
        return skew_join(materialize(rows, "scores"), self.ranking, ["product"])


def _aggregate_scores(candidate_lists: DataFrame) -> DataFrame:
    """Compute each candidate's ``score`` and each history product's max ``unread`` contribution."""
    is_self_loop = col("neighbour") == col("product")
    contribution = col("closeness")[col("index")] * col("liking")
    score = zeroifnull("gifts") + POPULARITY_WEIGHT / col("product")
    return (
        candidate_lists.select(
            "*", posexplode("neighbours").alias("index", "neighbour")
        )
        .groupBy("customer_id", "neighbour")
        .agg(
            F.sum(contribution).alias("gifts"),
            F.max(when(is_self_loop, col("liking"))).alias("liking"),
            F.max(when(is_self_loop, contribution)).alias("unread"),
        )
        .withColumnRenamed("neighbour", "product")
        .withColumn("score", when(col("liking").isNull(), score))
        .withColumn("distance", -col("score"))
        .drop("gifts")
    )


def rank_recommendations(scores: DataFrame, places: int = TOP_K) -> DataFrame:
    """Return each customer's top ``places`` products by score, ranked from 1."""
    order_by = [desc("score"), col("product_id")]
    top_products = top_n_per_group(
        scores, ["customer_id"], order_by, places, "product_rank"
    )
    return top_products.select(*RECOMMENDATIONS.columns)


def count_hits(recommendations: DataFrame, holdout: DataFrame) -> int:
    """Count customers who interacted with a recommended product in the holdout set."""
    hits = recommendations.join(
        holdout.select(*_INTERACTION_KEYS).distinct(), _INTERACTION_KEYS, "left_semi"
    )
    return hits.select(count_distinct("customer_id")).first()[0]


def load_recommendations(spark: SparkSession, data_dir: str, output: str) -> dict:
    """Train on all but the last arrival day and overwrite ``recommendations``.

    Return that day's hit counts for the model and the popularity baseline, and record them in
    ``model_reports``.
    """
    logs = SERVER_LOGS.read(spark, data_dir)
    folder = Folder(spark, output)
    is_training = arrived_before(get_last_arrival_day(logs))
    recommender = Recommender(extract_interactions(logs.where(is_training)))
    RECOMMENDATIONS.replace(folder, recommender.by_model())
    holdout = extract_interactions(logs.where(~is_training))
    recommendation_sets = RECOMMENDATIONS.read(folder), recommender.by_popularity()
    hits = (
        count_hits(recommendations, holdout) for recommendations in recommendation_sets
    )
    return record_model_metric(folder, "customers with a recommended contact", *hits)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, training on all but the last arrival day."""
    output = scratch_folder(spark, "recommendations")
    load_recommendations(spark, data_dir, output.path)
    return RECOMMENDATIONS.read(output)
