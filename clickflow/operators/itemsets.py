"""Exact frequent itemset mining with a maximum itemset size.

Spark's FP-growth cannot limit itemset size, so a few large identical baskets make it enumerate all
their subsets. It also collects the frequent items to the driver. This module uses a level-wise
search instead.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clickflow.operators.columns import stack
from clickflow.operators.joins import skew_join
from clickflow.operators.ranking import top_n_per_group
from clickflow.storage import materialize, materialize_with_metrics

# Baskets up to this size are exploded directly into pairs, producing at most 16 rows per item.
MAX_NARROW_BASKET_SIZE = 32
_ITEMS_PER_BLOCK = 256
_PAIR_COLUMNS = ["first", "second"]


@dataclass(frozen=True, eq=False)
class Baskets:
    """Deduplicated baskets, each with an ID, sorted ``items`` and a ``weight`` counting copies."""

    rows: DataFrame
    total: int
    widest: int

    @classmethod
    def of(cls, baskets: DataFrame) -> Baskets:
        """Build from one row per basket with distinct ``items``, ignoring empty baskets."""
        deduplicated = (
            baskets.where(F.size("items") > 0)
            .groupBy(sort_array("items").alias("items"))
            .agg(count("*").alias("weight"))
            .withColumn("basket", monotonically_increasing_id())
        )
        df, metrics = materialize_with_metrics(
            deduplicated,
            "baskets",
            total=F.sum("weight"),
            widest=F.max(F.size("items")),
        )
        return cls(df, metrics["total"] or 0, metrics["widest"] or 0)

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        memberships = self.rows.select(explode("items").alias("item"), "weight")
        return _filter_by_support(memberships, ["item"], 1)

    def frequent_pairs(self, min_support: int, best: int | None = None) -> DataFrame:
        """Return pairs ``first`` < ``second`` that occur in at least ``min_support`` ``baskets``.

        If ``best`` is set, pairs outside the top ``best`` for both items may be omitted, ranking
        by descending support and then ascending partner item. This avoids enumerating every pair
        in wide baskets.
        """
        return _filter_by_support(
            self._pair_occurrences(min_support, best), _PAIR_COLUMNS, min_support
        )

    def spanning_pairs(self, min_support: int) -> DataFrame:
        """Return a subset of the frequent pairs with the same connected components.

        A basket with ``min_support`` copies connects all its items, so one pair per item suffices.
        For other baskets, omitted pairs stay connected through the leader of an equivalence class.
        """
        is_frequent = col("weight") >= min_support
        other_pairs = replace(self, rows=self.rows.where(~is_frequent)).frequent_pairs(
            min_support, 1
        )
        return stack(
            _pair_prefix_items(self.rows.where(is_frequent), 1),
            other_pairs.select(*_PAIR_COLUMNS),
        )

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Return sorted sets of 2 to ``max_size`` ``items`` in at least ``min_support`` baskets."""
        pair_occurrences = materialize(
            self._pair_occurrences(min_support), "occurrences"
        )
        pairs = materialize(
            _filter_by_support(pair_occurrences, _PAIR_COLUMNS, min_support), "pairs"
        )
        levels = [pairs.select(array(*_PAIR_COLUMNS).alias("items"), "baskets")]
        occurrences = skew_join(
            pair_occurrences, _order_by_frequency(pairs), _PAIR_COLUMNS
        )
        for size in range(3, max_size + 1):
            candidates = materialize(_extend_itemsets(occurrences, size), "occurrences")
            frequent = _filter_by_support(candidates, ["members"], min_support)
            levels.append(
                frequent.select(sort_array("members.item").alias("items"), "baskets")
            )
            if size < max_size:
                occurrences = skew_join(candidates, frequent, ["members"], "left_semi")
        return stack(*levels)

    def _pair_occurrences(self, min_support: int, best: int | None = None) -> DataFrame:
        """Return (basket, pair) rows covering every occurrence of each potentially frequent pair.

        To avoid enumerating all pairs in wide baskets, each item defers its widest baskets while
        their total weight stays below ``min_support``. A frequent pair must then occur in a basket
        that neither item defers, so deferred baskets are only checked for pairs found elsewhere.

        If ``best`` is set, items in the same wide baskets form an equivalence class. They tie as
        partners, so only the smallest few in each class (its leaders) are paired with all others.
        """
        is_narrow = F.size("items") <= MAX_NARROW_BASKET_SIZE
        later_items = F.slice("items", col("index") + 2, MAX_NARROW_BASKET_SIZE)
        narrow_pairs = (
            self.rows.where(is_narrow)
            .select("*", posexplode("items").alias("index", "first"))
            .select("basket", "weight", "first", explode(later_items).alias("second"))
        )
        if self.widest <= MAX_NARROW_BASKET_SIZE:
            return narrow_pairs
        wide_baskets = self.rows.where(~is_narrow)
        memberships = wide_baskets.select(
            "basket",
            "weight",
            F.size("items").alias("width"),
            explode("items").alias("item"),
        )
        memberships = materialize(
            _flag_top_candidates(memberships, best), "wide-members"
        )
        deferrable = memberships
        candidates = narrow_pairs.select(*_PAIR_COLUMNS)
        if best:
            # Pairs that occur in just one frequent basket tie on support, so only its smallest
            # items can be top partners.
            deferrable = memberships.withColumn(
                "weight", least("weight", lit(min_support - 1))
            )
            frequent_baskets = wide_baskets.where(col("weight") >= min_support)
            candidates = stack(candidates, _pair_prefix_items(frequent_baskets, best))
        deferred = materialize(
            _select_deferred_memberships(deferrable, min_support), "held-baskets"
        )
        block_pairs = _generate_pairs_in_blocks(
            memberships.join(deferred, ["basket", "item"], "left_anti")
        )
        non_leaders = memberships.where(~col("is_leader")).select("basket", "item")
        wide_pairs = stack(
            block_pairs,
            _lookup_deferred_occurrences(
                stack(candidates, block_pairs.select(*_PAIR_COLUMNS)).distinct(),
                deferred,
                memberships,
            ),
            _lookup_deferred_occurrences(
                candidates.distinct(), non_leaders, memberships
            ),
        )
        return stack(narrow_pairs, wide_pairs.distinct())


def _flag_top_candidates(memberships: DataFrame, best: int | None) -> DataFrame:
    """Add ``is_leader``: whether the item can be a top-``best`` partner in its equivalence class."""
    if best is None:
        return memberships.withColumn("is_leader", lit(True))
    digest = struct(*(bit_xor(xxhash64("basket", lit(seed))) for seed in range(2)))
    items = memberships.groupBy("item").agg(digest.alias("class"))
    leaders = top_n_per_group(items, ["class"], ["item"], best + 1, "place").select(
        "item", "place"
    )
    joined = skew_join(memberships, leaders, ["item"], "left")
    return joined.select(*memberships.columns, isnotnull("place").alias("is_leader"))


def _pair_prefix_items(baskets: DataFrame, prefix_size: int) -> DataFrame:
    """Pair each basket's first ``prefix_size`` items with every item that follows them."""
    return (
        baskets.select(
            F.slice("items", 1, prefix_size).alias("least"),
            explode("items").alias("item"),
        )
        .select(explode("least").alias("first"), col("item").alias("second"))
        .where(col("first") < col("second"))
    )


def _filter_by_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    support_counts = occurrences.groupBy(*keys).agg(F.sum("weight").alias("baskets"))
    return support_counts.where(col("baskets") >= min_support)


def _select_deferred_memberships(memberships: DataFrame, min_support: int) -> DataFrame:
    order_by = [desc("width"), col("basket")]
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("item").orderBy("place")
    )
    return (
        top_n_per_group(memberships, ["item"], order_by, min_support - 1, "place")
        .withColumn("weight_so_far", cumulative_weight)
        .where(col("weight_so_far") < min_support)
        .select("basket", "item")
    )


def _generate_pairs_in_blocks(memberships: DataFrame) -> DataFrame:
    """Pair each item with its basket's leaders, using blocks to spread wide baskets over tasks."""
    num_blocks = ceil(col("width") / _ITEMS_PER_BLOCK)
    block_ids = explode(sequence(lit(0), num_blocks - 1)).alias("block")
    leaders = memberships.where("is_leader").selectExpr(
        "basket", "item AS leader", "width"
    )
    pair = least("item", "leader").alias("first"), greatest("item", "leader").alias(
        "second"
    )
    return (
        memberships.withColumn("block", pmod(xxhash64("item"), num_blocks))
        .join(leaders.select("basket", "leader", block_ids), ["basket", "block"])
        .where("item < leader OR NOT is_leader")
        .select("basket", "weight", *pair)
    )


def _lookup_deferred_occurrences(
    pairs: DataFrame, deferred: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Find the occurrences of ``pairs`` in baskets deferred by either item."""
    other_item = when(col("item") == col("first"), col("second")).otherwise(
        col("first")
    )
    return (
        pairs.withColumn("item", explode(array(*_PAIR_COLUMNS)))
        .join(deferred, "item")
        .withColumn("item", other_item)
        .join(memberships, ["basket", "item"])
        .select("basket", "weight", *_PAIR_COLUMNS)
    )


def _order_by_frequency(pairs: DataFrame) -> DataFrame:
    """Add ``members``: the pair sorted by ascending degree (number of frequent partners).

    Itemsets are extended by joining on their prefix, so this keeps the most popular items out of
    the join key.
    """
    endpoints = pairs.select(
        *_PAIR_COLUMNS, explode(array(*_PAIR_COLUMNS)).alias("item")
    )
    degrees = endpoints.groupBy("item").agg(count("*").alias("degree"))
    members = sort_array(collect_list(struct("degree", "item")))
    return (
        skew_join(endpoints, degrees, ["item"])
        .groupBy(*_PAIR_COLUMNS)
        .agg(members.alias("members"))
    )


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Build candidates of ``size`` items by self-joining a basket's frequent itemsets on prefix."""
    itemsets = occurrences.select(
        "basket",
        "weight",
        F.slice("members", 1, size - 2).alias("front"),
        element_at("members", size - 1).alias("last"),
    )
    return (
        itemsets.join(
            itemsets.withColumnRenamed("last", "other"), ["basket", "weight", "front"]
        )
        .where(col("last") < col("other"))
        .select(
            "basket", "weight", concat("front", array("last", "other")).alias("members")
        )
    )
