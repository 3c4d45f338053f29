"""Jaccard similarity self-join that avoids an all-pairs comparison.

Uses the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). With members sorted by ascending frequency, two similar sets must share
a member in their prefixes. A member that occurs in nearly every set sorts last, so it contributes
to the similarity without generating candidate pairs.

Prefix filtering is ineffective for sets with only frequent members, such as products viewed only by
high-traffic accounts. Candidates for those sets come from MinHash LSH banding instead. Every
candidate pair is then verified exactly.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from clickflow.operators.columns import stack
from clickflow.operators.joins import skew_join
from clickflow.operators.ordered import GroupSum, OrderedGroups, running_count
from clickflow.storage import materialize

_PAIR_COLUMNS = ["small", "small_size", "large", "large_size"]

# Members that occur in more prefixes than this are excluded from the prefix join.
_HOT_MEMBER_THRESHOLD = 64
_HASHES_PER_BAND = 5
# Probability that LSH misses a pair exactly at the threshold. It drops quickly above the threshold.
_FALSE_NEGATIVE_RATE = 0.01


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``memberships`` has the columns ``set_id`` and ``member``; duplicate rows are ignored. The
    result has ``first`` < ``second``, the number of ``shared`` members and the ``similarity``.
    """
    ranked = _rank_by_frequency(
        materialize(memberships.distinct(), "memberships"), min_size
    )
    prefixes = ranked.where(col("after") + 1 >= _multiply_ceil(col("size"), threshold))
    hot_members = (
        prefixes.groupBy("member").count().where(col("count") > _HOT_MEMBER_THRESHOLD)
    )
    prefixes = materialize(
        skew_join(prefixes, hot_members, ["member"], "left"), "prefixes"
    )
    is_rare = col("count").isNull()
    lsh_set_ids = prefixes.where(~is_rare).select("set_id").distinct()
    candidates = stack(
        _generate_prefix_candidates(prefixes.where(is_rare).drop("count"), threshold),
        _generate_lsh_candidates(
            skew_join(ranked, lsh_set_ids, ["set_id"], "left_semi"), threshold
        ),
    ).distinct()
    small_members = ranked.select(col("set_id").alias("small"), "member")
    large_members = ranked.select(col("set_id").alias("large"), "member")
    overlap = col("shared")
    return (
        skew_join(small_members, candidates, ["small"])
        .join(large_members, ["large", "member"], "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
        .where(overlap >= _required_overlap(threshold))
        .select(
            least("small", "large").alias("first"),
            greatest("small", "large").alias("second"),
            overlap,
            (overlap / (col("small_size") + col("large_size") - overlap)).alias(
                "similarity"
            ),
        )
    )


def _rank_by_frequency(memberships: DataFrame, min_size: int) -> DataFrame:
    """Rank each set's members rarest first, adding the set ``size`` and the count ``after`` each."""
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("frequency"))
    with_frequency = skew_join(memberships, frequencies, ["member"])
    ranked = (
        OrderedGroups.of(
            with_frequency, ["set_id"], ["frequency", "member"], sized_by=memberships
        )
        .annotate(place=running_count(), size=GroupSum(lit(1)))
        .where(col("size") >= min_size)
        .rows()
        .select("set_id", "member", "size", (col("size") - col("place")).alias("after"))
    )
    return materialize(ranked, "ranked-members")


def _generate_prefix_candidates(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    # Minimum overlap a set needs for any match, as the smaller or larger side of the pair.
    min_overlap = {
        "small": _multiply_ceil(col("small_size"), 2 * threshold / (1 + threshold)),
        "large": _multiply_ceil(col("large_size"), threshold),
    }
    small, large = (
        ranked.withColumnsRenamed(
            {"set_id": side, "size": f"{side}_size", "after": f"{side}_after"}
        ).where(col(f"{side}_after") + 1 >= overlap)
        for side, overlap in min_overlap.items()
    )
    # Any other shared members come after the last match and beyond the prefix that ends first.
    max_remaining_overlap = least(
        F.min("small_after"), F.min("large_after"), greatest(*min_overlap.values()) - 1
    )
    return (
        skew_join(large, small, ["member"])
        .where(expr("(small_size, small) < (large_size, large)"))
        .where(col("small_size") >= min_overlap["large"])
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.count("*") + max_remaining_overlap).alias("at_most"))
        .where(col("at_most") >= _required_overlap(threshold))
        .drop("at_most")
    )


def _generate_lsh_candidates(members: DataFrame, threshold: Fraction) -> DataFrame:
    collision_probability = min(float(threshold) ** _HASHES_PER_BAND, 0.5)
    num_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-collision_probability)
    )
    minhashes = [
        F.min(xxhash64("member", "band", lit(n))) for n in range(_HASHES_PER_BAND)
    ]
    band_keys = materialize(
        members.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("set_id", "size", "band")
        .agg(xxhash64(*minhashes).alias("key"))
        .drop("band"),
        "band-keys",
    )
    small, large = (
        band_keys.toDF(side, f"{side}_size", "key") for side in ("small", "large")
    )
    pairs = skew_join(large, small, ["key"]).where(
        "(small_size, small) < (large_size, large)"
    )
    return pairs.select(*_PAIR_COLUMNS)


def _required_overlap(threshold: Fraction) -> Column:
    return _multiply_ceil(
        col("small_size") + col("large_size"), threshold / (1 + threshold)
    )


def _multiply_ceil(count: Column, factor: Fraction) -> Column:
    return ceil(count * factor.numerator / factor.denominator)
