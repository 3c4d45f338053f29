"""Joins that handle key skew on the left side.

Spark's adaptive skew join optimization does not apply when one side comes directly from an
aggregation, which is the usual case here, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, when

from clickflow.operators.skew import build_hot_key_predicate
from clickflow.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 4
_MAX_SALTS = 4096


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Detect hot keys in ``left`` and salt them in an inner, left, semi or anti join.

    ``sized_by`` is an optional cheaper DataFrame to sample for hot keys.
    """
    is_hot = build_hot_key_predicate(left if sized_by is None else sized_by, keys)
    return salted_join(left, right, keys, is_hot, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
) -> DataFrame:
    """Join with known hot keys salted on the left and replicated once per salt on the right.

    The salt is a row hash rather than a random number, so task retries are deterministic.
    """
    if is_hot is None:
        return left.join(right, list(keys), how)
    num_salts = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession), _MAX_SALTS
    )
    max_salt = when(is_hot, num_salts - 1).otherwise(0)
    salted_left = left.withColumn("_salt", pmod(F.hash(*left.columns), max_salt + 1))
    replicated_right = right.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")
