"""Detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, xxhash64

from clickflow.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.clickflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Caps the per-hot-key data that operators broadcast. Any other key has under 1/4096 of the rows.
MAX_HOT_KEYS = 4096

_HOT_KEY_SAMPLE_ROWS = 500


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], threshold_factor: int = 1
) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if its row count, estimated from a sample, reaches both the configured threshold
    and the average partition size. Expensive skew mitigations can scale the configured threshold
    by ``threshold_factor``. Callers use this only to distribute work; their results never depend
    on the sample.
    """
    spark = df.sparkSession
    min_rows = threshold_factor * int(
        spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_fraction = min(1.0, _HOT_KEY_SAMPLE_ROWS / min_rows)
    num_partitions = min(get_shuffle_partitions(spark), MAX_HOT_KEYS)
    key_hash = xxhash64(*keys)
    top_counts = (
        df.select(key_hash.alias("key"))
        .sample(sample_fraction, seed=0)
        .rollup("key")
        .agg(count("*").alias("sampled"))
        .orderBy(desc("sampled"))
        .take(num_partitions + 1)
    )
    sample_size = top_counts[0].sampled if top_counts else 0
    threshold = max(min_rows * sample_fraction, sample_size / num_partitions)
    hot_hashes = [
        row.key
        for row in top_counts
        if row.key is not None and row.sampled >= threshold
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
