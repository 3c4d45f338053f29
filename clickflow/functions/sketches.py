"""Fixed-size sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, isnotnull, when, xxhash64

# 2**14 registers: a standard error of 0.8% in at most 16 kB, and far less for small sets.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), _HLL_LG_CONFIG_K)
