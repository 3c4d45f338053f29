"""Customer-level log sampling that keeps sessions and carts intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import filter_known_customers


def sample_customers(logs: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Sample approximately ``share`` of the customers and return all of their rows.

    Sampling hashes the customer ID, so it is deterministic across runs and tables, and a
    smaller sample is a subset of a larger one with the same seed.
    """
    normalized_hash = xxhash64("customer_id", lit(seed)) / 2.0**64 + 0.5
    return filter_known_customers(logs).where(normalized_hash < share)


def customer_log_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows for a deterministic 10% sample of customers."""
    return sample_customers(SERVER_LOGS.read(spark, data_dir), share=0.1).select(
        "file_id", "line_no", "customer_id", "time_text", "event_source"
    )
