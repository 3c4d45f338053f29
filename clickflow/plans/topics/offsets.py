"""Audit consumed messages against the offsets of each topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickflow.operators.ordered import OrderedGroups, Lag, RunningMax
from clickflow.sources.archive import TOPIC_MESSAGES

_PARTITION_KEYS = ["topic", "msg_partition"]


def audit_offsets(received: DataFrame) -> DataFrame:
    """Report redeliveries, offset gaps, out-of-order timestamps and next offset per partition."""
    offset = col("msg_offset")
    messages = received.groupBy(*_PARTITION_KEYS, offset).agg(
        count("*").alias("deliveries"), F.min("msg_time").alias("msg_time")
    )
    ordered = OrderedGroups.of(
        messages, _PARTITION_KEYS, ["msg_offset"], sized_by=received
    ).annotate(previous_offset=Lag(offset), latest_time=RunningMax("msg_time"))
    message_count = count("*")
    next_offset = F.max(offset) + 1
    return (
        ordered.rows()
        .groupBy(*_PARTITION_KEYS)
        .agg(
            message_count.alias("messages"),
            (F.sum("deliveries") - message_count).alias("redeliveries"),
            F.min(offset).alias("first_offset"),
            next_offset.alias("next_offset"),
            count_if(offset > col("previous_offset") + 1).alias("gaps"),
            (next_offset - F.min(offset) - message_count).alias("missing_offsets"),
            count_if(col("msg_time") < col("latest_time")).alias("out_of_order"),
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery metrics and the offset to resume from for each topic partition."""
    return audit_offsets(TOPIC_MESSAGES.read(spark, data_dir))
