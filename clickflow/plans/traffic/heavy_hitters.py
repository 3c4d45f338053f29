"""Track the most frequent customers and products (heavy hitters) with bounded state.

The state is one Misra-Gries summary per ID kind. Its error bound holds under arbitrary merges
(Agarwal et al., "Mergeable Summaries", 2012): counts are never overestimated, and are
underestimated by at most the total divided by the number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, desc, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import viewed_product
from clickflow.operators.columns import stack
from clickflow.operators.ranking import top_n_per_group
from clickflow.sources.archive import SERVER_LOGS
from clickflow.storage import Folder, cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import Batch, SnapshotTable

NUM_COUNTERS = 1000

ID_SUMMARY = SnapshotTable(
    "id_summary",
    "id_kind string, id_value string, estimated_count bigint, total_count bigint",
)


def start_heavy_hitters(run: StreamRun) -> list[StreamingQuery]:
    """Maintain 1,000 counters each for customers and viewed products in ``id_summary``."""
    ids = create_map(lit("customer"), "customer_id", lit("product"), viewed_product())
    occurrences = run.feed.server_logs().select(
        explode(ids).alias("id_kind", "id_value")
    )
    return [run.each_batch(occurrences.dropna(), ID_SUMMARY.name, _merge_into_summary)]


def _merge_into_summary(batch: Batch) -> None:
    summary = batch.before(ID_SUMMARY)
    new_rows = batch.rows.withColumns({"estimated_count": lit(1), "fresh": lit(1)})
    merged = (
        stack(summary, new_rows)
        .groupBy("id_kind", "id_value")
        .agg(
            F.sum("estimated_count").alias("merged_count"),
            count("fresh").alias("total_count"),
        )
    )
    with cached(merged):
        previous_totals = summary.select("id_kind", "total_count").distinct()
        totals = (
            stack(previous_totals, merged)
            .groupBy("id_kind")
            .agg(F.sum("total_count").alias("total_count"))
        )
        order = [desc("merged_count"), "id_value"]
        top_ids = top_n_per_group(
            merged.drop("total_count"), ["id_kind"], order, NUM_COUNTERS, "place"
        )
        decrement = F.max(
            when(col("place") == NUM_COUNTERS, col("merged_count")).otherwise(0)
        )
        estimate = col("merged_count") - decrement.over(Window.partitionBy("id_kind"))
        batch.write(
            ID_SUMMARY,
            top_ids.withColumn("estimated_count", estimate).join(totals, "id_kind"),
        )


def read_heavy_hitters(output: Folder, per_thousand: int = 5) -> DataFrame:
    """Return all IDs with at least ``per_thousand`` of every 1,000 occurrences of their kind.

    May include false positives up to 0.1 percentage points below the threshold.
    """
    scaled_upper_bound = col("estimated_count") * NUM_COUNTERS + col("total_count")
    scaled_threshold = col("total_count") * (per_thousand * NUM_COUNTERS / 1000)
    return ID_SUMMARY.read(output).where(scaled_upper_bound >= scaled_threshold)


def heavy_hitters_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers and viewed products account for at least 0.5% of the stream."""
    return read_heavy_hitters(
        Replay(spark, data_dir, SERVER_LOGS).in_any_order(start_heavy_hitters)
    )
