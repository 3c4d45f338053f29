"""Hourly top products by cart adds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.times import HOUR, period_start
from clickflow.operators.columns import stack
from clickflow.operators.ranking import top_n_per_group
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import timed_events, views_and_adds
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import Batch, KeyedTable

TRENDING_PRODUCTS = KeyedTable(
    "trending_products",
    "hour_start timestamp, product_rank int, product_id string, cart_adds bigint,"
    " view_count bigint",
    keys=["hour_start", "product_rank"],
)


def start_trending_products(run: StreamRun, places: int = 10) -> list[StreamingQuery]:
    """Upsert each hour's top products by cart adds, then views, into ``trending_products``.

    Counts only increase, so it is enough to re-rank the previous top products and the updated ones.
    """
    is_add = col("is_add")
    counts = (
        views_and_adds(timed_events(run.feed.server_logs()))
        .groupBy(period_start("event_time", HOUR).alias("hour_start"), "product_id")
        .agg(count_if(is_add).alias("cart_adds"), count_if(~is_add).alias("view_count"))
        .where(col("cart_adds") > 0)
    )
    order_by = [desc("cart_adds"), desc("view_count"), col("product_id")]

    def update_rankings(batch: Batch) -> None:
        with cached(batch.rows) as updates:
            affected_hours = updates.select("hour_start").distinct()
            previous_top = batch.before(TRENDING_PRODUCTS, matching=affected_hours)
            candidates = stack(
                updates,
                previous_top.join(updates, ["hour_start", "product_id"], "left_anti"),
            )
            top_products = top_n_per_group(
                candidates, ["hour_start"], order_by, places, "product_rank"
            )
            batch.write(TRENDING_PRODUCTS, top_products)

    return [
        run.each_batch(counts, TRENDING_PRODUCTS.name, update_rankings, mode="update")
    ]


def trending_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by cart adds for each hour."""
    replay = Replay(spark, data_dir, SERVER_LOGS)
    return TRENDING_PRODUCTS.read(replay.in_any_order(start_trending_products))
