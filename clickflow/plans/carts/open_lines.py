"""Open cart lines: the items left in each cart after purchases, regardless of arrival order.

Spark's state store holds the totals of all adds and the latest purchase per customer and product.
That is sufficient when a line's adds are all before or all after the purchase. Other lines are
recomputed from a table of adds partitioned by day, reading only days with adds since the purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.money import finite_sum
from clickflow.functions.times import DAY, period_number
from clickflow.operators.columns import share_via_shuffle, stack
from clickflow.operators.joins import skew_join
from clickflow.plans.carts.movements import CART_LINE_KEYS, extract_cart_movements
from clickflow.sources.archive import SERVER_LOGS
from clickflow.sources.events import event_sort_key
from clickflow.storage import cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import (
    DELETED,
    AppendTable,
    Batch,
    KeyedTable,
    build_day_filter,
)

_CART_LINE_KEY_SCHEMA = "customer_id string, product_id string"

OPEN_CART_LINES = KeyedTable(
    "open_cart_lines",
    f"{_CART_LINE_KEY_SCHEMA}, open_items bigint, open_price double, open_since timestamp",
    keys=CART_LINE_KEYS,
)
ADDS_BY_DAY = AppendTable(
    "adds_by_day",
    f"{_CART_LINE_KEY_SCHEMA}, event_time timestamp, file_id bigint, line_no int, price double, day bigint",
    partition_by=["day"],
)


def start_open_carts(run: StreamRun) -> list[StreamingQuery]:
    """Upsert changed cart lines into ``open_cart_lines`` and delete fully purchased ones."""
    movements = extract_cart_movements(run.feed.numbered_server_logs())
    movements = share_via_shuffle(
        movements.withColumn("day", period_number("event_time", DAY))
    )
    is_add = ~col("is_purchase")
    lines = movements.groupBy(*CART_LINE_KEYS).agg(
        *_open_cart_aggregates(is_add),
        F.min(when(is_add, event_sort_key())).alias("first_add"),
        F.max(when(is_add, event_sort_key())).alias("last_add"),
        F.max(when(~is_add, event_sort_key())).alias("last_purchase"),
        collect_set(when(is_add, col("day"))).alias("days"),
    )
    lines_and_adds = stack(lines, movements.where(is_add))
    return [
        run.each_batch(
            lines_and_adds, OPEN_CART_LINES.name, _write_open_cart_lines, "update"
        )
    ]


def _open_cart_aggregates(condition: Column) -> list[Column]:
    return [
        count_if(condition).alias("open_items"),
        finite_sum(when(condition, col("price"))).alias("open_price"),
        F.min(when(condition, col("event_time"))).alias("open_since"),
    ]


def _write_open_cart_lines(batch: Batch) -> None:
    def is_purchased(add_sort_key: Column) -> Column:
        return coalesce(col("last_purchase") > add_sort_key, lit(False))

    with cached(batch.rows) as batch_df:
        batch.write(ADDS_BY_DAY, batch_df.where(isnotnull("day")))
        lines = batch_df.where(col("open_items") > 0)
        lines = lines.withColumn(DELETED, is_purchased(col("last_add")))
        is_partially_purchased = is_purchased(col("first_add")) & ~col(DELETED)
        partial_lines = lines.where(is_partially_purchased).select(
            *CART_LINE_KEYS, "last_purchase", "days"
        )

        purchase_day = period_number("last_purchase.event_time", DAY)
        day_filter = build_day_filter(
            partial_lines, F.filter("days", lambda day: day >= purchase_day)
        )
        adds = skew_join(
            batch.after(ADDS_BY_DAY).where(day_filter),
            partial_lines.drop("days"),
            CART_LINE_KEYS,
        )
        open_totals = adds.groupBy(*CART_LINE_KEYS).agg(
            *_open_cart_aggregates(~is_purchased(event_sort_key()))
        )
        recomputed_lines = open_totals.withColumn(DELETED, lit(False))
        batch.write(
            OPEN_CART_LINES,
            stack(lines.where(~is_partially_purchased), recomputed_lines),
        )


def open_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals of the adds with no later purchase, per customer and product."""
    return OPEN_CART_LINES.read(
        Replay(spark, data_dir, SERVER_LOGS).in_any_order(start_open_carts)
    )
