"""Fan-out of the log to one table per event type, reading and parsing each line once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import is_add, is_purchase, is_view, purchase_list
from clickflow.functions.times import utc_date
from clickflow.operators.columns import stack
from clickflow.sources.archive import LOG_LINES
from clickflow.sources.log_formats import decode_server_logs
from clickflow.storage import Folder, cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch

_EVENT_SCHEMA = (
    "arrived_at timestamp, time_text string, customer_id string, event_source string"
)

VIEWS = AppendTable("routed/views", f"{_EVENT_SCHEMA}, product_id string, price double")
CART_ADDS = AppendTable(
    "routed/cart_adds", f"{_EVENT_SCHEMA}, product_id string, price double"
)
PURCHASE_LINES = AppendTable(
    "routed/purchase_lines",
    f"{_EVENT_SCHEMA}, element_index int, product_id string, price string, quantity string",
)
UNROUTED = AppendTable("routed/unrouted", "arrived_at timestamp, line_text string")


def start_log_fanout(run: StreamRun) -> list[StreamingQuery]:
    """Route the log to the view, cart add, purchase line and unrouted tables under ``routed``."""
    decoded = (
        decode_server_logs(run.feed.lines())
        .withColumn("routed", is_view() | is_add() | is_purchase())
        .withColumn("line_text", when(~col("routed"), col("line_text")))
    )
    return [run.each_batch(decoded, "fanout", _route_batch)]


def _route_batch(batch: Batch) -> None:
    with cached(batch.rows) as logs:
        line_items = logs.select(
            "*", posexplode(purchase_list()).alias("element_index", "element")
        )
        batch.write_all(
            (VIEWS, logs.where(is_view()).select("*", "event_type.product_view.*")),
            (CART_ADDS, logs.where(is_add()).select("*", "event_type.add_to_cart.*")),
            (PURCHASE_LINES, line_items.select("*", "element.*")),
            (UNROUTED, logs.where(~col("routed"))),
        )


def build_routing_report(output: Folder) -> DataFrame:
    """Count output rows and source log lines per target table and arrival day."""

    def read_target(table: AppendTable) -> DataFrame:
        is_first_in_line = (
            col("element_index") == 0 if table is PURCHASE_LINES else lit(True)
        )
        return table.read(output).select(
            lit(table.name.removeprefix("routed/")).alias("target"),
            utc_date("arrived_at").alias("arrival_day"),
            is_first_in_line.alias("opens_line"),
        )

    return (
        stack(*map(read_target, (VIEWS, CART_ADDS, PURCHASE_LINES, UNROUTED)))
        .groupBy("target", "arrival_day")
        .agg(count("*").alias("row_count"), count_if("opens_line").alias("line_count"))
    )


def log_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the log to four tables and report daily counts for each."""
    return build_routing_report(
        Replay(spark, data_dir, LOG_LINES).in_any_order(start_log_fanout)
    )
