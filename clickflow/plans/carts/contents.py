"""Full cart contents per customer, built from the JSON log and retained indefinitely.

A cart's product list is stored as rows, since a single value would have to fit in one task and be
rewritten on every add. Each batch updates a cart by writing its new totals to ``carts`` and
appending its new lines to ``cart_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators.columns import share_via_shuffle, stack
from clickflow.operators.ordered import OrderedGroups, RunningMax, running_count
from clickflow.plans.carts.totals import CARTS, aggregate_cart_totals
from clickflow.plans.logs.ingest import cart_adds, start_cart_adds
from clickflow.plans.sessions.history import GAP_SECONDS
from clickflow.plans.sessions.tracker import SESSION_UPDATES, start_session_tracker
from clickflow.sources.archive import LINE_METADATA_SCHEMA, LOG_LINES
from clickflow.storage import Folder, cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, View

CART_LINES = AppendTable(
    "cart_lines",
    f"customer_id string, {LINE_METADATA_SCHEMA}, product_id string, price double",
)


def start_cart_state(run: StreamRun) -> list[StreamingQuery]:
    """Maintain each customer's totals in ``carts`` and their products in ``cart_lines``."""
    is_line = col("total_items").isNull()

    def write_updates(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            batch.write_all(
                (CART_LINES, batch_df.where(is_line)), (CARTS, batch_df.where(~is_line))
            )

    # Totals use Spark's state store. One query emits totals and lines so they share micro-batches.
    lines = share_via_shuffle(
        cart_adds(run.feed.numbered_lines()).select(*CART_LINES.columns)
    )
    return [
        run.each_batch(
            stack(aggregate_cart_totals(lines), lines),
            CARTS.name,
            write_updates,
            "update",
        )
    ]


def start_sessions_and_carts(
    run: StreamRun, timeout_seconds: int = GAP_SECONDS
) -> list[StreamingQuery]:
    """Run the session tracker, cart add and cart state streams concurrently over the same log."""
    return [
        *start_session_tracker(run, timeout_seconds),
        *start_cart_adds(run),
        *start_cart_state(run),
    ]


def cart_contents(output: Folder, before: int | None = None) -> DataFrame:
    """Return cart lines ranked newest first with cart totals, as of now or before a given batch."""
    lines = CART_LINES.read(output, before).withColumn(
        "age", -unix_micros("arrived_at")
    )
    # A cart's totals row has a null age, so it sorts first and is forward-filled onto its lines.
    lines_and_totals = stack(lines, CARTS.read(output, before).drop("newest"))
    is_line = col("age").isNotNull()
    return (
        OrderedGroups.of(
            lines_and_totals,
            ["customer_id"],
            ["age", "file_id", "line_no"],
            sized_by=lines,
        )
        .annotate(
            cart_position=running_count(is_line),
            totals=RunningMax(when(~is_line, struct("total_items", "total_price"))),
        )
        .where(is_line)
        .rows()
        .select("customer_id", "cart_position", "product_id", "price", "totals.*")
    )


CART_CONTENTS = View(
    "cart_contents",
    "customer_id string, cart_position bigint, product_id string, price double,"
    " total_items bigint, total_price double",
    source=CART_LINES,
    query=cart_contents,
)


def build_customer_overview(output: Folder) -> DataFrame:
    """Return each customer's latest session state, session count and cart totals."""
    carts = CARTS.read(output).select("customer_id", "total_items", "total_price")
    logged_in = max_by("logged_in", "update_time")
    session_count = count_if(~col("logged_in")) + when(logged_in, 1).otherwise(0)
    return (
        stack(SESSION_UPDATES.read(output), carts)
        .groupBy("customer_id")
        .agg(
            max_by("total_events", "update_time").alias("total_events"),
            logged_in.alias("logged_in"),
            session_count.alias("sessions"),
            coalesce(F.max("total_items"), lit(0)).alias("total_items"),
            coalesce(F.max("total_price"), lit(0.0)).alias("total_price"),
        )
    )


def cart_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cart lines, ranked newest first, with item count and total price."""
    return cart_contents(
        Replay(spark, data_dir, LOG_LINES).in_any_order(start_cart_state)
    )


def session_and_cart_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions (five-minute timeout) and carts from three streams over the same log."""
    return build_customer_overview(
        Replay(spark, data_dir, LOG_LINES).in_order(start_sessions_and_carts)
    )
