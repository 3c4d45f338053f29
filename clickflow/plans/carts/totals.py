"""Running cart totals over all adds. Logouts, purchases and inactivity never reset a cart.

Rows with a null customer form a single group. Totals are held in Spark's state store, so a batch
updates only the customers it contains. Each batch is pre-aggregated by customer, so a high-traffic
account reduces to one row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.branches import added_price, added_product, is_add
from clickflow.functions.money import finite_sum
from clickflow.functions.times import utc_date
from clickflow.operators.columns import alias_columns, share_via_shuffle, stack
from clickflow.sources.archive import (
    ARRIVAL_ORDER,
    SERVER_LOGS,
    arrived_before,
    get_last_arrival_day,
)
from clickflow.storage import Folder, cached
from clickflow.streaming.replay import Replay
from clickflow.streaming.runs import StreamRun
from clickflow.streaming.tables import AppendTable, Batch, KeyedTable, SnapshotTable

_TOTALS_SCHEMA = "total_items bigint, total_price double"

CARTS = KeyedTable(
    "carts", f"customer_id string, {_TOTALS_SCHEMA}", keys=["customer_id"]
)
CART_CHANGELOG = AppendTable(
    "cart_changelog",
    f"delivery_day date, customer_id string, added_items bigint, {_TOTALS_SCHEMA}",
)
BACKFILLED_CARTS = KeyedTable(
    "backfilled_carts",
    f"customer_id string, backfilled_items bigint, {_TOTALS_SCHEMA},"
    " newest struct<arrived_at timestamp, file_id bigint, line_no int, product_id string>",
    keys=["customer_id"],
)
CARTS_AT_CUT_OVER = SnapshotTable("carts_at_cut_over", BACKFILLED_CARTS.schema)


def filter_cart_adds(logs: DataFrame) -> DataFrame:
    """Filter server logs to cart adds, regardless of event time."""
    add_columns = {"product_id": added_product(), "price": added_price()}
    return (
        logs.where(is_add())
        .withColumns(add_columns)
        .drop("time_text", "event_type", "event_source")
    )


def aggregate_cart_totals(
    adds: DataFrame, *extra_keys: str, **aggregates: Column
) -> DataFrame:
    """Aggregate the count and total price of each customer's adds, for batch or streaming input."""
    return adds.groupBy("customer_id", *extra_keys).agg(
        count("*").alias("total_items"),
        finite_sum("price").alias("total_price"),
        *alias_columns(aggregates),
    )


def start_cart_changelog(run: StreamRun) -> list[StreamingQuery]:
    """Append each daily delivery's cart changes to ``cart_changelog`` and upsert into ``carts``."""
    adds = filter_cart_adds(run.feed.server_logs()).withColumn(
        "delivery_day", utc_date("arrived_at")
    )
    adds = share_via_shuffle(adds.select("customer_id", "delivery_day", "price"))
    totals_and_adds = stack(aggregate_cart_totals(adds), adds)
    return [
        run.each_batch(
            totals_and_adds, CART_CHANGELOG.name, _write_cart_changes, "update"
        )
    ]


def _write_cart_changes(batch: Batch) -> None:
    """Write the daily changelog rows and the latest cart totals.

    After an outage a batch can span several days, so each day's totals are derived by subtracting
    later days' adds from the latest totals.
    """
    latest_first = Window.partitionBy("customer_id").orderBy(
        desc_nulls_first("delivery_day")
    )
    preceding_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    has_day = col("delivery_day").isNotNull()

    def total_as_of_day(col_name: str) -> Column:
        return F.sum(when(has_day, -col(col_name)).otherwise(col(col_name))).over(
            preceding_window
        )

    with cached(batch.rows) as batch_df:
        carts = batch_df.where(~has_day)
        changes = stack(
            carts, aggregate_cart_totals(batch_df.where(has_day), "delivery_day")
        ).withColumns(
            {
                "added_items": col("total_items"),
                "total_items": total_as_of_day("total_items"),
                "total_price": total_as_of_day("total_price"),
            }
        )
        batch.write_all((CART_CHANGELOG, changes.where(has_day)), (CARTS, carts))


def start_carts_from_history(
    run: StreamRun, history: str, cut_over: date
) -> list[StreamingQuery]:
    """Backfill ``backfilled_carts`` from archived logs, then stream updates from the cutover date.

    ``history`` is the path to the archived server logs, which are aggregated only on the first run.
    """
    is_historical = arrived_before(cut_over)
    add_struct = struct(*ARRIVAL_ORDER, "product_id")
    if not CARTS_AT_CUT_OVER.batch_ids(run.output_folder):
        historical_adds = filter_cart_adds(
            SERVER_LOGS.read_at(run.spark, history).where(is_historical)
        )
        snapshot = aggregate_cart_totals(
            historical_adds, backfilled_items=count("*"), newest=F.max(add_struct)
        )
        CARTS_AT_CUT_OVER.replace(run.output_folder, snapshot)

    # Seed the state with the backfilled totals through a second stream, whose files are read once.
    snapshot_dir = run.output_folder / CARTS_AT_CUT_OVER.name
    reader = run.spark.readStream.schema(CARTS_AT_CUT_OVER.schema)
    initial_state = reader.parquet(snapshot_dir.path, recursiveFileLookup=True)
    adds = filter_cart_adds(
        run.feed.numbered_server_logs().where(~is_historical)
    ).withColumns(
        {"backfilled_items": lit(0), "total_items": lit(1), "newest": add_struct}
    )
    carts = (
        stack(initial_state, adds.withColumnRenamed("price", "total_price"))
        .groupBy("customer_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("backfilled_items", "total_items")),
            finite_sum("total_price").alias("total_price"),
            F.max("newest").alias("newest"),
        )
    )
    return [run.update(carts, BACKFILLED_CARTS)]


def read_backfilled_carts(output: Folder) -> DataFrame:
    """Read the current carts, including each cart's number of backfilled items."""
    carts = BACKFILLED_CARTS.read(output)
    return carts.withColumn("newest_product_id", col("newest.product_id")).drop(
        "newest"
    )


def cart_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts changed by each daily delivery, with their updated totals."""
    replay = Replay(spark, data_dir, SERVER_LOGS, unread=["time_text", "event_source"])
    return CART_CHANGELOG.read(replay.daily(start_cart_changelog))


def cart_backfill_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all carts, backfilled up to the last arrival day and streamed from that day on."""
    history_path = SERVER_LOGS.location(spark, data_dir).path
    cut_over = get_last_arrival_day(SERVER_LOGS.read(spark, data_dir))
    output = Replay(spark, data_dir, SERVER_LOGS).in_any_order(
        lambda run: start_carts_from_history(run, history_path, cut_over)
    )
    return read_backfilled_carts(output)
