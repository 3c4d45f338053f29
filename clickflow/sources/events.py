"""Transform server log rows into timestamped events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, posexplode, struct, when

from clickflow.functions.branches import (
    added_product,
    purchased_products,
    viewed_product,
)
from clickflow.functions.times import parse_event_time
from clickflow.operators.columns import alias_columns, with_computed_once
from clickflow.operators.ordered import OrderedGroups

# File ID and line number break ties between events in the same second.
EVENT_ORDER = ("event_time", "file_id", "line_no")


def with_event_time(logs: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``time_text`` is invalid."""
    return with_computed_once(logs, "event_time", parse_event_time("time_text"))


def timed_events(logs: DataFrame) -> DataFrame:
    """Return rows with a valid event time."""
    return with_event_time(logs).where(col("event_time").isNotNull())


def filter_known_customers(logs: DataFrame) -> DataFrame:
    return logs.where(col("customer_id").isNotNull())


def customer_events(logs: DataFrame) -> DataFrame:
    """Return rows with a valid event time and a non-null customer ID."""
    return timed_events(filter_known_customers(logs))


def views_and_adds(logs: DataFrame) -> DataFrame:
    """Explode views and cart adds with a product ID into ``is_add``, ``product_id``, ``price``."""
    branches = posexplode(array("event_type.product_view", "event_type.add_to_cart"))
    other_columns = [name for name in logs.columns if name != "event_type"]
    return (
        logs.select(*other_columns, branches.alias("_index", "_branch"))
        .select(*other_columns, (col("_index") == 1).alias("is_add"), "_branch.*")
        .where(col("product_id").isNotNull())
    )


def explode_product_ids(logs: DataFrame) -> DataFrame:
    """Explode each event into one row per ``product_id``, with its ``index`` and ``kind``."""
    products = concat(array(viewed_product(), added_product()), purchased_products())
    index = col("index")
    kind = when(index == 0, "view").when(index == 1, "add").otherwise("purchase")
    return (
        logs.select("*", posexplode(products).alias("index", "product_id"))
        .where(col("product_id").isNotNull())
        .withColumn("kind", kind)
    )


def build_customer_timelines(logs: DataFrame, **columns: Column) -> OrderedGroups:
    """Group events by customer in event order, selecting only the keys and ``columns``."""
    events = customer_events(logs).select(
        "customer_id", *EVENT_ORDER, *alias_columns(columns)
    )
    return OrderedGroups.of(
        events, ["customer_id"], EVENT_ORDER, sized_by=filter_known_customers(logs)
    )


def event_sort_key() -> Column:
    """Return a struct that sorts events by ``EVENT_ORDER``."""
    return struct(*EVENT_ORDER)
