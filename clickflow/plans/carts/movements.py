"""Cart movements: adds put products in a cart and purchases remove them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from clickflow.functions.branches import (
    added_price,
    added_product,
    is_add,
    is_purchase,
    purchased_products,
)
from clickflow.operators.joins import skew_join
from clickflow.sources.events import EVENT_ORDER, customer_events, event_sort_key

CART_LINE_KEYS = ("customer_id", "product_id")


def movement_list() -> Column:
    """Return an array of a log row's add and distinct purchased products; null for other events."""

    def build_movement(product: Column, purchased: bool, price: Column) -> Column:
        purchase_flag = lit(purchased).alias("is_purchase")
        return struct(product.alias("product_id"), purchase_flag, price.alias("price"))

    null_price = lit(None).cast("double")
    purchases = transform(
        purchased_products(), lambda product: build_movement(product, True, null_price)
    )
    add = build_movement(added_product(), False, added_price())
    return when(is_add(), array_append(purchases, add)).when(is_purchase(), purchases)


def extract_cart_movements(logs: DataFrame) -> DataFrame:
    """Return one row per product added or purchased in each event with a known customer."""
    events = customer_events(logs.where(is_add() | is_purchase()))
    return events.select("customer_id", *EVENT_ORDER, inline(movement_list()))


def get_latest_purchases(movements: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the event sort key of the latest purchase for each key."""
    purchases = movements.where("is_purchase")
    return purchases.groupBy(*keys).agg(F.max(event_sort_key()).alias("last_purchase"))


def mark_purchased(
    adds: DataFrame, purchases: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``bought`` flag that is true if the key's latest purchase comes after the add."""
    is_purchased = coalesce(col("last_purchase") > event_sort_key(), lit(False))
    joined = skew_join(adds, purchases, keys, "left")
    return joined.withColumn("bought", is_purchased).drop("last_purchase")
