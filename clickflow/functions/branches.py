"""Column expressions for server log events: product views, cart adds, purchases and logouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, coalesce, col, lit, size

# Logout is not an event type. It is flagged by this sentinel in the event_source of any event.
LOGOUT_SOURCE = "LoggedOut"


def viewed_product() -> Column:
    return col("event_type.product_view.product_id")


def added_product() -> Column:
    return col("event_type.add_to_cart.product_id")


def added_price() -> Column:
    return col("event_type.add_to_cart.price")


def purchase_list() -> Column:
    return col("event_type.purchase")


def purchased_products() -> Column:
    """Return a purchase's distinct non-null product IDs, or an empty array for other events."""
    product_ids = array_except("event_type.purchase.product_id", array(lit(None)))
    return coalesce(product_ids, array())


def is_view() -> Column:
    return viewed_product().isNotNull()


def is_add() -> Column:
    return added_product().isNotNull()


def is_purchase() -> Column:
    return coalesce(size("event_type.purchase.product_id") > 0, lit(False))


def is_logout() -> Column:
    return col("event_source").eqNullSafe(LOGOUT_SOURCE)


def has_source_site() -> Column:
    """Check whether ``event_source`` is a site, rather than null or the logout sentinel."""
    return col("event_source").isNotNull() & ~is_logout()
