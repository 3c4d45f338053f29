"""Column expressions for prices and monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, lit, when

MONEY = "decimal(38,2)"


def finite(amount: Column | str) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(amount) < float("inf"), amount)


def finite_sum(amount: Column | str) -> Column:
    """Sum the finite amounts, returning 0 if there are none."""
    return coalesce(F.sum(finite(amount)), lit(0.0))


def is_usable(line: Column) -> Column:
    """Check whether a line item's string fields hold a valid price and an integer quantity."""
    return line.price.rlike(r"\A\d{1,9}(?:\.\d{1,2})?\z") & line.quantity.rlike(
        r"\A\d{1,6}\z"
    )


def usable_lines(purchase: Column) -> Column:
    return F.filter(purchase, is_usable)


def total_quantity(lines: Column) -> Column:
    """Sum the quantities of already validated line items."""
    return aggregate(
        lines, lit(0).cast("long"), lambda acc, line: acc + line.quantity.cast("long")
    )


def total_amount(lines: Column) -> Column:
    """Sum price times quantity over already validated line items, as an exact decimal."""

    def add_line_amount(acc: Column, line: Column) -> Column:
        line_amount = line.price.cast("decimal(11,2)") * line.quantity.cast(
            "decimal(6,0)"
        )
        return (acc + line_amount).cast(MONEY)

    return aggregate(lines, lit(0).cast(MONEY), add_line_amount)
