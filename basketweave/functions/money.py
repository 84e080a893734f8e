"""Quantity and amount expressions for sales lines. Money is summed as decimals for exact totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide

PRICE = "decimal(18,2)"
LIST_AMOUNT = "decimal(28,2)"
POS_AMOUNT = "decimal(28,4)"


def quantity() -> Column:
    """Return units sold, truncated toward zero to an integer, or 0 if null."""
    return coalesce(col("unit_sales").cast("bigint"), lit(0))


def is_promoted() -> Column:
    """Check whether a line was sold under a promotion; null if ``promotion_id`` is null."""
    return col("promotion_id") != 0


def per_unit(amount_col: str) -> Column:
    """Divide a line total by its untruncated units; null if either is null or units are zero."""
    return try_divide(amount_col, "unit_sales")


def round_to_cents(amount: Column) -> Column:
    """Scale a double to cents, round half to even and scale back."""
    return rint(amount * 100) / 100


def unit_margin() -> Column:
    """Return the retail price minus the wholesale price."""
    return (col("srp") - col("wholesale_price")).cast(LIST_AMOUNT)


def list_margin() -> Column:
    """Return a line's margin at catalog prices."""
    return unit_margin() * quantity()


def holding_cost() -> Column:
    """Return the inventory holding cost of a line's units."""
    return col("inventory_cost") * quantity()


def pos_revenue() -> Column:
    """Return a line's point-of-sale revenue to four decimal places."""
    return col("store_sales").cast(POS_AMOUNT)


def till_margin() -> Column:
    """Return a line's margin at point-of-sale prices."""
    return pos_revenue() - col("store_cost").cast(POS_AMOUNT)


def total(amount: Column | str, amount_type: str = LIST_AMOUNT) -> Column:
    """Sum amounts exactly, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(amount_type)
