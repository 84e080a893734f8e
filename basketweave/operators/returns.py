"""Match returns to purchases in last-in, first-out (LIFO) order.

Each customer and product has a stack of units: purchases push units and returns pop them. The
stack height (units on hand) is derived from running sums. A purchase's net units are those at or
below the minimum height since that purchase. Lines are aggregated by day first, so group size is
bounded by the number of dates. Only the few purchases with returned units are joined to returns.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    lag,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from basketweave.functions.money import POS_AMOUNT
from basketweave.runtime.scratch import materialize

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]


class MatchedReturns(NamedTuple):
    """The result of ``match_returns``. All three tables start with customer_id and product_id.

    Attributes:
        matches: Each ``return_date`` with the ``units`` allocated to each ``purchase_date``,
            numbered by ``match_no``. Any unmatched units come last, with a null purchase date.
        purchases: Each ``purchase_date`` with its ``units``, ``returned_units`` and ``net_units``.
        set_aside: The ``units`` of unmatched returns, with their ``time_id``,
            ``return_date`` and the ``reason``: no_customer, no_date or no_purchase.
    """

    matches: DataFrame
    purchases: DataFrame
    set_aside: DataFrame


def match_returns(sales: DataFrame) -> MatchedReturns:
    """Match returns to purchases. ``sales`` must have a ``the_date`` column, which may be null.

    Per customer, product and date, positive units are summed into one purchase and negative units
    into one return, which may match that same-day purchase. Each purchased unit is matched at most
    once, with no limit on its age.
    """
    units = col("unit_sales").cast(POS_AMOUNT)
    zero = lit(0)
    reject_reason = when(isnull("customer_id"), "no_customer").when(
        isnull("the_date"), "no_date"
    )
    daily_totals = (
        sales.filter(reject_reason.isNull() & (units != 0))
        .groupBy(*_CUSTOMER_PRODUCT_KEY, "the_date")
        .agg(
            F.min("time_id").alias("time_id"),
            F.sum(greatest(units, zero)).cast(POS_AMOUNT).alias("bought"),
            F.sum(greatest(-units, zero)).cast(POS_AMOUNT).alias("returned"),
        )
    )
    daily_totals = materialize(_with_running_balances(daily_totals), "unit-stacks")
    daily_purchases = daily_totals.filter("bought > 0").select(
        *_CUSTOMER_PRODUCT_KEY,
        col("the_date").alias("purchase_date"),
        "bought",
        "height_before",
        "net_units",
    )
    daily_returns = daily_totals.filter("returned > 0").withColumnRenamed(
        "the_date", "return_date"
    )
    allocations = _allocate_returns(
        daily_purchases.filter("net_units < bought"), daily_returns
    )
    remainders = daily_returns.filter("unfilled > 0").withColumnRenamed(
        "unfilled", "units"
    )

    lifo_window = Window.partitionBy(*_CUSTOMER_PRODUCT_KEY, "return_date").orderBy(
        desc("purchase_date")
    )
    matches = allocations.unionByName(
        remainders.select(*_CUSTOMER_PRODUCT_KEY, "return_date", "units"), True
    ).select(
        *_CUSTOMER_PRODUCT_KEY,
        "return_date",
        row_number().over(lifo_window).alias("match_no"),
        "purchase_date",
        "units",
    )
    unmatched_returns = remainders.select(
        *_CUSTOMER_PRODUCT_KEY, "time_id", "return_date", "units"
    )
    invalid_returns = sales.filter(reject_reason.isNotNull() & (units < 0))
    rejected_returns = unmatched_returns.withColumn("reason", lit("no_purchase")).union(
        invalid_returns.select(
            *_CUSTOMER_PRODUCT_KEY, "time_id", "the_date", -units, reject_reason
        )
    )
    purchases = daily_purchases.select(
        *_CUSTOMER_PRODUCT_KEY,
        "purchase_date",
        col("bought").alias("units"),
        (col("bought") - col("net_units")).cast(POS_AMOUNT).alias("returned_units"),
        "net_units",
    )
    return MatchedReturns(matches, purchases, rejected_returns)


def _with_running_balances(daily_totals: DataFrame) -> DataFrame:
    """Add daily balances per customer and product.

    ``height_before`` and ``height`` are the opening and closing units on hand, ``unfilled`` is the
    returned units with no matching purchase, and ``net_units`` is the purchased units not returned.
    """
    date_window = Window.partitionBy(_CUSTOMER_PRODUCT_KEY).orderBy("the_date")
    net_change = col("bought") - col("returned")
    # A negative running minimum counts units returned without a purchase, so add them back.
    on_hand = col("balance") - least(F.min("balance").over(date_window), lit(0))
    unmatched_units = col("height") - col("height_before") - net_change
    min_future_on_hand = F.min("height").over(
        Window.partitionBy(_CUSTOMER_PRODUCT_KEY).orderBy(desc("the_date"))
    )
    net_units = least(
        greatest(min_future_on_hand - col("height_before"), lit(0)), "bought"
    )
    return (
        daily_totals.withColumn(
            "balance", F.sum(net_change).over(date_window).cast(POS_AMOUNT)
        )
        .withColumn("height", on_hand.cast(POS_AMOUNT))
        .withColumn("height_before", zeroifnull(lag("height").over(date_window)))
        .withColumn("unfilled", unmatched_units.cast(POS_AMOUNT))
        .withColumn("net_units", net_units.cast(POS_AMOUNT))
        .drop("balance")
    )


def _allocate_returns(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the ``units`` of each return that are allocated to each purchase."""
    purchase_window = Window.partitionBy(
        *_CUSTOMER_PRODUCT_KEY, "purchase_date"
    ).orderBy("return_date")
    remaining_units = greatest(
        F.min("height").over(purchase_window) - col("height_before"), lit(0)
    )
    units = coalesce(lag("left").over(purchase_window), "bought") - col("left")
    return (
        purchases.join(
            returns.select(*_CUSTOMER_PRODUCT_KEY, "return_date", "height"),
            _CUSTOMER_PRODUCT_KEY,
        )
        .filter("purchase_date <= return_date AND height < height_before + bought")
        .withColumn("left", remaining_units)
        .select(
            *_CUSTOMER_PRODUCT_KEY,
            "return_date",
            "purchase_date",
            units.cast(POS_AMOUNT).alias("units"),
        )
        .filter("units > 0")
    )
