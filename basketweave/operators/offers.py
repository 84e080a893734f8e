"""Resolve the active offer per product, store and day, and audit whether the POS applied it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from basketweave.functions import money
from basketweave.operators.baskets import with_dates
from basketweave.operators.joins import catalog_join, lookup_join
from basketweave.runtime.scratch import materialize

STORE_DAY = ["store_id", "the_date"]


def daily_offers(promotions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build an ``offers`` map from category to best offer for each store and date with an offer.

    Promotions with a null field and days outside the calendar's date range are ignored. Exploding
    promotions into days turns a range join over overlapping periods into an equi-join that never
    duplicates a sales line.
    """
    date_range = calendar.agg(F.min("the_date"), F.max("the_date")).first()
    min_date, max_date = (lit(day).cast("date") for day in date_range)
    start = greatest("first_day", min_date)
    end = least("last_day", max_date)
    # In ascending order the largest discount comes first, with ties broken by the lowest ID.
    offer = struct(
        bitwise_not("discount_pct").alias("order"), "promotion_id", "discount_pct"
    )
    return materialize(
        promotions.dropna()
        .filter(min_date.isNotNull() & (start <= end))
        .withColumn("the_date", explode(sequence(start, end)))
        .groupBy(*STORE_DAY, "category_id")
        .agg(F.min(offer).alias("offer"))
        .groupBy(STORE_DAY)
        .agg(
            map_from_entries(collect_list(struct("category_id", "offer"))).alias(
                "offers"
            )
        ),
        "daily-offers",
    )


def best_applicable_offer() -> Column:
    """Return the best of a row's ``offers`` across its ``categories``, or null if none applies."""
    return array_min(
        transform("categories", lambda item: try_element_at("offers", item))
    )


def audit_lines(
    sales: DataFrame, promotions: DataFrame, catalog: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each sales line once, with the relevant ``offer_id`` and an audit ``status``.

    The status is one of:

    * ``unchecked``: the date, categories or recorded promotion ID is missing.
    * ``plain``: no offer was expected and none was applied.
    * ``not_due``: no offer was expected but one was applied.
    * ``applied``: the expected offer was applied.
    * ``missed``: an offer was expected but none was applied.
    * ``other_offer``: an offer was expected but a different one was applied.
    """
    categorized_sales = catalog_join(
        sales, catalog.select("product_id", "categories"), "left"
    )
    dated_sales = with_dates(categorized_sales, calendar, "left")
    actual = col("promotion_id")
    expected = col("due")
    is_auditable = (
        col("the_date").isNotNull() & actual.isNotNull() & (size("categories") > 0)
    )
    status = (
        when(expected.isNull(), when(actual == 0, "plain").otherwise("not_due"))
        .when(actual == expected, "applied")
        .when(actual == 0, "missed")
        .otherwise("other_offer")
    )
    return (
        lookup_join(dated_sales, daily_offers(promotions, calendar), STORE_DAY, "left")
        .withColumn("due", best_applicable_offer()["promotion_id"])
        .select(
            *sales.columns,
            coalesce(expected, actual, lit(0)).alias("offer_id"),
            when(is_auditable, status).otherwise("unchecked").alias("status"),
        )
    )


def audit_totals(audited_lines: DataFrame) -> DataFrame:
    """Aggregate line count and exact revenue by store, offer and status."""
    return audited_lines.groupBy("store_id", "offer_id", "status").agg(
        count("*").alias("line_count"),
        money.total(money.pos_revenue(), money.POS_AMOUNT).alias("revenue"),
    )
