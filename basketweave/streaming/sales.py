"""Incremental updates for baskets and weekly sales line counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, datediff, to_date, trunc

from basketweave.jobs.basket_table import add_sales
from basketweave.operators.baskets import with_dates
from basketweave.operators.taxonomy import classify_sales
from basketweave.sources.table_store import Commit, Table
from basketweave.streaming.runner import Update

WEEKLY_COUNTS = Table(
    "weekly_counts",
    {
        "week_start": "date",
        "product_subcategory": "string",
        "line_count": "bigint",
        "late_lines": "bigint",
    },
    key=("week_start", "product_subcategory"),
)


def make_basket_update(catalog: DataFrame) -> Update:
    """Build an update that maintains the ``BASKETS`` table. Late lines update their basket's row."""
    return lambda commit, sales: add_sales(commit, sales, catalog)


def make_weekly_count_update(
    products: DataFrame,
    classes: DataFrame,
    calendar: DataFrame,
    late_after_days: int = 7,
) -> Update:
    """Build an update for ``WEEKLY_COUNTS``: total and late lines per subcategory and sales week."""
    subcategories = classes.select("product_class_id", "product_subcategory").filter(
        col("product_subcategory") != ""
    )
    is_late = datediff(to_date("loaded_at"), "the_date") > late_after_days

    def update(commit: Commit, sales: DataFrame) -> None:
        counts = (
            with_dates(classify_sales(sales, products, subcategories), calendar)
            .groupBy(
                trunc("the_date", "week").alias("week_start"), "product_subcategory"
            )
            .agg(count("*").alias("line_count"), count_if(is_late).alias("late_lines"))
        )
        commit.accumulate(WEEKLY_COUNTS, counts)

    return update
