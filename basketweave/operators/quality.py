"""Data quality checks on the input tables. Review these before relying on a run's results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    rint,
    struct,
    when,
)

from basketweave.functions import money
from basketweave.operators.baskets import BASKET_KEY
from basketweave.operators.joins import catalog_join, lookup_join


def _line_checks() -> dict[str, Column]:
    units = col("unit_sales")
    return {
        "no_customer": col("customer_id").isNull(),
        "no_units": units.isNull() | (units == 0),
        "negative_units": units < 0,
        "fractional_units": units != rint(units),
        "no_amount": col("store_sales").isNull() | col("store_cost").isNull(),
    }


def integrity_report(
    sales: DataFrame, products: DataFrame, classes: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Count the rows that a run would drop, truncate or be unable to price, one row per check.

    Sales are scanned once and aggregated to one row per product before any join.
    """
    line_checks = _line_checks()
    row_count = col("count")
    sales_by_product = (
        sales.groupBy(sales.columns)
        .count()
        .groupBy("product_id")
        .agg(
            F.sum(row_count).alias("lines"),
            F.sum(row_count - 1).alias("repeated_line"),
            *[
                F.sum(when(failed, row_count)).alias(name)
                for name, failed in line_checks.items()
            ],
        )
    )
    class_ids = classes.select("product_class_id", lit(1).alias("classified"))
    product_master = products.withColumn("known", lit(1))
    known_products = lookup_join(product_master, class_ids, "product_class_id", "left")
    listed_products = price_list.withColumn("listed", lit(1))
    all_products = sales_by_product.join(known_products, "product_id", "full").join(
        listed_products, "product_id", "full"
    )

    def build_check(name: str, total_col: str, failure_count: Column) -> Column:
        counts = [
            coalesce(F.sum(column), lit(0)) for column in (failure_count, total_col)
        ]
        return struct(
            lit(name).alias("check_name"),
            counts[0].alias("failing_rows"),
            counts[1].alias("total_rows"),
        )

    def build_product_check(name: str, total_col: str, failed: Column) -> Column:
        return build_check(name, total_col, when(failed, col(total_col)))

    checks = [
        *[
            build_check(name, "lines", col(name))
            for name in (*line_checks, "repeated_line")
        ],
        build_product_check("unknown_product", "lines", isnull("known")),
        build_product_check("unlisted_product", "lines", isnull("listed")),
        build_product_check("no_class", "known", isnull("classified")),
        build_product_check("never_sold", "known", isnull("lines")),
        build_product_check(
            "no_categories", "listed", coalesce("categories", lit("")) == ""
        ),
        build_product_check("no_price", "listed", money.unit_margin().isNull()),
    ]
    return all_products.agg(array(checks).alias("checks")).select(inline("checks"))


def unlisted_summary(unlisted_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize lines, baskets and revenue per unlisted product; flag those in the master table."""
    product_master = products.select("product_id", lit(True).alias("in_master"))
    return (
        unlisted_sales.groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct(*BASKET_KEY).alias("basket_count"),
            money.total(money.pos_revenue(), money.POS_AMOUNT).alias("revenue"),
        )
        .join(product_master, "product_id", "left")
        .fillna({"in_master": False})
    )


def margin_reconciliation(dated_sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare list-price and point-of-sale margin by store and month, over lines that have both."""
    is_comparable = (
        col("unit_sales").isNotNull()
        & money.unit_margin().isNotNull()
        & col("store_sales").isNotNull()
        & col("store_cost").isNotNull()
    )
    list_margin = when(is_comparable, money.list_margin())
    pos_margin = when(is_comparable, money.till_margin())
    return (
        catalog_join(dated_sales, catalog.drop("categories"), "left")
        .groupBy("store_id", "month_start")
        .agg(
            count("*").alias("line_count"),
            count_if(is_comparable).alias("compared_lines"),
            money.total(list_margin).alias("list_margin"),
            money.total(pos_margin, money.POS_AMOUNT).alias("till_margin"),
        )
        .withColumn(
            "gap", (col("till_margin") - col("list_margin")).cast(money.POS_AMOUNT)
        )
    )
