"""Unit prices and costs of products, derived from their sales lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    percentile_approx,
    posexplode,
    when,
)

from basketweave.functions.money import per_unit
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import number_rows
from basketweave.runtime.scratch import materialize
from basketweave.runtime.sizing import estimate_size_bytes

# Maximum number of distinct values per product to sort in a single task.
MAX_SORTED_VALUES = 16_000_000

_SERIES_KEY = ["product_id", "is_cost"]


def unit_economics(sales: DataFrame) -> DataFrame:
    """Add ``unit_price`` and ``unit_cost`` to every sales line."""
    return sales.withColumns(
        {"unit_price": per_unit("store_sales"), "unit_cost": per_unit("store_cost")}
    )


def _with_median_flags(histogram: DataFrame) -> DataFrame:
    """Flag the rows that contain the lower and upper median of each series.

    ``surplus`` is the cumulative count up to and including a row, minus the count after it. It
    changes from negative to positive at the median.
    """
    series_window = Window.partitionBy(_SERIES_KEY).orderBy("value")
    weight = when(col("value").isNotNull(), col("lines")).otherwise(0)
    running_count = F.sum(weight).over(
        series_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_count = F.sum(weight).over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    start = col("surplus") - 2 * weight
    end = col("surplus")
    return histogram.withColumn("surplus", 2 * running_count - total_count).withColumns(
        {"is_lower": (start < 0) & (end >= 0), "is_upper": (start <= 0) & (end > 0)}
    )


def _compact_long_series(histogram: DataFrame, max_values: int) -> DataFrame:
    """Compact series with over ``max_values`` values, preserving their median, min, max and count.

    Values are sorted across the cluster and split into consecutive buckets. Each bucket that
    doesn't contain a median value collapses to one row, with the bucket's total line count assigned
    to its value farthest from the median.
    """
    histogram = materialize(histogram, "price-histogram")
    long_series = materialize(
        histogram.groupBy(_SERIES_KEY).count().filter(col("count") > max_values),
        "long-series",
    )
    if long_series.isEmpty():
        return histogram
    flagged = lookup_join(histogram, long_series, _SERIES_KEY, "left")
    is_long = col("count").isNotNull() & col("value").isNotNull()
    bucketed_values = number_rows(
        flagged.filter(is_long), [*_SERIES_KEY, "value"]
    ).withColumn("run", floor(col("position") / max(1, max_values // 4)))
    buckets = _with_median_flags(
        bucketed_values.groupBy(*_SERIES_KEY, "run").agg(
            F.min("value").alias("value"),
            F.max("value").alias("highest"),
            F.sum("lines").alias("lines"),
        )
    )
    contains_median = col("is_lower") | col("is_upper")
    extreme_value = when(col("surplus") > 0, col("highest")).otherwise(col("value"))
    parts = [
        flagged.filter(~is_long),
        bucketed_values.join(
            buckets.filter(contains_median), [*_SERIES_KEY, "run"], "semi"
        ),
        buckets.filter(~contains_median).withColumn("value", extreme_value),
    ]
    unchanged_rows, median_rows, collapsed_rows = (
        part.select(histogram.columns) for part in parts
    )
    return unchanged_rows.union(median_rows).union(collapsed_rows)


def unit_price_stats(
    priced_sales: DataFrame, max_values: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute each product's line count, exact median unit price, and min/median/max unit cost.

    Lines are pre-aggregated by value, which reduces a hot product to its distinct prices and costs.
    """
    histogram = (
        priced_sales.select(
            "product_id",
            posexplode(array("unit_price", "unit_cost")).alias("kind", "value"),
        )
        .groupBy("product_id", (col("kind") == 1).alias("is_cost"), "value")
        .agg(count("*").alias("lines"))
    )
    # Each distinct value takes at least one byte, so small inputs can skip the long-series check.
    if estimate_size_bytes(priced_sales) > max_values:
        histogram = _compact_long_series(histogram, max_values)

    def value_when(condition: Column) -> Column:
        return when(condition, col("value"))

    def median(in_series: Column) -> Column:
        lower, upper = (
            F.max(value_when(in_series & col(flag)))
            for flag in ("is_lower", "is_upper")
        )
        return (lower + upper) / 2

    is_cost = col("is_cost")
    # Repartition by product so the window and the aggregation share a single shuffle.
    return (
        _with_median_flags(histogram.repartition("product_id"))
        .groupBy("product_id")
        .agg(
            F.sum(when(is_cost, col("lines"))).alias("line_count"),
            median(~is_cost).alias("median_unit_price"),
            F.min(value_when(is_cost)).alias("min_unit_cost"),
            median(is_cost).alias("median_unit_cost"),
            F.max(value_when(is_cost)).alias("max_unit_cost"),
        )
    )


def approx_unit_price_medians(
    priced_sales: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate median unit price and cost using mergeable sketches (rank error <= 1/accuracy)."""
    return priced_sales.groupBy("product_id").agg(
        count("unit_price").alias("price_count"),
        count("unit_cost").alias("cost_count"),
        percentile_approx("unit_price", 0.5, accuracy).alias("median_unit_price"),
        percentile_approx("unit_cost", 0.5, accuracy).alias("median_unit_cost"),
    )


def product_costs(sales: DataFrame, wholesale_share: float = 0.8) -> DataFrame:
    """Compute each sold product's unrounded ``srp``, ``wholesale_price`` and ``inventory_cost``.

    The retail price is the median unit price. The median unit cost is split into a purchase
    price and a holding cost.
    """
    unit_cost = col("median_unit_cost")
    wholesale_price = unit_cost * wholesale_share
    return unit_price_stats(unit_economics(sales)).select(
        "product_id",
        col("median_unit_price").alias("srp"),
        wholesale_price.alias("wholesale_price"),
        (unit_cost - wholesale_price).alias("inventory_cost"),
    )


def price_outliers(sales: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return sales lines priced more than ``factor`` times above or below the product's median.

    Products without a positive median unit price are excluded.
    """
    priced_sales = unit_economics(sales)
    price = col("unit_price")
    median = col("median_unit_price")
    medians = (
        unit_price_stats(priced_sales).select("product_id", median).filter(median > 0)
    )
    return lookup_join(
        priced_sales, materialize(medians, "medians"), "product_id"
    ).filter((price > median * factor) | (price < median / factor))
