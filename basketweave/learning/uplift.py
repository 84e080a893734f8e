"""Estimate the incremental margin from offers on a bundle's products.

Exposure comes from the offer calendar rather than from purchases, and every trip is included, even
those with no bundle products. The estimate therefore captures incremental purchases, net of the
discount given on purchases that would have happened anyway.

Offers tend to run where and when their products already sell well, so a naive comparison would
overstate uplift. The regression controls for this with store and week fixed effects. It assumes
that offers don't affect who visits. Trips are first aggregated by store and day, so the size of
a bundle's regression doesn't grow with sales volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    count,
    count_distinct,
    explode,
    expr,
    map_keys,
    trunc,
    when,
)

from basketweave.functions import money
from basketweave.kernels import panels
from basketweave.operators.joins import lookup_join
from basketweave.operators.offers import STORE_DAY
from basketweave.runtime.scratch import materialize


def bundle_days(
    lines: DataFrame, bundles: DataFrame, catalog: DataFrame, offers: DataFrame, by: str
) -> DataFrame:
    """Aggregate segment ``trips``, sales ``lines`` and till ``margin`` by bundle, store and day.

    A bundle's products are those with any of its categories, and ``exposure`` is the share of them
    that were on offer. Lines with missing amounts contribute no margin.

    Args:
        lines: Materialized, dated sales lines, with ``categories`` if the product is in the
            catalog, and the customer's segment.
        offers: The ``daily_offers``.
    """
    itemsets = bundles.select(by, "rank", "items")
    key_cols = [by, "rank", *STORE_DAY]
    trips = lines.groupBy(by, *STORE_DAY).agg(
        count_distinct("customer_id").alias("trips")
    )
    bundle_sales = (
        lookup_join(lines, itemsets, by)
        .where(arrays_overlap("categories", "items"))
        .groupBy(key_cols)
        .agg(
            count("*").alias("lines"),
            F.sum(money.till_margin()).cast("double").alias("margin"),
        )
    )
    return (
        lookup_join(materialize(trips, "trips"), itemsets.drop("items"), by)
        .join(_compute_exposures(itemsets, catalog, offers, by), key_cols, "left")
        .join(bundle_sales, key_cols, "left")
        .fillna(0, ["lines", "margin", "exposure"])
    )


def estimate_promotion_uplift(daily_stats: DataFrame, by: str) -> DataFrame:
    """Estimate each bundle's uplift from ``bundle_days``, weighting all trips equally.

    Estimates are null where exposure is collinear with the store and week fixed effects.

    Returns:
        The segment and rank with ``trip_count`` and ``exposed_trips``; ``uplift_per_trip``, the
        change in margin per trip from zero to full exposure, and its ``standard_error``;
        ``extra_lines_per_trip``, the same change in purchases; and ``extra_margin``, the total
        margin added by the offers that ran. A discount with no extra sales has negative uplift.
    """
    panel = materialize(
        daily_stats.withColumn("week", trunc("the_date", "week")), "bundle-days"
    )
    bundle_keys = [by, "rank"]
    trips = col("trips")
    exposure = col("exposure")
    effect_fields = (
        "uplift_per_trip double, standard_error double, extra_lines_per_trip double"
    )
    schema = f"{panel.select(bundle_keys).schema.toDDL()}, {effect_fields}"
    effects = panel.groupBy(bundle_keys).applyInPandas(panels.exposure_effects, schema)
    totals = panel.groupBy(bundle_keys).agg(
        F.sum(trips).alias("trip_count"),
        F.sum(when(exposure > 0, trips).otherwise(0)).alias("exposed_trips"),
        F.sum(trips * exposure).alias("exposure"),
    )
    estimates = totals.join(effects, bundle_keys, "left")
    return estimates.withColumn("extra_margin", col("uplift_per_trip") * exposure).drop(
        exposure
    )


def _compute_exposures(
    itemsets: DataFrame, catalog: DataFrame, offers: DataFrame, by: str
) -> DataFrame:
    """Compute the share of each bundle's products on offer, by store and day.

    Products with the same categories are always on offer together, so they are grouped as a range.
    """
    ranges = catalog.groupBy("categories").agg(
        F.min("product_id").alias("range"), count("*").alias("products")
    )
    range_categories = ranges.select(
        "range", "products", explode("categories").alias("key")
    )
    range_categories = materialize(range_categories, "range-categories")
    items = itemsets.select(by, "rank", explode("items").alias("key"))
    bundle_ranges = materialize(
        lookup_join(range_categories, items, "key").drop("key").distinct(),
        "bundle-ranges",
    )
    bundle_totals = bundle_ranges.groupBy(by, "rank").agg(
        F.sum("products").alias("all_products")
    )
    category_offers = offers.select(
        *STORE_DAY, explode(map_keys("offers")).alias("key")
    )
    range_offers = lookup_join(
        category_offers.repartition(*STORE_DAY), range_categories, "key"
    )
    return (
        lookup_join(
            range_offers.select(*STORE_DAY, "range").distinct(), bundle_ranges, "range"
        )
        .groupBy(by, "rank", *STORE_DAY)
        .agg(F.sum("products").alias("products"))
        .join(bundle_totals, [by, "rank"])
        .select(
            by, "rank", *STORE_DAY, expr("products / all_products").alias("exposure")
        )
    )
