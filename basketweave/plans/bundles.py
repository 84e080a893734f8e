"""Bundle ranking and valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from basketweave.functions import money
from basketweave.functions.itemsets import format_ids, union_agg
from basketweave.jobs.promotion import run_valuation_job
from basketweave.operators import bundles, counting, segmentation, valuation
from basketweave.operators.baskets import BASKET_KEY
from basketweave.plans.inputs import (
    HOME_STORE,
    SECOND_HALF_START,
    SEGMENT,
    TIER,
    RetailWarehouse,
    materialize_baskets,
    with_text_items,
)
from basketweave.runtime.scratch import keeps_only_result
from basketweave.settings import BundleSettings


@keeps_only_result
def bundle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer segment's top eight bundles and their margin from warehouse tables."""
    warehouse = RetailWarehouse(spark, data_dir)
    baskets = materialize_baskets(warehouse.baskets(), "margin")
    segments = segmentation.segment_customers(baskets).segments
    values = valuation.value_segments(baskets, segments, SEGMENT)
    return valuation.bundle_report(values, warehouse.table("category_list"), SEGMENT)


@keeps_only_result
def top_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight bundles by all-confidence for each card tier."""
    return with_text_items(
        bundles.top_bundles(RetailWarehouse(spark, data_dir).tier_baskets(), TIER)
    )


@keeps_only_result
def cross_branch_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's top bundles, excluding those in which two categories share a product."""
    warehouse = RetailWarehouse(spark, data_dir)
    related_pairs = counting.related_pairs(warehouse.catalog())
    return with_text_items(
        bundles.top_bundles(
            warehouse.tier_baskets(), TIER, excluded_pairs=related_pairs
        )
    )


@keeps_only_result
def store_top_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight bundles for the customers of each home store."""
    baskets = materialize_baskets(
        RetailWarehouse(spark, data_dir).baskets(HOME_STORE), HOME_STORE
    )
    return with_text_items(bundles.top_bundles(baskets, HOME_STORE))


@keeps_only_result
def bundle_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine bundles on the first half of the year and evaluate them on the held-out second half."""
    warehouse = RetailWarehouse(spark, data_dir)
    baskets = materialize_baskets(
        warehouse.dated(warehouse.baskets(TIER)), TIER, "the_date"
    )
    is_train = col("the_date") < SECOND_HALF_START
    ranked = bundles.top_bundles(baskets.filter(is_train), TIER)
    return with_text_items(
        bundles.evaluate_on_holdout(ranked, baskets.filter(~is_train), TIER)
    )


@keeps_only_result
def promoted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categories in any tier's bundles, with the qualifying basket count for each."""
    warehouse = RetailWarehouse(spark, data_dir)
    baskets = materialize_baskets(warehouse.baskets(TIER), TIER)
    ranked = bundles.top_bundles(baskets, TIER)
    return (
        bundles.promoted_categories(ranked, TIER)
        .join(bundles.qualifying_baskets(baskets, ranked), "category_id")
        .join(warehouse.table("category_list"), "category_id", "left")
        .withColumnRenamed("segment_count", "tier_count")
        .select(
            "category_id",
            "category_name",
            "bundle_count",
            "tier_count",
            "qualifying_baskets",
        )
    )


@keeps_only_result
def match_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each basket to the bundles of its own tier that it fully contains."""
    baskets = RetailWarehouse(spark, data_dir).tier_baskets()
    matches = bundles.match_bundles(
        baskets, bundles.top_bundles(baskets, TIER), TIER, scope="own"
    )
    return matches.select(*BASKET_KEY, TIER, "rank", format_ids("items"))


@keeps_only_result
def basket_bundle_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-basket margin allocations that sum to each tier bundle's value."""
    baskets = materialize_baskets(
        RetailWarehouse(spark, data_dir).baskets(TIER), TIER, "margin"
    )
    allocations = valuation.allocate_margin(
        baskets, bundles.top_bundles(baskets, TIER), TIER
    )
    return allocations.select(*BASKET_KEY, TIER, "rank", "share", "allocated_margin")


def tier_bundle_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the bundle report, using the existing card tiers as segments."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    tiers = warehouse.table("shoppers")
    dictionary = warehouse.table("category_list")
    return run_valuation_job(
        warehouse.baskets(), tiers, TIER, dictionary, warehouse.path("tier-report")
    )


@keeps_only_result
def own_tier_bundle_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and value bundles on all baskets of their own tier only, so values are additive."""
    warehouse = RetailWarehouse(spark, data_dir)
    settings = BundleSettings(population="segment", scope="own")
    values = valuation.value_segments(
        warehouse.baskets(), warehouse.table("shoppers"), TIER, settings
    )
    return with_text_items(values)


@keeps_only_result
def bundle_net_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier bundle's catalog margin, margin net of holding cost, and POS margin."""
    amounts = {
        "holding_cost": money.total(money.holding_cost()),
        "till_margin": money.total(money.till_margin(), money.POS_AMOUNT),
    }
    baskets = materialize_baskets(
        RetailWarehouse(spark, data_dir).baskets(TIER, **amounts),
        TIER,
        "margin",
        *amounts
    )
    ranked = bundles.top_bundles(baskets, TIER)
    net_margin = (col("gross_margin") - col("holding_cost")).alias("net_margin")
    return valuation.bundle_value(baskets, ranked, TIER, amounts=list(amounts)).select(
        TIER,
        "rank",
        format_ids("items"),
        "gross_margin",
        "holding_cost",
        net_margin,
        "till_margin",
    )


@keeps_only_result
def bundle_monthly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tier bundle's monthly basket count and margin, for scheduling promotions."""
    warehouse = RetailWarehouse(spark, data_dir)
    baskets = materialize_baskets(warehouse.baskets(TIER), TIER, "margin")
    ranked = bundles.top_bundles(baskets, TIER)
    return with_text_items(
        valuation.monthly_values(warehouse.dated(baskets), ranked, TIER)
    )


@keeps_only_result
def bundle_promotion_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each tier bundle's basket count and POS margin into promoted and non-promoted sales."""
    measures = {
        "promoted_items": union_agg(when(money.is_promoted(), col("categories"))),
        "till_margin": money.total(money.till_margin(), money.POS_AMOUNT),
    }
    baskets = materialize_baskets(
        RetailWarehouse(spark, data_dir).baskets(TIER, **measures), TIER, *measures
    )
    ranked = bundles.top_bundles(baskets, TIER)
    return with_text_items(valuation.promotion_split(baskets, ranked, TIER))
