"""Frequent category itemsets and association rules, segmented by card tier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.functions.itemsets import format_ids
from basketweave.operators import bundles, counting, itemsets, rules
from basketweave.operators.baskets import BASKET_KEY
from basketweave.plans.inputs import (
    TIER,
    RetailWarehouse,
    materialize_baskets,
    with_text_items,
)
from basketweave.runtime.scratch import keeps_only_result

MIN_SUGGESTION_CONFIDENCE = 0.6


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's categories with at least 2% support."""
    baskets_df = RetailWarehouse(spark, data_dir).baskets(TIER).dropna(subset=TIER)
    return counting.frequent_items(baskets_df, TIER)


@keeps_only_result
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's itemsets of any size with at least 2% support."""
    return with_text_items(
        itemsets.frequent_itemsets(
            RetailWarehouse(spark, data_dir).tier_baskets(), TIER
        )
    )


@keeps_only_result
def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tier's closed frequent itemsets, removing redundancy from parent categories."""
    closed_df = itemsets.closed_itemsets(
        RetailWarehouse(spark, data_dir).tier_baskets(), TIER
    )
    return closed_df.select(TIER, format_ids("items"), "freq", "maximal")


@keeps_only_result
def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets with roughly 2% support or more across all baskets.

    Support is underestimated by at most 0.5 percentage points.
    """
    segment_col = counting.GLOBAL_SEGMENT
    baskets_df = materialize_baskets(
        counting.with_global_segment(RetailWarehouse(spark, data_dir).baskets()),
        segment_col,
    )
    return itemsets.approx_frequent_itemsets(baskets_df, segment_col).select(
        format_ids("items"), "item_count", col("support").alias("support_estimate")
    )


@keeps_only_result
def approx_pair_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate promotion reach as the distinct customer count per tier and frequent pair."""
    return with_text_items(
        bundles.approx_pair_reach(RetailWarehouse(spark, data_dir).tier_baskets(), TIER)
    )


@keeps_only_result
def rule_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baskets containing at least two of their tier's frequent categories."""
    return counting.rule_baskets(
        RetailWarehouse(spark, data_dir).tier_baskets(), TIER
    ).select(
        *BASKET_KEY, TIER, format_ids("items"), col("overlap").alias("frequent_count")
    )


def _itemsets_and_rule_baskets(baskets_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    itemsets_df = itemsets.frequent_itemsets(baskets_df, TIER)
    singletons_df = itemsets_df.filter("item_count = 1").withColumn(
        "category_id", col("items")[0]
    )
    return itemsets_df, counting.filter_by_overlap(baskets_df, singletons_df, TIER)


@keeps_only_result
def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all single-consequent association rules from each tier's frequent itemsets."""
    rule_inputs = _itemsets_and_rule_baskets(
        RetailWarehouse(spark, data_dir).tier_baskets()
    )
    rules_df = rules.association_rules(*rule_inputs, TIER)
    return rules_df.withColumn("antecedent", format_ids("antecedent"))


@keeps_only_result
def category_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for every pair in a tier's rule baskets, at any support."""
    rule_baskets_df = counting.rule_baskets(
        RetailWarehouse(spark, data_dir).tier_baskets(), TIER
    )
    return rules.pair_rules(rule_baskets_df, TIER)


@keeps_only_result
def itemset_all_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-confidence per tier and frequent itemset, on rule baskets and on all baskets."""
    baskets_df = RetailWarehouse(spark, data_dir).tier_baskets()
    itemsets_df, rule_baskets_df = _itemsets_and_rule_baskets(baskets_df)
    return (
        itemsets_df.select(TIER, "items", "freq")
        .transform(rules.all_confidence, rule_baskets_df, TIER)
        .transform(rules.all_confidence, baskets_df, TIER, "plain_all_confidence")
        .transform(with_text_items)
    )


@keeps_only_result
def basket_completion_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three missing categories per basket using its tier's high-confidence rules."""
    baskets_df = RetailWarehouse(spark, data_dir).tier_baskets()
    closed_df = itemsets.closed_itemsets(baskets_df, TIER)
    rule_baskets_df = counting.rule_baskets(baskets_df, TIER)
    rules_df = rules.closed_rules(
        closed_df, rule_baskets_df, TIER, MIN_SUGGESTION_CONFIDENCE
    )
    return rules.completion_suggestions(baskets_df, rules_df, TIER)
