"""Association rules, all-confidence and rule-based basket recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    size,
    stack,
    try_divide,
    when,
)

from basketweave.functions.itemsets import contains_all
from basketweave.operators.baskets import BASKET_KEY
from basketweave.operators.counting import item_counts, pair_counts, pair_statistics
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import materialize


def association_rules(
    itemsets: DataFrame, population: DataFrame, by: str, min_confidence: float = 0.0
) -> DataFrame:
    """Generate one rule per frequent itemset and item: antecedent, consequent, freq and confidence.

    Args:
        itemsets: Materialized frequent itemsets, including all their subsets.
        population: The baskets that confidence is measured on: either those that were mined or
            their rule baskets. The two differ only in the counts of single categories.
    """
    support_count = col("freq").alias("holders")
    singletons = item_counts(population, by).select(
        by, array("category_id").alias("items"), support_count
    )
    multi_item_sets = itemsets.filter(size("items") > 1)
    antecedents = multi_item_sets.select(by, "items", support_count).union(singletons)
    return (
        multi_item_sets.withColumn("consequent", explode("items"))
        .withColumn("items", array_remove("items", col("consequent")))
        .join(antecedents, [by, "items"])
        .select(
            by,
            col("items").alias("antecedent"),
            "consequent",
            "freq",
            (col("freq") / col("holders")).alias("confidence"),
        )
        .filter(col("confidence") >= min_confidence)
    )


def closed_rules(
    closed_itemsets: DataFrame,
    population: DataFrame,
    by: str,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Generate the ``association_rules`` whose antecedent is one of the ``closed_itemsets``.

    A mined basket that contains an itemset also contains its closure, whose rules have the same
    confidence. For those baskets, these rules give the same recommendations as the full rule set.
    """
    singletons = item_counts(population, by).select(
        by, array("category_id").alias("items"), col("freq").alias("single_holders")
    )
    extensions = inline(arrays_zip("extensions", "extension_freqs")).alias(
        "consequent", "freq"
    )
    support_count = coalesce("single_holders", "freq").alias("holders")
    return (
        closed_itemsets.join(singletons, [by, "items"], "left")
        .select(by, col("items").alias("antecedent"), support_count, extensions)
        .withColumn("confidence", col("freq") / col("holders"))
        .drop("holders")
        .filter(col("confidence") >= min_confidence)
    )


def pair_rules(population: DataFrame, by: str) -> DataFrame:
    """Compute confidence and lift, in both directions, for every co-occurring pair."""
    forward = ("item_a", "item_b", "freq_a", "freq_b")
    backward = ("item_b", "item_a", "freq_b", "freq_a")
    directions = stack(lit(2), *forward, *backward).alias(
        "antecedent", "consequent", "antecedent_freq", "consequent_freq"
    )
    confidence = col("freq") / col("antecedent_freq")
    lift = confidence / (col("consequent_freq") / col("basket_count"))
    return (
        pair_statistics(pair_counts(population, by), by)
        .select(by, "freq", "basket_count", directions)
        .withColumns({"confidence": confidence, "lift": lift})
        .select(by, "antecedent", "consequent", "freq", "confidence", "lift")
    )


def all_confidence(
    itemsets: DataFrame, population: DataFrame, by: str, name: str = "all_confidence"
) -> DataFrame:
    """Add each itemset's minimum rule confidence over ``population``, or 0 for a singleton.

    The least confident rule has the most frequent antecedent, which is always a single category.
    The score is therefore freq divided by the largest item count, so no subsets are enumerated.
    """
    counts = item_counts(population, by).select(
        by, "category_id", col("freq").alias("holders")
    )
    exploded = itemsets.withColumn("category_id", explode("items"))
    score = when(size("items") > 1, try_divide("freq", F.max("holders"))).otherwise(0.0)
    return (
        lookup_join(
            exploded, materialize(counts, "item-counts"), [by, "category_id"], "left"
        )
        .groupBy(itemsets.columns)
        .agg(score.alias(name))
    )


def essential_rules(rules: DataFrame, by: str) -> DataFrame:
    """Prune redundant rules.

    A rule is redundant if removing one antecedent item gives a rule of equal or higher confidence.
    """
    rule_key = [by, "antecedent", "consequent"]
    general_rules = rules.select(
        by,
        col("antecedent").alias("rest"),
        "consequent",
        col("confidence").alias("rival"),
    )
    redundant_rules = (
        rules.withColumn("removed", explode("antecedent"))
        .withColumn("rest", array_remove("antecedent", col("removed")))
        .join(general_rules, [by, "rest", "consequent"])
        .filter(col("rival") >= col("confidence"))
    )
    return rules.join(redundant_rules.select(rule_key), rule_key, "anti")


def completion_suggestions(
    baskets: DataFrame, rules: DataFrame, by: str, top: int = 3
) -> DataFrame:
    """Recommend each basket's ``top`` missing categories, by highest matching rule confidence."""
    rules = essential_rules(materialize(rules, "rules"), by)
    rule_index = materialize(
        rules.withColumn("anchor", col("antecedent")[0]), "essential-rules"
    )
    rule_applies = ~array_contains("items", col("consequent")) & contains_all(
        "items", "antecedent"
    )
    suggestions = (
        lookup_join(
            baskets.withColumn("anchor", explode("items")), rule_index, [by, "anchor"]
        )
        .filter(rule_applies)
        .groupBy(*BASKET_KEY, col("consequent").alias("category_id"))
        .agg(F.max("confidence").alias("confidence"))
    )
    ranked = top_per_group(
        suggestions, BASKET_KEY, [desc("confidence"), "category_id"], top
    )
    return ranked.select(*BASKET_KEY, "rank", "category_id", "confidence")
