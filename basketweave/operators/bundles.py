"""Mine bundles: the most strongly associated category itemsets in each segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    greatest,
    lit,
    sort_array,
    try_divide,
    when,
)

from basketweave.functions.itemsets import (
    contains_all,
    contains_at_least,
    id_set_literal,
    empty_id_set,
    meets_min_share,
)
from basketweave.functions.ratios import ratio_sort_key
from basketweave.operators import counting
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import top_per_group
from basketweave.operators.rules import all_confidence
from basketweave.runtime.scratch import materialize, materialize_or_inline
from basketweave.runtime.sizing import collect_bounded
from basketweave.settings import BundleSettings


def match_bundles(
    baskets: DataFrame, bundles: DataFrame, segment_col: str, scope: str = "all"
) -> DataFrame:
    """Return one row per basket and bundle that it fully contains.

    The basket's ``items`` column is renamed to ``basket_items``. Each bundle's ``anchor`` category
    is used as a join key, which makes this an equi-join. The anchor defaults to the first
    category, but ``bundles`` can supply a rarer one in an ``anchor`` column.

    Args:
        scope: Match the bundles of ``"all"`` segments, or only the basket's ``"own"`` segment.
    """
    join_keys = {"all": ["anchor"], "own": [segment_col, "anchor"]}[scope]
    exploded_baskets = (
        (baskets if scope == "own" else baskets.drop(segment_col))
        .withColumnRenamed("items", "basket_items")
        .withColumn("anchor", explode("basket_items"))
    )
    if "anchor" not in bundles.columns:
        bundles = bundles.withColumn("anchor", col("items")[0])
    candidates = lookup_join(exploded_baskets, bundles, join_keys)
    return candidates.filter(contains_all("basket_items", "items")).drop("anchor")


def rank_bundles(candidates: DataFrame, segment_col: str, top_k: int) -> DataFrame:
    """Keep each segment's ``top_k`` candidates by all-confidence.

    Ties are broken by higher freq, then fewer items, then lower ids.

    Args:
        candidates: Rows with items, freq, basket_count and ``peak``, the highest single-item count.
    """
    freq, peak = col("freq"), col("peak")
    order = [ratio_sort_key(freq, peak).desc(), freq.desc(), F.size("items"), "items"]
    return top_per_group(candidates, [segment_col], order, top_k).select(
        segment_col,
        "rank",
        "items",
        "freq",
        (freq / peak).alias("all_confidence"),
        "peak",
        "basket_count",
    )


def rank_pairs(pairs: DataFrame, segment_col: str, top_k: int) -> DataFrame:
    """Apply ``rank_bundles`` to the output of ``pair_statistics``."""
    return rank_bundles(
        pairs.withColumn("peak", greatest("freq_a", "freq_b")), segment_col, top_k
    )


def _confidence_population(
    baskets: DataFrame, segment_col: str, settings: BundleSettings
) -> DataFrame:
    """Clear ``items`` in the baskets that don't count toward confidence, keeping their rows."""
    if settings.population == "segment":
        return baskets
    frequent = counting.frequent_items(baskets, segment_col, settings.min_support)
    eligible_items = when(
        contains_at_least("items", "wanted", 2), col("items")
    ).otherwise(empty_id_set())
    return counting.with_target_categories(baskets, frequent, segment_col).withColumn(
        "items", eligible_items
    )


def _generate_candidates(ranked: DataFrame, segment_col: str, size: int) -> DataFrame:
    """Generate the itemsets of length ``size`` whose ``size - 1`` subsets are all in ``ranked``."""
    segment_items = array_distinct(
        flatten(collect_list("items").over(Window.partitionBy(segment_col)))
    )
    return (
        ranked.filter(F.size("items") == size - 1)
        .withColumn("others", array_except(segment_items, "items"))
        .withColumn("added", explode("others"))
        .withColumn("items", sort_array(array_append("items", col("added"))))
        .groupBy(segment_col, "basket_count", "items")
        .agg(F.max("peak").alias("peak"), count("*").alias("subsets"))
        .filter(col("subsets") == size)
    )


def top_bundles(
    baskets: DataFrame,
    segment_col: str,
    settings: BundleSettings = BundleSettings(),
    excluded_pairs: DataFrame | None = None,
) -> DataFrame:
    """Return each segment's top frequent itemsets of two or more categories, by all-confidence.

    This is equivalent to ranking all frequent itemsets, without enumerating them. Every subset
    outranks its supersets, so an itemset is counted only if its subsets are already ranked.
    ``top_k`` therefore bounds the itemset size: at most three categories for up to ten bundles.

    Args:
        baskets: A materialized basket table. Baskets with a null segment are dropped.
        excluded_pairs: Pairs, as ``items``, that no bundle may contain.

    Returns:
        A materialized table with the segment, rank, items, freq and all_confidence.
    """
    baskets = baskets.filter(col(segment_col).isNotNull()).select(segment_col, "items")
    population = _confidence_population(baskets, segment_col, settings)
    pairs = counting.frequent_pairs(population, segment_col, settings.min_support)
    if excluded_pairs is not None:
        pairs = pairs.join(excluded_pairs, "items", "anti")
    ranked = materialize_or_inline(
        rank_pairs(pairs, segment_col, settings.top_k), "bundles"
    )
    size = 3
    # An itemset and its subsets of two or more items occupy 2**size - size - 1 ranks.
    while 2**size - size - 1 <= settings.top_k:
        frequent = (
            match_bundles(
                baskets,
                _generate_candidates(ranked, segment_col, size),
                segment_col,
                scope="own",
            )
            .groupBy(segment_col, "items", "peak", "basket_count")
            .agg(count("*").alias("freq"))
            .filter(meets_min_share("freq", "basket_count", settings.min_support))
        )
        candidates = ranked.select(frequent.columns).union(frequent)
        ranked = materialize_or_inline(
            rank_bundles(candidates, segment_col, settings.top_k), "bundles"
        )
        size += 1
    return ranked.drop("peak", "basket_count")


def promoted_categories(bundles: DataFrame, segment_col: str) -> DataFrame:
    """Return the bundle_count and segment_count of each category that appears in a bundle."""
    return (
        bundles.select(segment_col, explode("items").alias("category_id"))
        .groupBy("category_id")
        .agg(
            count("*").alias("bundle_count"),
            count_distinct(segment_col).alias("segment_count"),
        )
    )


def pool_baskets(
    baskets: DataFrame,
    bundles: DataFrame,
    group_cols: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate baskets that have the same promoted categories and so match the same bundles.

    Baskets with fewer than two promoted categories can't contain a bundle and are dropped.

    Returns:
        The ``group_cols``, ``items``, the number of ``baskets`` and the summed ``sum_cols``.
    """
    itemsets = collect_bounded(bundles.select("items"), "the bundle table")
    promoted = id_set_literal({item for (items,) in itemsets for item in items})
    return (
        baskets.groupBy(*group_cols, array_intersect(promoted, "items").alias("items"))
        .agg(
            count("*").alias("baskets"), *[F.sum(name).alias(name) for name in sum_cols]
        )
        .filter(F.size("items") >= 2)
    )


def qualifying_baskets(baskets: DataFrame, bundles: DataFrame) -> DataFrame:
    """Count the baskets that contain each promoted category and at least one other promoted one."""
    return (
        pool_baskets(baskets, bundles)
        .select(explode("items").alias("category_id"), "baskets")
        .groupBy("category_id")
        .agg(F.sum("baskets").alias("qualifying_baskets"))
    )


def evaluate_on_holdout(
    bundles: DataFrame, test_baskets: DataFrame, segment_col: str
) -> DataFrame:
    """Add each bundle's freq, support and all-confidence on the holdout baskets."""
    itemsets = bundles.select(segment_col, "rank", "items")
    match_counts = (
        match_bundles(test_baskets, itemsets, segment_col, scope="own")
        .groupBy(segment_col, "rank")
        .count()
    )
    frequencies = itemsets.join(match_counts, [segment_col, "rank"], "left").select(
        *itemsets.columns, coalesce("count", lit(0)).alias("freq")
    )
    segment_sizes = test_baskets.groupBy(segment_col).agg(
        count("*").alias("test_baskets")
    )
    test_metrics = (
        all_confidence(frequencies, test_baskets, segment_col, "test_all_confidence")
        .join(segment_sizes, segment_col, "left")
        .select(
            segment_col,
            "rank",
            col("freq").alias("test_freq"),
            try_divide("freq", "test_baskets").alias("test_support"),
            "test_all_confidence",
        )
    )
    return bundles.join(test_metrics, [segment_col, "rank"])


def approx_pair_reach(
    baskets: DataFrame,
    segment_col: str,
    min_support: float = 0.02,
    relative_error: float = 0.017,
) -> DataFrame:
    """Return each frequent pair's exact freq and a HyperLogLog estimate of distinct customers."""
    pairs = counting.frequent_pairs(baskets, segment_col, min_support).select(
        segment_col, "items", "freq", "anchor"
    )
    return (
        match_bundles(baskets, materialize(pairs, "pairs"), segment_col, scope="own")
        .groupBy(segment_col, "items", "freq")
        .agg(
            approx_count_distinct("customer_id", relative_error).alias(
                "customer_estimate"
            )
        )
    )
