"""Plan campaigns from bundles: select target audiences, offers and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    size,
    try_element_at,
)

from basketweave.functions import money
from basketweave.functions.itemsets import contains_all
from basketweave.functions.ratios import ratio_sort_key
from basketweave.operators.baskets import BASKET_KEY
from basketweave.operators.bundles import match_bundles
from basketweave.operators.counting import (
    GLOBAL_SEGMENT,
    with_global_segment,
    frequent_pairs,
)
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import top_per_group
from basketweave.operators.vectors import dot_join, tanimoto_join, unpack_vectors
from basketweave.runtime.scratch import materialize, scratch_scope
from basketweave.runtime.sizing import create_local_df, repartition_by_keys

_PLAN_SCHEMA = (
    "round_no int, items array<bigint>, new_baskets bigint,"
    f" added_margin {money.LIST_AMOUNT}, covered_margin {money.LIST_AMOUNT}"
)


def bundle_affinity(profiles: DataFrame, bundles: DataFrame) -> DataFrame:
    """Compute the dot product of each profile and distinct bundle that share a category."""
    itemsets = bundles.select("items").distinct()
    return dot_join(
        unpack_vectors(profiles, ["customer_id"]), unpack_vectors(itemsets, ["items"])
    )


def lookalike_audience(
    baskets: DataFrame, profiles: DataFrame, num_seeds: int = 100
) -> DataFrame:
    """Match each non-seed customer to the most similar seed customer.

    The seeds are the ``num_seeds`` most profitable customers.
    """
    by_customer = repartition_by_keys(baskets, "customer_id").groupBy("customer_id")
    margins = by_customer.agg(money.total("margin").alias("margin"))
    seeds = (
        margins.orderBy(desc("margin"), "customer_id")
        .limit(num_seeds)
        .select("customer_id")
    )
    seeds = materialize(seeds, "model-customers")
    targets = profiles.join(seeds, "customer_id").withColumnRenamed(
        "customer_id", "target_id"
    )
    candidates = profiles.join(seeds, "customer_id", "anti")
    return tanimoto_join(candidates, targets, ["customer_id"], top=1).select(
        "customer_id", col("target_id").alias("model_customer_id"), "similarity"
    )


def bundle_offers(
    profiles: DataFrame, baskets: DataFrame, bundles: DataFrame, segment_col: str
) -> DataFrame:
    """Offer each customer the highest-affinity bundle they have never bought in a single basket.

    Only bundles of the customer's own segment are eligible. ``affinity`` is the customer's mean
    profile weight over the bundle's categories. Both ``profiles`` and ``baskets`` must include
    the segment column.
    """
    counts = map_from_arrays("bought", "counts")
    purchase_count = aggregate(
        "items",
        lit(0).cast("bigint"),
        lambda acc, item: acc + coalesce(try_element_at("holding", item), lit(0)),
    )
    max_count = col("basket_count") * size("items")
    already_bought = match_bundles(baskets, bundles, segment_col, scope="own").select(
        "customer_id", "rank"
    )
    eligible = (
        profiles.withColumnRenamed("items", "bought")
        .select("customer_id", segment_col, "basket_count", counts.alias("holding"))
        .transform(
            lookup_join, bundles.select(segment_col, "rank", "items"), segment_col
        )
        .select(
            "customer_id",
            segment_col,
            "rank",
            "items",
            purchase_count.alias("held"),
            max_count.alias("possible"),
        )
        .filter(col("held") > 0)
        .join(already_bought.distinct(), ["customer_id", "rank"], "anti")
    )
    order = [ratio_sort_key(col("held"), col("possible")).desc(), "rank"]
    return top_per_group(eligible, ["customer_id"], order, 1, "choice").select(
        "customer_id",
        segment_col,
        "rank",
        "items",
        (col("held") / col("possible")).alias("affinity"),
    )


def top_bundle_products(
    enriched: DataFrame,
    baskets: DataFrame,
    bundles: DataFrame,
    segment_col: str,
    top: int = 3,
) -> DataFrame:
    """Return the most frequently bought products for each category of each bundle.

    Products are counted in the baskets of the bundle's own segment that contain the whole bundle.
    """
    bundle_categories = bundles.select(
        segment_col, "rank", "items", explode("items").alias("category_id")
    )
    basket_items = baskets.select(
        *BASKET_KEY, segment_col, col("items").alias("basket_items")
    )
    group_cols = [segment_col, "rank", "category_id"]
    unit_margin = money.unit_margin().alias("unit_margin")
    lines = enriched.select(*BASKET_KEY, "product_id", "categories", unit_margin)
    # Deduplicate before the shuffle, so even a very large basket joins as one row per product.
    basket_products = materialize(
        lines.distinct().join(basket_items, BASKET_KEY), "basket-products"
    )
    product_counts = (
        basket_products.withColumn("category_id", explode("categories"))
        .transform(lookup_join, bundle_categories, [segment_col, "category_id"])
        .filter(contains_all("basket_items", "items"))
        .groupBy(*group_cols, "product_id", "unit_margin")
        .agg(count("*").alias("basket_count"))
    )
    order = [desc("basket_count"), "product_id"]
    return top_per_group(product_counts, group_cols, order, top, "place").select(
        *group_cols, "place", "product_id", "basket_count", "unit_margin"
    )


def _pair_totals(baskets: DataFrame, pairs: DataFrame, sign: int = 1) -> DataFrame:
    """Return the count and exact margin of the baskets containing each pair, times ``sign``."""
    return (
        match_bundles(baskets, pairs, GLOBAL_SEGMENT)
        .groupBy("items")
        .agg(
            (sign * count("*")).alias("holders"),
            money.total(sign * col("margin")).alias("margin"),
        )
    )


def coverage_plan(
    baskets: DataFrame,
    excluded_pairs: DataFrame,
    min_support: float = 0.02,
    max_pairs: int = 8,
) -> DataFrame:
    """Greedily select the frequent pairs that cover the most margin, counting each basket once.

    All baskets are matched against the candidates once. After each selection, only the newly
    covered baskets are matched again, to subtract them from the other candidates' totals. The
    totals stay distributed, and only the selected pair is collected to the driver.
    """
    frequent = frequent_pairs(with_global_segment(baskets), GLOBAL_SEGMENT, min_support)
    allowed = frequent.join(excluded_pairs, "items", "anti").select("items", "anchor")
    uncovered, plan, covered_margin = baskets, [], 0
    with scratch_scope(baskets.sparkSession):
        pairs = materialize(allowed, "pairs")
        totals = _pair_totals(baskets, pairs)
        while len(plan) < max_pairs:
            totals = materialize(totals, "pair-totals")
            best = (
                totals.filter(col("margin") > 0)
                .orderBy(desc("margin"), "items")
                .first()
            )
            if best is None:
                break
            covered_margin += best["margin"]
            plan.append((len(plan) + 1, *best, covered_margin))
            has_first, has_second = (
                array_contains("items", item) for item in best["items"]
            )
            totals = (
                totals.union(
                    _pair_totals(
                        uncovered.filter(has_first & has_second), pairs, sign=-1
                    )
                )
                .groupBy("items")
                .agg(
                    F.sum("holders").alias("holders"),
                    money.total("margin").alias("margin"),
                )
            )
            uncovered = uncovered.filter(~(has_first & has_second))
    return create_local_df(baskets.sparkSession, plan, _PLAN_SCHEMA)
