"""DuckDB reference queries for bundle ranking and valuation.

Tier bundles are selected from all frequent itemsets.
"""

from basketweave.plans.inputs_sql import (
    BASKETS_CTE,
    MAX_BUNDLE_SIZE,
    RELATED_PAIRS_CTE,
    SEGMENT_BUNDLES_CTE,
    TIER_BUNDLES_CTE,
    TIER_ITEMSETS_CTE,
    build_mining_cte,
    build_ranking_cte,
    report,
    build_query,
)

_RANKED_COLUMNS = "rank, items, freq, all_confidence"
_OWN_TIER_FILTER = "grp = card_tier"

BUNDLE_REPORT = build_query(BASKETS_CTE, SEGMENT_BUNDLES_CTE, report("segment_id"))
TIER_BUNDLE_VALUES = build_query(TIER_BUNDLES_CTE, report("card_tier"))
TOP_BUNDLES = build_query(
    TIER_BUNDLES_CTE, f"SELECT grp AS card_tier, {_RANKED_COLUMNS} FROM bundles"
)

CROSS_BRANCH_BUNDLES = build_query(
    TIER_ITEMSETS_CTE,
    RELATED_PAIRS_CTE,
    build_ranking_cte(
        candidates="scored ANTI JOIN related ON list_has_all(items, pair)"
    ),
    f"SELECT grp AS card_tier, {_RANKED_COLUMNS} FROM bundles",
)

STORE_TOP_BUNDLES = build_query(
    BASKETS_CTE,
    build_mining_cte("shoppers", "home_store_id", MAX_BUNDLE_SIZE),
    build_ranking_cte(),
    f"SELECT grp AS home_store_id, {_RANKED_COLUMNS} FROM bundles",
)

BUNDLE_HOLDOUT_CHECK = build_query(
    BASKETS_CTE,
    "dated AS (FROM baskets JOIN days USING (time_id))",
    build_mining_cte(
        "shoppers",
        "card_tier",
        MAX_BUNDLE_SIZE,
        "(FROM dated WHERE the_date < '2024-07-01')",
    ),
    build_ranking_cte(),
    """
    tests AS (
        SELECT card_tier, items AS bought FROM dated JOIN shoppers USING (customer_id)
        WHERE the_date >= '2024-07-01'
    ),
    counts AS (
        SELECT grp, rank, member, count(bought) AS total,
               count(*) FILTER (list_has_all(bought, ids)) AS holders,
               count(*) FILTER (list_contains(bought, member)) AS member_holders
        FROM (SELECT *, unnest(ids) AS member FROM bundles) LEFT JOIN tests ON grp = card_tier
        GROUP BY ALL
    )""",
    f"""
    SELECT grp AS card_tier, {_RANKED_COLUMNS}, max(holders) AS test_freq,
           max(holders) / nullif(max(total), 0) AS test_support,
           max(holders) / nullif(max(member_holders), 0) AS test_all_confidence
    FROM bundles JOIN counts USING (grp, rank) GROUP BY ALL""",
)

PROMOTED_CATEGORIES = build_query(
    TIER_BUNDLES_CTE,
    """
    promoted AS (
        SELECT category_id, count(*) AS bundle_count, count(DISTINCT grp) AS tier_count
        FROM (SELECT grp, unnest(ids) AS category_id FROM bundles) GROUP BY ALL
    )""",
    """
    SELECT category_id, category_name, bundle_count, tier_count, count(*) AS qualifying_baskets
    FROM (
        FROM held JOIN promoted USING (category_id)
        QUALIFY count(*) OVER (PARTITION BY time_id, customer_id) >= 2
    )
    LEFT JOIN dictionary USING (category_id) GROUP BY ALL""",
)

MATCH_BUNDLES = build_query(
    TIER_ITEMSETS_CTE,
    build_ranking_cte(scope=_OWN_TIER_FILTER),
    """
    SELECT time_id, customer_id, grp AS card_tier, rank, items
    FROM allocations JOIN bundles USING (grp, rank)""",
)

BASKET_BUNDLE_ALLOCATIONS = build_query(
    TIER_BUNDLES_CTE,
    """
    SELECT time_id, customer_id, grp AS card_tier, rank, share, share * margin AS allocated_margin
    FROM allocations""",
)

OWN_TIER_BUNDLE_VALUES = build_query(
    TIER_ITEMSETS_CTE,
    build_ranking_cte(score="plain_all_confidence", scope=_OWN_TIER_FILTER),
    f"""
    SELECT grp AS card_tier, {_RANKED_COLUMNS}, gross_margin
    FROM bundles JOIN bundle_values USING (grp, rank)""",
)

BUNDLE_NET_VALUES = build_query(
    TIER_BUNDLES_CTE,
    """
    SELECT grp AS card_tier, rank, items, gross_margin, holding_cost,
           gross_margin - holding_cost AS net_margin, till_margin
    FROM bundles JOIN bundle_values USING (grp, rank)""",
)

BUNDLE_MONTHLY_VALUES = build_query(
    TIER_BUNDLES_CTE,
    """
    SELECT grp AS card_tier, rank, month_start, items, count(*) AS basket_count,
           sum(share * margin) AS gross_margin
    FROM allocations JOIN bundles USING (grp, rank) JOIN days USING (time_id) GROUP BY ALL""",
)

BUNDLE_PROMOTION_SPLIT = build_query(
    TIER_ITEMSETS_CTE,
    build_ranking_cte(scope=_OWN_TIER_FILTER),
    """
    trips AS (
        SELECT grp, rank, items, time_id, customer_id, allocations.till_margin,
               bool_or(coalesce(promotion_id, 0) <> 0 AND list_has_any(categories, ids)) AS promoted
        FROM allocations JOIN bundles USING (grp, rank) JOIN lines USING (time_id, customer_id)
        GROUP BY ALL
    )""",
    """
    SELECT grp AS card_tier, rank, items,
           count(*) FILTER (promoted) AS promoted_baskets,
           count(*) FILTER (NOT promoted) AS plain_baskets,
           sum(if(promoted, till_margin, 0))::DECIMAL(28, 4) AS promoted_margin,
           sum(if(promoted, 0, till_margin))::DECIMAL(28, 4) AS plain_margin
    FROM trips GROUP BY ALL""",
)
