"""DuckDB reference queries for the campaign analyses."""

from basketweave.plans.inputs_sql import (
    BASKETS_CTE,
    RELATED_PAIRS_CTE,
    SEGMENT_BUNDLES_CTE,
    TIER_BUNDLES_CTE,
    build_query,
)

CUSTOMER_BUNDLE_AFFINITY = build_query(
    TIER_BUNDLES_CTE,
    """
    SELECT customer_id, items, count(*)::INT AS shared_categories, sum(weight) AS dot_product
    FROM (SELECT DISTINCT items, unnest(ids) AS category_id FROM bundles)
    JOIN profiles USING (category_id) GROUP BY ALL""",
)

CUSTOMER_BUNDLE_OFFERS = build_query(
    BASKETS_CTE,
    SEGMENT_BUNDLES_CTE,
    """
    eligible AS (
        SELECT customer_id, grp AS segment_id, rank, bundles.items,
               sum(len(list_intersect(grouped.items, ids))) / sum(len(ids)) AS affinity
        FROM grouped JOIN bundles USING (grp) GROUP BY ALL
        HAVING affinity > 0 AND NOT bool_or(list_has_all(grouped.items, ids))
    )""",
    """
    FROM eligible
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, rank) = 1""",
)

BUNDLE_LEAD_PRODUCTS = build_query(
    TIER_BUNDLES_CTE,
    """
    counts AS (
        SELECT grp AS card_tier, rank, category_id, product_id,
               count(DISTINCT (time_id, customer_id)) AS basket_count,
               (srp - wholesale_price)::DECIMAL(28, 2) AS unit_margin
        FROM grouped JOIN bundles USING (grp)
        JOIN (SELECT *, unnest(categories) AS category_id FROM lines) USING (time_id, customer_id)
        WHERE list_has_all(grouped.items, ids) AND list_contains(ids, category_id) GROUP BY ALL
    )""",
    """
    SELECT *, row_number() OVER (
        PARTITION BY card_tier, rank, category_id ORDER BY basket_count DESC, product_id
    )::INT AS place
    FROM counts QUALIFY place <= 3""",
)

PROMOTION_PLAN_COVERAGE = build_query(
    BASKETS_CTE,
    RELATED_PAIRS_CTE,
    """
    holdings AS MATERIALIZED (
        FROM (
            SELECT [a, b] AS pair, items, margin
            FROM (SELECT *, unnest(items) AS b FROM (SELECT *, unnest(items) AS a FROM baskets))
            WHERE a < b
        )
        ANTI JOIN related USING (pair)
        QUALIFY count(*) OVER (PARTITION BY pair) * 50 >= (SELECT count(*) FROM baskets)
    ),
    picks AS (
        SELECT []::BIGINT[][] AS chosen, 0::BIGINT AS new_baskets, 0::DECIMAL(28, 2) AS added_margin
        UNION ALL (
            SELECT list_append(chosen, pair), count(*), sum(margin) FROM picks, holdings
            WHERE len(chosen) < 8 AND true NOT IN [list_has_all(items, taken) FOR taken IN chosen]
            GROUP BY chosen, pair HAVING sum(margin) > 0 ORDER BY sum(margin) DESC, pair LIMIT 1
        )
    )""",
    """
    SELECT len(chosen)::INT AS round_no, array_to_string(chosen[-1], '-') AS items, new_baskets,
           added_margin,
           (sum(added_margin) OVER (ORDER BY round_no))::DECIMAL(28, 2) AS covered_margin
    FROM picks WHERE len(chosen) > 0""",
)
