"""DuckDB SQL queries for frequent itemsets and association rules by card tier."""

from basketweave.plans.inputs_sql import TIER_ITEMSETS_CTE, build_query

_RULES_CTE = """
rules AS (
    SELECT grp, antecedent, consequent, freq, freq / holders AS confidence
    FROM (
        SELECT grp, [id FOR id IN items IF id <> consequent] AS antecedent, consequent, freq
        FROM (SELECT *, unnest(items) AS consequent FROM itemsets)
    )
    JOIN (
        SELECT grp, items AS antecedent, freq AS holders FROM itemsets WHERE len(items) > 1
        UNION ALL SELECT grp, [category_id], freq FROM rule_counts
    ) USING (grp, antecedent)
)"""

FREQUENT_CATEGORIES = build_query(
    TIER_ITEMSETS_CTE,
    """
    SELECT grp AS card_tier, category_id, freq, basket_count, freq / basket_count AS support
    FROM frequent""",
)

FREQUENT_ITEMSETS = build_query(
    TIER_ITEMSETS_CTE,
    """
    SELECT grp AS card_tier, array_to_string(items, '-') AS items, len(items)::INT AS item_count,
           freq, freq / basket_count AS support
    FROM itemsets JOIN sizes USING (grp)""",
)

CLOSED_ITEMSETS = build_query(
    TIER_ITEMSETS_CTE,
    """
    parts AS (
        SELECT grp, [items[place] FOR place IN range(1, len(items) + 1) IF mask >> (place - 1) & 1]
                   AS items, freq AS superset_freq
        FROM (SELECT *, unnest(range(1, 1 << len(items))) AS mask FROM itemsets)
    )""",
    """
    SELECT grp AS card_tier, array_to_string(items, '-') AS items, freq, count(*) = 1 AS maximal
    FROM itemsets JOIN parts USING (grp, items)
    GROUP BY ALL HAVING count(*) FILTER (superset_freq = freq) = 1""",
)

RULE_BASKETS = build_query(
    TIER_ITEMSETS_CTE,
    """
    SELECT time_id, customer_id, grp AS card_tier, array_to_string(items, '-') AS items,
           frequent_count
    FROM rule_baskets""",
)

ASSOCIATION_RULES = build_query(
    TIER_ITEMSETS_CTE,
    _RULES_CTE,
    """
    SELECT grp AS card_tier, array_to_string(antecedent, '-') AS antecedent, consequent, freq,
           confidence
    FROM rules""",
)

CATEGORY_PAIR_RULES = build_query(
    TIER_ITEMSETS_CTE,
    """
    pairs AS (
        SELECT grp, antecedent, consequent, count(*) AS freq
        FROM (
            SELECT grp, antecedent, unnest(items) AS consequent
            FROM (SELECT grp, items, unnest(items) AS antecedent FROM rule_baskets)
        )
        WHERE antecedent <> consequent GROUP BY ALL
    )""",
    """
    SELECT pairs.grp AS card_tier, antecedent, consequent, pairs.freq,
           pairs.freq / a.freq AS confidence, confidence / (c.freq / population) AS lift
    FROM pairs
    JOIN (SELECT grp, count(*) AS population FROM rule_baskets GROUP BY ALL) USING (grp)
    JOIN rule_counts a ON a.grp = pairs.grp AND a.category_id = antecedent
    JOIN rule_counts c ON c.grp = pairs.grp AND c.category_id = consequent""",
)

ITEMSET_ALL_CONFIDENCE = build_query(
    TIER_ITEMSETS_CTE,
    """
    SELECT grp AS card_tier, array_to_string(items, '-') AS items, freq,
           coalesce(all_confidence, 0) AS all_confidence,
           coalesce(plain_all_confidence, 0) AS plain_all_confidence
    FROM itemsets LEFT JOIN scored USING (grp, items, freq)""",
)

BASKET_COMPLETION_SUGGESTIONS = build_query(
    TIER_ITEMSETS_CTE,
    _RULES_CTE,
    """
    fired AS (
        SELECT time_id, customer_id, consequent AS category_id, max(confidence) AS confidence
        FROM (SELECT *, unnest(items) AS item FROM grouped) trips
        JOIN rules ON rules.grp = trips.grp AND antecedent[1] = item
        WHERE confidence >= 0.6::DOUBLE
          AND NOT list_contains(items, consequent) AND list_has_all(items, antecedent)
        GROUP BY ALL
    )""",
    """
    SELECT *, row_number() OVER (
        PARTITION BY time_id, customer_id ORDER BY confidence DESC, category_id)::INT AS rank
    FROM fired QUALIFY rank <= 3""",
)
