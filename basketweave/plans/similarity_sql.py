"""DuckDB SQL for the exact similarity analyses, using brute-force all-pairs comparisons."""

from basketweave.plans.inputs_sql import (
    BASKETS_CTE,
    VECTORS_CTE,
    dense_profiles_sql,
    build_query,
    tanimoto_sql,
)

STORE_CATEGORY_MIX = build_query(
    BASKETS_CTE,
    """
    members AS (
        SELECT customer_id, home_store_id,
               count(*) OVER (PARTITION BY home_store_id) AS member_count
        FROM customers JOIN shoppers USING (customer_id) WHERE home_store_id IS NOT NULL
    )""",
    """
    SELECT home_store_id, category_id, member_count, sum(weight) AS weight_sum,
           weight_sum / member_count AS mean_weight,
           weight_sum / max(weight_sum) OVER (PARTITION BY home_store_id) AS peak_weight
    FROM profiles JOIN members USING (customer_id)
    GROUP BY home_store_id, category_id, member_count""",
)

CUSTOMER_STORE_SIMILARITY = build_query(
    BASKETS_CTE,
    VECTORS_CTE,
    f"""
    members AS (FROM profile_vectors JOIN shoppers USING (customer_id)),
    stores AS (
        SELECT home_store_id AS store_id, v AS c
        FROM ({dense_profiles_sql("members", "home_store_id")})
        WHERE home_store_id IS NOT NULL
    )""",
    f"""
    SELECT customer_id, store_id, list_dot_product(v, c) AS dot_product,
           {tanimoto_sql("v", "c")} AS similarity,
           row_number() OVER (
               PARTITION BY customer_id ORDER BY round(similarity, 12) DESC, store_id)::INT AS rank
    FROM profile_vectors, stores QUALIFY rank <= 3""",
)

LOOKALIKE_AUDIENCE = build_query(
    BASKETS_CTE,
    VECTORS_CTE,
    """
    best AS (
        SELECT customer_id FROM baskets GROUP BY customer_id
        ORDER BY sum(margin) DESC, customer_id LIMIT 100
    ),
    models AS (
        SELECT customer_id AS model_customer_id, v AS c
        FROM profile_vectors JOIN best USING (customer_id)
    )""",
    f"""
    SELECT customer_id, model_customer_id, {tanimoto_sql("v", "c")} AS similarity
    FROM (FROM profile_vectors ANTI JOIN best USING (customer_id)), models
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY round(similarity, 12) DESC, model_customer_id) = 1""",
)

PRODUCT_AUDIENCE_SIMILARITY = build_query(
    """
    entries AS (
        SELECT product_id, customer_id, count(DISTINCT time_id) AS weight,
               sum(weight * weight) OVER (PARTITION BY product_id)::BIGINT AS norm
        FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY product_id, customer_id
    ),
    pairs AS (
        SELECT a.product_id, b.product_id AS other_product_id,
               sum(a.weight * b.weight)::BIGINT AS dot_product,
               dot_product / (a.norm + b.norm - dot_product) AS similarity
        FROM entries a JOIN entries b USING (customer_id) WHERE a.product_id <> b.product_id
        GROUP BY a.product_id, b.product_id, a.norm, b.norm
    )""",
    """
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INT AS rank
    FROM pairs QUALIFY rank <= 5""",
)

PRODUCT_PAIR_AFFINITY = build_query(
    """
    entries AS (
        SELECT product_id, time_id, customer_id, count(*) OVER (PARTITION BY product_id) AS baskets
        FROM sales_fact WHERE customer_id IS NOT NULL GROUP BY product_id, time_id, customer_id
    ),
    pairs AS (
        SELECT a.product_id, b.product_id AS partner_id, count(*) AS freq,
               freq / greatest(a.baskets, b.baskets) AS all_confidence
        FROM entries a JOIN entries b USING (time_id, customer_id)
        WHERE a.product_id <> b.product_id
        GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING freq >= 3
    )""",
    """
    SELECT *, row_number() OVER (
        PARTITION BY product_id ORDER BY all_confidence DESC, freq DESC, partner_id)::INT AS rank
    FROM pairs QUALIFY rank <= 5""",
)
