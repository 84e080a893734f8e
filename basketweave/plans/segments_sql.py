"""DuckDB SQL for segmentation and its reports. Always runs all 50 passes (no early stopping)."""

from basketweave.plans.inputs_sql import (
    BASKETS_CTE,
    SEGMENTS_CTE,
    dense_profiles_sql,
    build_mining_cte,
    nearest,
    build_segmentation_cte,
    build_query,
)

_ASSIGNMENTS_QUERY = "SELECT customer_id, segment_id, similarity FROM segments"

CUSTOMER_SEGMENTS = build_query(BASKETS_CTE, SEGMENTS_CTE, _ASSIGNMENTS_QUERY)
CUSTOMER_SEGMENTS_MEAN = build_query(
    BASKETS_CTE, build_segmentation_cte(divisor="members"), _ASSIGNMENTS_QUERY
)

SEED_BASKETS = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    "SELECT segment_id, time_id, customer_id, array_to_string(items, '-') AS items FROM seeds",
)

INITIAL_CENTROIDS = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    "starts AS (SELECT segment_id, c FROM seeds)",
    f"""
    SELECT segment_id, category_id, count(*) AS holding_baskets,
           holding_baskets / max(holding_baskets) OVER (PARTITION BY segment_id) AS weight
    FROM ({nearest("basket_vectors", "time_id, customer_id", "starts")})
    JOIN held USING (time_id, customer_id) GROUP BY segment_id, category_id""",
)

SEGMENT_CENTROIDS = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    """
    FROM (SELECT segment_id, unnest(ids) AS category_id, unnest(c) AS weight FROM model, axis)
    WHERE weight > 0""",
)

SEGMENT_BASKETS = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    """
    SELECT time_id, customer_id, segment_id, coalesce(array_to_string(items, '-'), '') AS items
    FROM baskets LEFT JOIN segments USING (customer_id)""",
)

BASKET_NEAREST_SEGMENT = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    f"""
    SELECT scored.*, segments.segment_id AS customer_segment_id
    FROM ({nearest("basket_vectors", "time_id, customer_id")}) scored
    JOIN segments USING (customer_id)""",
)

SEGMENT_TABLE_REFRESH = build_query(
    BASKETS_CTE,
    build_segmentation_cte(
        baskets="basket_vectors JOIN days USING (time_id) WHERE the_date < '2024-07-01'"
    ),
    f"""
    SELECT customer_id, earlier.segment_id AS old_segment_id, later.segment_id,
           CASE WHEN old_segment_id IS NULL THEN 'inserted'
                WHEN old_segment_id <> later.segment_id THEN 'moved' ELSE 'kept' END AS action
    FROM ({nearest("profile_vectors", "customer_id")}) later
    LEFT JOIN segments earlier USING (customer_id)""",
)

SEGMENT_FIT_TRACE = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    "used AS (SELECT pass_no + 1 AS pass_no, segment_id, c FROM centroids WHERE pass_no < 50)",
    f"""
    moves AS (
        SELECT *, segment_id <> lag(segment_id) OVER (PARTITION BY customer_id ORDER BY pass_no)
            AS joined
        FROM ({nearest("fit_profiles", "pass_no, customer_id", "used")})
    )""",
    """
    SELECT pass_no, segment_id, count(*) AS customer_count,
           sum(joined::INT)::BIGINT AS joined_count, avg(similarity) AS mean_similarity
    FROM moves GROUP BY ALL""",
)

SEGMENT_COUNT_SWEEP = build_query(
    BASKETS_CTE,
    build_segmentation_cte(", ".join(f"({k}, 42)" for k in range(2, 9))),
    """
    SELECT k, count(DISTINCT segment_id)::INT AS live_segments, min(size) AS smallest_segment,
           max(size) AS largest_segment, avg(similarity) AS mean_similarity
    FROM (SELECT *, count(*) OVER (PARTITION BY k, segment_id) AS size FROM segments) GROUP BY k""",
)

SEGMENT_SEED_STABILITY = build_query(
    BASKETS_CTE,
    build_segmentation_cte(", ".join(f"(4, {seed})" for seed in range(42, 47))),
    """
    cells AS (
        SELECT own.seed, own.segment_id AS own, base.segment_id AS base, count(*) AS size
        FROM segments own JOIN segments base USING (customer_id) WHERE base.seed = 42 GROUP BY ALL
    ),
    pairs AS (
        SELECT seed, (a.own = b.own) = (a.base = b.base) AS alike,
               a.size * (b.size - (a.own = b.own AND a.base = b.base)::INT) AS size
        FROM cells a JOIN cells b USING (seed)
    ),
    agreements AS (
        SELECT seed, sum(size * alike::INT) / nullif(sum(size), 0) AS agreement
        FROM pairs GROUP BY seed
    )""",
    """
    SELECT seed, count(DISTINCT segment_id)::INT AS live_segments,
           avg(similarity) AS mean_similarity, agreement
    FROM segments JOIN agreements USING (seed) GROUP BY ALL""",
)

SEGMENT_SUMMARY = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    """
    SELECT segment_id, count(*) AS customer_count, sum(trips)::BIGINT AS basket_count,
           sum(earned)::DECIMAL(28, 2) AS margin,
           sum(earned)::DOUBLE / count(*) AS margin_per_customer,
           avg(similarity) AS mean_similarity
    FROM (SELECT customer_id, count(*) AS trips, sum(margin) AS earned FROM baskets GROUP BY ALL)
    JOIN segments USING (customer_id) GROUP BY ALL""",
)

SEGMENT_SIGNATURE_CATEGORIES = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    build_mining_cte("segments", "segment_id", max_size=1),
    "overall AS (SELECT category_id, count(*) AS overall_freq FROM held GROUP BY ALL)",
    """
    SELECT grp AS segment_id, category_id, category_name, freq,
           (freq * (SELECT count(*) FROM baskets)) / (basket_count * overall_freq) AS lift,
           row_number() OVER (
               PARTITION BY grp ORDER BY freq / overall_freq DESC, freq DESC, category_id
           )::INT AS rank
    FROM frequent JOIN overall USING (category_id) LEFT JOIN dictionary USING (category_id)
    QUALIFY rank <= 10""",
)

SEGMENT_MIGRATION = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    """
    dated AS (
        SELECT *, the_date >= '2024-07-01' AS is_later FROM basket_vectors JOIN days USING (time_id)
    )""",
    f"halves AS ({dense_profiles_sql('dated', 'customer_id, is_later')})",
    f"""
    moves AS (
        SELECT coalesce(max(segment_id) FILTER (NOT is_later), -1) AS from_segment,
               coalesce(max(segment_id) FILTER (is_later), -1) AS to_segment
        FROM ({nearest("halves", "customer_id, is_later")}) GROUP BY customer_id
    )""",
    """
    SELECT from_segment, to_segment, count(*) AS customer_count,
           customer_count / sum(customer_count) OVER (PARTITION BY from_segment) AS share
    FROM moves GROUP BY from_segment, to_segment""",
)

UPDATE_CENTROIDS = build_query(
    BASKETS_CTE,
    """
    SELECT card_tier, category_id, total / max(total) OVER (PARTITION BY card_tier) AS weight
    FROM (
        SELECT card_tier, category_id, sum(weight) AS total
        FROM profiles JOIN shoppers USING (customer_id) WHERE card_tier IS NOT NULL GROUP BY ALL
    )""",
)
