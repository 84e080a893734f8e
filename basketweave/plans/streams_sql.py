"""DuckDB SQL for the results of the streaming jobs once all input has been processed."""

from basketweave.plans.ingest_sql import FEED_CTE
from basketweave.plans.inputs_sql import (
    BASKETS_CTE,
    SEGMENTS_CTE,
    TIER_BUNDLES_CTE,
    build_query,
)

STREAM_SALES_INGEST = build_query(
    FEED_CTE,
    """
    SELECT file_name, count(*) FILTER (status = 'ok') AS accepted_lines,
           count(*) FILTER (status IN ('header', 'blank')) AS skipped_lines,
           count(*) - accepted_lines - skipped_lines AS rejected_lines,
           coalesce(sum(store_sales::DECIMAL(18, 4)), 0)::DECIMAL(28, 4) AS revenue
    FROM feed GROUP BY file_name""",
)

STREAM_BASKET_MARGINS = build_query(
    BASKETS_CTE,
    """
    SELECT time_id, customer_id, line_count,
           coalesce(array_to_string(items, '-'), '') AS items, margin
    FROM baskets""",
)

STREAM_WEEKLY_SUBCATEGORY_COUNTS = """
SELECT date_trunc('week', the_date)::DATE AS week_start, product_subcategory,
       count(*) AS line_count, count(*) FILTER (loaded_at::DATE - the_date > 7) AS late_lines
FROM sales_fact JOIN calendar_days USING (time_id)
JOIN products USING (product_id) JOIN product_classes USING (product_class_id)
WHERE product_subcategory <> '' GROUP BY ALL"""

STREAM_CUSTOMER_PROFILES = build_query(BASKETS_CTE, "FROM profiles")

STREAM_SEGMENT_ASSIGNMENT = build_query(
    BASKETS_CTE,
    SEGMENTS_CTE,
    """
    SELECT customer_id, basket_count, segment_id, similarity
    FROM segments JOIN customers USING (customer_id)""",
)

STREAM_BUNDLE_VALUES = build_query(
    TIER_BUNDLES_CTE,
    """
    SELECT grp AS card_tier, rank, items, basket_count, gross_margin
    FROM bundles JOIN bundle_values USING (grp, rank)""",
)

STREAM_MONTHLY_TOP_PAIRS = build_query(
    BASKETS_CTE,
    """
    sizes AS (
        SELECT month_start, count(*) AS basket_count
        FROM baskets JOIN days USING (time_id) GROUP BY ALL
    ),
    dated AS (
        SELECT *, count(*) OVER (PARTITION BY month_start, category_id) AS holders
        FROM held JOIN days USING (time_id)
    ),
    pairs AS (
        SELECT month_start, [a.category_id, b.category_id] AS ids, count(*) AS freq,
               count(*) / max(greatest(a.holders, b.holders)) AS all_confidence
        FROM dated a JOIN dated b USING (month_start, time_id, customer_id)
        WHERE a.category_id < b.category_id GROUP BY ALL
    )""",
    """
    SELECT month_start, array_to_string(ids, '-') AS items, freq, all_confidence,
           row_number() OVER (
               PARTITION BY month_start ORDER BY all_confidence DESC, freq DESC, ids)::INT AS rank
    FROM pairs JOIN sizes USING (month_start) WHERE freq * 50 >= basket_count QUALIFY rank <= 8""",
)
