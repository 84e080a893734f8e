"""DuckDB SQL query for the uplift regression's input. Model outputs have no SQL equivalent."""

from basketweave.plans.inputs_sql import BASKETS_CTE, SEGMENT_BUNDLES_CTE, build_query

BUNDLE_TRIPS = build_query(
    BASKETS_CTE,
    SEGMENT_BUNDLES_CTE,
    """
    goods AS MATERIALIZED (
        SELECT grp, rank, product_id, categories, count(*) OVER (PARTITION BY grp, rank) AS products
        FROM bundles JOIN catalog ON list_has_any(categories, ids)
    ),
    trips AS (
        SELECT grp, rank, customer_id, store_id, the_date,
               coalesce(sum(store_sales - store_cost) FILTER (products > 0), 0) AS margin
        FROM pickup_sales JOIN days USING (time_id) JOIN segments USING (customer_id)
        JOIN bundles ON grp = segment_id LEFT JOIN goods USING (grp, rank, product_id)
        GROUP BY ALL
    ),
    offered AS (
        SELECT store_id, the_date, list(category_id) AS on_offer
        FROM promotions JOIN days ON the_date BETWEEN first_day AND last_day
        WHERE discount_pct IS NOT NULL AND promotion_id IS NOT NULL GROUP BY ALL
    ),
    exposures AS (
        SELECT grp, rank, store_id, the_date, count(*) / max(products) AS exposure
        FROM (SELECT DISTINCT grp, store_id, the_date FROM trips)
        JOIN offered USING (store_id, the_date) JOIN goods USING (grp)
        WHERE list_has_any(categories, on_offer) GROUP BY ALL
    )""",
    """
    SELECT grp AS segment_id, rank, store_id, date_trunc('week', the_date) AS week, margin,
           coalesce(exposure, 0) AS exposure
    FROM trips LEFT JOIN exposures USING (grp, rank, store_id, the_date)""",
)
