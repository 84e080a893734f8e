"""DuckDB SQL queries for file ingestion and data quality checks."""

from basketweave.plans.inputs_sql import (
    BASKETS_CTE,
    MAX_BUNDLE_SIZE,
    SEGMENT_BUNDLES_CTE,
    SEGMENTS_CTE,
    VECTORS_CTE,
    build_mining_cte,
    nearest,
    build_ranking_cte,
    build_query,
)

FEED_CTE = """
fields AS (
    SELECT DISTINCT file_name, line_no,
           [trim(x, ' "' || chr(13)) FOR x IN string_split(coalesce(line_text, ''), ',')] AS f
    FROM sales_feed
),
checked AS (
    SELECT *, CASE
        WHEN f = [''] THEN 'blank'
        WHEN f[1] = 'product_id' THEN 'header'
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN false IN [x = '' OR regexp_full_match(x, '[0-9]{1,18}([.]0+)?') FOR x IN f[1:5]]
          OR false IN [x = '' OR regexp_full_match(x, '-?[0-9]{1,6}([.][0-9]{1,4})?')
                       FOR x IN f[6:8]]
            THEN 'bad_number'
        WHEN '' IN (f[1], f[2], f[5]) THEN 'missing_key'
        ELSE 'ok' END AS status
    FROM fields
),
feed AS (
    SELECT file_name, line_no, status, n[1]::BIGINT AS product_id, n[2]::BIGINT AS time_id,
           n[3]::BIGINT AS customer_id, n[4]::BIGINT AS promotion_id, n[5]::BIGINT AS store_id,
           n[6]::DOUBLE AS store_sales, n[7]::DOUBLE AS store_cost, n[8]::DOUBLE AS unit_sales
    FROM (
        SELECT *, if(status = 'ok', [try_cast(x AS DECIMAL(28, 4)) FOR x IN f], NULL) AS n
        FROM checked
    )
)"""

LOAD_SALES_FILES = build_query(FEED_CTE, "FROM feed")

BASKET_TABLE_MERGE = build_query(
    BASKETS_CTE,
    FEED_CTE,
    """
    SELECT time_id, customer_id, count(*) AS line_count,
           coalesce(array_to_string(list_sort(list_distinct(flatten(list(categories)))), '-'), '')
               AS items,
           coalesce(sum((srp - wholesale_price)::DECIMAL(28, 2) * trunc(unit_sales)::BIGINT), 0)
               ::DECIMAL(28, 2) AS margin,
           CASE WHEN bool_and(is_late) THEN 'inserted'
                WHEN bool_or(is_late) THEN 'updated' ELSE 'kept' END AS action
    FROM (
        SELECT *, false AS is_late FROM sales_fact
        UNION ALL BY NAME SELECT *, true AS is_late FROM feed WHERE status = 'ok'
    )
    JOIN catalog USING (product_id) WHERE customer_id IS NOT NULL GROUP BY ALL""",
)

_BUNDLE_METRICS_QUERY = """
    SELECT grp AS segment_id, items, rank, freq, gross_margin
    FROM bundles JOIN bundle_values USING (grp, rank)"""

_REFRESHED_QUERY = build_query(
    BASKETS_CTE.replace("FROM sales_fact", "FROM all_sales"),
    VECTORS_CTE,
    f"segments AS ({nearest('profile_vectors', 'customer_id', 'fitted_model')})",
    build_mining_cte("segments", "segment_id", MAX_BUNDLE_SIZE),
    build_ranking_cte(),
    _BUNDLE_METRICS_QUERY,
)

BUNDLE_REPORT_REFRESH = build_query(
    FEED_CTE,
    "all_sales AS (FROM sales_fact UNION ALL BY NAME FROM feed WHERE status = 'ok')",
    f"fitted AS ({build_query(BASKETS_CTE, SEGMENT_BUNDLES_CTE, _BUNDLE_METRICS_QUERY)})",
    f"fitted_model AS MATERIALIZED ({build_query(BASKETS_CTE, SEGMENTS_CTE, 'FROM model')})",
    f"refreshed AS ({_REFRESHED_QUERY})",
    """
    SELECT segment_id, items, o.rank AS old_rank, n.rank, o.freq AS old_freq, n.freq,
           o.gross_margin AS old_gross_margin, n.gross_margin,
           CASE WHEN o.rank IS NULL THEN 'entered'
                WHEN n.rank IS NULL THEN 'dropped' ELSE 'kept' END AS status
    FROM fitted o FULL JOIN refreshed n USING (segment_id, items)""",
)

PROMOTION_LINE_AUDIT = build_query(
    BASKETS_CTE,
    """
    audited AS (
        SELECT *, (
            SELECT first(p.promotion_id ORDER BY discount_pct DESC, p.promotion_id)
            FROM promotions p
            WHERE p.store_id = s.store_id AND list_contains(categories, category_id)
              AND the_date BETWEEN first_day AND last_day
              AND discount_pct IS NOT NULL AND p.promotion_id IS NOT NULL
        ) AS due
        FROM pickup_sales s LEFT JOIN catalog USING (product_id) LEFT JOIN days USING (time_id)
    )""",
    """
    SELECT store_id, coalesce(due, promotion_id, 0) AS offer_id, CASE
               WHEN the_date IS NULL OR promotion_id IS NULL OR coalesce(len(categories), 0) = 0
                   THEN 'unchecked'
               WHEN due IS NULL THEN if(promotion_id = 0, 'plain', 'not_due')
               WHEN promotion_id = due THEN 'applied'
               ELSE if(promotion_id = 0, 'missed', 'other_offer') END AS status,
           count(*) AS line_count,
           coalesce(sum(store_sales::DECIMAL(18, 4)), 0)::DECIMAL(28, 4) AS revenue
    FROM audited GROUP BY 1, 2, 3""",
)

_CHECKS = (
    ("no_customer", "sales_fact", "customer_id IS NULL"),
    (
        "unknown_product",
        "sales_fact",
        "product_id NOT IN (SELECT product_id FROM products)",
    ),
    (
        "unlisted_product",
        "sales_fact",
        "product_id NOT IN (SELECT product_id FROM price_list)",
    ),
    ("no_units", "sales_fact", "coalesce(unit_sales, 0) = 0"),
    ("negative_units", "sales_fact", "unit_sales < 0"),
    ("fractional_units", "sales_fact", "unit_sales <> trunc(unit_sales)"),
    ("no_amount", "sales_fact", "store_sales + store_cost IS NULL"),
    (
        "no_class",
        "products",
        "(product_class_id IN (SELECT product_class_id FROM product_classes)) IS NOT TRUE",
    ),
    ("never_sold", "products", "product_id NOT IN (SELECT product_id FROM sales_fact)"),
    ("no_categories", "price_list", "coalesce(categories, '') = ''"),
    ("no_price", "price_list", "srp IS NULL OR wholesale_price IS NULL"),
)

INPUT_INTEGRITY_REPORT = """
SELECT 'repeated_line' AS check_name,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_fact)) AS failing_rows,
       count(*) AS total_rows
FROM sales_fact""" + "".join(
    f"\nUNION ALL SELECT '{name}', count(*) FILTER ({failure_condition}), count(*) FROM {table}"
    for name, table, failure_condition in _CHECKS
)

UNLISTED_PRODUCT_SALES = """
SELECT product_id, count(*) AS line_count,
       count(DISTINCT (time_id, customer_id)) FILTER (customer_id IS NOT NULL) AS basket_count,
       coalesce(sum(store_sales::DECIMAL(18, 4)), 0)::DECIMAL(28, 4) AS revenue,
       product_id IN (SELECT product_id FROM products) AS in_master
FROM sales_fact ANTI JOIN price_list USING (product_id) GROUP BY product_id"""

MARGIN_RECONCILIATION = """
SELECT store_id, month_start, count(*) AS line_count, count(listed + till) AS compared_lines,
       coalesce(sum(listed) FILTER (till IS NOT NULL), 0)::DECIMAL(28, 2) AS list_margin,
       coalesce(sum(till) FILTER (listed IS NOT NULL), 0)::DECIMAL(28, 4) AS till_margin,
       (till_margin - list_margin)::DECIMAL(28, 4) AS gap
FROM (
    SELECT store_id, date_trunc('month', the_date)::DATE AS month_start,
           (srp - wholesale_price)::DECIMAL(28, 2) * trunc(unit_sales)::BIGINT AS listed,
           store_sales::DECIMAL(18, 4) - store_cost::DECIMAL(18, 4) AS till
    FROM sales_fact JOIN calendar_days USING (time_id) LEFT JOIN price_list USING (product_id)
)
GROUP BY store_id, month_start"""

RETURN_MATCHING = build_query(
    """
    moves AS MATERIALIZED (
        SELECT customer_id, product_id, the_date, unit_sales > 0 AS is_purchase,
               abs(sum(unit_sales::DECIMAL(18, 4))) AS units
        FROM sales_fact JOIN calendar_days USING (time_id)
        WHERE customer_id IS NOT NULL AND unit_sales <> 0 GROUP BY ALL
    ),
    balances AS MATERIALIZED (
        SELECT *, sum(if(is_purchase, units, -units)) OVER (
            PARTITION BY customer_id, product_id ORDER BY the_date, NOT is_purchase) AS balance
        FROM moves
    ),
    remainders AS (
        SELECT customer_id, product_id, r.the_date AS return_date, p.the_date AS purchase_date,
               p.units AS bought, greatest(0, p.units + least(0, min(r.balance - p.balance) OVER (
                   PARTITION BY customer_id, product_id, p.the_date ORDER BY r.the_date))) AS kept
        FROM balances p JOIN balances r USING (customer_id, product_id)
        WHERE p.is_purchase AND NOT r.is_purchase AND p.the_date <= r.the_date
    ),
    taken AS (
        SELECT * EXCLUDE (bought, kept), lag(kept, 1, bought) OVER (
            PARTITION BY customer_id, product_id, purchase_date ORDER BY return_date
        ) - kept AS units
        FROM remainders
    ),
    rests AS (
        SELECT customer_id, product_id, return_date, NULL, sum(units) FROM (
            SELECT customer_id, product_id, return_date, -units AS units FROM taken UNION ALL
            SELECT customer_id, product_id, the_date, units FROM moves WHERE NOT is_purchase
        )
        GROUP BY customer_id, product_id, return_date
    )""",
    """
    SELECT *, (row_number() OVER (
        PARTITION BY customer_id, product_id, return_date ORDER BY purchase_date DESC NULLS LAST
    ))::INT AS match_no
    FROM (FROM taken UNION ALL FROM rests) WHERE units > 0""",
)
