"""DuckDB reference queries for sales lines, baskets and customer profiles."""

from basketweave.plans.inputs_sql import BASKETS_CTE, build_query

SALES_LINES = """
SELECT product_id, time_id, customer_id, coalesce(trunc(unit_sales), 0)::BIGINT AS quantity
FROM sales_fact WHERE customer_id IS NOT NULL"""

ENRICH_LINES = build_query(
    BASKETS_CTE,
    """
    SELECT product_id, time_id, customer_id, quantity,
           coalesce(array_to_string(categories, '-'), '') AS categories,
           srp, wholesale_price, inventory_cost
    FROM lines""",
)

BUILD_BASKETS = f"""
SELECT time_id, customer_id, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       string_agg(product_id || ':' || quantity, ',' ORDER BY product_id, quantity) AS basket_lines
FROM ({SALES_LINES}) GROUP BY ALL"""

BASKET_CATEGORY_UNITS = build_query(
    BASKETS_CTE,
    """
    SELECT time_id, customer_id, category_id, sum(quantity)::BIGINT AS units
    FROM (SELECT *, unnest(categories) AS category_id FROM lines) GROUP BY ALL""",
)

BASKET_PRESENCE = build_query(BASKETS_CTE, "SELECT *, 1::DOUBLE AS weight FROM held")
BASKET_MARGINS = build_query(
    BASKETS_CTE, "SELECT time_id, customer_id, line_count, margin FROM baskets"
)
CUSTOMER_PROFILES = build_query(BASKETS_CTE, "FROM profiles")

_CUSTOMER_UNITS_CTE = """
customer_units AS (
    SELECT customer_id, category_id, sum(quantity)::BIGINT AS weight
    FROM (SELECT *, unnest(categories) AS category_id FROM lines) GROUP BY ALL
)"""

SUM_VECTORS = build_query(BASKETS_CTE, _CUSTOMER_UNITS_CTE, "FROM customer_units")

SCALE_VECTORS = build_query(
    BASKETS_CTE,
    _CUSTOMER_UNITS_CTE,
    """
    SELECT customer_id, category_id, weight / basket_count AS weight
    FROM customer_units JOIN customers USING (customer_id)""",
)
