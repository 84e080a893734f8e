"""DuckDB reference queries for the taxonomy, price and catalog analyses."""

from basketweave.plans.inputs_sql import BASKETS_CTE, build_query

PRICES_CTE = """
economics AS (
    SELECT product_id, time_id, customer_id, store_id,
           store_sales / nullif(unit_sales, 0) AS unit_price,
           store_cost / nullif(unit_sales, 0) AS unit_cost
    FROM sales_fact
),
price_stats AS (
    SELECT product_id, line_count,
           (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_unit_price,
           costs[1] AS min_unit_cost,
           (costs[(len(costs) + 1) // 2] + costs[len(costs) // 2 + 1]) / 2 AS median_unit_cost,
           costs[-1] AS max_unit_cost
    FROM (
        SELECT product_id, count(*) AS line_count,
               list(unit_price ORDER BY unit_price) FILTER (unit_price IS NOT NULL) AS prices,
               list(unit_cost ORDER BY unit_cost) FILTER (unit_cost IS NOT NULL) AS costs
        FROM economics GROUP BY ALL
    )
),
costs AS (
    SELECT product_id, median_unit_price AS srp, median_unit_cost * 0.8::DOUBLE AS wholesale_price,
           median_unit_cost - wholesale_price AS inventory_cost
    FROM price_stats
)"""

LABELS_CTE = """
all_labels AS (
    FROM (
        SELECT product_class_id, unnest([1, 2, 3, 4]) AS depth,
               unnest(['subcategory', 'category', 'department', 'family']) AS level_name,
               unnest([product_subcategory, product_category, product_department, product_family])
                   AS category_name
        FROM product_classes
    )
    WHERE category_name <> ''
),
frequency AS (
    SELECT product_subcategory, count(*) AS line_count,
           count(*) >= (SELECT count(*) // 60 FROM sales_fact) AS dominant
    FROM sales_fact JOIN products USING (product_id) JOIN product_classes USING (product_class_id)
    WHERE product_subcategory <> '' GROUP BY product_subcategory
),
blacklist AS (
    SELECT product_subcategory AS category_name, line_count FROM frequency WHERE dominant
)"""

EXTENDED_DICTIONARY_CTE = f"""{LABELS_CTE},
labels AS (FROM all_labels WHERE depth <= 3),
dictionary AS (
    SELECT category_id, category_name,
           if(category_name IN (SELECT category_name FROM labels), 'kept', 'retired') AS status
    FROM category_list
    UNION ALL
    SELECT (SELECT coalesce(max(category_id), 0) FROM category_list)
           + row_number() OVER (ORDER BY category_name), category_name, 'new'
    FROM (SELECT category_name FROM labels EXCEPT SELECT category_name FROM category_list)
)"""


def build_dictionary_cte(
    depth: int = 3, filtered: bool = False, first_id: int = 1
) -> str:
    """Build the ``labels`` and ``dictionary`` CTEs for the first ``depth`` taxonomy levels."""
    return f"""{LABELS_CTE},
labels AS (FROM all_labels WHERE depth <= {depth}),
dictionary AS (
    SELECT row_number() OVER (ORDER BY category_name) + {first_id - 1} AS category_id, category_name
    FROM (
        SELECT category_name FROM labels
        EXCEPT SELECT category_name FROM blacklist WHERE {filtered}
    )
)"""


def build_catalog_cte(dictionary_cte: str, skip_filtered: bool = False) -> str:
    """Build the ``encoded`` (products) and ``fresh`` (catalog) CTEs on top of a dictionary CTE."""
    return f"""{dictionary_cte},{PRICES_CTE},
encoded AS (
    SELECT product_id, if({skip_filtered} AND has_filtered, '', categories) AS categories,
           has_filtered
    FROM (
        SELECT product_id,
               coalesce(array_to_string(list_sort(list_distinct(list(category_id))), '-'), '')
                   AS categories,
               count(category_name) > count(category_id) AS has_filtered
        FROM products JOIN product_classes USING (product_class_id)
        LEFT JOIN labels USING (product_class_id) LEFT JOIN dictionary USING (category_name)
        GROUP BY ALL
    )
),
fresh AS (
    SELECT product_id, categories, round_even(srp * 100, 0) / 100 AS srp,
           round_even(wholesale_price * 100, 0) / 100 AS wholesale_price,
           round_even(inventory_cost * 100, 0) / 100 AS inventory_cost
    FROM encoded JOIN costs USING (product_id)
)"""


_LABEL_ROWS_QUERY = """
SELECT product_class_id, 'product_' || level_name AS level, category_name
FROM all_labels WHERE depth <= 3"""

TAXONOMY_LABELS = build_query(LABELS_CTE, _LABEL_ROWS_QUERY)
PRUNE_LABELS = build_query(
    LABELS_CTE, f"FROM ({_LABEL_ROWS_QUERY}) ANTI JOIN blacklist USING (category_name)"
)
CATEGORY_DICTIONARY = build_query(build_dictionary_cte(), "FROM dictionary")
CATEGORY_LIST_EXTEND = build_query(EXTENDED_DICTIONARY_CTE, "FROM dictionary")
SUBCATEGORY_LINE_COUNTS = build_query(LABELS_CTE, "FROM frequency")
DOMINANT_SUBCATEGORIES = build_query(LABELS_CTE, "FROM blacklist")
ENCODE_CATEGORIES = build_query(
    build_catalog_cte(build_dictionary_cte(filtered=True)), "FROM encoded"
)
BLANK_FILTERED_PRODUCTS = build_query(
    build_catalog_cte(build_dictionary_cte(filtered=True), skip_filtered=True),
    "FROM encoded",
)
PRICED_CATALOG = build_query(
    build_catalog_cte(build_dictionary_cte(depth=4)), "FROM fresh"
)
UNIT_ECONOMICS = build_query(PRICES_CTE, "FROM economics")
UNIT_PRICE_STATS = build_query(PRICES_CTE, "FROM price_stats")
PRODUCT_COSTS = build_query(PRICES_CTE, "FROM costs")

CLASSIFY_PRODUCTS = """
SELECT product_id, product_classes.* FROM products JOIN product_classes USING (product_class_id)"""

CLASSIFIED_SALES = """
SELECT product_id, time_id, customer_id, store_id, store_sales, unit_sales, product_classes.*
FROM sales_fact JOIN products USING (product_id) JOIN product_classes USING (product_class_id)"""

PRICE_OUTLIER_LINES = build_query(
    PRICES_CTE,
    """
    SELECT product_id, time_id, customer_id, store_id, unit_price, median_unit_price
    FROM economics JOIN price_stats USING (product_id)
    WHERE median_unit_price > 0
      AND (unit_price > 4 * median_unit_price OR unit_price < median_unit_price / 4)""",
)

PRICE_LIST_UPSERT = build_query(
    build_catalog_cte(EXTENDED_DICTIONARY_CTE),
    """
    SELECT product_id, coalesce(f.categories, l.categories) AS categories,
           coalesce(f.srp::DECIMAL(18, 2), l.srp) AS srp,
           coalesce(f.wholesale_price::DECIMAL(18, 2), l.wholesale_price) AS wholesale_price,
           coalesce(f.inventory_cost::DECIMAL(18, 2), l.inventory_cost) AS inventory_cost,
           CASE WHEN f.product_id IS NULL THEN 'kept'
                WHEN l.product_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM fresh f FULL JOIN price_list l USING (product_id)""",
)

TAXONOMY_LABEL_REACH = build_query(
    BASKETS_CTE,
    LABELS_CTE,
    """
    SELECT level_name, category_name AS label, count(*) AS line_count,
           count(DISTINCT (time_id, customer_id)) AS basket_count,
           count(DISTINCT customer_id) AS customer_count, sum(margin)::DECIMAL(28, 2) AS margin
    FROM lines JOIN products USING (product_id) JOIN all_labels USING (product_class_id)
    GROUP BY ALL""",
)
