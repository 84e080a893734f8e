"""Shared common table expressions (CTEs) and builders for the DuckDB analysis queries."""


def build_query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, final_select = parts
    return f"WITH RECURSIVE {','.join(ctes)}\n{final_select}"


def tanimoto_sql(a: str, b: str) -> str:
    """Build a SQL expression for the Tanimoto similarity of two dense vectors."""
    ab, aa, bb = (f"list_dot_product({x}, {y})" for x, y in ((a, b), (a, a), (b, b)))
    return f"coalesce({ab} / nullif({aa} + {bb} - {ab}, 0), 0)"


def dense_profiles_sql(source: str, keys: str = "customer_id") -> str:
    """Build a query that averages the basket vectors ``v`` in ``source``, grouped by ``keys``."""
    return f"""
    SELECT {keys}, list(weight ORDER BY place) AS v
    FROM (
        SELECT {keys}, place, sum(held) / count(*) AS weight
        FROM (SELECT {keys}, unnest(v) AS held, generate_subscripts(v, 1) AS place FROM {source})
        GROUP BY ALL
    )
    GROUP BY ALL"""


def nearest(source: str, keys: str, centroids: str = "model") -> str:
    """Build a query for the segment_id and similarity of the centroid nearest each vector ``v``."""
    return f"""
    SELECT {keys}, segment_id, {tanimoto_sql("v", "c")} AS similarity
    FROM {source}, {centroids}
    QUALIFY row_number() OVER (
        PARTITION BY {keys} ORDER BY round(similarity, 12) DESC, segment_id) = 1"""


LISTED_CATALOG_CTE = """
catalog AS (
    SELECT product_id, srp, wholesale_price, inventory_cost,
           list_sort(list_distinct(
               regexp_extract_all(coalesce(categories, ''), '[0-9]+')::BIGINT[])) AS categories
    FROM price_list
),
dictionary AS (FROM category_list)"""

CATALOG_BASKETS_CTE = """
lines AS (
    SELECT *, coalesce(trunc(unit_sales), 0)::BIGINT AS quantity,
           coalesce((srp - wholesale_price)::DECIMAL(28, 2) * quantity, 0) AS margin,
           store_sales::DECIMAL(18, 4) - store_cost::DECIMAL(18, 4) AS till_margin
    FROM sales_fact JOIN catalog USING (product_id)
    WHERE customer_id IS NOT NULL
),
baskets AS MATERIALIZED (
    SELECT time_id, customer_id, count(*) AS line_count,
           list_sort(list_distinct(flatten(list(categories)))) AS items,
           sum(margin)::DECIMAL(28, 2) AS margin,
           coalesce(sum(inventory_cost::DECIMAL(28, 2) * quantity), 0) AS holding_cost,
           coalesce(sum(till_margin), 0) AS till_margin
    FROM lines GROUP BY ALL
),
held AS (SELECT time_id, customer_id, unnest(items) AS category_id FROM baskets),
customers AS (SELECT customer_id, count(*) AS basket_count FROM baskets GROUP BY ALL),
profiles AS (
    SELECT customer_id, category_id, count(*) AS holding_baskets, basket_count,
           count(*) / basket_count AS weight
    FROM held JOIN customers USING (customer_id) GROUP BY customer_id, category_id, basket_count
),
days AS (
    SELECT time_id, the_date, date_trunc('month', the_date)::DATE AS month_start FROM calendar_days
)"""

BASKETS_CTE = f"{LISTED_CATALOG_CTE},{CATALOG_BASKETS_CTE}"

# Prepend an unused dimension so that vectors are never empty lists.
VECTORS_CTE = f"""
axis AS (
    SELECT [-1] || coalesce(list(DISTINCT category_id ORDER BY category_id), []) AS ids FROM held
),
basket_vectors AS MATERIALIZED (
    SELECT time_id, customer_id, items, [list_contains(items, id)::DOUBLE FOR id IN ids] AS v
    FROM baskets, axis
),
profile_vectors AS MATERIALIZED ({dense_profiles_sql("basket_vectors")})"""


def build_segmentation_cte(
    runs: str = "(4, 42)", divisor: str = "peak", baskets: str = "basket_vectors"
) -> str:
    """Build CTEs that fit ``model`` and ``segments`` in 50 iterations per (k, seed) in ``runs``."""
    seed_centroids = "(SELECT -1 AS pass_no, k, seed, segment_id, c FROM seeds)"
    return f"""{VECTORS_CTE},
fit_baskets AS (SELECT time_id, customer_id, items, v FROM {baskets}),
fit_profiles AS MATERIALIZED ({dense_profiles_sql("fit_baskets")}),
seeds AS (
    SELECT k, seed, time_id, customer_id, items, v AS c, row_number() OVER (
        PARTITION BY k, seed ORDER BY md5(concat_ws(':', seed, time_id, customer_id))
    )::INT - 1 AS segment_id
    FROM fit_baskets, (VALUES {runs}) runs(k, seed)
    WHERE len(items) > 0 QUALIFY segment_id < k
),
centroids AS (
    ({_centroid_update_sql("fit_baskets", "time_id, customer_id", seed_centroids, divisor)})
    UNION ALL
    ({_centroid_update_sql("fit_profiles", "customer_id", "(FROM centroids WHERE pass_no < 50)", divisor)})
),
model AS MATERIALIZED (FROM centroids WHERE pass_no = 50),
segments AS MATERIALIZED ({nearest("fit_profiles", "k, seed, customer_id")})"""


def _centroid_update_sql(source: str, keys: str, centroids: str, divisor: str) -> str:
    segment_keys = "pass_no, k, seed, segment_id"
    return f"""
    SELECT pass_no + 1 AS pass_no, k, seed, segment_id, list(total / {divisor} ORDER BY place) AS c
    FROM (
        SELECT {segment_keys}, place, sum(weight) AS total, count(*) AS members,
               max(sum(weight)) OVER (PARTITION BY {segment_keys}) AS peak
        FROM (
            SELECT {segment_keys}, unnest(v) AS weight, generate_subscripts(v, 1) AS place
            FROM ({nearest(source, f"pass_no, k, seed, {keys}", centroids)})
            JOIN {source} USING ({keys})
        )
        GROUP BY {segment_keys}, place
    )
    WHERE peak > 0 GROUP BY {segment_keys}"""


SEGMENTS_CTE = build_segmentation_cte()


def build_mining_cte(
    group_table: str, column: str, max_size: int = 1000, baskets: str = "baskets"
) -> str:
    """Build CTEs for frequent ``itemsets`` and rule baskets per group in ``group_table``."""
    return f"""
grouped AS MATERIALIZED (
    SELECT {column} AS grp, time_id, customer_id, items
    FROM {baskets} JOIN {group_table} USING (customer_id) WHERE {column} IS NOT NULL
),
sizes AS (SELECT grp, count(*) AS basket_count FROM grouped GROUP BY ALL),
item_counts AS (
    SELECT grp, category_id, count(*) AS freq
    FROM (SELECT grp, unnest(items) AS category_id FROM grouped) GROUP BY ALL
),
frequent AS MATERIALIZED (FROM item_counts JOIN sizes USING (grp) WHERE freq * 50 >= basket_count),
rule_baskets AS MATERIALIZED (
    SELECT grouped.*, len(list_intersect(items, ids))::INT AS frequent_count
    FROM grouped JOIN (SELECT grp, list(category_id) AS ids FROM frequent GROUP BY ALL) USING (grp)
    WHERE frequent_count >= 2
),
rule_counts AS (
    SELECT grp, category_id, count(*) AS freq
    FROM (SELECT grp, unnest(items) AS category_id FROM rule_baskets) GROUP BY ALL
),
bitmaps AS MATERIALIZED (
    SELECT grp, category_id, basket_count, string_agg(
        list_contains(items, category_id)::INT::VARCHAR, '' ORDER BY time_id, customer_id
    )::BIT AS bits
    FROM grouped JOIN frequent USING (grp) GROUP BY ALL
),
lattice AS (
    SELECT grp, [category_id] AS items, bits FROM bitmaps
    UNION ALL
    SELECT grp, list_append(items, category_id), lattice.bits & bitmaps.bits
    FROM lattice JOIN bitmaps USING (grp)
    WHERE category_id > items[-1] AND len(items) < {max_size}
      AND bit_count(lattice.bits & bitmaps.bits) * 50 >= basket_count
),
itemsets AS MATERIALIZED (SELECT grp, items, bit_count(bits)::BIGINT AS freq FROM lattice),
scored AS (
    SELECT grp, items, members.freq,
           members.freq / max(rule_counts.freq) AS all_confidence,
           members.freq / max(item_counts.freq) AS plain_all_confidence
    FROM (SELECT *, unnest(items) AS category_id FROM itemsets WHERE len(items) > 1) members
    JOIN rule_counts USING (grp, category_id) JOIN item_counts USING (grp, category_id)
    GROUP BY grp, items, members.freq
)"""


def build_ranking_cte(
    score: str = "all_confidence", candidates: str = "scored", scope: str = "true"
) -> str:
    """Build CTEs for each group's top eight ``bundles`` and in-scope basket ``allocations``."""
    return f"""
bundles AS MATERIALIZED (
    SELECT grp, row_number() OVER (
               PARTITION BY grp ORDER BY {score} DESC, freq DESC, len(items), items)::INT AS rank,
           items AS ids, array_to_string(items, '-') AS items, freq, {score} AS all_confidence
    FROM {candidates} QUALIFY rank <= 8
),
allocations AS (
    SELECT grp, rank, baskets.* EXCLUDE (items),
           freq / sum(freq) OVER (PARTITION BY time_id, customer_id, grp) AS share
    FROM baskets LEFT JOIN shoppers USING (customer_id), bundles
    WHERE list_has_all(baskets.items, ids) AND {scope}
),
bundle_values AS (
    SELECT grp, rank, count(*) AS basket_count, sum(share * margin) AS gross_margin,
           sum(share * holding_cost) AS holding_cost, sum(share * till_margin) AS till_margin
    FROM allocations GROUP BY ALL
),
bundle_names AS (
    SELECT grp, rank,
           string_agg(coalesce(category_name, '?'), '|' ORDER BY category_id) AS category_names
    FROM (SELECT grp, rank, unnest(ids) AS category_id FROM bundles)
    LEFT JOIN dictionary USING (category_id) GROUP BY ALL
)"""


def report(column: str) -> str:
    """Build the final SELECT of a bundle report, aliasing the group key as ``column``."""
    return f"""
    SELECT grp AS {column}, rank, items, category_names, freq, all_confidence, gross_margin
    FROM bundles JOIN bundle_names USING (grp, rank) JOIN bundle_values USING (grp, rank)"""


RELATED_PAIRS_CTE = """
related AS (
    SELECT DISTINCT [a, b] AS pair
    FROM (SELECT DISTINCT categories FROM catalog), unnest(categories) x(a), unnest(categories) y(b)
    WHERE a < b
)"""

# A four-item set is outranked by ten of its subsets, so it can't be in the top eight.
MAX_BUNDLE_SIZE = 3

TIER_ITEMSETS_CTE = f"{BASKETS_CTE},{build_mining_cte('shoppers', 'card_tier')}"
TIER_BUNDLES_CTE = f"{TIER_ITEMSETS_CTE},{build_ranking_cte()}"
SEGMENT_BUNDLES_CTE = f"{SEGMENTS_CTE},{build_mining_cte('segments', 'segment_id', MAX_BUNDLE_SIZE)},{build_ranking_cte()}"
