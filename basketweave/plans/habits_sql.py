"""DuckDB reference queries for the purchase behavior analyses."""

from basketweave.plans.inputs_sql import BASKETS_CTE, build_query

NEXT_TRIP_RULES = build_query(
    BASKETS_CTE,
    """
    steps AS MATERIALIZED (
        SELECT items, lead(items) OVER trips AS next_items,
               lead(the_date) OVER trips - the_date AS gap
        FROM baskets JOIN days USING (time_id)
        WINDOW trips AS (PARTITION BY customer_id ORDER BY the_date) QUALIFY gap IS NOT NULL
    ),
    earlier AS (
        SELECT antecedent, count(*) AS n FROM steps, unnest(items) x(antecedent) GROUP BY ALL
    ),
    later AS (
        SELECT consequent, count(*) AS n FROM steps, unnest(next_items) y(consequent) GROUP BY ALL
    ),
    pairs AS (
        SELECT antecedent, consequent, count(*) AS freq, avg(gap) AS mean_gap_days
        FROM steps, unnest(items) x(antecedent), unnest(next_items) y(consequent) GROUP BY ALL
    )""",
    """
    SELECT pairs.*, freq / earlier.n AS confidence,
           confidence / later.n * (SELECT count(*) FROM steps) AS lift
    FROM pairs JOIN earlier USING (antecedent) JOIN later USING (consequent)
    WHERE freq * 50 >= (SELECT count(*) FROM steps)""",
)

REPURCHASE_CYCLES = build_query(
    """
    purchases AS (
        SELECT DISTINCT customer_id, product_id, the_date
        FROM sales_fact JOIN calendar_days USING (time_id)
        WHERE customer_id IS NOT NULL AND unit_sales > 0
    ),
    gaps AS (
        SELECT *, the_date - lag(the_date) OVER (
            PARTITION BY customer_id, product_id ORDER BY the_date) AS gap
        FROM purchases
    )""",
    """
    SELECT *, ((SELECT max(the_date) FROM purchases) - due_date)::INT AS days_overdue
    FROM (
        SELECT customer_id, product_id, count(*) AS purchase_count, max(the_date) AS last_date,
               median(gap) AS cycle_days, last_date + ceil(cycle_days)::INT AS due_date
        FROM gaps GROUP BY customer_id, product_id HAVING purchase_count >= 3
    )""",
)
