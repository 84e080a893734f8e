"""Purchase patterns across a customer's consecutive shopping trips.

A customer has at most one basket per day, so even the most active customer's history is small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_set,
    date_add,
    datediff,
    lead,
    lit,
    shiftright,
    size,
    sort_array,
    transform,
)

from basketweave.functions.itemsets import meets_min_share
from basketweave.kernels.counting import step_counts


def next_trip_rules(dated_baskets: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Mine sequential rules between categories in a customer's consecutive baskets.

    A rule's ``freq`` is the number of matching basket-to-basket transitions, which must reach
    ``min_support`` of all transitions. Each rule also includes its confidence, its lift and the
    ``mean_gap_days`` between the two trips.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("the_date")
    transitions = dated_baskets.select(
        "items",
        lead("items").over(customer_window).alias("next_items"),
        datediff(lead("the_date").over(customer_window), "the_date").alias("gap"),
    ).dropna()
    freq = col("freq")

    def max_freq_over(*keys: str) -> Column:
        return F.max(freq).over(Window.partitionBy(*keys))

    # A null category matches any basket, so the maximum count in each window is its total.
    return (
        transitions.mapInArrow(
            step_counts,
            "antecedent bigint, consequent bigint, freq bigint, gaps bigint",
        )
        .groupBy("antecedent", "consequent")
        .agg(F.sum(freq).alias("freq"), F.sum("gaps").alias("gaps"))
        .withColumn("earlier", max_freq_over("antecedent"))
        .withColumn("later", max_freq_over("consequent"))
        .withColumn("steps", F.max("earlier").over(Window.partitionBy("consequent")))
        .dropna()
        .filter(meets_min_share("freq", "steps", min_support))
        .select(
            "antecedent",
            "consequent",
            freq,
            (freq / col("earlier")).alias("confidence"),
            (freq / col("earlier") / (col("later") / col("steps"))).alias("lift"),
            (col("gaps") / freq).alias("mean_gap_days"),
        )
    )


def repurchase_cycles(dated_sales: DataFrame, min_purchases: int = 3) -> DataFrame:
    """Compute the repurchase interval and next due date for each customer's regular products.

    A purchase is a day on which the customer bought a positive quantity of the product.
    ``cycle_days`` is the median gap between purchases, and ``days_overdue`` is measured as of the
    latest purchase date across all customers.
    """
    purchases = dated_sales.filter(
        col("customer_id").isNotNull() & (col("unit_sales") > 0)
    )
    as_of_date = lit(purchases.agg(F.max("the_date")).first()[0]).cast("date")
    dates = col("dates")
    gaps = col("gaps")
    count = size("dates")
    gap_days = transform(
        F.slice(dates, 2, count), lambda day, i: datediff(day, dates[i])
    )
    median_gap = (gaps[shiftright(count - 2, 1)] + gaps[shiftright(count - 1, 1)]) / 2
    due_date = date_add(array_max(dates), ceil(median_gap).cast("int"))
    return (
        purchases.groupBy("customer_id", "product_id")
        .agg(sort_array(collect_set("the_date")).alias("dates"))
        .filter(count >= max(min_purchases, 2))
        .withColumn("gaps", sort_array(gap_days))
        .select(
            "customer_id",
            "product_id",
            count.cast("bigint").alias("purchase_count"),
            array_max(dates).alias("last_date"),
            median_gap.alias("cycle_days"),
            due_date.alias("due_date"),
            datediff(as_of_date, due_date).alias("days_overdue"),
        )
    )
