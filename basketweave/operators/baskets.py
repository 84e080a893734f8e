"""Aggregate sales lines into baskets and customer profiles.

A basket is everything that one card holder bought on one day, in any store. A customer therefore
has at most one basket per day, however many lines they have.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    isnull,
    lit,
    repeat,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from basketweave.functions import money
from basketweave.functions.itemsets import union_agg
from basketweave.operators.joins import catalog_join, lookup_join, spread_join
from basketweave.runtime.sizing import repartition_by_keys

BASKET_KEY = ["time_id", "customer_id"]


class UnlistedProductError(ValueError):
    """Raised when a sold product is missing from the catalog."""


def sales_lines(sales: DataFrame) -> DataFrame:
    """Keep the sales lines that have a customer and add their integer ``quantity``."""
    return sales.filter(col("customer_id").isNotNull()).withColumn(
        "quantity", money.quantity()
    )


def unlisted_lines(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the unmodified sales lines whose product is missing from the catalog."""
    unlisted = catalog_join(sales, catalog.select("product_id"), "anti")
    return unlisted.select(sales.columns)


def screen_lines(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join sales to the catalog and add the ``reason`` a line is excluded from baskets.

    The reason is unlisted_product or no_customer, in that precedence, and null for valid lines.
    """
    listed = catalog.withColumn("is_listed", lit(True))
    reason = when(isnull("is_listed"), "unlisted_product").when(
        isnull("customer_id"), "no_customer"
    )
    flagged = catalog_join(sales, listed, "left").withColumn("reason", reason)
    return flagged.drop("is_listed")


def validate_products_in_catalog(sales: DataFrame, catalog: DataFrame) -> None:
    """Raise ``UnlistedProductError`` with an example id if a sold product isn't in the catalog."""
    line_count, example_id = (
        unlisted_lines(sales, catalog).agg(count("*"), F.min("product_id")).first()
    )
    if line_count:
        raise UnlistedProductError(
            f"product {example_id} isn't in the catalog; {line_count} lines have unlisted products"
        )


def enrich_lines(
    lines: DataFrame, catalog: DataFrame, strict: bool = False
) -> DataFrame:
    """Add categories and prices to each line. Drop unlisted products, or raise if ``strict``."""
    if strict:
        validate_products_in_catalog(lines, catalog)
    return catalog_join(lines, catalog)


def build_baskets(lines: DataFrame) -> DataFrame:
    """Return one row per basket, with its sorted lines serialized as ``<product>:<quantity>``.

    Duplicate lines are shuffled as one row with a count and expanded only in the final string.
    """
    entry = concat_ws(":", "product_id", "quantity")
    text = concat(entry, repeat(concat(lit(","), entry), col("count") - 1))
    entries = sort_array(
        collect_list(struct("product_id", "quantity", text.alias("text")))
    )
    return (
        lines.groupBy(*BASKET_KEY, "product_id", "quantity")
        .count()
        .repartition(*BASKET_KEY)
        .groupBy(BASKET_KEY)
        .agg(
            F.sum("count").alias("line_count"),
            F.sum(col("quantity") * col("count")).alias("total_quantity"),
            array_join(entries["text"], ",").alias("basket_lines"),
        )
    )


def basket_quantities(enriched: DataFrame) -> DataFrame:
    """Sum ``units`` per basket and category. A line counts fully for each of its categories."""
    # There are nearly as many groups as rows, so map-side aggregation would only waste memory.
    # The category is part of the key, so a very large basket is spread across tasks.
    keys = [*BASKET_KEY, "category_id"]
    exploded = enriched.select(
        *BASKET_KEY, explode("categories").alias("category_id"), "quantity"
    )
    return (
        repartition_by_keys(exploded, *keys)
        .groupBy(keys)
        .agg(F.sum("quantity").alias("units"))
    )


def basket_presence(quantities: DataFrame) -> DataFrame:
    """Encode baskets as binary vectors. A category is present even if its total units are <= 0."""
    return quantities.select(*BASKET_KEY, "category_id", lit(1.0).alias("weight"))


def category_baskets(enriched: DataFrame, **measures: Column) -> DataFrame:
    """Build the input table for all mining: line_count, items and margin per basket.

    ``items`` is the set of categories. It is the union of the distinct category lists, one per
    product class, so the aggregation buffer stays small even for a very large basket.

    Args:
        measures: Additional aggregates over a basket's lines, keyed by output column name.
    """
    # Collecting sets sorts the lines, which is much faster with a high-cardinality first key.
    keys = ["customer_id", "time_id"]
    # Joining on product scatters a basket's lines, so map-side aggregation saves little.
    grouped = repartition_by_keys(enriched, *keys).groupBy(keys)
    baskets = grouped.agg(
        count("*").alias("line_count"),
        union_agg("categories").alias("items"),
        money.total(money.list_margin()).alias("margin"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return baskets.select(*BASKET_KEY, "line_count", "items", "margin", *measures)


def sales_baskets(
    sales: DataFrame, catalog: DataFrame, **measures: Column
) -> DataFrame:
    """Build ``category_baskets`` from the sales lines that have a customer and a listed product."""
    return category_baskets(enrich_lines(sales_lines(sales), catalog), **measures)


def basket_margin(enriched: DataFrame) -> DataFrame:
    """Return each basket's line count and gross margin at catalog prices, exact to the cent."""
    return category_baskets(enriched).drop("items")


def segment_baskets(
    baskets: DataFrame, segments: DataFrame, segment_col: str
) -> DataFrame:
    """Add the customer's ``segment_col`` to each basket, or null if they have no segment."""
    return spread_join(
        baskets, segments.select("customer_id", segment_col), "customer_id", "left"
    )


def with_dates(df: DataFrame, calendar: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``the_date`` and ``month_start`` of each row's sales day."""
    days = calendar.select(
        "time_id", "the_date", trunc("the_date", "month").alias("month_start")
    )
    return lookup_join(df, days, "time_id", how)


def customer_profiles(
    baskets: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Build one sparse vector per customer, including those whose baskets have no categories.

    For each category in ``items``, ``counts`` is the number of the customer's baskets that
    contain it and ``weights`` is that number divided by ``basket_count``.
    """
    # With at most one basket per day, no customer is a hot key and their baskets fit in one row.
    # Run-length encoding that row avoids a table with an entry per customer and category.
    items, ends = col("held"), col("ends")
    positions = when(size(items) > 0, sequence(lit(1), size(items))).otherwise(array())
    run_ends = F.filter(
        positions, lambda pos: ~get(items, pos).eqNullSafe(get(items, pos - 1))
    )
    counts = transform(
        ends, lambda end, idx: end - coalesce(get(ends, idx - 1), lit(0))
    )
    return (
        repartition_by_keys(baskets.select(*keys, "items"), *keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("basket_count"),
            sort_array(flatten(collect_list("items"))).alias("held"),
        )
        .withColumn("ends", run_ends)
        .select(
            *keys,
            "basket_count",
            transform(ends, lambda end: get(items, end - 1)).alias("items"),
            counts.cast("array<bigint>").alias("counts"),
        )
        .withColumn("weights", transform("counts", lambda n: n / col("basket_count")))
    )


def profiles_from_counts(
    counts: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Sum per-category basket counts into profiles. Null category_id rows hold basket totals."""
    entry = when(col("category_id").isNotNull(), struct("category_id", "baskets"))
    return (
        counts.groupBy(*keys, "category_id")
        .agg(F.sum("baskets").alias("baskets"))
        .groupBy(*keys)
        .agg(
            F.max("baskets").alias("basket_count"), collect_list(entry).alias("entries")
        )
        .select(
            *keys,
            "basket_count",
            col("entries.category_id").alias("items"),
            col("entries.baskets").alias("counts"),
            transform("entries.baskets", lambda n: n / col("basket_count")).alias(
                "weights"
            ),
        )
    )


def explode_profiles(profiles: DataFrame) -> DataFrame:
    """Explode profiles into one row per customer and category."""
    entries = inline(arrays_zip("items", "counts", "weights"))
    return profiles.select(
        "customer_id",
        "basket_count",
        entries.alias("category_id", "holding_baskets", "weight"),
    ).select("customer_id", "category_id", "holding_baskets", "basket_count", "weight")
