"""Count item and pair frequencies in the baskets of each segment.

Functions take a basket table with ``items`` and a segment column named by ``segment_col``. Each
task pre-aggregates its own baskets, regardless of segment skew, so only counts are shuffled. The
data then grouped per segment is bounded by the size of the category dictionary or its square.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
)

from basketweave.functions.itemsets import (
    explode_with_total,
    contains_at_least,
    meets_min_share,
)
from basketweave.kernels import counting as kernel
from basketweave.operators.joins import lookup_join
from basketweave.operators.vectors import extend_schema
from basketweave.runtime.scratch import materialize_or_inline

# The segment column to use when all baskets are counted together.
GLOBAL_SEGMENT = "everyone"


def with_global_segment(df: DataFrame) -> DataFrame:
    """Assign all rows to one segment by adding a constant ``GLOBAL_SEGMENT`` column."""
    return df.withColumn(GLOBAL_SEGMENT, lit(0))


def item_counts(baskets: DataFrame, segment_col: str) -> DataFrame:
    """Return the ``freq`` per segment and category_id, with the segment's ``basket_count``.

    Each segment also has a null-category total row, so segments with only empty baskets are kept.
    """
    return (
        baskets.select(segment_col, explode_with_total("items").alias("category_id"))
        .groupBy(segment_col, "category_id")
        .agg(count("*").alias("freq"))
        .withColumn("basket_count", F.max("freq").over(Window.partitionBy(segment_col)))
    )


def frequent_items(
    baskets: DataFrame, segment_col: str, min_support: float = 0.02
) -> DataFrame:
    """Return the categories that meet ``min_support`` in each segment, with their ``support``."""
    return (
        item_counts(baskets, segment_col)
        .dropna(subset="category_id")
        .filter(meets_min_share("freq", "basket_count", min_support))
        .withColumn("support", col("freq") / col("basket_count"))
    )


def with_target_categories(
    baskets: DataFrame, categories: DataFrame, segment_col: str
) -> DataFrame:
    """Add the segment's ``categories`` as the set ``wanted``, dropping baskets with no match."""
    target_sets = categories.groupBy(segment_col).agg(
        collect_set("category_id").alias("wanted")
    )
    return lookup_join(
        baskets, materialize_or_inline(target_sets, "categories"), segment_col
    )


def filter_by_overlap(
    baskets: DataFrame, categories: DataFrame, segment_col: str, min_overlap: int = 2
) -> DataFrame:
    """Keep the baskets that contain at least ``min_overlap`` of their segment's ``categories``.

    Leaves ``items`` unchanged and adds ``overlap``, the number of matching categories.
    """
    return (
        with_target_categories(baskets, categories, segment_col)
        .filter(contains_at_least("items", "wanted", min_overlap))
        .withColumn("overlap", size(array_intersect("wanted", "items")))
        .drop("wanted")
    )


def rule_baskets(
    baskets: DataFrame, segment_col: str, min_support: float = 0.02
) -> DataFrame:
    """Return the baskets used to measure confidence: those with two or more frequent categories."""
    return filter_by_overlap(
        baskets, frequent_items(baskets, segment_col, min_support), segment_col
    )


def pair_counts(baskets: DataFrame, segment_col: str) -> DataFrame:
    """Return the ``freq`` per segment and item pair, where item_a <= item_b.

    A pair of equal items counts that item, and a pair of nulls counts the segment's baskets. Each
    batch is counted with one matrix product, so baskets are never exploded into pairs.

    Args:
        baskets: May have a ``sign`` column, where -1 subtracts a basket from earlier counts.
    """
    sign = col("sign") if "sign" in baskets.columns else lit(1)
    partial_counts = (
        baskets.select(segment_col, "items", sign.alias("sign"))
        .sortWithinPartitions(segment_col)
        .mapInArrow(
            lambda batches: kernel.pair_counts(batches, segment_col),
            extend_schema(
                baskets, [segment_col], "item_a bigint, item_b bigint, freq bigint"
            ),
        )
    )
    return partial_counts.groupBy(segment_col, "item_a", "item_b").agg(
        F.sum("freq").alias("freq")
    )


def pair_statistics(
    counts: DataFrame, segment_col: str, min_support: float = 0.0
) -> DataFrame:
    """Filter ``pair_counts`` to pairs of distinct items that meet ``min_support`` in their segment.

    Adds items, the item counts freq_a and freq_b, the rarer item as anchor, and basket_count.
    """

    def max_freq(*keys: str) -> Column:
        return F.max("freq").over(Window.partitionBy(segment_col, *keys))

    return (
        counts.repartition(segment_col)
        .withColumn("basket_count", max_freq())
        .filter(meets_min_share("freq", "basket_count", min_support))
        .withColumns({"freq_a": max_freq("item_a"), "freq_b": max_freq("item_b")})
        .filter(col("item_a") < col("item_b"))
        .withColumn("items", array("item_a", "item_b"))
        .withColumn("anchor", expr("if(freq_a <= freq_b, item_a, item_b)"))
    )


def frequent_pairs(
    baskets: DataFrame, segment_col: str, min_support: float = 0.02
) -> DataFrame:
    """Compute ``pair_statistics`` for a basket table."""
    return pair_statistics(pair_counts(baskets, segment_col), segment_col, min_support)


def related_pairs(catalog: DataFrame) -> DataFrame:
    """Return category pairs found on a single product (a label and its parents) as ``items``."""
    itemsets = with_global_segment(
        catalog.select(col("categories").alias("items")).distinct()
    )
    pairs = pair_counts(itemsets, GLOBAL_SEGMENT).filter(col("item_a") < col("item_b"))
    return pairs.select(array("item_a", "item_b").alias("items"))
