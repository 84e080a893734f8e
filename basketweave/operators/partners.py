"""Product similarity and affinity, based on shared customers or basket co-occurrence."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, lit, size

from basketweave.functions.itemsets import share_to_fraction
from basketweave.operators.baskets import BASKET_KEY
from basketweave.operators.counting import (
    GLOBAL_SEGMENT,
    with_global_segment,
    pair_counts,
)
from basketweave.operators.joins import lookup_join
from basketweave.operators.partner_search import (
    SimilarityMeasure,
    TaskBounds,
    top_partners,
)
from basketweave.runtime.scratch import materialize
from basketweave.runtime.sizing import estimate_partition_count

_TANIMOTO = SimilarityMeasure(
    denominator="norm + partner_norm - dot",
    tile_denominator=lambda dot, norm, partner_norm: norm + partner_norm - dot,
    tie_order=(),
    prefers_small=True,
)
_ALL_CONFIDENCE = SimilarityMeasure(
    denominator="greatest(norm, partner_norm)",
    tile_denominator=lambda dot, norm, partner_norm: np.maximum(norm, partner_norm),
    tie_order=("-dot",),
    prefers_small=False,
)


def _basket_products(sales: DataFrame) -> DataFrame:
    return (
        sales.dropna(subset="customer_id").select(*BASKET_KEY, "product_id").distinct()
    )


def _products_by_group(sales: DataFrame, group_cols: list[str]) -> DataFrame:
    """Like ``_basket_products``, but range-partitioned by group into partitions of bounded size."""
    lines = sales.dropna(subset="customer_id").select(*BASKET_KEY, "product_id")
    if (num_partitions := estimate_partition_count(lines)) > 1:
        parallelism = sales.sparkSession.sparkContext.defaultParallelism
        lines = lines.repartitionByRange(
            max(num_partitions, parallelism), *group_cols, "product_id"
        )
    return lines.distinct()


def audience_similarity(
    sales: DataFrame, top: int = 5, bounds: TaskBounds = TaskBounds()
) -> DataFrame:
    """For each product, find the ``top`` products with the most similar buyers.

    A product's vector holds the number of days on which each customer bought it. Vectors are
    compared by Tanimoto similarity.
    """
    entries = (
        _products_by_group(sales, ["customer_id"])
        .groupBy("customer_id", col("product_id").alias("item"))
        .agg(count("*").alias("weight"))
    )
    ranked = top_partners(entries, ["customer_id"], _TANIMOTO, top, 1, bounds)
    return ranked.toDF(
        "product_id", "rank", "other_product_id", "dot_product", "similarity"
    )


def pair_affinity(
    sales: DataFrame,
    top: int = 5,
    min_baskets: int = 3,
    bounds: TaskBounds = TaskBounds(),
) -> DataFrame:
    """Find each product's ``top`` partners by all-confidence.

    Only pairs that co-occur in at least ``min_baskets`` baskets are considered.
    """
    entries = _products_by_group(sales, BASKET_KEY).select(
        *BASKET_KEY,
        col("product_id").alias("item"),
        lit(1).cast("bigint").alias("weight"),
    )
    ranked = top_partners(
        entries, BASKET_KEY, _ALL_CONFIDENCE, top, min_baskets, bounds
    )
    return ranked.toDF("product_id", "rank", "partner_id", "freq", "all_confidence")


def frequent_product_pairs(sales: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find the product pairs in at least ``min_support`` of all baskets, with exact counts.

    Products below ``min_support`` are pruned first. The number remaining is at most the mean basket
    size divided by ``min_support``, so the long tail of rare pairs is never generated.
    """
    entries = materialize(_basket_products(sales), "entries")
    basket_count = entries.select(BASKET_KEY).distinct().count()
    min_count = math.ceil(share_to_fraction(min_support) * basket_count)
    frequent_products = (
        entries.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    baskets = (
        lookup_join(
            entries, materialize(frequent_products, "popular"), "product_id", "semi"
        )
        .groupBy(BASKET_KEY)
        .agg(collect_list("product_id").alias("items"))
        .filter(size("items") > 1)
    )
    return (
        pair_counts(with_global_segment(baskets), GLOBAL_SEGMENT)
        .filter(col("item_a") < col("item_b"))
        .filter(col("freq") >= min_count)
        .select("item_a", "item_b", "freq")
        .toDF("product_a", "product_b", "basket_estimate")
    )
