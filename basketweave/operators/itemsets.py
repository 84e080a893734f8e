"""Frequent and closed category itemsets of any size, mined for all segments at once.

Each segment's baskets are shuffled once into bounded-size blocks stored as bitmaps, so task memory
doesn't grow with the data as it would with a prefix tree per item. The blocks of a small segment
are replicated, with the replica index in ``share``, so that its work still spreads over all tasks.

Frequent itemsets use the two-pass partition algorithm of Savasere, Omiecinski and Navathe (VLDB
1995): an itemset that is frequent in the segment is frequent in some block, and a second pass
completes the counts. Closed itemsets use the closure extension of Uno et al. (FIMI 2004), one level
per pass.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from basketweave.functions.itemsets import share_to_fraction, meets_min_share
from basketweave.kernels import bitmaps as kernel
from basketweave.operators.baskets import BASKET_KEY
from basketweave.operators.counting import frequent_items
from basketweave.operators.joins import lookup_join
from basketweave.operators.vectors import extend_schema
from basketweave.runtime.scratch import (
    cached,
    keeps_only_result,
    materialize,
    materialize_or_inline,
)
from basketweave.runtime.sizing import get_shuffle_partitions

BLOCK_BASKETS = 20_000

_COUNTED_SETS = "items array<bigint>, freq bigint"
_CLOSED_SET = (
    f"{_COUNTED_SETS}, extensions array<bigint>, extension_freqs array<bigint>"
)
# Approximate maximum number of a segment's candidates per recount batch. Each batch is one row.
_LOT_SETS = 16_384


def _plan_blocks(
    baskets: DataFrame, by: str, block_baskets: int
) -> tuple[DataFrame, Column]:
    """Return the replicated bitmap blocks and a replica count expression based on basket_count."""
    spark = baskets.sparkSession
    segment = [by, "basket_count"]
    num_partitions = get_shuffle_partitions(spark)
    segment_sizes = materialize_or_inline(
        baskets.groupBy(by).agg(count("*").alias("basket_count")), "segment-sizes"
    )
    num_blocks = ceil(col("basket_count") / block_baskets)
    num_replicas = ceil(
        min(num_partitions, spark.sparkContext.defaultParallelism) / num_blocks
    )
    # Blocks are small in bytes but expensive to mine, so their partitions must not be coalesced.
    replicas = (
        lookup_join(baskets, segment_sizes, by)
        .select(
            *segment, pmod(xxhash64(*BASKET_KEY), num_blocks).alias("block"), "items"
        )
        .repartition(num_partitions, by, "block")
        .groupBy(by, "block")
        .applyInArrow(
            lambda block: kernel.to_bitmap_block(block, [*segment, "block"]),
            extend_schema(
                segment_sizes,
                segment,
                "block bigint, size bigint, items array<bigint>, bits binary",
            ),
        )
        .withColumn("shares", num_replicas)
        .withColumn("share", explode(sequence(lit(0), num_replicas - 1)))
    )
    partition_id = pmod(
        F.hash(by) + col("block") * num_replicas + col("share"), lit(num_partitions)
    )
    return (
        replicas.repartitionById(num_partitions, partition_id.cast("int")),
        num_replicas,
    )


def frequent_itemsets(
    baskets: DataFrame,
    by: str,
    min_support: float = 0.02,
    max_size: int | None = None,
    block_baskets: int = BLOCK_BASKETS,
    slack: float = 0.0,
) -> DataFrame:
    """Find all non-empty itemsets that occur in at least ``min_support`` of a segment's baskets.

    If a single basket is enough to meet the support threshold, all its subsets are frequent. For
    segments that small, limit ``max_size`` or use ``closed_itemsets``.

    Args:
        slack: Maximum allowed undercount, as a fraction of the baskets. The per-block support
            threshold is lowered by this amount, and only itemsets whose undercount could exceed
            it are recounted.

    Returns:
        A materialized DataFrame with the segment column, items, item_count, freq and support.
    """
    segment = [by, "basket_count"]
    block_support = share_to_fraction(min_support) - share_to_fraction(slack)
    mine_blocks = partial(
        kernel.frequent_in_blocks,
        keep=segment,
        support=block_support,
        max_size=max_size or math.inf,
    )
    uncounted_baskets = col("basket_count") - col("size")
    needs_recount = uncounted_baskets * float(block_support) > slack * col(
        "basket_count"
    )
    blocks, num_replicas = _plan_blocks(baskets, by, block_baskets)
    with cached(blocks):
        counts = materialize(
            blocks.mapInArrow(
                mine_blocks, extend_schema(blocks, [*segment, "size"], _COUNTED_SETS)
            )
            .groupBy(*segment, "items")
            .agg(F.sum("freq").alias("freq"), F.sum("size").alias("size")),
            "candidates",
        )
        if not counts.filter(needs_recount).isEmpty():
            exact_counts = _count_candidates(
                blocks, counts.filter(needs_recount), segment, num_replicas
            )
            counts = counts.filter(~needs_recount).drop("size").union(exact_counts)
    return counts.filter(meets_min_share("freq", "basket_count", min_support)).select(
        by,
        "items",
        size("items").alias("item_count"),
        "freq",
        (col("freq") / col("basket_count")).alias("support"),
    )


def _count_candidates(
    blocks: DataFrame, candidates: DataFrame, segment: list[str], num_replicas: Column
) -> DataFrame:
    """Count candidates exactly, broadcasting them to the blocks unless there are too many."""
    candidate_counts = materialize_or_inline(
        candidates.groupBy(segment).count(), "candidate-counts"
    )
    batch_id = pmod(
        xxhash64("items"), num_replicas * ceil(col("count") / num_replicas / _LOT_SETS)
    )
    batches = (
        lookup_join(candidates, candidate_counts, segment)
        .groupBy(*segment, batch_id.alias("lot"))
        .agg(collect_list("items").alias("sets"))
        .withColumn("share", col("lot") % num_replicas)
    )
    block_counts = lookup_join(blocks, batches, [*segment, "share"]).mapInArrow(
        partial(kernel.count_in_blocks, keep=segment),
        extend_schema(blocks, segment, _COUNTED_SETS),
    )
    return materialize(
        block_counts.groupBy(*segment, "items").agg(F.sum("freq").alias("freq")),
        "recounts",
    )


def approx_frequent_itemsets(
    baskets: DataFrame,
    by: str,
    min_support: float = 0.02,
    slack: float = 0.005,
    block_baskets: int = BLOCK_BASKETS,
) -> DataFrame:
    """Run ``frequent_itemsets`` with enough slack that the second pass is rarely needed."""
    return frequent_itemsets(baskets, by, min_support, None, block_baskets, slack)


@keeps_only_result
def closed_itemsets(
    baskets: DataFrame,
    by: str,
    min_support: float = 0.02,
    block_baskets: int = BLOCK_BASKETS,
) -> DataFrame:
    """Find the frequent itemsets that have no superset with the same frequency.

    Other frequent itemsets are never enumerated, so the cost scales with the number of closed
    itemsets. That stays small even in a segment of a few baskets, where every subset is frequent.

    Returns:
        The segment column, items, freq, ``maximal`` (true if no superset is frequent),
        ``extensions`` (items that each yield a frequent itemset when added) and
        ``extension_freqs`` (the frequencies of those extended itemsets).
    """
    segment_cols = [by, "basket_count", "min_count", "order"]
    support = share_to_fraction(min_support)
    ceil_numerator = col("basket_count") * support.numerator + support.denominator - 1
    min_count = greatest(
        call_function("div", ceil_numerator, lit(support.denominator)), lit(1)
    )
    # Sort rare items first so closures include parent categories immediately, needing fewer levels.
    item_order = sort_array(collect_list(struct("freq", "category_id")))["category_id"]
    level = materialize_or_inline(
        frequent_items(baskets, by, min_support)
        .groupBy(by, "basket_count", min_count.alias("min_count"))
        .agg(item_order.alias("order"))
        .withColumn(
            "generators", transform("order", lambda _, i: array(i.cast("bigint")))
        ),
        "frequent-items",
    )
    batch_cols = [*segment_cols, "generators", "lot"]
    closure_schema = (
        f"generators array<array<bigint>>, closed array<struct<{_CLOSED_SET}>>"
    )

    def compute_closures(
        partial_counts: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return kernel.close_generators(partial_counts, segment_cols)

    (blocks, num_replicas), levels = _plan_blocks(baskets, by, block_baskets), []
    with cached(blocks):
        while not levels or not level.isEmpty():
            batches = level.withColumn(
                "lot", xxhash64(by, "generators", size("generators"))
            )
            batches = batches.withColumn("share", pmod("lot", num_replicas))
            counts = lookup_join(
                blocks, batches, [by, "basket_count", "share"]
            ).mapInArrow(
                partial(kernel.count_extensions, keep=batch_cols),
                extend_schema(batches, batch_cols, "counts array<bigint>"),
            )
            closed = counts.groupBy("lot").applyInArrow(
                compute_closures, extend_schema(batches, segment_cols, closure_schema)
            )
            levels.append(materialize(closed, "closed-sets"))
            level = levels[-1].drop("closed").dropna(subset="generators")
    itemsets = reduce(DataFrame.union, levels).select(by, inline("closed"))
    return itemsets.withColumn("maximal", size("extensions") == 0)
