"""Top-k product similarity search for catalogs far too large for a dense matrix.

Products are vectors over *groups* (customers or baskets), and partners are scored from their dot
product. Pairs of group members are never expanded into rows. Instead, products are hashed into
buckets (*sides*), and each pair of sides forms a *tile*, which computes their dot products and
returns only the top candidates. Members are shuffled in compressed batches, and only to tiles whose
other side also has members of their group. A member's replication factor is therefore bounded by
both the number of sides and its group's size. Only its ID and weight are shuffled with it; other
product metadata is sent to each tile once per side. The tiles' candidates are also shuffled in
compressed batches, and are merged a few thousand products at a time.

The result is exact, and three kinds of skew are handled:

* A *large group* is range-partitioned across tasks, and never collected in a single one.
* A *hot group* (``giants``) is a large group that is far bigger than the rest. Each product stores
  its hot group weights as a signature, from which their contribution to a dot product is computed
  directly. Among products with the same signature, only the few that could reach the top k are
  candidate partners, which avoids quadratic cost.
* A *hot item* (``busy``) is a product with enough groups to overload a tile on its own. Its pairs
  are computed with a join instead.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    log2,
    pmod,
    when,
)

from basketweave.functions.ratios import ratio_sort_key
from basketweave.kernels.partners import (
    OVERLAP_COLUMNS,
    PARCEL_SCHEMA,
    Denominator,
    Ranking,
    deal_members,
    replicate_item_metadata,
    merge_candidates,
    find_tile_candidates,
)
from basketweave.operators.joins import lookup_join, salted_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import keeps_only_result, materialize
from basketweave.runtime.sizing import get_shuffle_partitions, estimate_partition_count

# All but small tables start from the same grid, so the replication factor doesn't grow with the
# table. The number of sides only increases once the tiles reach capacity.
_GRID_SIDES = 24
_SMALL_TABLE_ENTRIES = 2_000_000


@dataclass(frozen=True)
class TaskBounds:
    """Limits that control how the search is split into tasks. They never affect the result.

    Attributes:
        list_length: Member count above which a group is treated as large.
        giants: Maximum number of hot groups encoded in signatures.
        busy_groups: Group count above which a product is treated as a hot item.
        tile_entries: Target maximum number of members per tile. Each takes about 20 bytes.
    """

    list_length: int = 2_000
    giants: int = 8
    busy_groups: int = 8_000_000
    tile_entries: int = 18_000_000


@dataclass(frozen=True)
class SimilarityMeasure:
    """A score of the form ``dot / denominator``, defined for both Spark SQL and the tile kernel.

    Attributes:
        tie_order: Sort expressions that break ties in score, applied before the partner ID.
        prefers_small: Whether, at equal dot products, a smaller norm always scores higher.
    """

    denominator: str
    tile_denominator: Denominator
    tie_order: tuple[str, ...]
    prefers_small: bool


def _find_hot_groups(
    large_groups: DataFrame, group: list[str], limit: int
) -> list[Column]:
    """Return a membership predicate for each group with a high share of all large groups' pairs."""
    pair_count = F.pow("count", 2)
    total_pairs = large_groups.agg(F.sum(pair_count)).first()[0]
    hot_groups = (
        large_groups.filter(pair_count * 4 * limit >= total_pairs)
        .orderBy(pair_count.desc(), *group)
        .take(limit)
    )
    return [
        reduce(and_, [col(name) == row[name] for name in group]) for row in hot_groups
    ]


def _compute_item_stats(
    entries: DataFrame,
    giants: list[Column],
    measure: SimilarityMeasure,
    top: int,
    min_dot: int,
) -> DataFrame:
    """Compute each item's norm, group count and signature, and flag candidates for hot groups."""
    weight = col("weight")
    signature = array(
        [F.sum(when(in_group, weight).otherwise(0)) for in_group in giants]
    )
    items = entries.groupBy("item").agg(
        F.sum(weight * weight).alias("norm"),
        count("*").alias("groups"),
        signature.cast("array<bigint>").alias("signature"),
    )
    items = materialize(items, "items")
    if not giants:
        return items.withColumn("could_win", lit(False))
    partition_cols = ["signature"] if measure.prefers_small else ["signature", "norm"]
    # Keep one extra candidate, because an item can't be its own partner.
    top_items = top_per_group(items, partition_cols, ["norm", "item"], top + 1).select(
        "item", "rank"
    )
    is_candidate = col("rank").isNotNull()
    if min_dot > 1:
        is_candidate &= F.size(array_remove("signature", 0)) >= min_dot
    flagged = items.join(top_items, "item", "left").select(
        *items.columns, is_candidate.alias("could_win")
    )
    return materialize(flagged, "items")


def _choose_side_count(
    group_sizes: DataFrame, sides: int, items: int, tile_entries: int
) -> int:
    """Increase ``sides`` until a tile fits in ``tile_entries``, at the cost of more replication."""
    size_bins = (
        group_sizes.groupBy(ceil(log2("count")))
        .agg(avg("count"), F.sum("count"))
        .collect()
    )

    def estimate_tile_entries(sides: int) -> float:
        paired_entries = sum(
            rows * (1 - (1 - 1 / sides) ** (size - 1)) for _, size, rows in size_bins
        )
        return 2 * (paired_entries + items) / sides

    while estimate_tile_entries(sides) > tile_entries:
        sides += 1 + sides // 8
    return sides


def _partition_by_group(
    members: DataFrame, group: list[str], width: int, has_large_groups: bool
) -> DataFrame:
    """Repartition members into ``width`` partitions, each sorted by group."""
    if has_large_groups:
        return members.repartitionByRange(width, *group, "item").sortWithinPartitions(
            group
        )
    return members.repartition(width, *group).sortWithinPartitions(group)


def _tile_overlaps(
    members: DataFrame, items: DataFrame, sides: int, ranking: Ranking
) -> DataFrame:
    """Compute each item's top-k candidate pairs. ``members`` must be sorted by group."""
    side = pmod(F.hash("item"), lit(sides)).alias("side")
    group = [name for name in members.columns if name not in ("item", "weight")]
    item_metadata = (
        items.withColumn("side", side)
        .repartitionById(sides, "side")
        .groupBy("side")
        .applyInArrow(
            lambda side_items: replicate_item_metadata(side_items, sides), PARCEL_SCHEMA
        )
    )
    member_batches = members.select("item", "weight", side, *group).mapInArrow(
        partial(deal_members, sides=sides), PARCEL_SCHEMA
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(parallelism, estimate_partition_count(members) * sides // 4),
        math.comb(sides + 1, 2),
    )
    return (
        member_batches.union(item_metadata)
        .repartitionById(num_partitions, "destination")
        .groupBy("destination")
        .applyInArrow(
            lambda tile: find_tile_candidates(tile, sides, ranking), PARCEL_SCHEMA
        )
        .repartitionById(num_partitions, "destination")
        .groupBy("destination")
        .applyInArrow(
            lambda candidates: merge_candidates(candidates, ranking),
            ", ".join(f"{name} bigint" for name in OVERLAP_COLUMNS),
        )
    )


def _hot_item_overlaps(
    entries: DataFrame, group: list[str], items: DataFrame
) -> DataFrame:
    """Return all pairs that share a group and include a hot (``busy``) item, in both directions."""
    hot_items = materialize(items.filter("busy").select("item", "norm"), "busy")
    partner_entries = entries.withColumnsRenamed(
        {"item": "partner", "weight": "partner_weight"}
    )
    partner_stats = items.select("item", "norm", "busy").toDF(
        "partner", "partner_norm", "both_busy"
    )
    pairs = (
        salted_join(partner_entries, lookup_join(entries, hot_items, "item"), group)
        .filter(col("item") != col("partner"))
        .groupBy("item", "norm", "partner")
        .agg(F.sum(col("weight") * col("partner_weight")).alias("dot"))
        .join(partner_stats, "partner")
    )
    pairs = materialize(pairs, "busy-pairs")
    reversed_pairs = pairs.filter("NOT both_busy").select(
        "partner", "partner_norm", "item", "norm", "dot"
    )
    return pairs.select(*OVERLAP_COLUMNS).union(reversed_pairs)


@keeps_only_result
def top_partners(
    entries: DataFrame,
    group: list[str],
    measure: SimilarityMeasure,
    top: int,
    min_dot: int,
    bounds: TaskBounds,
) -> DataFrame:
    """Rank each item's partners, given one row per group and item with an integer ``weight``.

    ``min_dot`` above 1 is intended for unit weights, where the dot product counts shared groups.

    Returns:
        A DataFrame with item, rank, partner, dot and score.
    """
    entries = materialize(entries, "entries")
    group_sizes = entries.groupBy(group).count()
    large_groups = materialize(
        group_sizes.filter(col("count") > bounds.list_length), "long-groups"
    )
    has_large_groups = not large_groups.isEmpty()
    hot_group_filters = (
        _find_hot_groups(large_groups, group, bounds.giants) if has_large_groups else []
    )
    items = _compute_item_stats(entries, hot_group_filters, measure, top, min_dot)
    items = items.filter(col("item").isNotNull() & (col("groups") >= min_dot))
    totals = items.agg(count("*"), F.sum("groups"), F.max("groups")).fillna(0)
    item_count, entry_count, max_group_count = totals.first()
    items = items.withColumn("busy", col("groups") > bounds.busy_groups)

    # A tile receives each entry at most once, so about one tile per core suffices for small tables.
    spark = entries.sparkSession
    sides = math.isqrt(2 * spark.sparkContext.defaultParallelism)
    if entry_count > _SMALL_TABLE_ENTRIES:
        sides = max(sides, _GRID_SIDES)
    if 2 * (entry_count + item_count) > sides * bounds.tile_entries:
        sides = _choose_side_count(group_sizes, sides, item_count, bounds.tile_entries)

    # Hot groups only generate candidates. Zero their weights, which the signatures already cover.
    weight = when(reduce(or_, hot_group_filters, lit(False)), 0).otherwise(
        col("weight")
    )
    members = entries.dropna(subset="item").select(
        "item", weight.alias("weight"), *group
    )
    if max_group_count > bounds.busy_groups:
        members = members.join(broadcast(items.filter("busy")), "item", "anti")
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_partition_count(entries)
    )
    members = _partition_by_group(members, group, num_partitions, has_large_groups)
    ranking = Ranking(measure.tile_denominator, top, min_dot)
    overlaps = _tile_overlaps(members, items.filter(~col("busy")), sides, ranking)
    if max_group_count > bounds.busy_groups:
        overlaps = overlaps.union(_hot_item_overlaps(entries, group, items))

    dot = col("dot")
    denominator = expr(measure.denominator)
    sort_order = [
        ratio_sort_key(dot, denominator).desc(),
        *map(expr, measure.tie_order),
        "partner",
    ]
    ranked = top_per_group(overlaps.filter(dot >= min_dot), ["item"], sort_order, top)
    return ranked.select(
        "item", "rank", "partner", dot, (dot / denominator).alias("score")
    )
