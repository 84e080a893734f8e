"""Exact clustering of near-duplicate documents using a size-aware set similarity join.

Small and large shingle sets use different candidate generation strategies (Deng, Tao and Li,
"Overlap Set Similarity Joins with Theoretical Guarantees", 2018). Both use prefix filtering on a
set's rarest shingles:

1. A small set's signatures are all two-element subsets of its prefix. A large set's signatures are
   the individual prefix elements, so every set on their inverted lists is a candidate. The size
   boundary is chosen to minimize cost.
2. Sets that share a signature go to one *bucket* (the ``venue`` column), keyed by their smallest
   id. Signatures of near duplicates map to the same few buckets, which limits replication in the
   shuffle. Prefixes are long enough that a set can skip the buckets with the fewest shared
   signatures, which are incidental collisions, without missing a match.
3. Each bucket is verified exactly, in bounded-size *tiles* that emit only spanning edges. An
   oversized bucket first gets a linear-cost pass to build components; after that, only sets in
   different components are compared.

Clustering never enumerates all pairs within a group, and drops no pair that could change a group.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from basketweave.llm.components import connected_components
from basketweave.llm.frames import (
    most_frequent_filter,
    map_groups,
    map_slices,
    select_texts,
)
from basketweave.llm.kernels import overlap
from basketweave.llm.link_counts import link_counts
from basketweave.operators.joins import lookup_join, salted_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import keeps_only_result, materialize

# Cost of one set comparison within a task, relative to shuffling one signature.
_COMPARISON_COST = 0.05
# Larger sets have tens of thousands of subsets, so higher boundaries are not worth considering.
_MAX_SIZE_BOUNDARY = 1000
_SETS_PER_BLOCK = 512
_POOLED = "pooled"
_PREFIXES_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, prefix array<bigint>, spares bigint, "
    "longest_list bigint, second_list bigint"
)


class _Candidates(NamedTuple):
    """The output of candidate generation.

    Attributes:
        rows: The set size, digest and prefix of every input row.
        copies: Edges from each document to the smallest id with an identical shingle set.
        members: The sets assigned to each bucket.
        texts: The text and buckets of each candidate document.
    """

    rows: DataFrame
    copies: DataFrame
    members: DataFrame
    texts: DataFrame


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    boundary: int | None = None,
    block_shingles: int = 1 << 18,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Each document is represented by the set of 64-bit hashes of its ``width``-word shingles, with
    A-Z lowercased; a shorter text forms a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``percent / 100``. ``component_id`` is the smallest id in the document's
    connected component.

    Text that is null or has no words has no links. Rows with the same id are all returned and share
    their links. Rows with a null id have no links and a null component. Texts are never truncated,
    and empty input returns no rows.

    Args:
        boundary: Minimum size of a large set. By default it is chosen by estimated cost.
        block_shingles: About half the number of shingles that a task compares at a time. Like
            ``boundary``, it affects performance but not the result.
        count_links: Add ``n_links``, the number of other rows directly linked to a row's text.
            Only sets far from the center of their group need pairwise comparisons for this.
    """
    prefixes, duplicates, members, texts = _generate_candidates(
        docs, width, percent, boundary, block_shingles
    )
    edges = _verify_candidates(_assign_random_tiles(texts), width, percent)
    components = connected_components(edges.union(duplicates))
    oversized_buckets = members.where(col("blocks") > 1)
    if not oversized_buckets.isEmpty():
        tiles = _build_cross_component_tiles(
            oversized_buckets, components, block_shingles
        )
        tile_texts = tiles.join(texts.where(array_max("venues.blocks") > 1), "doc_id")
        components = connected_components(
            components.union(_verify_candidates(tile_texts, width, percent))
        )
    set_sizes = prefixes.select("doc_id", col("size").alias("n_shingles"), "digest")
    groups = _with_component_id(set_sizes, components)
    if count_links:
        sets = _distinct_sets(prefixes, components)
        counts = link_counts(sets, texts, width, percent, block_shingles)
        n_links = coalesce(when(isnotnull("doc_id"), col("n_links")), lit(0))
        groups = lookup_join(groups, counts, "digest", "left").withColumn(
            "n_links", n_links
        )
    return groups.drop("digest")


@keeps_only_result
def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    boundary: int | None = None,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return near-duplicate pairs as ``doc_id``, a larger ``other_id`` and ``similarity``.

    Pairs are the links defined by ``near_duplicate_groups``. Documents with identical shingle sets
    are paired only with the smallest id among them, which acts as their representative. Every link
    between distinct sets is returned, so a large cluster produces a very large result. If only the
    clusters are needed, ``near_duplicate_groups`` is far cheaper.
    """
    _, duplicates, members, texts = _generate_candidates(
        docs, width, percent, boundary, block_shingles
    )
    empty_components = duplicates.toDF("doc_id", "component_id").limit(0)
    tiles = _build_cross_component_tiles(
        members, empty_components, block_shingles
    ).join(texts, "doc_id")
    pairs = (
        tiles.drop("venues")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: overlap.find_similar_pairs(tile, width, percent),
            "doc_id bigint, other_id bigint, similarity double",
        )
    )
    exact_pairs = duplicates.where("first_id < doc_id").select(
        "first_id", "doc_id", lit(1.0)
    )
    return pairs.union(exact_pairs).distinct()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate by ``near_duplicate_groups``, keeping each group's smallest-id row in full.

    Ties on id are broken by text order. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(docs, width, percent)
    drop_ids = (
        groups.where(col("component_id") < col("doc_id")).select("doc_id").distinct()
    )
    has_id = col("doc_id").isNotNull()
    rows = docs.where(has_id).select("doc_id", struct("*").alias("row"))
    deduped = top_per_group(
        salted_join(rows, drop_ids, "doc_id", "anti"), ["doc_id"], ["row.text"], 1
    )
    return deduped.select("row.*").union(docs.where(~has_id))


def choose_size_boundary(sets: DataFrame, percent: int) -> int:
    """Choose the lowest-cost set size for switching from subset enumeration to inverted lists.

    A set's cost is its signatures plus its comparisons. With inverted lists, the comparison count
    is roughly the length of its longest list. With subsets, it is the number of sets expected to
    contain its two most frequent elements by chance.
    """
    prefix_len = F.size("prefix").cast("double")
    longest_list = col("longest_list").cast("double")
    expected_collisions = longest_list * col("second_list") / max(sets.count(), 1)
    costs = (
        sets.where(col("size") < _MAX_SIZE_BOUNDARY)
        .groupBy("size")
        .agg(
            F.sum(
                prefix_len * (prefix_len - 1) / 2
                + _COMPARISON_COST * expected_collisions
            ),
            F.sum(prefix_len + _COMPARISON_COST * longest_list),
        )
    )
    costs_by_size = np.zeros((_MAX_SIZE_BOUNDARY + 1, 2))
    for size, *strategy_costs in costs.collect():
        costs_by_size[size + 1] = strategy_costs
    cum_subset_cost, cum_list_cost = costs_by_size.cumsum(axis=0).T
    min_indexed_size = _min_partner_size(np.arange(len(costs_by_size)), percent)
    return int(np.argmin(cum_subset_cost - cum_list_cost[min_indexed_size]))


def _generate_candidates(
    docs: DataFrame, width: int, percent: int, boundary: int | None, block_shingles: int
) -> _Candidates:
    if width < 1 or not 1 <= percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    texts = select_texts(docs)
    options = {
        "width": width,
        "percent": percent,
        "common": _count_frequent_shingles(texts, width),
    }
    prefixes = materialize(
        map_slices(texts, overlap.set_prefixes, _PREFIXES_SCHEMA, **options), "prefixes"
    )
    sets = prefixes.where(col("doc_id").isNotNull() & (col("size") > 0))

    representatives = sets.groupBy("digest", "size", "spares").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_sets = materialize(representatives, "distinct-sets")
    duplicates = lookup_join(sets.select("doc_id", "digest"), distinct_sets, "digest")

    boundary = choose_size_boundary(sets, percent) if boundary is None else boundary
    members = _build_bucket_members(
        _generate_signatures(sets, boundary, percent), distinct_sets, block_shingles
    )
    doc_buckets = members.groupBy("doc_id").agg(
        collect_set(struct("venue", "blocks")).alias("venues")
    )
    # Shuffle each text once instead of its shingles, which are twice the size.
    candidates = salted_join(texts, doc_buckets, "doc_id").withColumn(
        "version", xxhash64("text")
    )
    candidates = top_per_group(candidates, ["doc_id", "version"], ["version"], 1)
    candidate_texts = materialize(
        candidates.select("doc_id", "text", "venues"), "visitors"
    )
    return _Candidates(
        prefixes, duplicates.select("doc_id", "first_id"), members, candidate_texts
    )


def _min_partner_size(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    return -(-size * percent // 100)


def _count_frequent_shingles(
    texts: DataFrame, width: int, limit: int = 1 << 19
) -> pd.Series:
    """Estimate the document frequency of the most common shingles.

    Approximate counts are enough because any shingle ordering produces the same links.
    """
    partial_counts = texts.mapInArrow(
        partial(overlap.repeated_shingles, width=width),
        "shingle bigint, holders bigint",
    )
    counts = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("holders").alias("holders")),
        "counts",
    )
    frequent = counts.where(most_frequent_filter(counts, "holders", limit)).toArrow()
    return pd.Series(frequent["holders"].to_numpy(), frequent["shingle"].to_numpy())


def _generate_signatures(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Generate the signatures of each set.

    A small set also gets single-element signatures if it could match a large set.
    """
    prefix, size = col("prefix"), col("size")

    def hash_pairs(second: Column, index: Column) -> Column:
        return transform(
            F.slice(prefix, 1, index), lambda first: xxhash64(first, second)
        )

    subsets = flatten(transform(prefix, hash_pairs))
    single_overlap_suffices = size * percent <= 100
    is_indexed = (
        size >= _min_partner_size(boundary, percent)
    ) | single_overlap_suffices
    signatures = when(size >= boundary, prefix).when(
        is_indexed, concat(prefix, subsets)
    )
    return sets.select(
        "doc_id", explode(signatures.otherwise(subsets)).alias("signature")
    )


def _build_bucket_members(
    signatures: DataFrame, distinct_sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Return the members of each bucket (``venue``) that contains multiple distinct sets.

    Each row includes the set's ``weight`` and the bucket's number of ``blocks``.
    """
    id_ranges = signatures.groupBy("signature").agg(
        F.min("doc_id").alias("venue"), F.max("doc_id").alias("last")
    )
    shared = materialize(
        id_ranges.where("venue < last").drop("last"), "shared-signatures"
    )
    shared_counts = (
        lookup_join(signatures, shared, "signature").groupBy("doc_id", "venue").count()
    )
    count_window = Window.partitionBy("doc_id").orderBy("count", "venue")
    weight = greatest("size", lit(block_shingles // _SETS_PER_BLOCK))
    members = materialize(
        shared_counts.join(
            distinct_sets.withColumnRenamed("first_id", "doc_id"), "doc_id"
        )
        .withColumn("signatures_so_far", F.sum("count").over(count_window))
        .where("signatures_so_far > spares")
        .select("venue", "doc_id", weight.alias("weight")),
        "visits",
    )
    sizes = members.groupBy("venue").agg(
        count("*").alias("sets"), _block_count(block_shingles)
    )
    buckets = materialize(sizes.where("sets > 1").drop("sets"), "venues")
    return materialize(lookup_join(members, buckets, "venue"), "members")


def _block_count(block_shingles: int) -> Column:
    return ceil(F.sum("weight") / block_shingles).alias("blocks")


def _assign_random_tiles(texts: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks, with one tile per block.

    Oversized buckets are partitioned twice with different salts so that edges connect their blocks.
    """
    block = pmod(xxhash64("venue", "deal", "node"), col("blocks"))
    return (
        texts.select(col("doc_id").alias("node"), "text", inline("venues"))
        .withColumn("deal", explode(sequence(lit(1), least("blocks", lit(2)))))
        .withColumn("tile", xxhash64("venue", "deal", block))
    )


def _build_cross_component_tiles(
    members: DataFrame, components: DataFrame, block_shingles: int
) -> DataFrame:
    """Build tiles that cover every pair of sets in the same bucket but different components.

    A component that fills a block gets its own join ``side`` and is never self-joined. Smaller
    components are pooled into one side, which is also joined with itself.
    """
    labelled = materialize(
        _with_component_id(members.drop("blocks"), components), "labelled"
    )
    is_large = F.sum("weight") >= block_shingles
    side = when(is_large, col("component_id").cast("string")).otherwise(_POOLED)
    component_sides = labelled.groupBy("venue", "component_id").agg(
        F.sum("weight").alias("weight"), side.alias("side")
    )
    component_sides = materialize(component_sides, "parts")
    sides = component_sides.groupBy("venue", "side").agg(_block_count(block_shingles))
    side_pairs = sides.join(
        sides.toDF("venue", "other_side", "other_blocks"), "venue"
    ).where((col("side") != col("other_side")) | (col("side") == _POOLED))
    member_sides = lookup_join(
        labelled, component_sides.drop("weight"), ["venue", "component_id"]
    )
    block_key = xxhash64("side", pmod(xxhash64("doc_id"), col("blocks")))
    other_key = xxhash64("other_side", "other_block")
    return (
        lookup_join(
            member_sides, materialize(side_pairs, "opposed-sides"), ["venue", "side"]
        )
        .withColumn("other_block", explode(sequence(lit(0), col("other_blocks") - 1)))
        .select(
            xxhash64(
                "venue", least(block_key, other_key), greatest(block_key, other_key)
            ).alias("tile"),
            "doc_id",
            col("component_id").alias("node"),
        )
    )


def _verify_candidates(tiles: DataFrame, width: int, percent: int) -> DataFrame:
    candidates = tiles.select("tile", "node", "text")
    schema = "node bigint, leader bigint"
    options = {"width": width, "percent": percent}
    edges = map_groups(
        candidates, ["tile"], overlap.tile_links, schema, ["node"], **options
    )
    return materialize(edges, "links")


def _distinct_sets(prefixes: DataFrame, components: DataFrame) -> DataFrame:
    """Return each distinct set's ``digest``, minimum ``doc_id``, ``copies`` count and component."""
    sets = prefixes.where(col("doc_id").isNotNull() & (col("size") > 0)).groupBy(
        "digest"
    )
    representatives = sets.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return materialize(_with_component_id(representatives, components), "sets")


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components, "doc_id", "left")
    return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
