"""Count each shingle set's similarity links without comparing all pairs of near-duplicates.

A component's *pivot* is the set of shingles found in the majority of a small sample of its members.
Each member is stored as its ``difference`` from the pivot and a scalar ``slack``, defined so that
two members are linked if and only if

    slack(a) + slack(b) + 2 * (100 + percent) * |difference(a) & difference(b)| >= 0.

Pairs whose slacks sum to at least 0 are therefore always linked, and are counted with a cumulative
sum over a slack histogram. Every other pair includes a member with negative slack (a ``fringe``
member). Only those pairs are compared, using their small differences, and only if they share a
blocking key (``venue``). The choice of pivot affects performance but never the counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from basketweave.llm.frames import map_groups, map_slices
from basketweave.llm.kernels import overlap
from basketweave.operators.joins import lookup_join, salted_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import keeps_only_result, materialize

_PIVOT_VOTERS = 15
_DIFFERENCES_PER_BLOCK = 8192
_MEMBERS = (
    "component_id bigint, digest binary, copies bigint, venues array<bigint>, "
    "slack bigint, difference binary"
)


@keeps_only_result
def link_counts(
    sets: DataFrame, texts: DataFrame, width: int, percent: int, block_shingles: int
) -> DataFrame:
    """Return each set's ``digest`` and ``n_links``: its other copies plus those of similar sets.

    Args:
        sets: One row per ``digest``, with its first ``doc_id``, ``copies`` and ``component_id``.
        texts: The ``text`` and blocking keys (``venues``) of each ``doc_id`` that may have a match.
            Any two similar sets must share a blocking key.
    """
    members = _differences(sets, texts, width, percent)
    exact_links = sets.select("digest", (col("copies") - 1).alias("n_links"))
    near_links = _count_guaranteed_links(members).union(
        _count_borderline_links(members, percent, block_shingles)
    )
    return (
        exact_links.union(near_links)
        .groupBy("digest")
        .agg(F.sum("n_links").alias("n_links"))
    )


@keeps_only_result
def _differences(
    sets: DataFrame, texts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Compute ``difference`` and ``slack`` for the sets in non-singleton components."""
    non_singletons = materialize(
        sets.groupBy("component_id").count().filter("count > 1"), "groups"
    )
    member_sets = lookup_join(sets, non_singletons, "component_id", "semi").hint(
        "merge"
    )
    columns = [
        "component_id",
        "digest",
        "copies",
        col("venues.venue").alias("venues"),
        "text",
    ]
    members = materialize(texts.join(member_sets, "doc_id").select(columns), "members")
    pivot_sample = top_per_group(members, ["component_id"], ["digest"], _PIVOT_VOTERS)
    schema = "component_id bigint, pivot binary"
    pivots = map_groups(
        pivot_sample, ["component_id"], overlap.majority_sets, schema, width=width
    )
    joined = salted_join(members, pivots, "component_id")
    differences = map_slices(
        joined, overlap.pivot_differences, _MEMBERS, width=width, percent=percent
    )
    return differences.dropDuplicates(["digest"])


def _count_guaranteed_links(members: DataFrame) -> DataFrame:
    """For each set, count the copies of other sets in its component with a combined slack >= 0."""
    slack, copies = col("slack"), col("copies")
    histogram = members.groupBy("component_id", slack).agg(
        F.sum(copies).alias("copies")
    )
    counts = histogram.selectExpr(
        "component_id", "slack AS level", "copies", "NULL AS slack"
    )
    probes = histogram.selectExpr(
        "component_id", "-slack AS level", "0 AS copies", "slack"
    )
    running_total = F.sum(copies).over(
        Window.partitionBy("component_id").orderBy(desc("level"))
    )
    totals = (
        counts.union(probes)
        .select("component_id", slack, running_total.alias("reached"))
        .dropna()
    )
    joined = lookup_join(
        members, materialize(totals, "classes"), ["component_id", "slack"]
    )
    return joined.select(
        "digest", col("reached") - when(slack >= 0, copies).otherwise(0)
    )


def _count_borderline_links(
    members: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Return partial counts of the links that slack alone does not guarantee.

    Each tile compares a pair of blocks, at least one of which holds negative-slack members.
    """
    blocking_key = col("venue")
    is_fringe = col("slack") < 0
    weight = greatest(
        length("difference") / 8, lit(block_shingles / _DIFFERENCES_PER_BLOCK)
    )

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_shingles)

    exploded = members.withColumn("venue", explode("venues"))
    key_stats = exploded.groupBy("component_id", blocking_key).agg(
        F.min("slack").alias("least"),
        count_blocks(is_fringe).alias("fringe"),
        count_blocks(~is_fringe).alias("core"),
    )
    borderline_keys = materialize(key_stats.filter("least < 0"), "sides")
    fringe_blocks = col("fringe")
    core_blocks = col("core")
    digest_hash = xxhash64("digest")
    other_blocks = sequence(
        lit(0), fringe_blocks + when(is_fringe, core_blocks).otherwise(0) - 1
    )
    block_pair = least("block", "other_block"), greatest("block", "other_block")
    tiles = (
        lookup_join(exploded, borderline_keys, ["component_id", "venue"])
        .filter("slack + least < 0")
        .withColumn(
            "earlier_venues", F.filter("venues", lambda key: key < blocking_key)
        )
        .withColumn(
            "block",
            when(is_fringe, pmod(digest_hash, fringe_blocks)).otherwise(
                fringe_blocks + pmod(digest_hash, core_blocks)
            ),
        )
        .withColumn("other_block", explode(other_blocks))
        .withColumn("tile", xxhash64("component_id", blocking_key, *block_pair))
        .drop("component_id", "venue", "venues", "least", "fringe", "core")
    )
    schema = "digest binary, n_links bigint"
    return map_groups(
        tiles, ["tile"], overlap.tile_link_counts, schema, ["block"], percent=percent
    )
