"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from basketweave.operators.joins import lookup_join
from basketweave.runtime.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``raw_edges`` has two id columns, in either order, and may contain duplicates. Each iteration
    reconnects nodes to smaller ids without adding edges, and a long chain converges in a
    logarithmic number of iterations. A high-degree node's neighbours are only aggregated or joined
    with salting, never collected.
    """
    node = col("node")
    other = col("other")
    min_neighbour = col("lowest")
    edges = _canonicalize_edges(raw_edges)
    while True:
        symmetric_edges = edges.union(edges.select(other, node))
        node_stats = materialize(
            symmetric_edges.groupBy(node).agg(
                F.min(other).alias("lowest"), count("*").alias("degree")
            ),
            "neighbours",
        )
        if node_stats.filter((min_neighbour < node) & (col("degree") > 1)).isEmpty():
            return edges.toDF("doc_id", "component_id")
        # Link larger neighbours (large-star), then smaller ones (small-star), to the local minimum.
        centres = node_stats.select(
            node.alias("other"), least(node, min_neighbour).alias("lowest")
        )
        edges = _canonicalize_edges(
            lookup_join(edges, centres, "other").select(node, min_neighbour)
        )
        centres = materialize(
            edges.groupBy(node).agg(F.min(other).alias("lowest")), "centres"
        )
        edges = _canonicalize_edges(
            lookup_join(edges, centres, "node")
            .select(other, min_neighbour)
            .union(centres)
        )


def _canonicalize_edges(raw_edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``node`` > ``other``, and deduplicate."""
    pairs = raw_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("other")
    )
    return materialize(edges.distinct(), "edges")
