"""Approximate nearest neighbour search over embeddings, using one robust-pruned graph per shard.

Vectors are hash-partitioned, so shards stay balanced however the data is clustered, and duplicate
vectors share one node. Each block of queries searches every shard, and only the per-shard top-k
results are merged. The cost per query is thus roughly the shard count times the beam width.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    exists,
    explode,
    isnotnull,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    unhex,
    xxhash64,
)

from basketweave.llm.frames import select_finite_vectors, map_cogroups
from basketweave.llm.kernels import graph
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import (
    keeps_only_result,
    materialize,
    scratch_scope,
    materialize_or_inline,
)

_SEARCH_RESULT_SCHEMA = "digest binary, first_id bigint, score double, query_id bigint"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building the graph index.

    Attributes:
        shard_size: Approximate number of vectors indexed per task. Larger shards make searches
            cheaper, but need more memory and a wider beam for the same recall.
        degree: Number of edges a node keeps after pruning.
        build_beam: Beam width used to find candidate neighbours for a new node.
        alpha: Pruning factor. A candidate is pruned when a selected neighbour is closer to it
            than the node is by this factor.
    """

    shard_size: int = 8192
    degree: int = 24
    build_beam: int = 40
    alpha: float = 1.2

    def __post_init__(self) -> None:
        if min(self.shard_size, self.degree, self.build_beam, self.alpha) < 1:
            raise ValueError("all graph settings must be at least 1")


class VectorIndex(NamedTuple):
    """A vector index stored as two tables, with the vector's ``digest`` as the join key.

    Attributes:
        nodes: Each distinct ``vector`` with its ``shard`` and its ``edges`` within that shard.
        members: The ``vec_id`` of every indexed row.
    """

    nodes: DataFrame
    members: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load the index that ``build_index`` wrote to ``path``."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))


def build_index(
    vectors: DataFrame, path: str, settings: GraphSettings = GraphSettings()
) -> VectorIndex:
    """Index the valid rows of a vector table. ``path`` must not already contain an index.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or has a null
    or non-finite component. Rows are deduplicated by id, keeping the lowest vector hash. Vectors
    of different dimensions are sharded separately. An empty table produces an empty index.
    """
    options = {
        "degree": settings.degree,
        "width": settings.build_beam,
        "alpha": settings.alpha,
    }
    spark = vectors.sparkSession
    valid_vectors = _filter_valid_vectors(vectors)
    with scratch_scope(spark):
        _deduplicate_by_id(valid_vectors.drop("vector")).write.parquet(
            f"{path}/members"
        )
        members = spark.read.parquet(f"{path}/members")
        first_ids = members.groupBy("digest", "dimension").agg(
            F.min("vec_id").alias("first_id")
        )
        first_ids = _assign_random_partitions(
            materialize(first_ids, "distinct-vectors"), "shard", settings.shard_size
        )
        deduped = top_per_group(
            valid_vectors.select("digest", "vector"), ["digest"], ["digest"], 1
        )
        sharded_vectors = first_ids.hint("merge").join(deduped.drop("rank"), "digest")
        schema = ", ".join(f"{name} {dtype}" for name, dtype in sharded_vectors.dtypes)
        nodes = sharded_vectors.groupBy("dimension", "shard").applyInArrow(
            lambda shard: graph.index_shard(shard, **options),
            f"{schema}, edges array<int>, is_entry boolean",
        )
        nodes.write.parquet(f"{path}/nodes")
    return VectorIndex.load(spark, path)


@keeps_only_result
def nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    count: int = 10,
    beam: int = 128,
    skip_own: bool = True,
    block_size: int = 32_768,
) -> DataFrame:
    """Return the ``count`` approximate nearest neighbours of each query by Euclidean distance.

    Queries are filtered and deduplicated as in ``build_index``, and compared only with vectors of
    the same dimension. A query with fewer than ``count`` candidates returns all of them, and one
    with none returns no rows. Ties are broken by ascending id.

    Args:
        beam: Number of candidate nodes kept during a search. A wider beam improves recall but
            takes longer.
        skip_own: Exclude the indexed row with the same id as the query.
        block_size: Approximate number of queries that search a shard together. Does not affect
            the result.

    Returns:
        ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision distance.
    """
    if min(count, beam, block_size) < 1:
        raise ValueError("count, beam and block_size must be positive")
    valid_queries = materialize(
        _deduplicate_by_id(_filter_valid_vectors(queries)), "queries"
    )
    top_k = count + skip_own
    query_blocks = _assign_random_partitions(
        valid_queries, "block", block_size, "vec_id"
    )
    shards = _replicate_to_tiles(index.nodes, query_blocks, "block")
    blocks = _replicate_to_tiles(query_blocks, index.nodes, "shard").select(
        "tile", "vec_id", "vector"
    )
    options = {"count": top_k, "width": max(beam, top_k)}
    hits = map_cogroups(
        shards, blocks, "tile", graph.search_shard, _SEARCH_RESULT_SCHEMA, **options
    )
    top_hits = materialize(
        top_per_group(hits, ["query_id"], ["score", "first_id"], top_k), "nearest"
    )
    # Duplicate vectors tie on distance, so only their lowest top_k ids can appear in a result.
    lowest_ids = top_per_group(index.members, ["digest"], ["vec_id"], top_k).select(
        "digest", "vec_id"
    )
    matches = lookup_join(top_hits, lowest_ids, "digest")
    neighbours = matches.filter("vec_id <> query_id") if skip_own else matches
    ranked = top_per_group(neighbours, ["query_id"], ["score", "vec_id"], count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep valid rows and add each vector's ``dimension`` and 128-bit ``digest``."""
    hashes = (lpad(F.hex(xxhash64(lit(salt), "vector")), 16, "0") for salt in range(2))
    return (
        select_finite_vectors(vectors)
        .filter(isnotnull("vec_id") & exists("vector", lambda value: value != 0))
        .withColumns({"dimension": size("vector"), "digest": unhex(concat(*hashes))})
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return top_per_group(vectors, ["vec_id"], ["digest"], 1).drop("rank")


def _assign_random_partitions(
    df: DataFrame, partition_col: str, target_size: int, key: str = "digest"
) -> DataFrame:
    """Hash the rows of each dimension into partitions of about ``target_size`` rows.

    Adds the partition id as ``<partition_col>`` and the partition count as ``<partition_col>s``.
    """
    counts = df.groupBy("dimension").agg(
        ceil(F.count("*") / target_size).alias(f"{partition_col}s")
    )
    with_counts = lookup_join(
        df, materialize_or_inline(counts, "dimensions"), "dimension"
    )
    return with_counts.withColumn(
        partition_col, pmod(xxhash64(key), col(f"{partition_col}s"))
    )


def _replicate_to_tiles(
    df: DataFrame, other_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row for every partition of ``other_df`` with the same dimension.

    Adds ``tile``, the cogroup key that pairs a shard with a query block.
    """
    counts = materialize_or_inline(
        other_df.select("dimension", f"{partition_col}s").distinct(), "dimensions"
    )
    partition_ids = explode(sequence(lit(0), col(f"{partition_col}s") - 1))
    replicated = lookup_join(df, counts, "dimension").withColumn(
        partition_col, partition_ids
    )
    return replicated.withColumn("tile", xxhash64("dimension", "shard", "block"))
