"""Arithmetic on DataFrames of sparse category vectors.

A DataFrame is either in *long* format, with key columns, ``category_id`` and ``weight``, or in
*packed* format, with key columns and the parallel arrays ``items`` and ``weights``. A packed
DataFrame without ``weights``, such as the basket table, holds binary vectors. Only the packed
format can represent a zero vector.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketweave.kernels.dense import to_matrix
from basketweave.kernels.similarity import TIE_DECIMALS, top_matches
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import materialize

# Maximum number of vectors to broadcast, and the block size for each side of a block join.
BLOCK_VECTORS = 10_000

MATCH_COLUMNS = "rank int, target_id bigint, dot_product double, similarity double"


def extend_schema(df: DataFrame, keep: list[str], extra_ddl: str) -> StructType:
    """Build a schema from the ``keep`` columns of ``df``, followed by the ``extra_ddl`` fields."""
    return StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(extra_ddl)]
    )


def unpack_vectors(
    packed: DataFrame, keys: list[str], count_rows: bool = False
) -> DataFrame:
    """Explode packed vectors into long format.

    Args:
        count_rows: Append an entry with a null category and weight 1 to each vector, so that
            summing the vectors also counts them.
    """
    items = (
        array_append("items", lit(None).cast("bigint")) if count_rows else col("items")
    )
    weight = get("weights", col("_place")) if "weights" in packed.columns else lit(None)
    entries = packed.select("*", posexplode(items).alias("_place", "category_id"))
    return entries.select(
        *keys, "category_id", coalesce(weight, lit(1.0)).alias("weight")
    )


def pack_vectors(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Convert long-format vectors to packed format. A null category represents a zero vector."""
    entry = when(col("category_id").isNotNull(), struct("category_id", "weight"))
    entries = sort_array(collect_list(entry))
    return vectors.groupBy(keys).agg(
        entries["category_id"].alias("items"), entries["weight"].alias("weights")
    )


def sum_vectors(vectors: DataFrame, group_keys: list[str]) -> DataFrame:
    """Sum long-format vectors element-wise within each group."""
    return vectors.groupBy(*group_keys, "category_id").agg(
        F.sum("weight").alias("weight")
    )


def scale_vectors(
    vectors: DataFrame, divisors: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Divide each long-format vector by its ``divisor``. A zero divisor gives null weights."""
    scaled = vectors.join(divisors, join_keys).withColumn(
        "weight", try_divide("weight", "divisor")
    )
    return scaled.drop("divisor")


def dot_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute pairwise ``dot_product`` and ``shared_categories`` for two long-format DataFrames.

    Pairs with no category in common are omitted. The two sides must use different key column names.
    """
    keys = [
        name
        for name in left.columns + right.columns
        if name not in ("category_id", "weight")
    ]
    return (
        lookup_join(
            left, right.withColumnRenamed("weight", "other_weight"), "category_id"
        )
        .groupBy(keys)
        .agg(
            count("*").cast("int").alias("shared_categories"),
            F.sum(col("weight") * col("other_weight")).alias("dot_product"),
        )
    )


def select_vector_columns(packed: DataFrame, keep: list[str]) -> DataFrame:
    """Select only the vector columns and the pass-through columns in ``keep``."""
    selected_columns = {*keep, "items", "weights"}
    return packed.select([name for name in packed.columns if name in selected_columns])


def best_matches(matches: DataFrame, keys: list[str], top: int) -> DataFrame:
    """Keep the ``top`` matches per vector, ranked by rounded similarity, then target id."""
    rounded = rint(col("similarity") * 10.0**TIE_DECIMALS)
    return top_per_group(matches, keys, [rounded.desc(), "target_id"], top)


def tanimoto_join(
    vectors: DataFrame,
    targets: DataFrame,
    keys: list[str],
    top: int,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Find the ``top`` most similar targets for each packed vector, using exact search.

    Similarity is ``a.b / (a.a + b.b - a.b)``, which is the Jaccard index for binary vectors.
    Targets with no overlap score 0 and are still ranked. Up to ``block_vectors`` targets are
    broadcast to avoid a shuffle; larger target sets use a block nested loop join.

    Args:
        targets: Packed vectors with a numeric ``target_id``.
        keys: The key columns of ``vectors``.

    Returns:
        The key columns plus rank, target_id, dot_product and similarity.
    """
    targets = materialize(select_vector_columns(targets, ["target_id"]), "targets")
    vectors = select_vector_columns(vectors, keys)
    target_count = targets.count()
    if target_count > block_vectors:
        num_target_blocks = math.ceil(target_count / block_vectors)
        return _block_nested_loop_join(
            vectors, targets, keys, top, num_target_blocks, block_vectors
        )
    matrix = to_matrix(targets.toArrow(), "target_id")
    return vectors.mapInArrow(
        lambda batches: top_matches(batches, matrix, keys, top),
        extend_schema(vectors, keys, MATCH_COLUMNS),
    )


def _block_nested_loop_join(
    vectors: DataFrame,
    targets: DataFrame,
    keys: list[str],
    top: int,
    num_target_blocks: int,
    block_size: int,
) -> DataFrame:
    """Compare every vector block with every target block, then merge the per-block top matches."""
    vectors = materialize(vectors, "vectors")
    num_vector_blocks = max(1, math.ceil(vectors.count() / block_size))
    schema = extend_schema(vectors, keys, MATCH_COLUMNS)
    empty_result = to_arrow_schema(schema).empty_table()

    def match_blocks(vector_block: pa.Table, target_block: pa.Table) -> pa.Table:
        matrix = to_matrix(target_block, "target_id")
        match_batches = list(top_matches(vector_block.to_batches(), matrix, keys, top))
        return pa.Table.from_batches(match_batches) if match_batches else empty_result

    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    block_keys = ["_row", "_column"]
    vector_block_id = pmod(F.hash(*keys), num_vector_blocks)
    target_block_id = pmod(F.hash("target_id"), num_target_blocks)
    left = vectors.withColumns(
        {"_row": vector_block_id, "_column": explode_block_ids(num_target_blocks)}
    )
    right = targets.withColumns(
        {"_row": explode_block_ids(num_vector_blocks), "_column": target_block_id}
    )
    matches = (
        left.groupBy(block_keys)
        .cogroup(right.groupBy(block_keys))
        .applyInArrow(match_blocks, schema)
    )
    return best_matches(matches, keys, top)
