"""Fact-to-dimension joins that handle key skew."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping_id,
    lit,
    sequence,
    spark_partition_id,
)

from basketweave.runtime.sizing import (
    can_broadcast,
    get_shuffle_partitions,
    estimate_partition_count,
)

_SKEW_SAMPLE_FRACTION = 0.01


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a fact table with arbitrarily skewed join keys to a dimension.

    Broadcasts the dimension if it is within the session's broadcast threshold, and otherwise falls
    back to ``salted_join``.

    Args:
        how: ``"inner"``, ``"left"``, ``"semi"`` or ``"anti"``.
    """
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), on, how)
    return salted_join(facts, dimension, on, how)


def salted_join(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, but always sort-merge, for a dimension that grows with the facts.

    Hot keys are salted to spread their fact rows over several tasks, and their dimension rows are
    replicated for each salt value. If the fact table is too large for the session's shuffle
    partitions, the partition count is increased.
    """
    keys = [on] if isinstance(on, str) else on
    width = max(
        get_shuffle_partitions(facts.sparkSession), estimate_partition_count(facts)
    )
    return _join_with_salt(_merge_join, facts, dimension, keys, how, width)


def catalog_join(sales: DataFrame, catalog: DataFrame, how: str = "inner") -> DataFrame:
    """Like ``lookup_join``, for sales lines and a catalog with one row per product_id.

    Above the broadcast threshold, uses a shuffle hash join: each task holds only its partition of
    the catalog and streams the sales lines without sorting. Hot products are salted.
    """
    if width := _hash_join_partition_count(sales, catalog):
        return _join_with_salt(_hash_join, sales, catalog, ["product_id"], how, width)
    return lookup_join(sales, catalog, "product_id", how)


def spread_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Like ``lookup_join``, for a join key that is never skewed, such as a basket's customer.

    Skips skew sampling, so it triggers no Spark job. Larger inputs get more partitions, not larger
    ones. Each task holds only its partition of the dimension and streams the facts without sorting.
    """
    if width := _hash_join_partition_count(facts, dimension):
        return _hash_join(facts, dimension, [key], how, width)
    return facts.join(dimension, key, how)


def _join_with_salt(
    join_fn: Callable[..., DataFrame],
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    width: int,
) -> DataFrame:
    hot_keys = _find_hot_keys(facts, keys, width)
    if hot_keys.isEmpty():
        return join_fn(facts, dimension, keys, how, width)
    num_salts = coalesce("_spread", lit(1))
    # Salting by partition ID splits even identical rows, and is stable across task retries.
    salted_facts = facts.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated_dim = dimension.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_fn(salted_facts, replicated_dim, [*keys, "_salt"], how, width).drop(
        "_spread", "_salt"
    )


def _hash_join_partition_count(facts: DataFrame, dimension: DataFrame) -> int:
    """Return the partition count for a shuffle hash join.

    Returns 0 if a broadcast or a single partition is enough, or if either input size is unknown.
    """
    if can_broadcast(dimension):
        return 0
    partition_counts = [
        estimate_partition_count(facts),
        estimate_partition_count(dimension),
    ]
    if not all(partition_counts) or max(partition_counts) == 1:
        return 0
    return max(*partition_counts, facts.sparkSession.sparkContext.defaultParallelism)


def _hash_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str, width: int
) -> DataFrame:
    # Without an explicit count, Spark coalesces partitions by their much smaller compressed size.
    facts = facts.repartition(width, *keys)
    dimension = dimension.repartition(width, *keys)
    return facts.join(dimension.hint("shuffle_hash"), keys, how)


def _merge_join(
    facts: DataFrame, dimension: DataFrame, keys: list[str], how: str, width: int
) -> DataFrame:
    if width > get_shuffle_partitions(facts.sparkSession):
        facts = facts.repartition(width, *keys)
        dimension = dimension.repartition(width, *keys)
    return facts.join(dimension.hint("merge"), keys, how)


def _find_hot_keys(facts: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Return the hot keys and the number of salt values each needs, estimated from a sample.

    A key is hot if it would fill over half of one of ``width`` partitions, so there are at most
    ``2 * width`` hot keys. The sample only affects partitioning, so an unrepresentative one hurts
    performance but never changes the result.
    """
    spark = facts.sparkSession
    half_partitions = 2 * width
    top_key_counts = (
        facts.select(keys)
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(count("*").alias("_rows"), grouping_id().alias("_is_total"))
        .orderBy(desc("_is_total"), desc("_rows"))
        .limit(1 + half_partitions)
        .toArrow()
    )
    sample_size = max(top_key_counts["_rows"].to_pylist(), default=1)
    num_salts = ceil(col("_rows") * half_partitions / sample_size).cast("int")
    hot_keys = spark.createDataFrame(top_key_counts).filter(
        (col("_is_total") == 0) & (num_salts > 1)
    )
    return hot_keys.select(*keys, num_salts.alias("_spread"))
