"""Approximate nearest neighbour search over all customer profiles.

Profiles are sorted into several locality-sensitive orderings, and each ordering is split into
equal-sized blocks. Exact similarities are computed between customers in the same block. The number
of orderings grows logarithmically with the number of customers. Blocks are assigned by row
position, so their size stays bounded no matter how many profiles are identical.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, size

from basketweave.kernels.neighbours import find_block_neighbours, sort_keys
from basketweave.operators.ranking import number_rows
from basketweave.operators.vectors import best_matches, select_vector_columns
from basketweave.runtime.scratch import materialize
from basketweave.runtime.sizing import get_shuffle_partitions, estimate_partition_count


def approx_similar_customers(
    profiles: DataFrame,
    top: int = 5,
    effort: float = 0.3,
    block_size: int = 512,
    seed: int = 42,
) -> DataFrame:
    """Find each customer's ``top`` approximate neighbours, with their exact Tanimoto similarity.

    Customers with an empty profile are excluded. The number of orderings is about ``effort`` times
    log2 of the customer count. Increasing ``effort`` or ``block_size`` improves recall.
    """
    if block_size <= top or effort <= 0:
        raise ValueError("block_size must be larger than top, and effort positive")
    vectors = select_vector_columns(profiles, ["customer_id"]).filter(size("items") > 0)
    vectors = materialize(vectors, "profiles")
    num_customers = vectors.count()
    num_blocks = max(1, num_customers // block_size)
    num_orderings = math.ceil(effort * math.log2(num_customers + 2))
    keys = vectors.mapInArrow(
        lambda batches: sort_keys(batches, "customer_id", num_orderings, seed),
        "customer_id bigint, order_no bigint, sort_key bigint",
    )
    # Any remaining rows go into the last block of each ordering.
    offset = col("position") - col("order_no") * num_customers
    block_id = least(floor(offset / block_size), lit(num_blocks - 1))
    numbered = number_rows(
        materialize(keys, "sort-keys"), ["order_no", "sort_key", "customer_id"]
    )

    def search_block(block: pa.Table) -> pa.Table:
        return find_block_neighbours(block, "customer_id", top)

    # Scale the partition count, since all profiles are replicated once per ordering.
    num_partitions = max(
        get_shuffle_partitions(profiles.sparkSession),
        num_orderings * estimate_partition_count(vectors) // 2,
    )
    candidates = (
        numbered.select("customer_id", "order_no", block_id.alias("block"))
        .repartition(num_partitions, "customer_id")
        .join(vectors.repartition(num_partitions, "customer_id"), "customer_id")
        .repartition(num_partitions, "order_no", "block")
        .groupBy("order_no", "block")
        .applyInArrow(
            search_block, "customer_id bigint, target_id bigint, similarity double"
        )
        .repartition(num_partitions, "customer_id")
        .groupBy("customer_id", "target_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return best_matches(candidates, ["customer_id"], top).select(
        "customer_id", "rank", col("target_id").alias("neighbour_id"), "similarity"
    )
