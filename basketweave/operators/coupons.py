"""Allocate limited coupons in parallel, with the same result as a sequential greedy pass.

Candidates share one priority order, and each belongs to a customer queue and a product queue. A
candidate is ``wanted`` if it ranks high enough that its customer is guaranteed to have capacity,
and ``offered`` if the same holds for its product. It is granted when both are true. It is rejected
when enough wanted candidates of its product, or offered candidates of its customer, precede it to
exhaust that capacity. Each iteration resolves all such candidates at once and advances the rest,
so the allocation converges in a few iterations.

An iteration shuffles the pending candidates once by customer and once by product. A queue that is
too long for one task is split into chunks, each of which needs only the preceding chunks' counts.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    lit,
    spark_partition_id,
    zeroifnull,
)

from basketweave.functions import money
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import keeps_only_result, materialize
from basketweave.runtime.sizing import get_shuffle_partitions

MAX_UNSPLIT_QUEUE_LENGTH = 100_000


def coupon_candidates(lines: DataFrame, buyers_per_coupon: int = 10) -> DataFrame:
    """Return the buyers of each profitable product, with a ``score`` and its ``coupon_limit``.

    The score is the unit margin times the number of days on which the customer bought the
    product; returns are ignored. The limit is the product's buyer count divided by
    ``buyers_per_coupon``, rounded up.

    Args:
        lines: Enriched sales lines of card holders.
    """
    candidates = materialize(
        lines.filter((col("unit_sales") > 0) & (money.unit_margin() > 0))
        .select(
            "customer_id", "product_id", "time_id", money.unit_margin().alias("margin")
        )
        .distinct()
        .groupBy("customer_id", "product_id")
        .agg(money.total("margin").alias("score")),
        "coupon-candidates",
    )
    limit = ceil(F.count("*") / buyers_per_coupon).alias("coupon_limit")
    limits = materialize(candidates.groupBy("product_id").agg(limit), "coupon-limits")
    return lookup_join(candidates, limits, "product_id")


@keeps_only_result
def allocate_coupons(
    candidates: DataFrame,
    per_customer: int = 3,
    whole_queue: int = MAX_UNSPLIT_QUEUE_LENGTH,
) -> DataFrame:
    """Return the candidates that are granted a coupon, with their ``rank`` per customer.

    This is equivalent to visiting candidates by descending score, then ascending customer and
    product id, and granting a coupon whenever neither the customer nor the product has reached
    its limit. Some coupons may remain unallocated.

    Args:
        whole_queue: Skew threshold. A queue is split if its length exceeds both this and the
            average number of candidates per shuffle partition. Does not affect the result.
    """
    initial_state = {
        "customer_id_room": lit(per_customer),
        "product_id_room": col("coupon_limit"),
        **dict.fromkeys(("wanted", "offered", "granted"), lit(False)),
    }
    max_length = max(
        whole_queue,
        candidates.count() // get_shuffle_partitions(candidates.sparkSession),
    )
    pending = _split_long_queues(candidates, "customer_id", max_length)
    pending = _split_long_queues(pending, "product_id", max_length).withColumns(
        initial_state
    )
    wanted = col("wanted")
    offered = col("offered")
    granted = col("granted")
    allocations = pending.limit(0)
    while not pending.filter(~granted).isEmpty():
        customer_pass = _advance_queues(pending, "customer_id", "offered", "wanted")
        if "product_id_piece" in customer_pass.columns:
            customer_pass = materialize(customer_pass, "queues")
        product_pass = _advance_queues(customer_pass, "product_id", "wanted", "offered")
        remaining = product_pass.filter(~granted).withColumn(
            "granted", wanted & offered
        )
        pending = materialize(remaining, "queues")
        allocations = allocations.unionByName(pending.filter(granted))
    ranked = top_per_group(
        allocations, ["customer_id"], _priority_order(), per_customer
    )
    return ranked.select("customer_id", "rank", "product_id", "score", "coupon_limit")


def _priority_order() -> list[Column]:
    return [desc("score"), asc("customer_id"), asc("product_id")]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _split_long_queues(candidates: DataFrame, key: str, max_length: int) -> DataFrame:
    """Range-partition all ``key`` queues longer than ``max_length`` together into even chunks.

    If any queue is split, this adds ``<key>_piece``, which is null for unsplit queues. There are
    fewer skewed keys than shuffle partitions, and fewer than twice as many chunks as partitions.
    """
    lengths = candidates.groupBy(key).count()
    skewed_keys = [
        row[0] for row in lengths.filter(col("count") > max_length).collect()
    ]
    if not skewed_keys:
        return candidates
    is_skewed = col(key).isin(skewed_keys).eqNullSafe(True)
    partitioned = candidates.filter(is_skewed).repartitionByRange(
        key, *_priority_order()
    )
    chunks = materialize(
        partitioned.withColumn(f"{key}_piece", spark_partition_id()), "queues"
    )
    return chunks.unionByName(candidates.filter(~is_skewed), allowMissingColumns=True)


def _advance_queues(
    pending: DataFrame, key: str, confirmed_col: str, output_col: str
) -> DataFrame:
    """Flag candidates with guaranteed capacity in their ``key`` queue and drop those with none.

    A candidate's capacity, ``<key>_room``, is the key's limit minus the coupons granted ahead of
    it. ``confirmed_col`` flags candidates with guaranteed capacity in their other queue, so each
    of them uses a slot in this one if available. The new flag is written to ``output_col``.
    """
    capacity = col(f"{key}_room")
    conditions = {
        "all_ahead": lit(True),
        "sure_ahead": col(confirmed_col),
        "granted_ahead": col("granted"),
    }
    updates = {
        output_col: col("all_ahead") < capacity,
        f"{key}_room": capacity - col("granted_ahead"),
    }
    with_counts = _count_preceding(pending, key, conditions)
    return (
        with_counts.filter(col("sure_ahead") < capacity)
        .withColumns(updates)
        .drop(*conditions)
    )


def _count_preceding(
    pending: DataFrame, key: str, conditions: dict[str, Column]
) -> DataFrame:
    """Add a column per named condition, counting the preceding matches in the ``key`` queue."""
    partition_cols = [name for name in (key, f"{key}_piece") if name in pending.columns]
    chunk_window = _preceding_rows(
        Window.partitionBy(partition_cols).orderBy(_priority_order())
    )
    counts = {
        name: count_if(cond).over(chunk_window) for name, cond in conditions.items()
    }
    if partition_cols == [key]:
        return pending.withColumns(counts)
    offset_window = _preceding_rows(Window.partitionBy(key).orderBy(partition_cols[1]))
    offsets = (
        pending.dropna(subset=partition_cols[1])
        .groupBy(partition_cols)
        .agg(*(count_if(cond).alias(name) for name, cond in conditions.items()))
        .select(
            *partition_cols,
            *(F.sum(name).over(offset_window).alias(name) for name in conditions),
        )
    )
    joined = pending.join(broadcast(offsets), partition_cols, "left")
    return joined.withColumns(
        {name: zeroifnull(name) + count for name, count in counts.items()}
    )
