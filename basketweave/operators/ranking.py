"""Ranks, row numbers and running totals that avoid shuffling a large group into a single task."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from basketweave.runtime.scratch import materialize

_MAX_MERGED_ROWS = 20_000


def top_per_group(
    table: DataFrame,
    by: list[str],
    order: list[Column | str],
    top: int,
    name: str = "rank",
) -> DataFrame:
    """Return the first ``top`` rows of each group, numbered from 1.

    Spark applies the limit in every partition before it shuffles, so groups may be of any size.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(order))
    return table.withColumn(name, row_number).filter(col(name) <= top)


def number_rows(
    table: DataFrame, order: list[str], name: str = "position"
) -> DataFrame:
    """Number all rows from 0 using a distributed sort. ``order`` must be a unique sort key."""
    sorted_df = materialize(
        table.repartitionByRange(*order)
        .sortWithinPartitions(order)
        .withColumns(
            {"_piece": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "sorted",
    )
    # IDs are consecutive within a partition, so one offset per partition closes the gaps.
    partition_stats = (
        sorted_df.groupBy("_piece").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    preceding_rows = 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    offset = get(lit(offsets), col("_piece"))
    return sorted_df.withColumn(name, col("_id") + offset).drop("_piece", "_id")


def top_n_rows(table: DataFrame, order: list[str], n: int) -> DataFrame:
    """Return the first ``n`` rows, for any size of ``n``. ``order`` must be a unique sort key.

    A small ``n`` merges the top rows of each partition. If the result would be too large for one
    task, rows are numbered with a distributed sort and filtered instead.
    """
    if n <= _MAX_MERGED_ROWS:
        return table.orderBy(order).limit(n)
    return number_rows(table, order, "_place").filter(col("_place") < n).drop("_place")


def with_exclusive_prefix_sum(
    table: DataFrame, order: list[str], value_col: str, name: str
) -> DataFrame:
    """Add the sum of an integer column over all preceding rows, using a distributed sort.

    ``order`` must be a unique sort key, and ``value_col`` must not contain nulls.
    """
    partitioned = table.repartitionByRange(*order).withColumn(
        "_piece", spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    sums = dict(materialized.groupBy("_piece").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (sums.get(i, 0) for i in range(max(sums, default=0))), initial=0
    )
    running_sum = F.sum(value_col).over(Window.partitionBy("_piece").orderBy(order))
    prefix_sum = get(lit(list(offsets)), col("_piece")) + running_sum - col(value_col)
    return materialized.withColumn(name, prefix_sum).drop("_piece")
