"""DataFrame and Column helpers shared by the operators."""

from collections.abc import Callable, Sequence
from functools import partial
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    forall,
    lit,
    log2,
    transform,
)

from basketweave.llm.kernels import arrays

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *extra_cols
    )


def select_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and the embedding as ``vector``, keeping only all-finite vectors."""
    df = vectors.select(col("vec_id").cast("bigint"), col("embedding").alias("vector"))
    return df.filter(forall("vector", lambda value: F.abs(value) < inf))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def map_slices(
    table: DataFrame,
    kernel: Callable,
    schema: str,
    column: str = "text",
    **options: object,
) -> DataFrame:
    """Run ``kernel(rows, **options)`` on Arrow batch slices bounded by the size of ``column``."""
    map_func = partial(
        arrays.on_slices, kernel=partial(kernel, **options), column=column
    )
    return table.mapInArrow(map_func, schema)


def map_groups(
    table: DataFrame,
    keys: list[str],
    kernel: Callable,
    schema: str,
    order: Sequence[Column | str] = (),
    **options: object,
) -> DataFrame:
    """Run ``kernel(rows, **options)`` on sorted batches of complete groups.

    This avoids the per-group round trip of ``applyInArrow``. The keys must be non-null integers,
    and the caller must bound the group size.
    """
    map_func = partial(
        arrays.on_whole_groups, kernel=partial(kernel, **options), keys=keys
    )
    return (
        table.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(map_func, schema)
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    kernel: Callable,
    schema: str,
    **options: object,
) -> DataFrame:
    """Run ``kernel(left_rows, right_rows, **options)`` for each key in either DataFrame.

    The caller must bound the group size. Both inputs may derive from the same DataFrame.
    """
    groups = [df.toDF(*df.columns).groupBy(key) for df in (left, right)]
    return (
        groups[0]
        .cogroup(groups[1])
        .applyInArrow(lambda a, b: kernel(a, b, **options), schema)
    )


def most_frequent_filter(table: DataFrame, count_col: str, limit: int) -> Column:
    """Build a predicate that selects at most ``limit`` rows with the highest counts.

    The cutoff comes from a histogram of a few hundred bins, which avoids sorting the table or
    collecting its rows in a single task.
    """
    log_bin = floor(4 * log2(count_col))
    for bin_id, n_rows in sorted(
        table.groupBy(log_bin).count().collect(), reverse=True
    ):
        limit -= n_rows
        if limit < 0:
            return log_bin > bin_id
    return lit(True)
