"""Incremental updates to the basket table, supporting late and out-of-order sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from basketweave.functions.itemsets import empty_id_set
from basketweave.functions.money import LIST_AMOUNT
from basketweave.operators.baskets import BASKET_KEY, sales_baskets
from basketweave.runtime.scratch import materialize
from basketweave.sources.table_store import Commit, Table, TableStore

_VALUE_COLUMNS = {
    "line_count": "bigint",
    "items": "array<bigint>",
    "margin": LIST_AMOUNT,
    # Number of lines added since the last full load.
    "added_lines": "bigint",
}

BASKETS = Table(
    "baskets",
    {**dict.fromkeys(BASKET_KEY, "bigint"), **_VALUE_COLUMNS},
    tuple(BASKET_KEY),
    partition_by="time_id",
)


def overwrite_baskets(commit: Commit, baskets: DataFrame) -> None:
    """Overwrite the basket table with the output of ``category_baskets``."""
    commit.replace(BASKETS, baskets.withColumn("added_lines", lit(0)))


def store_baskets(store: TableStore, sales: DataFrame, catalog: DataFrame) -> None:
    """Build the basket table from historical sales."""
    with store.commit() as commit:
        overwrite_baskets(commit, sales_baskets(sales, catalog))


def add_sales(commit: Commit, sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate new sales lines into baskets and upsert them into the basket table.

    The lines are read once, and only the affected day partitions of the basket table are scanned.

    Returns:
        The changed baskets, with any previous values in the ``before`` struct. The DataFrame is
        valid only until the commit ends.
    """
    incoming = materialize(sales_baskets(sales, catalog), "arrived-baskets")
    table_exists = commit.pending.has(BASKETS)
    existing = commit.pending.lookup(BASKETS, incoming.select(BASKET_KEY))
    before = existing.select(*BASKET_KEY, struct(*_VALUE_COLUMNS).alias("before"))
    merge_exprs = {
        "line_count": col("line_count") + zeroifnull("before.line_count"),
        "items": sort_array(
            array_union("items", coalesce("before.items", empty_id_set()))
        ),
        "margin": col("margin") + zeroifnull("before.margin"),
        "added_lines": col("line_count") + zeroifnull("before.added_lines"),
    }
    changes = incoming.join(before, BASKET_KEY, "left").withColumns(merge_exprs)
    changes = materialize(changes, "changed-baskets") if table_exists else changes
    commit.upsert(BASKETS, changes)
    return changes


def read_merged_baskets(store: TableStore) -> DataFrame:
    """Read the baskets with their ``action`` since the full load: kept, updated or inserted."""
    added_lines = col("added_lines")
    action = when(added_lines == 0, "kept").when(
        added_lines < col("line_count"), "updated"
    )
    return (
        store.read(BASKETS)
        .withColumn("action", action.otherwise("inserted"))
        .drop(added_lines)
    )


def to_signed_deltas(changes: DataFrame) -> DataFrame:
    """Return new basket values with ``sign`` 1 and previous ones with -1, for incremental sums."""
    after = changes.select(*BASKET_KEY, *_VALUE_COLUMNS, lit(1).alias("sign"))
    before = changes.filter(col("before").isNotNull()).select(
        *BASKET_KEY, "before.*", lit(-1)
    )
    return after.union(before)
