"""Incremental bundle updates that retract a changed basket's old version and add the new one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, isnull, struct

from basketweave.functions import money
from basketweave.jobs.basket_table import add_sales, to_signed_deltas
from basketweave.operators.baskets import with_dates
from basketweave.operators.bundles import rank_pairs
from basketweave.operators.counting import pair_counts, pair_statistics
from basketweave.operators.valuation import sum_allocated, pooled_allocations
from basketweave.settings import BundleSettings
from basketweave.sources.table_store import Commit, Table, TableStore
from basketweave.streaming.runner import Update

_MONTH = "month_start"

PAIR_COUNTS = Table(
    "pair_counts",
    {_MONTH: "date", "item_a": "bigint", "item_b": "bigint", "freq": "bigint"},
    key=(_MONTH, "item_a", "item_b"),
    partition_by=_MONTH,
)
RANKINGS = Table(
    "rankings",
    {
        _MONTH: "date",
        "pairs": "array<struct<rank:int, items:array<bigint>, freq:bigint, all_confidence:double>>",
    },
    key=(_MONTH,),
)


def _define_value_table(bundles: DataFrame, group_col: str) -> Table:
    # Store the exact margin per share so that retracting a basket leaves no rounding error.
    key = {group_col: dict(bundles.dtypes)[group_col], "rank": "int", "share": "double"}
    return Table(
        "values", {**key, "baskets": "bigint", "margin": money.LIST_AMOUNT}, tuple(key)
    )


def make_bundle_value_update(
    catalog: DataFrame, bundles: DataFrame, group_col: str
) -> Update:
    """Build an update that maintains the margins of fixed bundles; see ``read_bundle_values``."""
    table = _define_value_table(bundles, group_col)

    def update(commit: Commit, sales: DataFrame) -> None:
        deltas = to_signed_deltas(add_sales(commit, sales, catalog))
        signed_margins = deltas.withColumn("margin", col("sign") * col("margin"))
        value_deltas = (
            pooled_allocations(signed_margins, bundles, group_col, amounts=["sign"])
            .groupBy(*table.key)
            .agg(F.sum("sign").alias("baskets"), money.total("margin").alias("margin"))
        )
        commit.accumulate(table, value_deltas)

    return update


def read_bundle_values(
    store: TableStore, bundles: DataFrame, group_col: str
) -> DataFrame:
    """Return every bundle with its basket_count and gross_margin as of the latest batch."""
    totals = (
        store.read(_define_value_table(bundles, group_col))
        .groupBy(group_col, "rank")
        .agg(
            F.sum("baskets").alias("basket_count"),
            sum_allocated("margin").alias("gross_margin"),
        )
    )
    return bundles.join(totals, [group_col, "rank"], "left").fillna(
        0, ["basket_count", "gross_margin"]
    )


def make_monthly_pair_update(
    catalog: DataFrame, calendar: DataFrame, settings: BundleSettings = BundleSettings()
) -> Update:
    """Build an update that maintains each month's top category pairs; see ``read_monthly_pairs``.

    Pair counts are updated from the changed baskets alone, and only the affected months are
    re-ranked. Confidence is computed over all of a month's baskets.
    """

    def update(commit: Commit, sales: DataFrame) -> None:
        deltas = with_dates(
            to_signed_deltas(add_sales(commit, sales, catalog)), calendar
        )
        months = deltas.select(_MONTH).distinct()
        commit.upsert(
            PAIR_COUNTS,
            pair_counts(deltas, _MONTH)
            .union(commit.store.lookup(PAIR_COUNTS, months))
            .groupBy(*PAIR_COUNTS.key)
            .agg(F.sum("freq").alias("freq")),
        )
        counts = commit.written(PAIR_COUNTS)
        frequent = pair_statistics(counts, _MONTH, settings.min_support)
        pairs = collect_list(struct("rank", "items", "freq", "all_confidence")).alias(
            "pairs"
        )
        ranked = rank_pairs(frequent, _MONTH, settings.top_k).groupBy(_MONTH).agg(pairs)
        # Each month has one row with null items, so a month with no pairs gets its ranking cleared.
        affected_months = counts.filter(isnull("item_a")).select(_MONTH)
        commit.upsert(RANKINGS, affected_months.join(ranked, _MONTH, "left"))

    return update


def read_monthly_pairs(store: TableStore) -> DataFrame:
    """Return each month's ranked pairs as of the latest batch."""
    return store.read(RANKINGS).select(_MONTH, inline("pairs"))
