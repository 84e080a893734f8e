"""Nightly refresh of the bundle report from the sales feed, without refitting the model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, when

from basketweave.jobs.basket_table import BASKETS, add_sales, overwrite_baskets
from basketweave.jobs.feed import add_feed
from basketweave.jobs.segments import SEGMENTS, fit_segment_model
from basketweave.operators.baskets import customer_profiles, sales_baskets
from basketweave.operators.segmentation import customer_segments
from basketweave.operators.valuation import value_segments
from basketweave.runtime.scratch import materialize
from basketweave.settings import BundleSettings, SegmentSettings
from basketweave.sources.models import load_model
from basketweave.sources.table_store import Table, TableStore

_BUNDLE = {"segment_id": "int", "items": "array<bigint>"}
_FIGURES = {"rank": "int", "freq": "bigint", "gross_margin": "double"}

REPORT = Table("report", _BUNDLE | _FIGURES)
FITTED_REPORT = Table("fitted_report", _BUNDLE | _FIGURES)


def initialize_report(
    store: TableStore,
    sales: DataFrame,
    catalog: DataFrame,
    segment_settings: SegmentSettings = SegmentSettings(),
    bundle_settings: BundleSettings = BundleSettings(),
) -> None:
    """Fit the model on historical sales and store the baskets, centroids, segments and report."""
    with store.commit() as commit:
        baskets = materialize(sales_baskets(sales, catalog), "baskets")
        overwrite_baskets(commit, baskets)
        fit_result = fit_segment_model(baskets, f"{store.root}/model", segment_settings)
        commit.replace(SEGMENTS, fit_result.segments)
        segments = commit.written(SEGMENTS)
        commit.replace(
            REPORT, value_segments(baskets, segments, "segment_id", bundle_settings)
        )
        commit.replace(FITTED_REPORT, commit.written(REPORT))


def refresh_report(
    store: TableStore,
    feed: DataFrame,
    catalog: DataFrame,
    settings: BundleSettings = BundleSettings(),
) -> None:
    """Merge feed lines into the basket table, reassign affected customers and rebuild the report.

    All tables are updated in a single commit, so an interrupted run leaves the previous report
    readable and no line is added twice. If no baskets change, no stored baskets are read.
    """
    with store.commit() as commit:
        changes = add_sales(commit, add_feed(commit, feed), catalog)
        if changes.isEmpty():
            return
        baskets = commit.pending.read(BASKETS)
        profiles = customer_profiles(baskets.join(changes, "customer_id", "semi"))
        centroids = load_model(store.spark, f"{store.root}/model").centroids
        commit.upsert(SEGMENTS, customer_segments(profiles, centroids))
        segments = commit.pending.read(SEGMENTS)
        commit.replace(
            REPORT, value_segments(baskets, segments, "segment_id", settings)
        )


def report_changes(store: TableStore) -> DataFrame:
    """Return each bundle's fit-time and current metrics and ``status``: entered, dropped or kept."""
    snapshot = store.snapshot()
    baseline = snapshot.read(FITTED_REPORT).withColumnsRenamed(
        {name: f"old_{name}" for name in _FIGURES}
    )
    status = when(isnull("old_rank"), "entered").when(isnull("rank"), "dropped")
    metric_cols = [prefix + name for name in _FIGURES for prefix in ("old_", "")]
    joined = baseline.join(snapshot.read(REPORT), [*_BUNDLE], "full")
    return joined.select(
        *_BUNDLE, status.otherwise("kept").alias("status"), *metric_cols
    )
