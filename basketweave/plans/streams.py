"""Streaming jobs that process all available files of a warehouse table and then stop.

With an ``output`` directory, each call processes only the files added since the previous call.
"""

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.itemsets import format_ids
from basketweave.jobs.basket_table import BASKETS
from basketweave.jobs.feed import FILES, add_feed
from basketweave.jobs.segments import fit_segment_model
from basketweave.operators.baskets import explode_profiles
from basketweave.operators.bundles import top_bundles
from basketweave.plans.inputs import (
    TIER,
    RetailWarehouse,
    materialize_baskets,
    with_text_items,
)
from basketweave.runtime.scratch import keeps_only_result
from basketweave.sources.models import load_model
from basketweave.sources.table_store import TableStore
from basketweave.sources.tables import write_table
from basketweave.streaming import bundles, customers, sales
from basketweave.streaming.runner import Update, start_stream


def _run_stream_to_completion(
    warehouse: RetailWarehouse,
    store: TableStore,
    update_fn: Update,
    table_name: str = "sales_fact",
) -> None:
    start_stream(warehouse.stream(table_name), store.root, update_fn).awaitTermination()


def stream_sales_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load or quarantine sales feed lines and return the control totals for each file."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("feed-stream")
    _run_stream_to_completion(warehouse, store, add_feed, "sales_feed")
    return store.read(FILES)


def stream_basket_margins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the basket table from the sales stream and return it with categories and margins."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("basket-stream")
    _run_stream_to_completion(
        warehouse, store, sales.make_basket_update(warehouse.catalog())
    )
    return with_text_items(store.read(BASKETS).drop("added_lines"))


def stream_weekly_subcategory_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total and late (over seven days) streamed lines per subcategory and sales week."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("weekly-count-stream")
    dimensions = map(warehouse.table, ("products", "product_classes", "calendar_days"))
    _run_stream_to_completion(
        warehouse, store, sales.make_weekly_count_update(*dimensions)
    )
    return store.read(sales.WEEKLY_COUNTS)


def stream_customer_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update customer profiles from the sales stream and return them."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("profile-stream")
    _run_stream_to_completion(
        warehouse, store, customers.make_profile_update(warehouse.catalog())
    )
    return explode_profiles(store.read(customers.PROFILES))


@keeps_only_result
def stream_segment_assignment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update customer segment assignments from the sales stream using saved centroids."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("assignment-stream")
    model_path = f"{store.root}/model"
    if store.is_new():
        fit_segment_model(materialize_baskets(warehouse.baskets()), model_path)
    centroids = load_model(spark, model_path).centroids
    _run_stream_to_completion(
        warehouse,
        store,
        customers.make_assignment_update(warehouse.catalog(), centroids),
    )
    return store.read(customers.ASSIGNMENTS)


@keeps_only_result
def stream_bundle_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the running basket count and gross margin of each tier's saved bundles."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("bundle-value-stream")
    bundle_path = f"{store.root}/bundles"
    if store.is_new():
        write_table(top_bundles(warehouse.tier_baskets(), TIER), bundle_path)
    saved_bundles = spark.read.parquet(bundle_path)
    _run_stream_to_completion(
        warehouse,
        store,
        bundles.make_bundle_value_update(warehouse.catalog(), saved_bundles, TIER),
    )
    bundle_values = bundles.read_bundle_values(store, saved_bundles, TIER)
    return bundle_values.select(
        TIER, "rank", format_ids("items"), "basket_count", "gross_margin"
    )


def stream_monthly_top_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each month's top eight category pairs by all-confidence from the sales stream."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("monthly-pair-stream")
    update_fn = bundles.make_monthly_pair_update(
        warehouse.catalog(), warehouse.table("calendar_days")
    )
    _run_stream_to_completion(warehouse, store, update_fn)
    return with_text_items(bundles.read_monthly_pairs(store))


def adaptive_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update segment centroids from streamed baskets; return weights and supporting statistics."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("centroid-stream")
    _run_stream_to_completion(
        warehouse, store, customers.make_centroid_update(warehouse.catalog())
    )
    return store.read(customers.CENTROIDS).drop("as_of")
