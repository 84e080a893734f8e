"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from basketweave import SegmentSettings
from basketweave.jobs import feed
from basketweave.jobs.basket_table import BASKETS
from basketweave.operators.baskets import explode_profiles
from basketweave.operators.bundles import top_bundles
from basketweave.operators.segmentation import segment_customers
from basketweave.plans import ingest_sql, streams_sql
from basketweave.plans.inputs import (
    TIER,
    RetailWarehouse,
    materialize_baskets,
    with_text_items,
)
from basketweave.runtime import files
from basketweave.sources.table_store import TableStore
from basketweave.sources.tables import Warehouse
from basketweave.streaming import bundles, customers, sales
from basketweave.streaming.runner import apply_batch, start_stream
from tests import warehouses
from tests.support import assert_matches_sql, rows, stopping


@pytest.fixture
def retail(spark, odd):
    return RetailWarehouse(spark, odd)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


@pytest.fixture
def replay(spark, odd, store, tmp_path):
    """Stream a table in three random micro-batches, restarting just before the second commit."""

    def run(update, table_name="sales_fact"):
        table = pq.read_table(f"{odd}/{table_name}.parquet")
        order = random.Random(19).sample(range(len(table)), len(table))
        (tmp_path / f"{table_name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(order[part::3]),
                tmp_path / f"{table_name}.parquet/{part}.parquet",
            )
        source_df = Warehouse(spark, str(tmp_path)).stream(
            table_name, files_per_batch=1
        )
        with stopping(files, "append_entry", after=1):
            start_stream(source_df, store.root, update).awaitTermination()
        assert store.next_version() == 1
        start_stream(source_df, store.root, update).awaitTermination()
        assert store.next_version() == 3

    return run


def read_stored_baskets(store):
    return with_text_items(store.read(BASKETS).drop("added_lines"))


def test_ingest(replay, store, odd):
    replay(feed.add_feed, "sales_feed")
    assert_matches_sql(store.read(feed.FILES), odd, streams_sql.STREAM_SALES_INGEST)
    assert_matches_sql(feed.read_loaded_lines(store), odd, ingest_sql.LOAD_SALES_FILES)


def test_baskets(replay, store, retail, odd):
    replay(sales.make_basket_update(retail.catalog()))
    assert_matches_sql(
        read_stored_baskets(store), odd, streams_sql.STREAM_BASKET_MARGINS
    )


def test_weekly_counts(replay, store, retail, odd):
    dimensions = map(retail.table, ("products", "product_classes", "calendar_days"))
    replay(sales.make_weekly_count_update(*dimensions))
    counts_df = store.read(sales.WEEKLY_COUNTS)
    assert_matches_sql(counts_df, odd, streams_sql.STREAM_WEEKLY_SUBCATEGORY_COUNTS)


def test_profiles_and_assignments(replay, store, retail, odd):
    centroids = segment_customers(materialize_baskets(retail.baskets())).fit.centroids
    replay(customers.make_assignment_update(retail.catalog(), centroids))
    profiles_df = explode_profiles(store.read(customers.PROFILES))
    assert_matches_sql(profiles_df, odd, streams_sql.STREAM_CUSTOMER_PROFILES)
    assignments_df = store.read(customers.ASSIGNMENTS)
    assert_matches_sql(assignments_df, odd, streams_sql.STREAM_SEGMENT_ASSIGNMENT)


def test_bundle_values(replay, store, retail, odd):
    top_bundles_df = top_bundles(retail.tier_baskets(), TIER)
    replay(bundles.make_bundle_value_update(retail.catalog(), top_bundles_df, TIER))
    values_df = bundles.read_bundle_values(store, top_bundles_df, TIER).drop(
        "freq", "all_confidence"
    )
    assert_matches_sql(
        with_text_items(values_df), odd, streams_sql.STREAM_BUNDLE_VALUES
    )


def test_monthly_pairs(replay, store, retail, odd):
    replay(
        bundles.make_monthly_pair_update(
            retail.catalog(), retail.table("calendar_days")
        )
    )
    pairs_df = with_text_items(bundles.read_monthly_pairs(store))
    assert_matches_sql(pairs_df, odd, streams_sql.STREAM_MONTHLY_TOP_PAIRS)


def test_stream_with_trigger_interval_stays_active(store, retail, odd):
    update = sales.make_basket_update(retail.catalog())
    query = start_stream(
        retail.stream("sales_fact"), store.root, update, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        read_stored_baskets(store), odd, streams_sql.STREAM_BASKET_MARGINS
    )


def test_skips_duplicate_batch_and_rejects_out_of_sequence_batch(store, retail, odd):
    update = sales.make_basket_update(retail.catalog())
    lines_df = retail.table("sales_fact")
    apply_batch(store.root, update, lines_df, 0)
    apply_batch(store.root, update, lines_df, 0)
    assert_matches_sql(
        read_stored_baskets(store), odd, streams_sql.STREAM_BASKET_MARGINS
    )
    with pytest.raises(RuntimeError, match="at version 1, but its stream at batch 5"):
        apply_batch(store.root, update, lines_df, 5)


def purchases(spark, base_dir, day, products_by_customer):
    """Create a warehouse with one day of sales, where product n belongs to category n."""
    loaded_at = datetime(2024, 1, 1) + timedelta(day)
    lines = [
        (product_id, day, customer_id, 0, 1, 1.0, 1.0, 1.0, loaded_at)
        for customer_id, product_ids in enumerate(products_by_customer)
        for product_id in product_ids
    ]
    tables = {
        "sales_fact": lines,
        "price_list": [
            (product_id, str(product_id), None, None, None) for product_id in range(10)
        ],
        "calendar_days": [(day, loaded_at.date())],
    }
    (base_dir / str(day)).mkdir()
    return RetailWarehouse(spark, warehouses.write(base_dir / str(day), tables))


def test_ranking_is_cleared_when_pairs_fall_below_min_support(spark, store, tmp_path):
    for day, (products_by_customer, expected_count) in enumerate(
        [([[1, 2]], 1), ([[3]] * 50, 0)]
    ):
        warehouse = purchases(spark, tmp_path, day, products_by_customer)
        update = bundles.make_monthly_pair_update(
            warehouse.catalog(), warehouse.table("calendar_days")
        )
        apply_batch(store.root, update, warehouse.table("sales_fact"), day)
        assert bundles.read_monthly_pairs(store).count() == expected_count


def test_centroids_adapt_to_purchase_drift(spark, store, tmp_path):
    batches = {0: [], 10: [[1, 2], [8, 9]], 190: [[1, 3]]}
    for batch_id, (day, products_by_customer) in enumerate(batches.items()):
        warehouse = purchases(spark, tmp_path, day, products_by_customer)
        update = customers.make_centroid_update(
            warehouse.catalog(), SegmentSettings(2), half_life_days=90
        )
        apply_batch(store.root, update, warehouse.table("sales_fact"), batch_id)
    centroids_df = store.read(customers.CENTROIDS)
    assert dict(rows(centroids_df, "category_id", "weight")) == {
        1: 1,
        2: 0.2,
        3: 0.8,
        8: 1,
        9: 1,
    }
    segment_by_category = dict(rows(centroids_df, "category_id", "segment_id"))
    assert segment_by_category[2] == segment_by_category[3] != segment_by_category[8]


def test_small_first_batch_preserves_segment_count_and_total_evidence(
    spark, small, tmp_path
):
    retail = RetailWarehouse(spark, small)
    lines_df = retail.table("sales_fact")
    update = customers.make_centroid_update(retail.catalog())
    first_line = (
        retail.lines().filter("size(categories) > 0").orderBy("loaded_at").first()
    )
    is_first_basket = (col("customer_id") == first_line.customer_id) & (
        col("time_id") == first_line.time_id
    )
    is_early = col("loaded_at") < "2024-07-01"
    batch_filters = {
        "one": [lit(True)],
        "three": [is_first_basket, is_early, lit(True)],
    }
    evidence_totals = []
    for scenario, conditions in batch_filters.items():
        store = TableStore(spark, f"{tmp_path}/{scenario}")
        remaining_df = lines_df
        for batch_id, condition in enumerate(conditions):
            apply_batch(store.root, update, remaining_df.filter(condition), batch_id)
            remaining_df = remaining_df.filter(~condition.eqNullSafe(True))
        centroids_df = store.read(customers.CENTROIDS)
        assert set(rows(centroids_df, "segment_id")) == {(0,), (1,), (2,), (3,)}
        evidence_totals.append(
            dict(rows(centroids_df.groupBy("category_id").sum("evidence")))
        )
    assert evidence_totals[1] == pytest.approx(evidence_totals[0])
