"""Tests for batch jobs: output files, CLI options, idempotency and failure recovery."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from basketweave import BundleSettings, CatalogSettings, SegmentSettings, cli
from basketweave.jobs import catalog, feed, nightly, promotion, segments
from basketweave.jobs.basket_table import BASKETS, add_sales, store_baskets
from basketweave.jobs.screening import quarantine_unlisted
from basketweave.operators.baskets import UnlistedProductError, enrich_lines
from basketweave.operators.segmentation import (
    centroids_to_dataframe,
    customer_segments,
    segment_customers,
)
from basketweave.plans import catalog_sql, ingest, ingest_sql
from basketweave.plans.inputs import (
    RetailWarehouse,
    materialize_baskets,
    with_text_items,
)
from basketweave.runtime import files
from basketweave.sources import csv_files
from basketweave.sources.models import load_model, iter_saved_models
from basketweave.sources.table_store import Commit, TableStore
from tests import corner_shop
from tests.corner_shop import read_csv_lines
from tests.support import assert_matches_sql, assert_rows, rows, stopping

SETTINGS = (
    CatalogSettings(depth=1),
    SegmentSettings(segments=2),
    BundleSettings(min_support=0.4),
)
# One line without a customer ID, and two lines for a product missing from the product master.
UNMATCHED_SALES = "1,1,,0,1,2,1,1\n99,1,1,0,1,2,1,1\n99,1,,0,1,2,1,1\n"


@pytest.fixture
def retail(spark, odd):
    return RetailWarehouse(spark, odd)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/store")


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("undisturbed")
    raw = corner_shop.write(base_dir, UNMATCHED_SALES)
    return (
        base_dir / "out",
        promotion.run_pipeline(spark, raw, f"{base_dir}/out", *SETTINGS).report,
    )


@pytest.fixture
def undisturbed_report(undisturbed):
    return undisturbed[1]


def list_part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def options(**values: object) -> list[str]:
    return [f"--{name.replace('_', '-')}={value}" for name, value in values.items()]


def test_cli_runs_catalog_then_promotion_job(spark, tmp_path):
    raw = corner_shop.write(tmp_path)
    prepared_paths = {
        "catalog": tmp_path / "new/catalog",
        "dictionary": tmp_path / "new/dictionary",
    }
    command = ["catalog", *options(**raw._asdict(), **prepared_paths)]
    cli.main(command)
    cli.main([*command, "--depth=1", "--threshold=6", "--zero-index"])
    assert read_csv_lines(prepared_paths["dictionary"]) == [
        "category_id,category_name",
        *["0,Beer", "1,Bread", "2,Cheese", "3,Chips"],
    ]
    assert read_csv_lines(prepared_paths["catalog"])[1:3] == [
        "1,,2.00,0.80,0.20",
        "2,2,5.00,2.00,0.50",
    ]

    command = [
        "promotions",
        *options(sales=raw.sales, **prepared_paths, output=tmp_path / "out"),
    ]
    header = "segment_id,rank,items,category_names,freq,all_confidence,gross_margin"
    cli.main([*command, *options(segments=1, top_k=1)])
    assert read_csv_lines(tmp_path / "out/report") == [
        header,
        "0,1,0-3,Beer|Chips,4,1.0,19.2",
    ]
    segment_files = list_part_files(tmp_path / "out/segments")
    cli.main([*command, *options(segments=1, min_support=1)])
    assert list_part_files(tmp_path / "out/segments") == segment_files
    assert read_csv_lines(tmp_path / "out/report") == [header]


def test_cli_rejects_invalid_taxonomy_level_before_writing(tmp_path):
    path_args = options(
        **corner_shop.write(tmp_path)._asdict(), output=tmp_path / "out"
    )
    with pytest.raises(SystemExit, match="no taxonomy level"):
        cli.main(["run", *path_args, "--levels", "aisle"])
    assert not (tmp_path / "out").exists()


def test_cli_writes_analysis_result(spark, odd, tmp_path):
    cli.main(
        [
            "analysis",
            "catalog.unit_price_stats",
            *options(warehouse=odd, result=tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)), odd, catalog_sql.UNIT_PRICE_STATS
    )


def test_analysis_resumes_from_output_directory(spark, odd, tmp_path):
    cli.main(
        [
            "analysis",
            "ingest.basket_table_merge",
            *options(warehouse=odd, output=tmp_path),
        ]
    )
    rerun_df = ingest.basket_table_merge(spark, odd, str(tmp_path))
    assert_matches_sql(rerun_df, odd, ingest_sql.BASKET_TABLE_MERGE)


# Synthetic malformed records: a value of the wrong type, a truncated line, and decimal commas.
@pytest.mark.parametrize(
    ("line", "extra_column", "complaint"),
    [
        ("1,1,1,0,1,n/a,1,1", False, "store_sales must be a double"),
        ("2,1,1", False, "Malformed"),
        ("2,1,1", True, "Malformed"),
        ("3,1,1,0,1,2,50,1,20,1", False, "Malformed"),
        ("3,1,1,0,1,2,50,1,20,1", True, "Malformed"),
    ],
)
def test_malformed_sales_fail_both_jobs_and_preserve_outputs(
    spark, tmp_path, undisturbed, line, extra_column, complaint
):
    raw = corner_shop.write(tmp_path, f"{line}\n")
    output_dir = undisturbed[0]
    if extra_column:
        Path(raw.sales).write_text(
            Path(raw.sales).read_text().replace("\n", ",loaded_at\n")
        )
    prepared_paths = (
        f"{output_dir}/prepared/catalog",
        f"{output_dir}/prepared/dictionary",
    )
    files_before = list_part_files(output_dir)
    with pytest.raises(Exception, match=complaint):
        catalog.run_catalog_job(spark, raw, *prepared_paths)
    with pytest.raises(Exception, match=complaint):
        promotion.run_promotion_job(
            spark, promotion.PromotionFiles(raw.sales, *prepared_paths), str(output_dir)
        )
    assert list_part_files(output_dir) == files_before


def test_multiline_product_names_require_line_breaks_option(spark, tmp_path):
    raw = corner_shop.write(tmp_path)
    outputs = (f"{tmp_path}/catalog", f"{tmp_path}/dictionary")
    Path(raw.products).write_text(corner_shop.PRODUCTS.replace("Bread, ", "Bread\n"))
    with pytest.raises(Exception, match="Malformed"):
        catalog.run_catalog_job(spark, raw, *outputs)
    catalog.run_catalog_job(spark, raw, *outputs, CatalogSettings(line_breaks=True))
    assert len(read_csv_lines(tmp_path / "catalog")) == 7


def test_rejects_input_path_as_output(spark, tmp_path):
    raw = corner_shop.write(tmp_path)
    with pytest.raises(ValueError, match="a path of their own"):
        catalog.run_catalog_job(spark, raw, raw.sales, f"{tmp_path}/dictionary")


def test_interrupted_run_resumes_unless_input_changes(
    spark, tmp_path, undisturbed_report
):
    raw = corner_shop.write(tmp_path, UNMATCHED_SALES)
    output_dir = tmp_path / "out"
    with stopping(promotion, "value_segments"):
        promotion.run_pipeline(spark, raw, str(output_dir), *SETTINGS)
    completed_files = list_part_files(output_dir)
    (output_dir / "report").mkdir()
    (output_dir / "report/part-00000.csv").write_text("segment_id,ra")

    resumed = promotion.run_pipeline(spark, raw, str(output_dir), *SETTINGS)
    assert_rows(resumed.report, rows(undisturbed_report))
    assert resumed.set_aside == {"no_customer": 1, "unlisted_product": 2}
    assert completed_files < list_part_files(output_dir)

    recomputed = promotion.run_pipeline(
        spark, corner_shop.write(tmp_path), str(output_dir), *SETTINGS
    )
    assert recomputed.set_aside == {}
    assert not completed_files & list_part_files(output_dir)


def test_zero_index_changes_only_items_column(spark, tmp_path, undisturbed_report):
    raw = corner_shop.write(tmp_path, UNMATCHED_SALES)
    settings = CatalogSettings(depth=1, zero_index=True), *SETTINGS[1:]
    zero_indexed_df = promotion.run_pipeline(
        spark, raw, f"{tmp_path}/out", *settings
    ).report
    assert_rows(zero_indexed_df.drop("items"), rows(undisturbed_report.drop("items")))
    assert ("0-3", "Beer|Chips") in rows(zero_indexed_df, "items", "category_names")


def test_strict_mode_reports_unlisted_product_and_writes_nothing(spark, tmp_path):
    raw = corner_shop.write(tmp_path, UNMATCHED_SALES)
    inputs = promotion.PromotionFiles(
        raw.sales, f"{tmp_path}/catalog", f"{tmp_path}/dictionary"
    )
    catalog.run_catalog_job(spark, raw, inputs.catalog, inputs.dictionary)
    with pytest.raises(UnlistedProductError, match="product 99 "):
        promotion.run_promotion_job(spark, inputs, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_rejects_segment_table_with_duplicate_customers(spark, retail, tmp_path):
    regions_df = spark.sql(
        "FROM VALUES (7, 'north'), (7, 'south') AS t(customer_id, region)"
    )
    dictionary_df = retail.table("category_list")
    with pytest.raises(ValueError, match="customer 7 has several rows"):
        promotion.run_valuation_job(
            retail.baskets(), regions_df, "region", dictionary_df, str(tmp_path)
        )


def test_quarantined_and_valid_lines_reconcile_with_sales(spark, retail, tmp_path):
    sales_df = retail.table("sales_fact")
    catalog_df = retail.catalog()
    products_df = retail.table("products")
    quarantine_unlisted(sales_df, catalog_df, products_df, str(tmp_path))
    valid_df = enrich_lines(sales_df, catalog_df).select(sales_df.columns)
    assert rows(spark.read.parquet(str(tmp_path)).union(valid_df)) == rows(sales_df)
    with pytest.raises(UnlistedProductError, match="product 46 "):
        quarantine_unlisted(
            sales_df, catalog_df, products_df, str(tmp_path), strict=True
        )


def test_interrupted_fit_resumes_from_last_checkpoint(spark, retail, tmp_path):
    baskets_df = materialize_baskets(retail.baskets())
    path = str(tmp_path)
    expected = segment_customers(baskets_df)
    with stopping(segments, "save_model", after=3):
        segments.fit_segment_model(baskets_df, path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)

    resumed = segments.fit_segment_model(baskets_df, path)
    assert resumed.fit.trace[0].pass_no == 3
    model = load_model(spark, path)
    assert model.settings == SegmentSettings()
    assert_rows(
        centroids_to_dataframe(spark, model.centroids), expected.fit.centroids.entries()
    )
    assert rows(customer_segments(resumed.profiles, model.centroids)) == rows(
        resumed.segments
    )


def test_fit_restarts_when_baskets_or_settings_change(spark, retail, tmp_path):
    baskets_df = materialize_baskets(retail.baskets())
    path = str(tmp_path)
    subset_df = baskets_df.filter("time_id > 0")
    for df, seed in [(baskets_df, 1), (baskets_df, 1), (baskets_df, 2), (subset_df, 2)]:
        segments.fit_segment_model(df, path, SegmentSettings(passes=1, seed=seed))
    assert [model.passes for model in iter_saved_models(spark, path)] == [1, 0] * 3


def test_refresh_segments_is_idempotent(retail, store, tmp_path):
    baskets_df = materialize_baskets(retail.baskets())
    path = f"{tmp_path}/model"
    segments.publish_segments(baskets_df.filter("time_id < 100"), store, path)
    first_run_df = segments.refresh_segments(baskets_df, store, path)
    assert set(rows(first_run_df, "action")) == {("inserted",), ("moved",), ("kept",)}
    assert set(rows(segments.refresh_segments(baskets_df, store, path), "action")) == {
        ("kept",)
    }
    assert rows(store.read(segments.SEGMENTS)) == rows(
        first_run_df, "customer_id", "segment_id"
    )


def test_merge_labels_rerun_adds_no_ids(retail, store):
    catalog.store_catalog(store, retail.table("category_list"))
    first_run_df = catalog.merge_labels(store, retail.table("product_classes"))
    second_run_df = catalog.merge_labels(store, retail.table("product_classes"))
    assert ("new",) in set(rows(first_run_df, "status")) - set(
        rows(second_run_df, "status")
    )
    assert rows(store.read(catalog.DICTIONARY)) == rows(first_run_df.drop("status"))


def test_price_upsert_is_atomic_and_idempotent(retail, store):
    def collect_tables():
        return rows(store.read(catalog.DICTIONARY)), rows(
            store.read(catalog.PRICE_LIST)
        )

    catalog.store_catalog(
        store, retail.table("category_list"), retail.table("price_list")
    )
    before = collect_tables()
    with stopping(Commit, "upsert"):
        catalog.upsert_price_list(store, *retail.raw_tables())
    assert collect_tables() == before
    catalog.upsert_price_list(store, *retail.raw_tables())
    after = collect_tables()
    catalog.upsert_price_list(store, *retail.raw_tables())
    assert before != after == collect_tables()


def test_feed_loads_exactly_once_across_overlaps_failures_and_reruns(
    retail, store, odd
):
    feed_df = retail.table("sales_feed")
    catalog_df = retail.catalog()
    store_baskets(store, retail.table("sales_fact"), catalog_df)
    feed.merge_feed(store, feed_df.filter(col("line_no") % 2 == 0), catalog_df)
    with stopping(feed, "add_sales"):
        feed.merge_feed(store, feed_df, catalog_df)
    for _ in range(2):
        merged_df = with_text_items(feed.merge_feed(store, feed_df, catalog_df))
        assert_matches_sql(merged_df, odd, ingest_sql.BASKET_TABLE_MERGE)
    assert_matches_sql(feed.read_loaded_lines(store), odd, ingest_sql.LOAD_SALES_FILES)
    assert ("a.csv", 17, "missing_key", ",,,,,,,") in rows(store.read(feed.QUARANTINE))


def test_incremental_load_reads_only_affected_partitions(retail, store):
    sales_df = retail.table("sales_fact")
    catalog_df = retail.catalog()
    store_baskets(store, sales_df.filter("time_id <> 182"), catalog_df)
    # Corrupt all unaffected day partitions so that reading any of them fails.
    for path in list_part_files(Path(store.root, BASKETS.name)):
        if path.parent.name != "_part=26":
            path.write_text("")
    late_line_df = sales_df.filter(
        "time_id = 26 AND product_id = 6 AND customer_id > 0"
    ).limit(1)
    with store.commit() as commit:
        changes_df = add_sales(
            commit, sales_df.filter("time_id = 182").union(late_line_df), catalog_df
        )
        assert rows(changes_df.filter("before IS NOT NULL"), "time_id") == [(26,)]


def test_deduplicating_redelivered_file_reads_only_its_bucket(retail, store):
    feed_df = retail.table("sales_feed")
    feed.load_feed(store, feed_df)
    new_lines_df = feed.filter_new_lines(store, feed_df.filter("file_name = 'a.csv'"))

    def get_input_buckets(df):
        return {Path(path).parent.name for path in df.inputFiles() if "_part=" in path}

    assert new_lines_df.isEmpty()
    assert (
        len(get_input_buckets(new_lines_df))
        == 1
        < len(get_input_buckets(feed.read_loaded_lines(store)))
    )


def test_nightly_report_handles_partial_deliveries_failures_and_reruns(
    retail, store, odd
):
    feed_df = retail.table("sales_feed")
    catalog_df = retail.catalog()
    nightly.initialize_report(store, retail.table("sales_fact"), catalog_df)
    nightly.refresh_report(store, feed_df.filter("file_name <> 'c.csv'"), catalog_df)
    published_snapshot = store.snapshot()
    with stopping(nightly, "value_segments"):
        nightly.refresh_report(store, feed_df, catalog_df)
    assert store.snapshot() == published_snapshot
    for _ in range(2):
        nightly.refresh_report(store, feed_df, catalog_df)
    changes_df = with_text_items(nightly.report_changes(store))
    assert_matches_sql(changes_df, odd, ingest_sql.BUNDLE_REPORT_REFRESH)


def test_catalog_and_dictionary_stay_consistent_at_every_failure_point(spark, tmp_path):
    raw = corner_shop.write(tmp_path)
    paths = (f"{tmp_path}/a/catalog", f"{tmp_path}/b/dictionary")

    def publish(zero_index):
        catalog.run_catalog_job(
            spark, raw, *paths, CatalogSettings(depth=1, zero_index=zero_index)
        )

    def read_category_names():
        return rows(
            catalog.inspect_catalog(spark, *paths), "product_id", "category_names"
        )

    def read_min_id():
        return min(rows(csv_files.read_dictionary(spark, paths[1])))[0]

    publish(False)
    expected = read_category_names()
    visible_versions = []
    write_failures = [(csv_files, "write_csv", after) for after in (1, 2, 4, 0, 3)]
    for failure_point in [
        *write_failures,
        (files, "append_entry", 2),
        (files, "append_entry", 4),
    ]:
        previous_min_id = read_min_id()
        with stopping(*failure_point):
            publish(previous_min_id == 1)
        visible_versions.append("old" if read_min_id() == previous_min_id else "new")
        assert read_category_names() == expected
        with mock.patch.object(csv_files, "current_path", lambda _, path: path):
            assert read_category_names() in ([], expected)
    assert visible_versions == ["old", "new", "new", "old", "new", "old", "new"]
    publish(False)
    assert (
        read_csv_lines(Path(paths[1]))[1] == "1,Beer"
        and read_min_id() == 1
        and read_category_names() == expected
    )
