"""Tests for each pipeline step, from raw files to bundle valuation, against hand-computed values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from basketweave import BundleSettings, CatalogSettings, SegmentSettings
from basketweave.operators import (
    counting,
    itemsets,
    rules,
    segmentation,
    taxonomy,
    valuation,
)
from basketweave.operators.baskets import sales_baskets, segment_baskets
from basketweave.operators.catalog import prepare_catalog
from basketweave.runtime.scratch import materialize
from basketweave.sources.csv_files import (
    decode_catalog,
    encode_catalog,
    read_retail_csv,
)
from tests import corner_shop
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    csv_paths = corner_shop.write(tmp_path_factory.mktemp("shop"))
    return [
        read_retail_csv(spark, path, name) for name, path in csv_paths._asdict().items()
    ]


@pytest.fixture(scope="module")
def baskets(tables):
    catalog_df, _ = prepare_catalog(*tables, CatalogSettings(depth=1))
    return materialize(
        sales_baskets(tables[2], decode_catalog(encode_catalog(catalog_df))), "baskets"
    )


@pytest.fixture(scope="module")
def seeds(baskets):
    seed_baskets_df = baskets.filter("time_id = 1 AND customer_id IN (1, 3)")
    return seed_baskets_df.withColumn(
        "segment_id", (col("customer_id") == 3).cast("int")
    )


@pytest.fixture(scope="module")
def fitted(baskets, seeds):
    return segmentation.segment_customers(baskets, SegmentSettings(passes=2), seeds)


def test_catalog_uses_median_prices_and_excludes_unsold_products(tables):
    catalog_df, dictionary_df = prepare_catalog(*tables)
    assert dictionary_df.count() == 12
    assert rows(catalog_df) == [
        (1, [8, 9, 10], 2.0, 0.8, 0.2),
        (2, [6, 8, 9], 5.0, 2.0, 0.5),
        (3, [2, 5], 3.0, 1.0, 0.25),
        (4, [1, 3, 4], 4.0, 2.0, 0.5),
        (5, [7, 11, 12], 2.0, 1.0, 0.25),
        (6, [8, 9, 10], 3.0, 2.0, 0.5),
    ]


@pytest.mark.parametrize(
    ("settings", "milk", "bread"),
    [
        (CatalogSettings(depth=1), [5], [2]),
        (CatalogSettings(depth=1, zero_index=True), [4], [1]),
        (CatalogSettings(levels=("product_family", "aisle")), [2], [2]),
        (CatalogSettings(threshold=7), [8, 9, 10], [2, 5]),
        (CatalogSettings(threshold=6), [8, 9], [2, 5]),
        (CatalogSettings(threshold=6, skip_filtered=True), [], [2, 5]),
        (CatalogSettings(levels=("product_category",), threshold=4), [2], []),
    ],
)
def test_catalog_options(tables, settings, milk, bread):
    categories_by_product = dict(
        rows(prepare_catalog(*tables, settings).catalog, "product_id", "categories")
    )
    assert len(categories_by_product) == 6
    assert (categories_by_product[1], categories_by_product[3]) == (milk, bread)


def test_frequency_report_is_sorted_ascending(tables):
    classes_df, products_df, sales_df = tables
    report = taxonomy.subcategory_frequency(sales_df, products_df, classes_df).collect()
    assert report == [
        ("Cheese", 2),
        ("Bread", 4),
        ("Chips", 4),
        ("Beer", 5),
        ("Milk", 6),
    ]


def test_basket_margins(baskets):
    margins = [
        row.margin for row in baskets.orderBy("customer_id", "time_id").collect()
    ]
    assert margins == [Decimal(text) for text in "7.4 5.2 9.2 1.2 3 5 2 5 6.2".split()]


def test_initial_centroids(baskets, seeds):
    centroids = segmentation.initialize_fit(baskets, SegmentSettings(), seeds).centroids
    assert centroids.weights.tolist() == [
        [0, 3 / 4, 1 / 2, 0, 1],
        [1, 1 / 5, 0, 4 / 5, 1 / 5],
    ]


def test_final_centroids_and_segments(fitted):
    first_centroid, second_centroid = fitted.fit.centroids.weights.tolist()
    assert first_centroid == pytest.approx([1 / 5, 4 / 5, 1 / 2, 1 / 5, 1])
    assert second_centroid == pytest.approx([1, 1 / 4, 0, 3 / 4, 1 / 4])
    assert rows(fitted.segments, "customer_id", "segment_id") == [
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    ]


def test_association_rules_with_zero_min_support(baskets, fitted):
    segment_col = "segment_id"
    population_df = counting.rule_baskets(
        segment_baskets(baskets, fitted.segments, segment_col), segment_col, 0.4
    )
    population_df = materialize(population_df, "baskets")
    all_itemsets_df = itemsets.frequent_itemsets(
        population_df, segment_col, min_support=0
    )
    rules_df = rules.association_rules(all_itemsets_df, population_df, segment_col)
    assert rows(rules_df.groupBy(segment_col).count()) == [(0, 9), (1, 28)]


def test_bundle_values(baskets, fitted):
    settings = BundleSettings(min_support=0.4)
    assert_rows(
        valuation.value_segments(baskets, fitted.segments, "segment_id", settings),
        [
            (0, 1, [2, 5], 3, 1.0, 254 / 15),
            (0, 2, [2, 3], 2, 2 / 3, 166 / 45),
            (0, 3, [3, 5], 2, 2 / 3, 166 / 45),
            (0, 4, [2, 3, 5], 2, 2 / 3, 166 / 45),
            (1, 1, [1, 4], 3, 1.0, 96 / 5),
        ],
    )


def test_bundle_values_within_own_segment(baskets, fitted):
    settings = BundleSettings(min_support=0.4, population="segment", scope="own")
    assert_rows(
        valuation.value_segments(baskets, fitted.segments, "segment_id", settings),
        [
            (0, 1, [2, 5], 3, 3 / 4, 161 / 15),
            (0, 2, [2, 3], 2, 2 / 3, 166 / 45),
            (0, 3, [3, 5], 2, 1 / 2, 166 / 45),
            (0, 4, [2, 3, 5], 2, 1 / 2, 166 / 45),
            (1, 1, [1, 4], 3, 3 / 4, 81 / 5),
        ],
    )
