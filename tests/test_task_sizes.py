"""More input means more tasks, not larger ones, however few shuffle partitions a session has."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from basketweave.learning import newcomers
from basketweave.operators import baskets, neighbours
from basketweave.operators.joins import salted_join
from basketweave.plans import predictions, segments, similarity
from basketweave.runtime import scratch, sizing
from basketweave.runtime.scratch import materialize
from basketweave.sources.csv_files import encode_catalog
from basketweave.sources.schemas import PRICES
from basketweave.sources.table_store import TableStore
from basketweave.streaming import customers
from tests.support import rows


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 4_000)
    configure("spark.sql.shuffle.partitions", "2")


@pytest.fixture(scope="module")
def sales(spark):
    """6,000 customers with two baskets of two lines each."""
    lines = spark.range(24_000, numPartitions=2).selectExpr(
        "xxhash64(id % 6000) AS customer_id",
        "id DIV 12000 AS time_id",
        "pmod(xxhash64(id), 500) AS product_id",
        "2D AS unit_sales",
    )
    return materialize(lines, "sales")


@pytest.fixture(scope="module")
def catalog(spark):
    products = spark.range(500, numPartitions=1).select(
        col("id").alias("product_id"),
        expr("array(id % 7, 7 + id % 11)").alias("categories"),
        *[lit(1).cast("decimal(9, 2)").alias(name) for name in PRICES],
    )
    return materialize(products, "catalog")


@pytest.fixture(scope="module")
def warehouse(spark, sales, catalog, tmp_path_factory):
    """The same customers, each with one of four tastes, so that a fit settles at once."""
    folder = tmp_path_factory.mktemp("warehouse")
    tables = {
        "sales_fact": sales.withColumn("product_id", pmod("customer_id", lit(4))),
        "price_list": encode_catalog(catalog),
        "category_list": spark.range(18).selectExpr(
            "id category_id", "string(id) category_name"
        ),
        "calendar_days": spark.range(2).selectExpr(
            "id time_id", "DATE'2024-01-01' the_date"
        ),
        "shoppers": spark.range(6_000).selectExpr(
            "xxhash64(id) customer_id", "1L home_store_id"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def get_customer_shuffle_partitions(table):
    """The number of partitions of each shuffle by customer in a table's plan."""
    plan = table._jdf.queryExecution().executedPlan().toString()
    shuffle = r"Exchange hashpartitioning\([^)]*customer_id[^)]*, (\d+)\)"
    return [int(width) for width in re.findall(shuffle, plan)]


def get_max_partition_share(table):
    loads = [
        count for (count,) in rows(table.groupBy(spark_partition_id()).count(), "count")
    ]
    return max(loads) / sum(loads)


def test_profiles(sales, catalog):
    assert (
        get_max_partition_share(
            baskets.customer_profiles(baskets.sales_baskets(sales, catalog))
        )
        < 0.15
    )


def test_profiles_count_each_category_and_keep_customers_without_any(spark):
    trips = [(1, [2, 9]), (1, []), (1, [-4, 9]), (1, [9]), (2, []), (3, [5])]
    table = sizing.create_local_df(
        spark, trips, "customer_id bigint, items array<bigint>"
    )
    assert rows(baskets.customer_profiles(table)) == [
        (1, 4, [-4, 2, 9], [1, 1, 3], [0.25, 0.25, 0.75]),
        (2, 1, [], [], []),
        (3, 1, [5], [1], [1.0]),
    ]


@pytest.mark.parametrize(
    "product", ["product_id", "IF(product_id < 40, 0, product_id)"]
)
def test_join_to_a_catalog_that_is_not_broadcast(sales, catalog, product):
    sales = sales.withColumn("product_id", expr(product))
    joined = salted_join(sales, catalog, "product_id")
    assert rows(joined) == rows(sales.join(catalog, "product_id"))
    assert get_max_partition_share(joined) < 0.25


def test_neighbours(sales, catalog):
    profiles = baskets.customer_profiles(baskets.sales_baskets(sales, catalog))
    assert (
        get_max_partition_share(
            neighbours.approx_similar_customers(profiles, effort=0.05)
        )
        < 0.15
    )


def test_streamed_profiles(spark, sales, catalog, tmp_path):
    with TableStore(spark, str(tmp_path)).commit() as commit:
        written = {}
        commit.upsert = lambda table, changed: written.update({table.name: changed})
        customers.make_profile_update(catalog)(commit, sales)
        assert get_max_partition_share(written[customers.PROFILES.name]) < 0.15


def test_basket_quantities(sales, catalog):
    units = baskets.basket_quantities(
        baskets.enrich_lines(baskets.sales_lines(sales), catalog)
    )
    assert units.agg(F.sum("units")).first()[0] == 24_000 * 2 * 2
    assert get_max_partition_share(units) < 0.15


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_baskets(sales, catalog, configure, broadcast_threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
    held = {}
    for day, customer, product in rows(sales, *baskets.BASKET_KEY, "product_id"):
        held.setdefault((day, customer), set()).update([product % 7, 7 + product % 11])
    trips = baskets.sales_baskets(sales, catalog)
    assert sorted(rows(trips)) == sorted(
        (*key, 2, sorted(items), 0) for key, items in held.items()
    )
    assert get_max_partition_share(trips) < 0.15


@pytest.mark.parametrize(
    "query",
    [
        segments.customer_segments,
        segments.segment_baskets,
        segments.segment_signature_categories,
        segments.basket_nearest_segment,
        predictions.segment_from_first_basket,
        segments.segment_summary,
        similarity.customer_store_similarity,
        similarity.lookalike_audience,
        segments.customer_segments_mean,
        predictions.learned_customer_segments,
        segments.segment_centroids,
        segments.segment_count_sweep,
        segments.segment_fit_trace,
    ],
    ids=lambda query: query.__name__,
)
def test_shuffles_by_customer_follow_the_input(
    spark, warehouse, configure, monkeypatch, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    widths, store = [], scratch._stored

    def watched(table, *where):
        widths.extend(get_customer_shuffle_partitions(table))
        return store(table, *where)

    monkeypatch.setattr(scratch, "_stored", watched)
    query(spark, warehouse)
    assert min(widths) > 8


def test_join_to_segments_that_are_not_broadcast(sales, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    trips = sales.withColumn(
        "customer_id", expr("IF(product_id = 0, NULL, customer_id)")
    )
    # Some customers have no segment and some have several; some segments have no customer.
    given = trips.filter("product_id < 100").selectExpr(
        "customer_id", "product_id % 4 AS tier"
    )
    joined = baskets.segment_baskets(trips, given, "tier")
    assert rows(joined) == rows(trips.join(given, "customer_id", "left"))
    assert get_max_partition_share(joined) < 0.15


def test_baskets_that_place_newcomers(sales, catalog, configure, monkeypatch, tmp_path):
    trips = materialize(baskets.sales_baskets(sales, catalog), "baskets")
    dated = trips.withColumn("the_date", lit(date(2024, 1, 1)))
    given = trips.filter("time_id = 0").selectExpr("customer_id", "0 AS segment_id")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    taught = []
    monkeypatch.setattr(newcomers, "fit_basket_classifier", taught.append)
    newcomers.train_and_evaluate_classifier(
        dated, given, date(2024, 7, 1), str(tmp_path / "model")
    )
    assert taught[0].count() == 12_000
    assert get_max_partition_share(taught[0]) < 0.15


def sorts_by_product(table):
    return "Sort [product_id" in table._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("best_seller_share", [0, 0.3])
@pytest.mark.parametrize(
    ("step", "how"),
    [
        (baskets.enrich_lines, "inner"),
        (baskets.screen_lines, "left"),
        (baskets.unlisted_lines, "anti"),
    ],
)
def test_large_catalog_with_many_shuffle_partitions(
    sales, catalog, configure, step, how, best_seller_share
):
    product = expr(
        f"IF(product_id < {500 * best_seller_share}, 1, nullif(product_id, 499))"
    )
    lines = materialize(sales.withColumn("product_id", product).repartition(8), "lines")
    # A third of the products are missing from the catalog, and a few are in it twice.
    listed = catalog.union(catalog.filter("product_id % 50 = 1")).filter(
        "product_id % 3 > 0"
    )
    configure("spark.sql.shuffle.partitions", "200")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = step(lines, listed)
    expected = lines.join(listed, "product_id", how)
    assert rows(joined, *expected.columns) == rows(expected)
    assert get_max_partition_share(joined) < 0.25
    assert not sorts_by_product(joined)


@pytest.mark.parametrize(
    "query",
    [
        segments.segment_fit_trace,
        segments.basket_nearest_segment,
        segments.customer_segments_mean,
        predictions.learned_customer_segments,
        segments.segment_centroids,
        segments.segment_count_sweep,
        segments.segment_signature_categories,
    ],
    ids=lambda query: query.__name__,
)
def test_sales_pass_a_large_catalog_unsorted(
    spark, warehouse, configure, monkeypatch, query
):
    expected = rows(query(spark, warehouse))
    configure("spark.sql.shuffle.partitions", "200")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    sorts, store = [], scratch._stored

    def watched(table, *where):
        sorts.append(sorts_by_product(table))
        return store(table, *where)

    monkeypatch.setattr(scratch, "_stored", watched)
    assert rows(query(spark, warehouse)) == [
        pytest.approx(row, abs=1e-12) for row in expected
    ]
    assert expected and sorts
    assert not any(sorts)
