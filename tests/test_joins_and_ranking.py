"""Tests for the join and ranking code paths used for large or skewed tables."""

import pytest
from pyspark.sql.functions import col, format_string, spark_partition_id, when

from basketweave.operators import taxonomy
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import number_rows, with_exclusive_prefix_sum
from basketweave.plans import baskets, bundles
from tests.support import rows

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def skewed(spark):
    """Return a fact table with one hot key in a third of its rows, and a dimension missing some keys."""
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 100 != 1, col("id") % 997)
    fact_df = spark.range(30_000, numPartitions=16).select(join_key.alias("key"))
    return fact_df, spark.range(900).selectExpr("id AS key", "id * 2 AS value")


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_equals_plain_join(skewed, configure, how):
    fact_df, dimension_df = skewed
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    expected = rows(fact_df.join(dimension_df, "key", how))
    assert rows(lookup_join(fact_df, dimension_df, "key", how)) == expected


def test_hot_key_is_spread_across_partitions(skewed, configure):
    configure(BROADCAST_THRESHOLD_KEY, "-1")
    configure("spark.sql.adaptive.enabled", "false")
    partition_sizes = rows(
        lookup_join(*skewed, "key").groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < (30_000 / 3,)


def test_small_dimension_is_broadcast_without_shuffle(skewed, capsys):
    plan = get_physical_plan(lookup_join(*skewed, "key"), capsys)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_basket_margins_use_column_pruning_and_predicate_pushdown(spark, odd, capsys):
    plan = get_physical_plan(baskets.basket_margins(spark, odd), capsys)
    assert (
        "struct<product_id:bigint,time_id:bigint,customer_id:bigint,unit_sales:double>"
        in plan
    )
    assert "IsNotNull(customer_id)" in plan
    assert plan.count("hashpartitioning") == 1


def test_rows_are_numbered_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = spark.range(1000).select((col("id") * 7 % 1000).alias("value"))
    assert sorted(rows(number_rows(unsorted_df, ["value"]))) == [
        (n, n) for n in range(1000)
    ]


def test_prefix_sum_accumulates_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(1000).select((col("id") * 7 % 1000 * 10**9).alias("value"))
    expected = [(n * 10**9, n * (n - 1) // 2 * 10**9) for n in range(1000)]
    assert (
        sorted(rows(with_exclusive_prefix_sum(df, ["value"], "value", "before")))
        == expected
    )
    assert with_exclusive_prefix_sum(
        df.limit(0), ["value"], "value", "before"
    ).isEmpty()


def test_label_numbering_avoids_single_partition_shuffle(spark, configure, capsys):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    labels_df = spark.range(300).select(
        "id", format_string("c%03d", "id").alias("category_name")
    )
    dictionary_df = taxonomy.category_dictionary(labels_df.filter("id >= 200"))
    extended_df = taxonomy.extend_dictionary(
        dictionary_df, labels_df.filter("id < 250")
    )
    assert sorted(extended_df.collect()) == [
        *(
            (i - 199, f"c{i}", "kept" if i < 250 else "retired")
            for i in range(200, 300)
        ),
        *((i + 101, f"c{i:03}", "new") for i in range(200)),
    ]
    for df in (dictionary_df, extended_df):
        assert "SinglePartition" not in get_physical_plan(df, capsys)
