"""Tests for itemset mining, bundle ranking and margin allocation against brute-force results."""

import random

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sort_array

from basketweave import BundleSettings
from basketweave.operators import bundles, counting, itemsets, rules, valuation
from tests import brute_force
from tests.support import assert_rows, make_basket_df, rows

GROUP_COLUMN = "segment"


@pytest.fixture(scope="module")
def segments():
    """Return segments of varying size, some with co-occurring items that produce long bundles."""
    rng = random.Random(11)

    def make_basket(correlated_items):
        random_items = set(rng.sample(range(12), rng.randrange(5)))
        return random_items | correlated_items if rng.random() < 0.4 else random_items

    random_segments = {
        f"random {index}": [make_basket(set(range(index % 6))) for _ in range(size)]
        for index, size in enumerate([1, 2, 5, 9, 20, 20, 33, 50, 51, 70, 100, 400])
    }
    return random_segments | {"empty baskets": [set(), set()], "no pair": [{1}, {2}]}


@pytest.fixture(scope="module")
def baskets(spark, segments):
    return make_basket_df(spark, segments)


@pytest.mark.parametrize(
    ("block_baskets", "max_size"), [(10_000, None), (40, None), (2, None), (40, 2)]
)
def test_frequent_itemsets_for_any_block_size(
    baskets, segments, block_baskets, max_size
):
    expected = [
        (name, list(items), len(items), freq, freq / len(transactions))
        for name, transactions in segments.items()
        for items, freq in brute_force.find_frequent_itemsets(
            transactions, "0.07"
        ).items()
        if len(items) <= (max_size or len(items))
    ]
    assert_rows(
        itemsets.frequent_itemsets(
            baskets, GROUP_COLUMN, 0.07, max_size, block_baskets
        ),
        expected,
    )


def test_candidates_are_recounted_in_bounded_batches(spark, monkeypatch):
    rng = random.Random(5)
    count_in_blocks = itemsets.kernel.count_in_blocks
    transactions = [set(rng.sample(range(14), 7)) for _ in range(120)]

    def count_with_size_check(blocks, keep):
        for batch in blocks:
            if max(batch["sets"].value_lengths().to_pylist()) > 40:
                raise ValueError("a lot is far larger than was asked for")
            yield from count_in_blocks([batch], keep)

    monkeypatch.setattr(itemsets, "_LOT_SETS", 10)
    monkeypatch.setattr(itemsets.kernel, "count_in_blocks", count_with_size_check)
    actual_df = itemsets.frequent_itemsets(
        make_basket_df(spark, {"one": transactions}), GROUP_COLUMN, 0.07, None, 30
    )
    expected = brute_force.find_frequent_itemsets(transactions, "0.07")
    assert_rows(
        actual_df.select("items", "freq"), [(list(s), n) for s, n in expected.items()]
    )


@pytest.mark.parametrize("block_baskets", [10_000, 30])
def test_closed_itemsets_for_any_block_size(baskets, segments, block_baskets):
    expected = [
        (name, list(items), *rest)
        for name, transactions in segments.items()
        for items, *rest in brute_force.closed_sets(
            brute_force.find_frequent_itemsets(transactions, "0.07")
        )
    ]
    closed_df = itemsets.closed_itemsets(baskets, GROUP_COLUMN, 0.07, block_baskets)
    assert_rows(closed_df.select(GROUP_COLUMN, "items", "freq", "maximal"), expected)


def test_small_segment_with_large_basket_yields_few_closed_itemsets_and_rules(spark):
    rng = random.Random(3)
    transactions = [set(range(60)), *(set(rng.sample(range(70), 25)) for _ in range(9))]
    baskets_df = make_basket_df(spark, {"tiny": transactions})
    closed_df = itemsets.closed_itemsets(baskets_df, GROUP_COLUMN)
    intersections = {
        frozenset(set.intersection(*map(transactions.__getitem__, indices)))
        for indices in brute_force.subsets(range(10))
    }
    counts = {
        items: sum(items <= txn for txn in transactions)
        for items in intersections
        if items
    }
    assert_rows(
        closed_df.select("items", "freq"), [(sorted(s), n) for s, n in counts.items()]
    )

    rules_df = rules.closed_rules(
        closed_df, counting.rule_baskets(baskets_df, GROUP_COLUMN), GROUP_COLUMN, 0.6
    )
    suggestions_df = rules.completion_suggestions(
        baskets_df, rules_df, GROUP_COLUMN
    ).filter("rank = 1")
    max_confidences = [
        max(
            sum(items | {item} <= txn for txn in transactions) / freq
            for items, freq in counts.items()
            if items <= basket
            for item in set(range(70)) - basket
        )
        for basket in transactions
    ]
    assert_rows(
        suggestions_df.select("customer_id", "confidence"),
        list(enumerate(max_confidences)),
    )


def test_approx_itemsets_respect_error_bound_with_small_blocks(baskets, segments):
    transactions = segments["random 11"]
    exact_counts = brute_force.count_itemsets(transactions)
    approx_df = itemsets.approx_frequent_itemsets(
        baskets.filter(col(GROUP_COLUMN) == "random 11"), GROUP_COLUMN, 0.1, 0.02, 20
    )
    approx_counts = {
        tuple(items): freq for items, freq in rows(approx_df, "items", "freq")
    }
    assert (
        brute_force.find_frequent_itemsets(transactions, "0.12").keys()
        <= approx_counts.keys()
    )
    assert all(
        0 <= exact_counts[items] - freq <= 0.02 * len(transactions)
        for items, freq in approx_counts.items()
    )


def test_frequent_itemsets_match_fp_growth(baskets):
    largest_segment_df = baskets.filter(col(GROUP_COLUMN) == "random 11")
    expected_df = FPGrowth(minSupport=0.03125).fit(largest_segment_df).freqItemsets
    actual_df = itemsets.frequent_itemsets(
        largest_segment_df, GROUP_COLUMN, 0.03125, block_baskets=100
    )
    assert rows(actual_df, "items", "freq") == rows(
        expected_df.select(sort_array("items"), "freq")
    )


@pytest.mark.parametrize(
    ("top_k", "population", "longest"),
    [(1, "filtered", 2), (8, "filtered", 3), (11, "segment", 4), (30, "filtered", 5)],
)
def test_top_bundles_match_brute_force_top_k(
    baskets, segments, top_k, population, longest
):
    expected = [
        (name, rank, list(items), freq, float(confidence))
        for name, transactions in segments.items()
        for rank, (items, freq, confidence) in enumerate(
            brute_force.rank_bundles(transactions, "0.15", population)[:top_k], 1
        )
    ]
    assert max(len(row[2]) for row in expected) == longest
    assert_rows(
        bundles.top_bundles(
            baskets, GROUP_COLUMN, BundleSettings(0.15, top_k, population)
        ),
        expected,
    )


def test_allocation_shares_sum_to_one_per_matched_basket_and_segment(baskets):
    with_margin_df = baskets.withColumn("margin", col("customer_id") % 7 - 2)
    bundles_df = bundles.top_bundles(baskets, GROUP_COLUMN)
    allocations_df = valuation.allocate_margin(with_margin_df, bundles_df, GROUP_COLUMN)
    shares = rows(
        allocations_df.groupBy("customer_id", GROUP_COLUMN).agg(
            F.sum("share").alias("total")
        ),
        "total",
    )
    assert [total for (total,) in shares] == pytest.approx([1] * len(shares))
    totals_df = allocations_df.groupBy(GROUP_COLUMN, "rank").agg(
        F.sum("allocated_margin")
    )
    bundle_values_df = valuation.bundle_value(with_margin_df, bundles_df, GROUP_COLUMN)
    assert_rows(
        bundle_values_df.select(GROUP_COLUMN, "rank", "gross_margin"), rows(totals_df)
    )


def test_unmatched_bundle_has_zero_margin(spark):
    bundles_df = bundles.top_bundles(
        make_basket_df(spark, {"a": [{1, 2}]}), GROUP_COLUMN
    )
    unmatched_df = make_basket_df(spark, {"a": [{1, 3}]}).withColumn("margin", lit(5))
    bundle_values_df = valuation.bundle_value(unmatched_df, bundles_df, GROUP_COLUMN)
    assert rows(bundle_values_df, "items", "gross_margin") == [([1, 2], 0.0)]
