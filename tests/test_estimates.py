"""Test that the approximate analyses stay within their error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from basketweave.operators import bundles, itemsets, neighbours, partners
from basketweave.operators.counting import GLOBAL_SEGMENT, with_global_segment
from basketweave.plans.inputs import TIER, RetailWarehouse, materialize_baskets
from tests.support import collect_dense_profiles, make_packed_vector_df, rows


@pytest.fixture(params=["medium", "odd"])
def retail(request, spark):
    return RetailWarehouse(spark, request.getfixturevalue(request.param))


def test_approx_itemset_support_is_within_error_bound(retail):
    baskets = materialize_baskets(with_global_segment(retail.baskets()), GLOBAL_SEGMENT)

    def collect_supports(df):
        return {
            tuple(items): support for items, support in rows(df, "items", "support")
        }

    exact = collect_supports(itemsets.frequent_itemsets(baskets, GLOBAL_SEGMENT, 0.015))
    approx = collect_supports(
        itemsets.approx_frequent_itemsets(baskets, GLOBAL_SEGMENT, block_baskets=8000)
    )
    assert {
        items for items, support in exact.items() if support >= 0.025
    } <= approx.keys()
    assert all(
        0 <= exact[items] - estimate <= 0.005 for items, estimate in approx.items()
    )


def test_approx_pair_reach_is_within_error_bounds(retail):
    baskets = retail.tier_baskets()
    basket_counts = Counter()
    customers_by_pair = defaultdict(list)
    for tier, customer, items in rows(baskets, TIER, "customer_id", "items"):
        basket_counts[tier] += 1
        for pair in combinations(items, 2):
            customers_by_pair[tier, pair].append(customer)
    estimates = rows(bundles.approx_pair_reach(baskets, TIER))
    actual = {(tier, tuple(pair)): counts for tier, pair, *counts in estimates}
    frequent = {
        key: len(ids)
        for key, ids in customers_by_pair.items()
        if len(ids) * 50 >= basket_counts[key[0]]
    }
    assert {key: freq for key, (freq, _) in actual.items()} == frequent
    exact = np.array([len(set(customers_by_pair[key])) for key in actual])
    errors = np.abs(exact - [estimate for _, estimate in actual.values()])
    assert np.mean(errors <= np.maximum(0.05 * exact, 2)) >= 0.95
    assert np.all(errors <= np.maximum(0.15 * exact, 3))


def test_frequent_product_pairs_match_exact_counts(retail):
    sales = retail.table("sales_fact")
    baskets = defaultdict(set)
    for *key, product in rows(
        sales.select("time_id", "customer_id", "product_id").dropna()
    ):
        baskets[tuple(key)].add(product)
    exact = Counter(
        pair
        for products in baskets.values()
        for pair in combinations(sorted(products), 2)
    )
    actual = {
        (a, b): count for a, b, count in rows(partners.frequent_product_pairs(sales))
    }
    assert actual == {
        pair: count for pair, count in exact.items() if 1000 * count >= len(baskets)
    }


def assert_near_optimal_neighbours(profiles, **settings):
    ids, weights = collect_dense_profiles(profiles.where("size(items) > 0"))
    dots = weights @ weights.T
    exact = dots / (np.diag(dots)[:, None] + np.diag(dots) - dots)
    np.fill_diagonal(exact, -1)
    actual = neighbours.approx_similar_customers(profiles, **settings).toPandas()
    actual = actual.sort_values(["customer_id", "rank"])
    assert actual["rank"].tolist() == [1, 2, 3, 4, 5] * len(ids)
    assert not actual.duplicated(["customer_id", "neighbour_id"]).any()
    pairs = np.searchsorted(ids, actual.customer_id), np.searchsorted(
        ids, actual.neighbour_id
    )
    np.testing.assert_allclose(actual.similarity, exact[pairs], rtol=1e-9)
    assert np.all(np.diff(actual.similarity.to_numpy().reshape(-1, 5)) <= 1e-12)
    assert actual.similarity.sum() >= 0.9 * np.sort(exact)[:, -5:].sum()


def test_similar_customers_are_near_optimal_with_small_blocks(retail):
    assert_near_optimal_neighbours(retail.profiles(), block_size=24)


def test_similar_customers_are_near_optimal_across_default_size_blocks(spark):
    rng = np.random.default_rng(5)
    preferences = rng.dirichlet(np.full(60, 0.2), size=20)
    counts = [
        rng.multinomial(25, rng.dirichlet(np.full(20, 0.1)) @ preferences)
        for _ in range(6200)
    ]
    vectors = [
        {item: n / 25 for item, n in enumerate(row.tolist()) if n} for row in counts
    ]
    assert_near_optimal_neighbours(
        make_packed_vector_df(spark, dict(enumerate(vectors)), "customer_id")
    )


@pytest.mark.parametrize(("customers", "each"), [(1, 0), (3, 2), (200, 5)])
def test_identical_profiles_get_expected_neighbour_count(spark, customers, each):
    profiles = make_packed_vector_df(
        spark, dict.fromkeys(range(customers), {1: 0.5}), "customer_id"
    )
    actual = neighbours.approx_similar_customers(profiles, block_size=8)
    assert rows(actual, "similarity") == [(1.0,)] * customers * each
