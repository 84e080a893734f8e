"""Tests for exact and approximate medians."""

import random
import statistics

import pytest

from basketweave.operators import prices
from basketweave.runtime.sizing import create_local_df
from tests.support import rows


@pytest.fixture(scope="module")
def values():
    """Return unit amounts by product: two high-volume, high-cardinality series and small edge cases."""
    rng = random.Random(1)
    return {
        1: [rng.uniform(-5, 50) for _ in range(6000)] + [None] * 10,
        2: [rng.randrange(400) / 7 for _ in range(5001)],
        3: [float(n) for n in range(200)] + [500.0] * 200,
        4: [1.0, 2.0, 3.0, 10.0],
        5: [0.1],
        6: [None, None],
    }


@pytest.fixture(scope="module")
def economics(spark, values):
    lines = [
        (product, value, value)
        for product, series in values.items()
        for value in series
    ]
    return create_local_df(
        spark, lines, "product_id bigint, unit_price double, unit_cost double"
    )


@pytest.mark.parametrize("max_values", [prices.MAX_SORTED_VALUES, 100, 4])
def test_medians_are_exact_for_any_sorted_values_limit(economics, values, max_values):
    def compute_expected_stats(product):
        non_null = [value for value in values[product] if value is not None]
        median = statistics.median(non_null) if non_null else None
        min_max = min(non_null, default=None), max(non_null, default=None)
        return product, len(values[product]), median, min_max[0], median, min_max[1]

    assert rows(prices.unit_price_stats(economics, max_values)) == [
        *map(compute_expected_stats, values)
    ]


def test_approximate_medians_are_within_rank_error_bound(economics, values):
    for product, count, _, estimate, _ in rows(
        prices.approx_unit_price_medians(economics)
    ):
        non_null = [value for value in values[product] if value is not None]
        assert count == len(non_null)
        assert (estimate is None) == (count == 0)
        assert sum(value < estimate for value in non_null) <= 0.51 * count
        assert sum(value > estimate for value in non_null) <= 0.51 * count
