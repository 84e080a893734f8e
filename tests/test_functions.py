"""Edge-case tests for column expressions."""

from pyspark.sql.functions import array, col

from basketweave.functions import itemsets, money
from basketweave.functions.ratios import ratio_sort_key
from basketweave.runtime.sizing import create_local_df
from tests.brute_force import subsets


def evaluate(spark, expression, schema, inputs):
    return [
        row[0]
        for row in create_local_df(spark, inputs, schema).select(expression).collect()
    ]


def test_quantity_truncates_toward_zero(spark):
    units = [(2.9,), (0.5,), (-1.5,), (None,)]
    assert evaluate(spark, money.quantity(), "unit_sales double", units) == [
        2,
        0,
        -1,
        0,
    ]


def test_round_to_cents_scales_before_rounding_half_to_even(spark):
    prices = [(0.545,), (0.575,), (0.125,), (0.375,)]
    rounded = evaluate(
        spark, money.round_to_cents(col("price")), "price double", prices
    )
    assert rounded == [0.55, 0.57, 0.12, 0.38]


def test_parse_ids_sorts_and_deduplicates(spark):
    id_strings = [("88-9-140",), ("7-007",), ("",), (None,), ("5000000000",)]
    parsed = evaluate(spark, itemsets.parse_ids("text"), "text string", id_strings)
    assert parsed == [[9, 88, 140], [7], [], [], [5_000_000_000]]


def test_set_predicates_agree_with_python_sets(spark):
    sets = [[], *map(list, subsets({1, 2, 3, 4, 5}))]
    cases = [(a, b) for a in sets for b in sets]
    predicates = array(
        itemsets.contains_all("a", "b"), itemsets.contains_at_least("a", "b", 2)
    )
    actual = evaluate(spark, predicates, "a array<bigint>, b array<bigint>", cases)
    assert actual == [[set(b) <= set(a), len(set(a) & set(b)) >= 2] for a, b in cases]


def test_min_support_threshold_is_inclusive(spark):
    is_frequent = itemsets.meets_min_share("freq", "total", 0.07)
    counts = [(7, 100), (6, 100), (7, 101)]
    assert evaluate(spark, is_frequent, "freq bigint, total bigint", counts) == [
        True,
        False,
        False,
    ]


def test_ratio_sort_key_distinguishes_ratios_beyond_double_precision(spark):
    n = 10**12
    ratios = [(n - 1, n), (n, n + 1), (1, 3), (n, 3 * n)]
    assert ratios[0][0] / ratios[0][1] == ratios[1][0] / ratios[1][1]
    keys = evaluate(
        spark, ratio_sort_key(col("a"), col("b")), "a bigint, b bigint", ratios
    )
    assert keys[2] == keys[3] < keys[0] < keys[1]
