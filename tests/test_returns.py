"""Tests for return matching against a brute-force LIFO reference implementation."""

import random
from datetime import date, timedelta
from decimal import Decimal

from basketweave.jobs.returns import NET_PURCHASES, UNMATCHED_RETURNS
from basketweave.operators.returns import match_returns
from basketweave.plans import ingest
from basketweave.runtime.sizing import create_local_df
from basketweave.sources.table_store import TableStore
from tests import brute_force
from tests.support import assert_rows, rows

LINES_SCHEMA = "customer_id bigint, product_id bigint, the_date date, unit_sales double, time_id bigint"


def test_matches_brute_force_on_long_histories_with_many_returns(spark):
    rng = random.Random(3)
    quantities = [1.0, 2.0, 0.0001, 7.35, -1.0, -0.3333, -9.5, 0.0, None]
    dates = [date(2024, 1, 1) + timedelta(offset) for offset in range(60)] + [None]
    lines = [
        (
            rng.choice([*range(6), None]),
            rng.randrange(5),
            rng.choice(dates),
            rng.choice(quantities),
        )
        for _ in range(2500)
    ]
    result = match_returns(
        create_local_df(
            spark, [(*line, 0) for line in lines], LINES_SCHEMA
        ).repartition(3)
    )
    expected_matches, net_units = brute_force.match_returns_lifo(lines)
    assert_rows(result.matches, expected_matches)
    reconciled_df = result.purchases.filter("units - returned_units = net_units")
    assert_rows(
        reconciled_df.drop("units", "returned_units"),
        [(*key, n) for key, n in net_units.items()],
    )
    unmatched_returns = [
        (*row[:3], row[5], "no_purchase") for row in expected_matches if row[4] is None
    ]
    invalid_returns = [
        (*key, -Decimal(str(units)), "no_customer" if key[0] is None else "no_date")
        for *key, units in lines
        if None in key and (units or 0) < 0
    ]
    assert_rows(result.set_aside.drop("time_id"), unmatched_returns + invalid_returns)


def test_job_overwrites_output_tables(spark, odd, small, tmp_path):
    ingest.return_matching(spark, small, str(tmp_path))
    matches_df = ingest.return_matching(spark, odd, str(tmp_path))
    store = TableStore(spark, f"{tmp_path}/returns")
    unmatched_df = store.read(UNMATCHED_RETURNS).filter("reason = 'no_purchase'")
    assert rows(unmatched_df, "units") == rows(
        matches_df.filter("purchase_date IS NULL"), "units"
    )
    total_returned_df = store.read(NET_PURCHASES).groupBy().sum("returned_units")
    assert rows(total_returned_df) == rows(matches_df.dropna().groupBy().sum("units"))
