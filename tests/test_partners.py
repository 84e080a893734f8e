"""Tests that the product partner search is exact on every skew-handling code path."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from basketweave.kernels import partners as kernel
from basketweave.operators import partner_search, partners
from basketweave.operators.partner_search import TaskBounds
from basketweave.runtime import sizing
from basketweave.runtime.sizing import create_local_df
from tests import brute_force
from tests.support import assert_rows

BOUNDS = {
    "giants": TaskBounds(list_length=30),
    "more long groups than giants": TaskBounds(list_length=4, giants=2),
    "no giants": TaskBounds(list_length=20, giants=0),
    "busy products": TaskBounds(busy_groups=4),
    "many tiles": TaskBounds(tile_entries=60),
    "everything": TaskBounds(list_length=5, giants=3, busy_groups=6, tile_entries=500),
}
SCHEMA = "product_id bigint, time_id bigint, customer_id bigint"


@pytest.fixture(scope="module")
def skewed():
    """Return sales with one hot product and bulk buyers of products that others rarely or never buy."""
    rng = random.Random(13)
    bulk_baskets = [
        (day, customer, rng.sample(range(200), 150))
        for customer in (1, 2)
        for day in range(3)
    ]
    regular_baskets = [
        (day, customer, [0, *rng.sample(range(60), rng.randrange(6))])
        for customer in range(3, 60)
        for day in range(rng.randint(1, 3))
    ]
    return [
        (product, day, customer)
        for day, customer, products in bulk_baskets + regular_baskets
        for product in products
    ]


@pytest.mark.parametrize("bounds", BOUNDS.values(), ids=BOUNDS)
def test_audience_similarity(spark, skewed, bounds):
    actual_df = partners.audience_similarity(
        create_local_df(spark, skewed, SCHEMA), bounds=bounds
    )
    assert_rows(actual_df, brute_force.find_audience_partners(skewed))


@pytest.mark.parametrize("bounds", BOUNDS.values(), ids=BOUNDS)
def test_pair_affinity(spark, skewed, bounds):
    actual_df = partners.pair_affinity(
        create_local_df(spark, skewed, SCHEMA), bounds=bounds
    )
    assert_rows(actual_df, brute_force.find_basket_partners(skewed))


def test_sums_accumulate_across_chunks_with_large_and_negative_ids(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(kernel, "_PAIRS_PER_STRIP", 40)
    monkeypatch.setattr(kernel, "_PAIRS_PER_LOT", 100)
    lines = [
        ((product - 100) * (2**63 // 101), day, -customer)
        for product, day, customer in skewed
    ]
    sales_df = create_local_df(spark, lines, SCHEMA)
    assert_rows(
        partners.pair_affinity(sales_df), brute_force.find_basket_partners(lines)
    )
    assert_rows(
        partners.audience_similarity(sales_df),
        brute_force.find_audience_partners(lines),
    )


def test_tile_memory_per_member_is_bounded_with_hot_product():
    num_members, num_products = 3_000_000, 20_000
    items = (
        np.random.default_rng(3).integers(1, num_products // 4, num_members) * 4
        + np.arange(num_members) % 4
    )
    items[::4] = 0
    weights = np.ones(num_members, np.int64)
    ids = np.arange(num_products)
    members = pa.record_batch(
        [items, weights, items % 2, np.arange(num_members) // 4], list("iwsg")
    )
    item_metadata = pa.table(
        {
            "item": ids,
            "side": ids % 2,
            "norm": np.bincount(items, minlength=num_products),
            "could_win": ids < 0,
            "signature": pa.array([[]] * num_products, pa.list_(pa.int64())),
        }
    )
    payloads = pa.concat_tables(
        [pa.Table.from_batches(kernel.deal_members([members], 2))]
        + [
            kernel.replicate_item_metadata(
                item_metadata.filter(pc.field("side") == side), 2
            )
            for side in (0, 1)
        ]
    )
    assert payloads.nbytes < 5 * num_members
    ranking = kernel.Ranking(
        lambda dot, item_norm, partner_norm: np.maximum(item_norm, partner_norm), 5, 3
    )
    tracemalloc.start()
    try:
        candidates = kernel.find_tile_candidates(
            payloads.filter(pc.field("destination") == 0), 2, ranking
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(candidates["side"].to_pylist()) == {0, 1}
    assert peak_bytes < 45 * num_members


def test_large_table_prunes_candidates_before_ranking(
    spark, skewed, tmp_path, monkeypatch
):
    row_counts = []
    original_top_per_group = partner_search.top_per_group

    def spy_top_per_group(df, *args):
        row_counts.append(df.count())
        return original_top_per_group(df, *args)

    monkeypatch.setattr(partner_search, "top_per_group", spy_top_per_group)
    monkeypatch.setattr(partner_search, "_SMALL_TABLE_ENTRIES", 0)
    monkeypatch.setattr(sizing, "FILE_BYTES_PER_TASK", 4_000)
    create_local_df(spark, skewed * 2, SCHEMA).write.parquet(
        path := str(tmp_path / "sales")
    )
    expected = brute_force.find_audience_partners(skewed)
    assert_rows(partners.audience_similarity(spark.read.parquet(path)), expected)
    assert row_counts[-1] < 1.2 * len(expected)
