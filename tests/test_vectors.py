"""Tests for vector arithmetic on DataFrames."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from basketweave.kernels.dense import (
    to_dense_batches,
    seal_batches,
    deserialize_batches,
)
from basketweave.operators import vectors
from basketweave.runtime.sizing import create_local_df
from tests import brute_force
from tests.support import assert_rows, make_packed_vector_df, rows

LEFT = {1: {1: 2, 2: 1}, 2: {2: 3, 2**40: 1}, 3: {}}


def make_long_vector_df(spark, vectors_by_id, key_col):
    return vectors.unpack_vectors(
        make_packed_vector_df(spark, vectors_by_id, key_col), [key_col]
    )


def test_sum_and_scale(spark):
    long_df = make_long_vector_df(spark, LEFT, "id")
    assert rows(vectors.sum_vectors(long_df, [])) == [(1, 2.0), (2**40, 1.0), (2, 4.0)]
    divisors_df = create_local_df(spark, [(1, 4), (2, 0)], "id bigint, divisor int")
    scaled_df = vectors.scale_vectors(long_df, divisors_df, ["id"])
    assert_rows(scaled_df, [(1, 1, 0.5), (1, 2, 0.25), (2, 2, None), (2, 2**40, None)])


def test_dot_join_returns_only_pairs_with_shared_category(spark):
    right_df = make_long_vector_df(spark, {7: {1: 5, 2: 1}, 8: {9: 1}}, "other")
    dot_products_df = vectors.dot_join(make_long_vector_df(spark, LEFT, "id"), right_df)
    assert rows(dot_products_df) == [(1, 7, 2, 11.0), (2, 7, 1, 3.0)]


@pytest.mark.parametrize("block_vectors", [vectors.BLOCK_VECTORS, 3])
def test_tanimoto_join_is_exact_with_and_without_broadcast(spark, block_vectors):
    rng = random.Random(3)

    def make_random_vectors(count):
        item_sets = (rng.sample(range(6), rng.randrange(4)) for _ in range(count))
        return dict(
            enumerate(
                {item: rng.randint(1, 2) for item in items} for items in item_sets
            )
        )

    left = make_random_vectors(25)
    right = make_random_vectors(14)
    expected = [
        (
            key,
            rank,
            target_id,
            float(brute_force.dot(a, b)),
            float(brute_force.tanimoto(a, b)),
        )
        for key, a in left.items()
        for rank, (target_id, b) in enumerate(
            sorted(right.items(), key=lambda entry: -brute_force.tanimoto(a, entry[1]))[
                :3
            ],
            1,
        )
    ]
    input_dfs = make_packed_vector_df(spark, left, "id"), make_packed_vector_df(
        spark, right, "target_id"
    )
    assert_rows(vectors.tanimoto_join(*input_dfs, ["id"], 3, block_vectors), expected)


@settings(deadline=None, database=None)
@given(
    strategies.lists(
        strategies.sets(strategies.integers(0, 2**62), max_size=6), min_size=1
    ),
    strategies.integers(1, 50),
)
def test_batch_serialization_and_splitting_preserve_item_sets(item_sets, max_cells):
    batch = pa.record_batch(
        {"items": pa.array(map(sorted, item_sets), pa.list_(pa.int64()))}
    )
    chunks = to_dense_batches(
        deserialize_batches(seal_batches([batch])), max_cells=max_cells
    )
    assert [
        set(chunk.categories[np.nonzero(row)])
        for chunk in chunks
        for row in chunk.weights
    ] == item_sets
