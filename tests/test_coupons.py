"""Test coupon allocation in parallel rounds against a sequential greedy reference."""

import random

import pytest

from basketweave.operators.coupons import allocate_coupons
from basketweave.runtime.sizing import create_local_df
from tests import brute_force
from tests.support import assert_rows

CANDIDATES_SCHEMA = (
    "customer_id bigint, product_id bigint, score bigint, coupon_limit bigint"
)


@pytest.mark.parametrize(("per_customer", "whole_queue"), [(1, 1), (3, 1), (3, 1000)])
def test_long_queues_with_and_without_truncation(
    spark, configure, per_customer, whole_queue
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(per_customer)
    pairs = {(rng.randrange(300), rng.randrange(120)) for _ in range(600)}
    pairs |= {(customer, 7) for customer in range(500)} | {
        (9, product) for product in range(500)
    }
    candidates = [
        (*pair, rng.randrange(6), 200 if pair[1] == 7 else pair[1] % 4)
        for pair in pairs
    ]
    result_df = allocate_coupons(
        create_local_df(spark, candidates, CANDIDATES_SCHEMA), per_customer, whole_queue
    )
    assert_rows(
        result_df, brute_force.allocate_coupons_greedily(candidates, per_customer)
    )


def test_chain_of_dependent_allocations_matches_reference(spark):
    candidates = [(step // 2, (step + 1) // 2, 100 - step, 1) for step in range(9)]
    result_df = allocate_coupons(
        create_local_df(spark, candidates, CANDIDATES_SCHEMA), 1
    )
    assert_rows(result_df, brute_force.allocate_coupons_greedily(candidates, 1))


def test_null_id_candidate_is_kept_when_another_queue_is_truncated(spark):
    candidates = [
        (None, 0, 9, 1),
        *((5, product, product, 1) for product in range(1, 4)),
    ]
    result_df = allocate_coupons(
        create_local_df(spark, candidates, CANDIDATES_SCHEMA), 1, whole_queue=1
    )
    assert_rows(result_df, [(None, 1, 0, 9, 1), (5, 1, 3, 3, 1)])
