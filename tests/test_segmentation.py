"""Tests for the clustering loop against exact rational arithmetic, plus edge cases."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from basketweave.kernels import similarity
from basketweave.kernels.dense import Matrix
from basketweave.operators import segmentation
from basketweave.operators.segmentation import FitState
from basketweave.plans.inputs import RetailWarehouse, materialize_baskets
from tests import brute_force
from tests.support import assert_rows, make_packed_vector_df, rows


def entries(vectors):
    return [
        (key, item, float(weight))
        for key, v in vectors.items()
        for item, weight in v.items()
    ]


def fit(spark, vectors, initial_centroids, max_iterations, normalize="max"):
    vectors_df = make_packed_vector_df(spark, dict(enumerate(vectors)), "id")
    initial_state = FitState(Matrix.from_entries(entries(initial_centroids)), normalize)
    return segmentation.fit_centroids(vectors_df, [initial_state], max_iterations)[0]


@pytest.fixture(scope="module")
def profiles():
    rng = random.Random(5)
    item_sets = (rng.sample(range(9), rng.randrange(5)) for _ in range(50))
    return [
        {item: Fraction(rng.randint(1, 3), 3) for item in items} for items in item_sets
    ]


INITIAL_CENTROIDS = {0: {0: 1, 1: 1}, 1: {2: 1}, 2: {3: 1, 8: 1}}


@pytest.mark.parametrize("normalize", ["max", "mean"])
@pytest.mark.parametrize("passes", [0, 1, 2, 25])
def test_centroids_match_exact_arithmetic(spark, profiles, normalize, passes):
    expected = INITIAL_CENTROIDS
    for _ in range(passes):
        expected = brute_force.run_clustering_iteration(profiles, expected, normalize)
    result = fit(spark, profiles, INITIAL_CENTROIDS, passes, normalize)
    assert_rows(
        segmentation.centroids_to_dataframe(spark, result.centroids), entries(expected)
    )


def test_oscillating_fit_stops_at_max_iterations(spark):
    numerators = [(1, 1, 1), (1, 2, 1), (2, 1, 4)]
    vectors = [
        {item: Fraction(n, 4) for item, n in enumerate(row)} for row in numerators
    ]
    history = [{0: {0: 1}, 1: {1: 1}}]
    for _ in range(9):
        history.append(
            brute_force.run_clustering_iteration(vectors, history[-1], "max")
        )
    assert history[7] == history[9] != history[8]
    for max_iterations in (8, 9):
        result = fit(spark, vectors, history[0], max_iterations)
        assert (result.passes, result.settled) == (max_iterations, False)
        assert_rows(
            segmentation.centroids_to_dataframe(spark, result.centroids),
            entries(history[max_iterations]),
        )


def test_fit_is_unaffected_by_cache_eviction(spark, profiles):
    vectors_df = make_packed_vector_df(spark, dict(enumerate(profiles)), "id")
    initial_state = FitState(Matrix.from_entries(entries(INITIAL_CENTROIDS)))
    (result,) = segmentation.fit_centroids(
        vectors_df, [initial_state], 25, lambda _: spark.catalog.clearCache()
    )
    assert (
        result.centroids.entries()
        == fit(spark, profiles, INITIAL_CENTROIDS, 25).centroids.entries()
    )


def test_merging_partial_sums_in_spark_gives_same_fit(
    spark, profiles, configure, monkeypatch
):
    expected = fit(spark, profiles, INITIAL_CENTROIDS, 25)
    monkeypatch.setattr(segmentation, "MAX_FETCHED_PARTITIONS", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    result = fit(spark, profiles, INITIAL_CENTROIDS, 25)
    assert (result.settled, result.passes) == (True, expected.passes)
    assert_rows(
        segmentation.centroids_to_dataframe(spark, result.centroids),
        expected.centroids.entries(),
    )


@pytest.mark.parametrize("normalize", ["max", "mean"])
def test_iteration_equals_assignment_followed_by_update(spark, profiles, normalize):
    vectors_df = make_packed_vector_df(spark, dict(enumerate(profiles)), "id")
    initial_centroids = Matrix.from_entries(entries(INITIAL_CENTROIDS))
    assigned_df = segmentation.nearest_centroid(
        vectors_df, initial_centroids, ["items", "weights"]
    )
    updated_df = segmentation.update_centroids(
        assigned_df, normalize=normalize
    ).dropna()
    expected = fit(spark, profiles, INITIAL_CENTROIDS, 1, normalize).centroids.entries()
    assert_rows(updated_df.select("segment_id", "category_id", "weight"), expected)


def test_drops_later_duplicate_centroid_without_renumbering(spark):
    result = fit(spark, [{1: 1}, {2: 1}], {0: {1: 1}, 1: {1: 1}, 2: {2: 1}}, 5)
    assert result.centroids.entries() == [(0, 1, 1.0), (2, 2, 1.0)]


def test_drops_segment_with_only_empty_profiles(spark):
    result = fit(spark, [{}, {2: 1}], {0: {1: 1}, 1: {2: 1}}, 5)
    assert result.centroids.entries() == [(1, 2, 1.0)]
    counts = [step[:4] for step in result.trace[:3]]
    assert counts == [(1, 0, 1, None), (1, 1, 1, None), (2, 1, 2, 1)]


def test_assigns_zero_similarity_vector_to_lowest_segment_id(spark):
    centroids = Matrix.from_entries([(3, 1, 1.0), (1, 2, 1.0)])
    vectors_df = make_packed_vector_df(spark, {7: {9: 1}, 8: {}}, "id")
    assigned_df = segmentation.nearest_centroid(vectors_df, centroids, ["id"])
    assert rows(assigned_df) == [(7, 1, 0.0), (8, 1, 0.0)]


def test_segments_are_independent_of_row_order_and_partitioning(spark, odd):
    baskets_df = RetailWarehouse(spark, odd).baskets()
    input_dfs = baskets_df.coalesce(1), baskets_df.repartition(
        13, "margin"
    ).sortWithinPartitions("items")
    first_df, second_df = (
        segmentation.segment_customers(materialize_baskets(df)).segments
        for df in input_dfs
    )
    assert_rows(first_df, rows(second_df))


def test_multiple_runs_score_batch_once_and_keep_separate_totals(profiles):
    weights = [[float(weight) for weight in profile.values()] for profile in profiles]
    batch = pa.record_batch(
        {"items": [list(profile) for profile in profiles], "weights": weights}
    )
    score_calls = []

    def score_spy(vectors, targets):
        score_calls.append(targets)
        return similarity.tanimoto(vectors, targets)

    def compute_totals(runs):
        return pa.Table.from_batches(
            similarity.segment_totals([batch], runs)
        ).to_pylist()

    centroids_a, centroids_b = (
        Matrix.from_entries(entries(s))
        for s in (INITIAL_CENTROIDS, {1: {4: 1}, 3: {20: 1}})
    )
    runs = [
        (centroids_a, centroids_b, score_spy),
        (centroids_b, None, score_spy),
        (centroids_b, centroids_a, score_spy),
    ]
    multi_run_totals = compute_totals(runs)
    assert len(score_calls) == 1
    single_run_totals = [
        {**row, "run": index}
        for index, run in enumerate(runs)
        for row in compute_totals([run])
    ]
    assert multi_run_totals == [
        pytest.approx(row, abs=1e-12) for row in single_run_totals
    ]
