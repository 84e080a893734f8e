"""Test Shallot k-means against an exact integer implementation of Lloyd's algorithm."""

import math
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketweave.llm import clustering, queries
from basketweave.llm.kernels import shallot
from tests.llm import corpus, embeddings


def nearest(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def reference_kmeans(rows, num_clusters, num_iterations, seed=0):
    def sampling_key(row):
        return row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    rows = [
        (vec_id, [math.floor(256 * Fraction(x)) for x in vector])
        for vec_id, vector in rows
    ]
    centroids = [point for _, point in sorted(rows, key=sampling_key)[:num_clusters]]
    for _ in range(num_iterations):
        points_by_cluster = {}
        for _, point in rows:
            points_by_cluster.setdefault(nearest(point, centroids)[1], []).append(point)
        for cluster_id, points in points_by_cluster.items():
            centroids[cluster_id] = [
                sum(values) // len(points) for values in zip(*points)
            ]
    return [
        (vec_id, *nearest(point, centroids)[::-1]) for vec_id, point in rows
    ], centroids


def bigint(value):
    return value if -(2**63) <= value < 2**63 else None


def assert_matches_reference_kmeans(
    spark, rows, invalid_rows, num_clusters, num_iterations
):
    df = embeddings.table(spark, rows + invalid_rows)
    result = clustering.cluster_vectors(df, 3, num_clusters, num_iterations)
    exact_assignments, centroids = reference_kmeans(rows, num_clusters, num_iterations)
    assignments = [
        (vec_id, cluster_id, bigint(distance))
        for vec_id, cluster_id, distance in exact_assignments
    ]
    assert corpus.sort_rows(result.assignments.collect()) == corpus.sort_rows(
        assignments
    )
    distances_by_cluster = [
        [d for _, cluster_id, d in assignments if cluster_id == i]
        for i in range(len(centroids))
    ]
    cluster_stats = [
        (len(distances), None if None in distances else sum(distances))
        for distances in distances_by_cluster
    ]
    assert sorted(result.clusters.collect()) == [
        (
            i,
            list(map(bigint, centroid)),
            *cluster_stats[i],
            ",".join(map(str, centroid)),
        )
        for i, centroid in enumerate(centroids)
    ]


@pytest.mark.parametrize(("clusters", "rounds"), [(1, 1), (12, 0), (12, 7)])
def test_matches_reference_with_skew_and_edge_cases(spark, clusters, rounds):
    rows = embeddings.make_blobs(400, 3, 8, 0.3) + [
        (1000 + i, [0.5, -0.5, 0.0]) for i in range(200)
    ]
    rows += [(7, [1.0, 2.0, 3.0])] * 2 + [
        (None, [0.0, 0.0, -0.0]),
        (-(2**63), [9e3, -9e3, 1e-9]),
    ]
    invalid_rows = list(
        enumerate([*embeddings.INVALID_VECTORS, [1.0, 2.0], [1.0] * 4], 2000)
    )
    assert_matches_reference_kmeans(spark, rows, invalid_rows, clusters, rounds)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_clusters(spark, count):
    assert_matches_reference_kmeans(
        spark, embeddings.make_blobs(count, 3, 2, 1), [], 5, 2
    )


@pytest.mark.parametrize(("clusters", "rounds"), [(1, 0), (2, 2), (25, 4)])
def test_clustering_is_exact_for_large_magnitudes(spark, clusters, rounds):
    extreme_values = [
        3e6,
        -7e6,
        1e7,
        1e7 + 0.5,
        2.0**55,
        -1e30,
        -1e30,
        1e200,
        1e308,
        -1e308,
    ]
    outliers = [
        (500 + i, [value, 0.25, -value / 3]) for i, value in enumerate(extreme_values)
    ]
    assert_matches_reference_kmeans(
        spark, embeddings.make_blobs(60, 3, 4, 0.3) + outliers, [], clusters, rounds
    )


@settings(deadline=None)
@given(st.randoms(use_true_random=True), st.integers(1, 7))
def test_bounds_hold_for_points_and_centroids_of_any_magnitude(rng, num_clusters):
    def generate_points(num_rows, scales):
        row_scales = rng.choices(scales, k=num_rows)
        return np.array(
            [[rng.randint(-3, 3) * n, rng.randint(-3, 3)] for n in row_scales], object
        )

    scales = [1, 2**27, 2**31, 2**70, 2**499, 2**600]
    for points in (
        generate_points(30, scales),
        generate_points(30, scales[:2]).astype(np.int32),
    ):
        centroids = prev_centroids = generate_points(num_clusters, scales)
        bounds = shallot.Bounds.unknown(len(points), num_clusters)
        for _ in range(5):
            bounds = shallot.Centroids(centroids, prev_centroids).assign(points, bounds)
            expected = [
                nearest(point, centroids.tolist())[1] for point in points.tolist()
            ]
            assert bounds.cluster.tolist() == expected
            centroids, prev_centroids = (
                centroids + generate_points(num_clusters, [1] * 20 + scales),
                centroids,
            )


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 9), st.sampled_from([2, 5, 2**28]))
def test_bounds_never_prune_nearest_or_tied_centroids(seed, num_clusters, scale):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-scale, scale, (num_rows, 2)) for num_rows in (40, num_clusters)
    )
    bounds = shallot.Bounds.unknown(len(points), num_clusters)
    prev_centroids = centroids
    for _ in range(6):
        bounds = shallot.Centroids(centroids, prev_centroids).assign(points, bounds)
        expected = [nearest(point, centroids.tolist())[1] for point in points.tolist()]
        assert bounds.cluster.tolist() == expected
        centroids, prev_centroids = (
            centroids + rng.integers(-1, 2, centroids.shape),
            centroids,
        )


def test_bounds_prune_most_distance_computations(monkeypatch):
    vectors = np.array(
        [vector for _, vector in embeddings.make_blobs(3000, 8, 40, 0.1)]
    )
    points = shallot.quantize(vectors, 256)
    batch_sizes = []
    original_fn = shallot.squared_distances
    centroids = points[:40].astype(np.int64)
    bounds = shallot.Centroids(centroids, centroids).assign(
        points, shallot.Bounds.unknown(3000, 40)
    )
    shifted_centroids = shallot.Centroids(
        centroids + np.random.default_rng(0).integers(-9, 9, (40, 8)), centroids
    )
    monkeypatch.setattr(
        shallot,
        "squared_distances",
        lambda a, b: batch_sizes.append(len(a)) or original_fn(a, b),
    )
    shifted_centroids.assign(points, bounds)
    assert sum(batch_sizes) < 0.2 * 3000 * 40


def test_query_matches_reference_on_sample_data(spark, medium):
    table = pq.read_table(f"{medium}/embeddings.parquet").to_pydict()
    assignments, centroids = reference_kmeans(
        list(zip(table["vec_id"], table["embedding"])), 40, 5, seed=2
    )
    inertias = [
        sum(d for _, cluster_id, d in assignments if cluster_id == i) for i in range(40)
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    assert sorted(queries.vector_clusters(spark, medium).collect()) == sorted(
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            digests[cluster_id],
        )
        for vec_id, cluster_id, distance in assignments
    )
