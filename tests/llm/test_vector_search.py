"""Test graph-based nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from basketweave.llm import queries, vector_search
from basketweave.llm.kernels import graph
from basketweave.llm.vector_search import GraphSettings, VectorIndex
from tests.llm import embeddings


def brute_force_knn(rows, query_rows, k=10):
    return [
        (query_id, rank, vec_id, score)
        for query_id, query in sorted(query_rows)
        for rank, (score, vec_id) in enumerate(
            sorted(
                (math.dist(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id and len(vector) == len(query)
            )[:k],
            1,
        )
    ]


def compute_recall(results, rows, query_rows):
    """Assert that all results are well formed and return their recall against exact k-NN."""
    expected, vectors, results = (
        brute_force_knn(rows, query_rows),
        dict(rows),
        sorted(results.collect()),
    )
    assert [row[:2] for row in results] == [row[:2] for row in expected]
    assert results == sorted(
        results, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in results:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
    return len({row[::2] for row in results} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize(("centres", "spread"), [(1, 1), (30, 0.1), (3, 1e-4)])
def test_recall_on_noise_clusters_and_near_duplicates(spark, tmp_path, centres, spread):
    rows = embeddings.make_blobs(16_000, 64, centres, spread)
    vectors_df = embeddings.table(spark, rows)
    index = vector_search.build_index(vectors_df, str(tmp_path))
    assert index.nodes.count() == index.members.count() == len(rows)
    result_df = vector_search.nearest_neighbours(
        vectors_df.filter("vec_id % 200 = 0"), index, block_size=30
    )
    assert compute_recall(result_df, rows, rows[::200]) >= 0.9


def test_handles_duplicates_ties_and_edge_cases(spark, tmp_path):
    rows = [(i, [i % 5 + 1.0, i // 5 % 4 + 0.0, 0.0]) for i in range(60)]
    rows += [(i, [2.0, 2.0, 1.0]) for i in range(100, 400)]
    rows += [
        (-(2**63), [1e100, 0.0, 0.0]),
        (500, [1.0]),
        (501, [3.0]),
        (502, [1.0, 1.0]),
    ]
    invalid_rows = [
        *enumerate([*embeddings.INVALID_VECTORS, [0.0, -0.0, 0.0]], 600),
        (None, [1.0, 1.0, 1.0]),
    ]
    vectors_df = embeddings.table(spark, rows + rows[:3] + invalid_rows)
    vector_search.build_index(vectors_df, str(tmp_path), GraphSettings(shard_size=4))
    index = VectorIndex.load(spark, str(tmp_path))
    assert (index.nodes.count(), index.members.count()) == (25, len(rows))
    assert (
        compute_recall(vector_search.nearest_neighbours(vectors_df, index), rows, rows)
        == 1
    )
    self_match_df = vector_search.nearest_neighbours(
        vectors_df.filter("vec_id = 502"), index, skip_own=False
    )
    assert self_match_df.collect() == [(502, 1, 502, 0)]


def test_deduplicates_vectors_by_id(spark, tmp_path):
    vectors_df = embeddings.table(
        spark, [(1, [1.0]), (1, [2.0]), (1, None), (2, [4.0])]
    )
    index = vector_search.build_index(vectors_df, str(tmp_path))
    first, second = sorted(
        vector_search.nearest_neighbours(vectors_df, index).collect()
    )
    assert (first[:3], second[:3]) == (
        (1, 1, 2),
        (2, 1, 1),
    ) and first.score == second.score in (2, 3)


def test_empty_table(spark, tmp_path):
    empty_df = embeddings.table(spark, [])
    index = vector_search.build_index(empty_df, str(tmp_path))
    for query_df in (empty_df, embeddings.table(spark, [(1, [1.0])])):
        assert vector_search.nearest_neighbours(query_df, index).isEmpty()


@pytest.mark.parametrize("alpha", [1, 1.2, 2])
def test_robust_prune_matches_reference(alpha):
    points = np.random.default_rng(0).normal(size=(60, 4)).astype(np.float32)
    ranked_nodes = sorted(
        range(1, 60), key=lambda node: math.dist(points[0], points[node])
    )
    expected = set()
    for factor in (1, alpha):
        for rank, node in enumerate(ranked_nodes):
            distances = [
                math.dist(points[node], points[neighbour])
                for neighbour in expected & set(ranked_nodes[:rank])
            ]
            is_occluded = factor * min(distances, default=99) < math.dist(
                points[node], points[0]
            )
            if len(expected) < 12 and not is_occluded:
                expected.add(node)
    candidates = np.array([[graph.NO_NODE, *range(1, 60)]])
    (actual,) = graph.robust_prune(points, np.array([0]), candidates, 12, alpha)
    assert set(actual) - {graph.NO_NODE} == expected


def test_all_nodes_are_reachable_in_low_degree_graph():
    points = np.random.default_rng(0).normal(size=(300, 20)).astype(np.float32)
    edges, entry_points = graph.build_graph(points, 2, 8, 1.2)
    ((_, neighbours, _),) = graph.beam_search(
        points, edges, entry_points, points[:1], 300
    )
    assert sorted(neighbours[0]) == list(range(300))


def test_recall_on_sample(spark, medium):
    columns = pq.read_table(f"{medium}/embeddings.parquet").to_pydict()
    rows = list(zip(columns["vec_id"], columns["embedding"]))
    query_rows = [row for row in rows if row[0] % 100 == 0]
    assert (
        compute_recall(queries.nearest_vectors(spark, medium), rows, query_rows) >= 0.95
    )
