"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, sequence, when

from basketweave.llm import jaccard_join, link_counts
from basketweave.llm.components import connected_components
from basketweave.llm.kernels import overlap
from basketweave.runtime.sizing import create_local_df
from tests.llm import corpus


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(documents, width=5, threshold_percent=75):
    shingle_sets = [
        (doc_id, corpus.shingles(text, width)) for doc_id, text in documents
    ]
    sets_with_ids = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(sets_with_ids, 2)
        if a and 100 * len(a & b) >= threshold_percent * (len(a) + len(b) - len(a & b))
    ]
    components = reference_connected_components(dict(sets_with_ids), edges)
    return corpus.sort_rows(
        (doc_id, len(shingles), components.get(doc_id))
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicates(num_originals, num_copies):
    """Generate texts of varying length with variants above and below the similarity threshold."""
    texts = []
    for seed in range(num_originals):
        original = corpus.generate_words(seed, 6 + seed**2)
        max_edits = 1 + len(original) // 15
        texts += [
            corpus.edited(original, 99 * seed + n, n % (max_edits + 1))
            for n in range(num_copies)
        ]
        texts += [
            original[: 4 + (len(original) - 4) * 3 // 4 + extra_words]
            for extra_words in (0, 1)
        ]
    random.Random(0).shuffle(texts)
    return [(doc_id + 100, text) for doc_id, text in corpus.make_documents(texts)]


def test_groups_match_brute_force_with_edge_cases(spark):
    documents = make_near_duplicates(20, 6) + corpus.make_edge_case_documents()
    documents.append((100, documents[1][1]))
    groups_df = jaccard_join.near_duplicate_groups(corpus.table(spark, documents))
    assert corpus.sort_rows(groups_df.collect()) == reference_duplicate_groups(
        documents
    )


def test_link_counts_match_brute_force(spark):
    documents = make_near_duplicates(15, 12)
    documents += [
        (100, documents[1][1]),
        documents[2],
        (None, documents[3][1]),
        (1, None),
        (2, ""),
    ]
    shingle_sets = [
        set() if doc_id is None else corpus.shingles(text) for doc_id, text in documents
    ]
    counts = [
        sum(4 * len(a & b) >= 3 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    groups_df = jaccard_join.near_duplicate_groups(
        corpus.table(spark, documents), block_shingles=200, count_links=True
    )
    expected = corpus.sort_rows(
        (doc_id, count) for (doc_id, _), count in zip(documents, counts)
    )
    assert corpus.sort_rows(groups_df.select("doc_id", "n_links").collect()) == expected


def test_link_counting_scales_linearly_for_near_duplicates(spark, monkeypatch):
    original = corpus.generate_words(0, 200)
    tile_row_counts = []
    map_groups = link_counts.map_groups

    def map_groups_spy(df, keys, *args, **kwargs):
        tile_row_counts.extend([df.count()] * (keys == ["tile"]))
        return map_groups(df, keys, *args, **kwargs)

    monkeypatch.setattr(link_counts, "map_groups", map_groups_spy)
    for num_copies in (200, 800):
        texts = [
            corpus.edited(original, seed, 1 + seed % 2) for seed in range(num_copies)
        ]
        texts += [corpus.edited(original, seed, 5) for seed in range(1000, 1004)]
        documents = corpus.make_documents(texts)
        groups_df = jaccard_join.near_duplicate_groups(
            corpus.table(spark, documents), block_shingles=5000, count_links=True
        )
        shingle_sets = [set(map(hash, corpus.shingles(text))) for _, text in documents]
        counts = [
            sum(7 * len(a & b) >= 3 * (len(a) + len(b)) for b in shingle_sets) - 1
            for a in shingle_sets
        ]
        assert sorted(groups_df.select("doc_id", "n_links").collect()) == list(
            enumerate(counts)
        )
    assert 0 < tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_link_counts_in_a_large_group_near_the_threshold(spark):
    original = corpus.generate_words(0, 150)
    documents = corpus.make_documents(
        [corpus.edited(original, seed, 2 + seed % 3) for seed in range(900)]
    )
    shingle_sets = [set(map(hash, corpus.shingles(text))) for _, text in documents]
    counts = [
        sum(7 * len(a & b) >= 3 * (len(a) + len(b)) for b in shingle_sets) - 1
        for a in shingle_sets
    ]
    groups_df = jaccard_join.near_duplicate_groups(
        corpus.table(spark, documents), count_links=True
    )
    assert sorted(groups_df.select("doc_id", "n_links").collect()) == list(
        enumerate(counts)
    )


def test_similar_pairs_includes_every_match_between_distinct_sets(spark):
    documents = make_near_duplicates(15, 12)
    first_id_by_set = {}
    expected = []
    for doc_id, text in documents:
        first_id = first_id_by_set.setdefault(frozenset(corpus.shingles(text)), doc_id)
        expected += [(first_id, doc_id, 1.0)] * (first_id < doc_id)
    for (a, left_id), (b, right_id) in combinations(first_id_by_set.items(), 2):
        expected += [(left_id, right_id, len(a & b) / len(a | b))] * (
            4 * len(a & b) >= 3 * len(a | b)
        )
    pairs_df = jaccard_join.similar_pairs(
        corpus.table(spark, documents), block_shingles=200
    )
    assert sorted(pairs_df.collect()) == sorted(expected)


@pytest.mark.parametrize(("boundary", "percent"), [(0, 75), (9, 50), (1000, 75)])
def test_groups_are_independent_of_size_boundary(spark, boundary, percent):
    texts = [
        corpus.generate_words(seed, 1 + seed % 24, vocabulary=10 + seed % 24)
        for seed in range(300)
    ]
    documents = corpus.make_documents(texts)
    groups_df = jaccard_join.near_duplicate_groups(
        corpus.table(spark, documents), 1, percent, boundary
    )
    assert corpus.sort_rows(groups_df.collect()) == reference_duplicate_groups(
        documents, 1, percent
    )


def test_groups_match_brute_force_with_skewed_buckets(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    original = corpus.generate_words(0, 100)
    # Most of these differ too much to match the original and match only their own extended copy.
    dissimilar_texts = [corpus.edited(original, seed, 4) for seed in range(60)]
    extended_copies = [[*text, "more"] for text in dissimilar_texts]
    similar_texts = [corpus.edited(original, seed, 1) for seed in range(100, 160)]
    documents = corpus.make_documents(
        dissimilar_texts + similar_texts + extended_copies + [original] * 90
    )
    groups_df = jaccard_join.near_duplicate_groups(
        corpus.table(spark, documents), block_shingles=700
    )
    assert corpus.sort_rows(groups_df.collect()) == reference_duplicate_groups(
        documents
    )


@pytest.mark.parametrize("percent", [1, 50, 75, 90, 100])
def test_prefix_overlap_exceeds_combined_skippable_signatures(percent):
    left_size, right_size = np.meshgrid(np.arange(1, 900), np.arange(1, 900))
    min_overlap = -(-percent * (left_size + right_size) // (100 + percent))
    num_skippable = overlap.count_skippable_signatures(
        left_size, percent
    ) + overlap.count_skippable_signatures(right_size, percent)
    prefix_overlap = overlap.prefix_lengths(left_size, percent) - (
        left_size - min_overlap
    )
    is_feasible = min_overlap <= np.minimum(left_size, right_size)
    assert (
        prefix_overlap
        >= np.where(min_overlap == 1, num_skippable + 1, num_skippable + 2)
    )[is_feasible].all()


def test_long_posting_lists_increase_size_boundary(spark):
    def compute_boundary(list_length):
        size = col("id") % 40 + 1
        sets_df = spark.range(40_000).select(
            size.alias("size"),
            sequence(lit(0), floor(size / 4) + 1).alias("prefix"),
            when(size <= 20, list_length).otherwise(0).alias("longest_list"),
            lit(0).alias("second_list"),
        )
        return jaccard_join.choose_size_boundary(sets_df, 75)

    assert compute_boundary(0) < 5 and 20 < compute_boundary(5_000) < 30


def test_deduplication_keeps_one_row_per_group(spark):
    documents = corpus.make_edge_case_documents()
    docs_df = corpus.table(spark, documents)
    deduplicated = corpus.assert_columns_preserved(
        docs_df, jaccard_join.drop_near_duplicates(docs_df)
    )
    assert deduplicated == corpus.sort_rows(
        {doc for doc in documents if doc[0] not in (6, 2**63 - 1)}
    )


def test_empty_table(spark):
    assert jaccard_join.drop_near_duplicates(corpus.table(spark, [])).isEmpty()


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(300, 400)),
        (7, 7),
        (500, 501),
    ]
    actual = connected_components(
        create_local_df(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
