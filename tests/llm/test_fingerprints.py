"""Test bottom-k sketch estimates against exact metrics computed from the shingle sets."""

import pytest
from pyspark.sql.functions import col

from basketweave.llm import fingerprints
from basketweave.runtime.sizing import create_local_df
from tests.llm import corpus


def compute_sketch_estimates(spark, pairs, k):
    pairs_df = create_local_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    sketches_df = pairs_df.select(
        "n", *(fingerprints.sketch(col(name), k).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    union_size = fingerprints.estimate_distinct_shingles(
        fingerprints.union_sketches(a, b, k), k
    )
    columns = (
        fingerprints.estimate_jaccard(a, b, k),
        fingerprints.estimate_containment(a, b, k),
        union_size,
    )
    return [row[1:] for row in sorted(sketches_df.select("n", *columns).collect())]


def compute_exact_metrics(pair):
    a, b = map(corpus.shingles, pair)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a | b)


def make_overlapping_pairs(length):
    words = corpus.generate_words(0, 3 * length)
    starts = range(0, length + 1, length // 10)
    return [
        (" ".join(words[:length]), " ".join(words[start : start + length * 3 // 2]))
        for start in starts
    ]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [*make_overlapping_pairs(40), ("A b", "a\nB"), ("a b", "b a")]
    assert compute_sketch_estimates(spark, pairs, k=128) == [
        pytest.approx(compute_exact_metrics(pair)) for pair in pairs
    ]
    assert compute_sketch_estimates(spark, [(None, " "), ("", "word")], k=128) == [
        (1, None, 0),
        (0, None, 1),
    ]


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = make_overlapping_pairs(5000)
    for estimates, pair in zip(compute_sketch_estimates(spark, pairs, k=512), pairs):
        assert estimates[:2] == pytest.approx(compute_exact_metrics(pair)[:2], abs=0.08)
        assert estimates[2] == pytest.approx(compute_exact_metrics(pair)[2], rel=0.15)


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    words = corpus.generate_words(0, 2000)
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 2000, 100)
    ] + [(2, None)]
    sketches_df = fingerprints.fingerprint_documents(corpus.table(spark, chunks))
    expected = fingerprints.fingerprint_documents(
        corpus.table(spark, [(1, " ".join(words))])
    ).first()
    merged_df = fingerprints.merge_sketches(sketches_df, ["doc_id"])
    assert sorted(merged_df.collect()) == [(1, expected.sketch), (2, [])]


def test_handles_edge_cases(spark):
    documents = corpus.make_edge_case_documents()
    docs_df = corpus.table(spark, documents)
    rows = fingerprints.fingerprint_documents(docs_df).collect()
    assert len(rows) == len(documents)
    for row in rows:
        assert row.n_shingles == pytest.approx(
            len(corpus.shingles(dict(documents)[row.doc_id])), 0.3
        )
    identical_pairs_df = docs_df.withColumn("copy", col("text"))
    comparisons = fingerprints.compare_texts(identical_pairs_df, ["copy"]).collect()
    assert all(
        row.near_copy == 1 and row.fingerprint == row.copy_fingerprint
        for row in comparisons
    )
    assert fingerprints.fingerprint_documents(corpus.table(spark, [])).isEmpty()
