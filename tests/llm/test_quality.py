"""Test the quality filter against a pure Python reference and held-out labels."""

import math
import re
import string
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col

from basketweave.llm import quality, queries
from tests.llm import corpus

NEUTRAL_MODEL = quality.QualityModel((0,))


def reference_quality_metrics(text):
    words = corpus.words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, failed, not failed, 0.0


def test_metrics_match_reference(spark):
    texts = [
        corpus.generate_words(seed, 10 * seed, vocabulary=2 + seed)
        for seed in range(30)
    ]
    phrase = corpus.generate_words(0, 15)
    texts += [
        phrase * 2 + corpus.generate_words(1, 30),
        phrase * 2 + corpus.generate_words(1, 29),
        "a a a a",
        "a b",
    ]
    texts += [
        "x y\nx y\n \n \nX y\nx y\r\nx y",
        corpus.generate_words(3, 49),
        corpus.generate_words(3, 50),
    ]
    documents = corpus.make_documents(texts) + corpus.make_edge_case_documents()
    scored_df = quality.score_quality(corpus.table(spark, documents), NEUTRAL_MODEL)
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in documents
    ]
    assert corpus.sort_rows(scored_df.collect()) == corpus.sort_rows(expected)


def test_score_is_mean_ngram_log_ratio(spark):
    docs_df = corpus.table(
        spark, corpus.make_documents(["good text", "good!!", "bad!!"])
    )
    model = quality.fit_quality_model(
        docs_df, docs_df.filter("doc_id = 0"), smoothing=1
    )
    scores = dict(
        quality.score_quality(docs_df, model).select("doc_id", "log_ratio").collect()
    )

    def mean_log_ratio(*counts):
        return sum(
            math.log((trusted + 1) / (raw / 3 + 1)) for trusted, raw in counts
        ) / len(counts)

    assert scores[0] == pytest.approx(
        mean_log_ratio((1, 2), (1, 2), (1, 1), (1, 1)), abs=1e-3
    )
    assert scores[2] == pytest.approx(
        mean_log_ratio((0, 1), (0, 1), (0, 2), (0, 1)), abs=1e-3
    )


def murmur(data, state=42):
    """Compute Spark's string ``hash``: MurmurHash3, with each trailing byte mixed as a full word."""

    def rotate_left(value, bits):
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    aligned_length = len(data) - len(data) % 4
    for word in struct.unpack(
        f"<{aligned_length // 4}i{len(data) - aligned_length}b", data
    ):
        state = (
            rotate_left(state ^ rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593, 13) * 5
            + 0xE6546B64
        )
    state = (state ^ len(data)) % 2**32
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state


def reference_hash_buckets(text):
    punctuation = re.escape(string.punctuation).encode()
    tokens = re.findall(
        rb"[^\s%s]+|[%s]+" % (punctuation, punctuation), (text or "").encode()
    )
    bigram_hashes = [
        murmur(token, murmur(previous))
        for previous, token in zip([b"", *tokens], tokens)
    ]
    return [value % 2**15 for value in (*map(murmur, tokens), *bigram_hashes)]


def test_scores_and_filter_decisions_match_reference(spark, small):
    texts = dict(
        queries.read_documents(spark, small).select("doc_id", "text").collect()
    )
    positive_labels = (
        spark.read.parquet(f"{small}/labels.parquet").filter("quality = 1").collect()
    )
    buckets_by_doc = {
        doc_id: reference_hash_buckets(text) for doc_id, text in texts.items()
    }
    raw_counts = Counter(
        bucket for buckets in buckets_by_doc.values() for bucket in buckets
    )
    trusted_counts = Counter(
        bucket for label in positive_labels for bucket in buckets_by_doc[label.doc_id]
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row in queries.quality_verdicts(spark, small).collect():
        log_ratios = [
            math.log((trusted_counts[bucket] + 8) / (raw_counts[bucket] * scale + 8))
            for bucket in buckets_by_doc[row.doc_id]
        ]
        score = sum(log_ratios) / max(len(log_ratios), 1)
        assert row.log_ratio == pytest.approx(score, abs=5e-4)
        assert row.kept == (
            reference_quality_metrics(texts[row.doc_id])[-2] and score >= math.log(0.6)
        )


def test_predictions_match_held_out_labels(spark, medium):
    docs_df = queries.read_documents(spark, medium)
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    is_held_out = col("doc_id") % 2 == 0
    model = quality.fit_quality_model(
        docs_df,
        quality.sample_trusted_documents(docs_df, labels_df.filter(~is_held_out)),
    )
    scored_df = quality.score_quality(docs_df, model).join(
        labels_df.filter(is_held_out), "doc_id"
    )
    confusion_matrix = Counter(
        scored_df.filter("NOT base_failed").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[0, False] > 5
    assert confusion_matrix[1, False] == confusion_matrix[0, True] == 0


def test_filter_preserves_columns_and_threshold_is_inclusive(spark):
    documents = corpus.make_edge_case_documents()
    docs_df = corpus.table(spark, documents)
    actual = corpus.assert_columns_preserved(
        docs_df, quality.filter_by_quality(docs_df, NEUTRAL_MODEL, threshold=0.0)
    )
    assert actual == corpus.sort_rows(
        doc for doc in documents if reference_quality_metrics(doc[1])[-2]
    )


def test_empty_training_data_gives_neutral_model(spark):
    docs_df = corpus.table(spark, corpus.make_edge_case_documents())
    empty_df = corpus.table(spark, [])
    assert set(quality.fit_quality_model(docs_df, empty_df, buckets=16).log_ratios) == {
        0
    }
    assert quality.score_quality(
        empty_df, quality.fit_quality_model(empty_df, empty_df)
    ).isEmpty()
