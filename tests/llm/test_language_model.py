"""Test context-tree weighting and the unigram baseline against reference implementations."""

import math
import os
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median

from basketweave.llm import language_model, queries
from tests.llm import corpus


def iter_bit_contexts(text, depth):
    """Yield (earlier bits in the byte, preceding bytes in reverse, bit) for each bit of a text."""
    data = (
        b"\xff" * depth
        + " ".join(corpus.words(corpus.lowercase_ascii(text))).encode()
        + b"\xff"
    )
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[offset - depth : offset][::-1], int(
                bits[bit_index]
            )


def make_reference_scorer(texts, depth):
    """Build a scorer where P(bit) is the root's weighted probability with the bit / without it."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        item for text in texts for item in iter_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted_log_prob(prefix, node, context=None, bit=None):
        zeros, ones = (
            count + (bit == value) for value, count in enumerate(counts[prefix, node])
        )
        kt_log_prob = sum(
            math.log(n + 0.5) for count in (zeros, ones) for n in range(count)
        )
        kt_log_prob -= math.lgamma(zeros + ones + 1)
        if len(node) == depth:
            return kt_log_prob
        on_path = {context[: len(node) + 1]} if context else set()
        split_log_prob = sum(
            weighted_log_prob(prefix, child)
            for child in children[prefix, node] - on_path
        )
        split_log_prob += sum(
            weighted_log_prob(prefix, child, context, bit) for child in on_path
        )
        return max(kt_log_prob, split_log_prob) + math.log(
            (1 + math.exp(-abs(kt_log_prob - split_log_prob))) / 2
        )

    def score(text):
        bit_log_probs = (
            weighted_log_prob(p, b"", c, bit) - weighted_log_prob(p, b"")
            for p, c, bit in iter_bit_contexts(text, depth)
        )
        return sum(bit_log_probs) / math.log(10)

    return score


@pytest.mark.parametrize(
    ("depth", "broadcast"), [(2, 1 << 20), (4, 40), (5, 40), (6, 0)]
)
def test_scores_match_reference(spark, depth, broadcast):
    texts = [corpus.generate_words(seed, 3 * seed, vocabulary=30) for seed in range(12)]
    documents = [
        *corpus.make_documents([*texts, "Zé\x00 W1\t\tw2 😀"]),
        (15, None),
        (1, "w1 w2"),
    ]
    is_train = col("doc_id") % 3 > 0
    scored_df = language_model.score_documents(
        corpus.table(spark, documents), is_train, depth, broadcast
    )
    score = make_reference_scorer(
        [text for doc_id, text in documents if doc_id % 3], depth
    )
    expected = sorted((doc_id, score(text)) for doc_id, text in documents)
    actual = sorted(scored_df.select("doc_id", "score").collect())
    assert actual == [pytest.approx(row, rel=1e-8) for row in expected]


def test_splitting_skewed_branches_preserves_scores(spark, monkeypatch):
    documents = corpus.make_documents(
        [corpus.generate_words(seed, 3 * seed, vocabulary=30) for seed in range(12)]
    )
    monkeypatch.setattr(language_model, "_HEAVY_BRANCH", (0, 0))
    scored_df = language_model.score_documents(
        corpus.table(spark, documents), lit(True)
    )
    score = make_reference_scorer([text for _, text in documents], 5)
    expected = [
        pytest.approx((doc_id, score(text)), rel=1e-8) for doc_id, text in documents
    ]
    assert sorted(scored_df.select("doc_id", "score").collect()) == expected


def test_unigram_columns_match_reference_counts_on_edge_cases(spark):
    documents = corpus.make_edge_case_documents()
    tokenized = [
        (doc_id, [*corpus.words(corpus.lowercase_ascii(text)), None])
        for doc_id, text in documents
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id in range(5, 14)
        for token in tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            doc_id not in range(5, 14),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized
    ]
    docs_df = corpus.table(spark, documents)
    is_train = col("doc_id").between(5, 13)
    actual = language_model.score_documents(
        docs_df, is_train, max_broadcast_units=500
    ).collect()
    for actual_row, expected_row in zip(
        corpus.sort_rows(actual), corpus.sort_rows(expected), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5] == pytest.approx(
            expected_row[5], rel=1e-10
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = language_model.score_documents(
        corpus.table(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert [row.bits_per_byte for row in scored_df.collect()] == pytest.approx([8, 8])


def test_empty_table(spark):
    assert language_model.score_documents(corpus.table(spark, []), lit(True)).isEmpty()


def test_held_out_bits_per_byte_is_in_expected_range(spark, medium):
    held_out_df = queries.context_tree_scores(spark, medium).filter("held_out")
    assert 1.5 < held_out_df.agg(median("bits_per_byte")).first()[0] < 2.5


def test_context_trees_outperform_unigram_baseline_on_large_corpus(spark):
    """The unigram baseline has no per-character cost for unknown words, so it wins on small corpora."""
    scored_df = queries.context_tree_scores(
        spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    )
    assert (
        scored_df.filter("held_out")
        .agg(F.sum("score") / F.sum("base_score"))
        .first()[0]
        < 0.97
    )
