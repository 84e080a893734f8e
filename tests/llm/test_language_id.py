"""Test language identification against a reference Kneser-Ney model and held-out labels."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import array, explode, lit

from basketweave.llm import language_id, queries
from tests.llm import corpus


def reference_cross_entropy(train_texts, text, order):
    def extract_ngrams(chars):
        padded = " " * (order - 1) + chars + " "
        return [padded[i : i + order] for i in range(len(chars) + 1)]

    counts_by_order = {
        order: Counter(
            ngram for chars in train_texts for ngram in extract_ngrams(chars)
        )
    }
    for length in range(order - 1, 0, -1):
        counts_by_order[length] = Counter(
            ngram[1:] for ngram in counts_by_order[length + 1]
        )

    def probability(ngram):
        if not ngram:
            return 1 / 65_536
        counts = counts_by_order[len(ngram)]
        n1, n2 = (1 + list(counts.values()).count(frequency) for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[ngram] - discount, 0)
        return (
            discounted_count + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


@pytest.fixture(scope="module")
def identifier(spark, medium):
    train_df = queries.read_documents(spark, medium).filter("doc_id % 4 > 0")
    return language_id.fit_language_identifier(train_df, rejection_rate=0.1)


def test_cross_entropy_matches_reference_and_ties_break_by_language_name(spark):
    train_texts = ["the cat sat on the mat", "then the rat ate", "é"]
    labelled_df = corpus.table(spark, corpus.make_documents(train_texts)).withColumn(
        "lang", explode(array(lit("b"), lit("a"), lit(None)))
    )
    tied_identifier = language_id.fit_language_identifier(labelled_df, order=3)
    raw_to_normalized = {" The HAT, 42 cats!": "the hat cats", "É": "é", "zzz": "zzz"}
    docs_df = corpus.table(spark, corpus.make_documents(list(raw_to_normalized)))
    predictions = sorted(
        language_id.identify_languages(docs_df, tied_identifier).collect()
    )
    for row, normalized in zip(predictions, raw_to_normalized.values()):
        assert (row.lang_pred, row.score) == ("a", 0.5)
        assert row.cross_entropy == pytest.approx(
            reference_cross_entropy(train_texts, normalized, 3), rel=1e-5
        )


def test_held_out_accuracy(spark, medium, sample):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in sample}
    predictions_df = queries.document_languages(spark, medium)
    rows = predictions_df.filter("held_out AND lang_pred <> 'und'").collect()
    assert len(rows) > 250 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == true_labels[row.doc_id] for row in rows) >= 0.98 * len(
        rows
    )


def test_known_languages_are_rejected_near_configured_rate(spark, medium, identifier):
    held_out_df = queries.read_documents(spark, medium).filter("doc_id % 4 = 0")
    rows = (
        language_id.identify_languages(held_out_df, identifier)
        .select("rejected")
        .collect()
    )
    assert 0.02 < sum(row.rejected for row in rows) / len(rows) < 0.2


def test_handles_edge_cases_and_unknown_scripts(spark, identifier):
    documents = [
        *corpus.make_edge_case_documents(),
        (20, "Совсем другой язык"),
        (21, "́"),
    ]
    rows = language_id.identify_languages(
        corpus.table(spark, documents), identifier
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in documents
    )
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 4, 9, 21}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )
    assert all(row.rejected for row in rows if row.doc_id in (1, 8, 20))


UNKNOWN_SCRIPTS = [
    "Совсем другой язык, которого никто не учил",
    "これは日本語の文章です",
]


def rejected(spark, identifier, texts):
    predictions_df = language_id.identify_languages(
        corpus.table(spark, corpus.make_documents(texts)), identifier
    )
    return [row.rejected for row in sorted(predictions_df.collect())]


@pytest.mark.parametrize("rare_texts", [0, 1, 4])
def test_defaults_reject_unknown_scripts_but_rarely_known_languages(
    spark, medium, rare_texts
):
    docs_df = queries.read_documents(spark, medium).select("doc_id", "text", "lang")
    greek_documents = corpus.make_documents(
        [f"καλημέρα {'κόσμε ' * n}και φίλοι" for n in range(rare_texts)]
    )
    greek_df = corpus.table(spark, greek_documents).select("doc_id", "text", lit("el"))
    identifier = language_id.fit_language_identifier(
        docs_df.filter("doc_id % 2 = 0").union(greek_df)
    )
    assert rejected(spark, identifier, UNKNOWN_SCRIPTS) == [True, True]
    assert (
        rejected(spark, identifier, [text for _, text in greek_documents])
        == [False] * rare_texts
    )
    held_out_df = language_id.identify_languages(
        docs_df.filter("doc_id % 2 = 1"), identifier
    )
    assert 0 < held_out_df.filter("rejected AND lang_pred <> 'und'").count() <= 15


def test_fit_handles_edge_cases(spark):
    labelled_df = corpus.table(spark, corpus.make_edge_case_documents()).withColumn(
        "lang", lit("odd")
    )
    blank_df = corpus.table(spark, [(1, None), (2, ""), (3, "42")]).withColumn(
        "lang", lit("blank")
    )
    identifier = language_id.fit_language_identifier(labelled_df.union(blank_df))
    assert list(identifier.models) == ["odd"] and math.isfinite(identifier.limits[0])
    assert rejected(spark, identifier, [" ".join(corpus.generate_words(5, 50))]) == [
        False
    ]
    with pytest.raises(ValueError, match="n-grams"):
        language_id.fit_language_identifier(labelled_df, max_grams=10)


def test_empty_training_set(spark):
    empty_df = corpus.table(spark, []).withColumn("lang", lit("en"))
    empty_identifier = language_id.fit_language_identifier(empty_df)
    assert language_id.identify_languages(empty_df, empty_identifier).isEmpty()
    predictions_df = language_id.identify_languages(
        corpus.table(spark, [(1, "text")]), empty_identifier
    )
    assert predictions_df.collect() == [(1, "und", 0.0, None, True)]
