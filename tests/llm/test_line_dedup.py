"""Test line deduplication against a pure Python reference, and its index of sorted runs."""

import random
from collections import defaultdict

import pytest

from basketweave.llm import line_dedup
from basketweave.llm.line_index import LineIndex
from basketweave.runtime import files
from tests.llm import corpus
from tests.support import stopping


def reference_dedup(documents):
    def normalize(line):
        return corpus.lowercase_ascii(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    duplicates = {
        line: ids - {max(ids)} for line, ids in doc_ids_by_line.items() if len(ids) >= 3
    }
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if doc_id not in duplicates.get(normalize(line), ())
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def make_documents_with_shared_lines():
    rng = random.Random(0)
    lines = [f"Notice number {number} of this site" for number in range(70)]
    lines += ["é" * 19, "é" * 20, "É" * 20, "", " " + lines[0]]

    def sample_line():
        line = rng.choice(lines[-8:] if rng.random() < 0.4 else lines)
        return rng.choice([line, f"\t{line} \r", line.replace("Notice", "NOTICE")])

    texts = [
        "\n".join(sample_line() for _ in range(rng.randrange(1, 9))) for _ in range(70)
    ]
    documents = [(doc_id + 100, text) for doc_id, text in corpus.make_documents(texts)]
    return [
        *documents,
        documents[0],
        (101, texts[2]),
        (None, texts[3]),
        *corpus.make_edge_case_documents(),
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_report_matches_reference_for_any_batch_count(spark, configure, batches):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents = make_documents_with_shared_lines()
    report_df = line_dedup.repeated_line_report(
        corpus.table(spark, documents), batches=batches
    )
    assert corpus.sort_rows(report_df.collect()) == corpus.sort_rows(
        reference_dedup(documents)
    )


def test_preserves_extra_columns(spark):
    documents = make_documents_with_shared_lines()
    docs_df = corpus.table(spark, documents)
    expected = corpus.sort_rows(
        (doc_id, text) for doc_id, *_, text in reference_dedup(documents)
    )
    assert (
        corpus.assert_columns_preserved(
            docs_df, line_dedup.drop_repeated_lines(docs_df)
        )
        == expected
    )


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(corpus.table(spark, [])).isEmpty()


def test_index_compacts_and_recovers_from_interrupted_write(spark, tmp_path):
    def add_batch(batch_id):
        text = "\n".join(
            f"The line that is numbered {line}" for line in (0, batch_id, batch_id + 1)
        )
        lines_df = line_dedup.hash_lines(corpus.table(spark, [(batch_id, text)]))
        index = LineIndex(spark, str(tmp_path), fanout=2)
        duplicates = sorted(
            row.line_number
            for row in index.add(lines_df, f"night {batch_id}").collect()
        )
        return duplicates, [len(level) for level in index.levels]

    assert add_batch(1) == ([], [1])
    assert add_batch(2) == ([0, 1], [0, 1])
    with stopping(files, "append_entry"):
        add_batch(5)
    assert add_batch(5) == add_batch(5) == ([0], [1, 1])
    assert add_batch(4) == ([0, 2], [0, 0, 1])
    assert not spark.catalog.listTables(pattern="line_run_*")
