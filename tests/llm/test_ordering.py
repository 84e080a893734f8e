"""Test the next-text lookup against a sorted Python list."""

import pytest

from basketweave.llm.ordering import with_next_text
from tests.llm import corpus

# IDs that collide when cast to double, each shared by two rows.
DENSE_ID_DOCUMENTS = [(2**62 + i // 2, f"text {i * 7 % 300}") for i in range(300)]


@pytest.mark.parametrize(
    "documents",
    [
        [],
        [(1, "alone")],
        [(None, "no id")],
        DENSE_ID_DOCUMENTS + corpus.make_edge_case_documents(),
    ],
    ids=len,
)
def test_next_text_follows_sort_order(spark, documents):
    rows = sorted(
        (doc_id, text or "") for doc_id, text in documents if doc_id is not None
    )
    expected = [
        (*row, next_text) for row, (_, next_text) in zip(rows, rows[1:] + rows[:1])
    ]
    expected += [(None, text, "") for doc_id, text in documents if doc_id is None]
    actual = with_next_text(corpus.table(spark, documents)).collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)
