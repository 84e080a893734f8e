"""Test the backtracking encoder and the decoder against the sentencepiece library."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from basketweave.llm import queries, sentence_pieces
from basketweave.llm.kernels.pieces import BacktrackingEncoder
from basketweave.runtime.sizing import create_local_df
from tests.llm import corpus


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return sentence_pieces.load_vocabulary(f"{tokenizer_dir}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return BacktrackingEncoder(vocabulary)


@settings(deadline=None, max_examples=500)
@given(
    st.text("abest =-*\n")
    | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
)
def test_backtracking_encoder_matches_sentencepiece(library, encoder, text):
    assert encoder.encode(f" x{text}") == library.encode(f"x{text}")


def test_edge_cases_and_concatenated_pieces_match_sentencepiece(
    spark, library, vocabulary
):
    rng = random.Random(0)
    pieces = list(vocabulary.scores)
    rng.shuffle(pieces)
    texts = ["".join(pieces[start::200]) for start in range(200)]
    texts += [f"a{' ' * length}b{' ' * length}" for length in range(70)]
    documents = corpus.make_documents(texts) + corpus.make_edge_case_documents()
    encoded_df = sentence_pieces.encode_documents(
        corpus.table(spark, documents), vocabulary, True
    )
    encodings = [(doc_id, library.encode(text or "")) for doc_id, text in documents]
    expected = [(doc_id, ids, library.decode(ids)) for doc_id, ids in encodings]
    assert corpus.sort_rows(encoded_df.collect()) == corpus.sort_rows(expected)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, vocabulary):
    rng = random.Random(0)
    token_ids = [0, 1, 2, 35, 259, 261, 28705, 28706, 133, 163, 198, 229, 243]
    sequences = [rng.choices(token_ids, k=rng.randrange(7)) for _ in range(2000)]
    rows = list(enumerate([*sequences, None, [None, -1, 32_000]]))
    encoded_df = create_local_df(spark, rows, "doc_id bigint, ids array<int>")
    decoded = sorted(sentence_pieces.decode_documents(encoded_df, vocabulary).collect())
    assert [text for _, text in decoded] == [
        library.decode(ids) for ids in [*sequences, [], [0] * 3]
    ]


def test_empty_table(spark, vocabulary):
    encoded_df = sentence_pieces.encode_documents(corpus.table(spark, []), vocabulary)
    assert sentence_pieces.decode_documents(encoded_df, vocabulary).isEmpty()


def test_sample_digests(spark, medium, sample, library):
    def compute_digests(text):
        ids = library.encode(text)
        parts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(hashlib.sha256(part.encode()).hexdigest() for part in parts)

    actual = queries.sentence_piece_digests(spark, medium).collect()
    assert sorted(actual) == sorted(
        (doc["doc_id"], *compute_digests(doc["text"])) for doc in sample
    )
