"""Test that every token is packed exactly once and that first-fit matches a linear search."""

import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketweave.llm import packing, queries
from basketweave.llm.kernels.packing import WordEncoder, encode_texts, first_fit
from tests.llm import corpus


def assert_packed(pieces, documents, tokenizer_path, capacity):
    """Assert that pieces match the documents and pack without gaps. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in documents:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            crc = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            expected.append((doc_id, start, len(chunk), crc, len(ids)))
    assert corpus.sort_rows(piece[:5] for piece in pieces) == corpus.sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@settings(deadline=None)
@given(st.lists(st.integers(1, 10), min_size=1, max_size=40))
def test_tournament_tree_first_fit_matches_linear_search(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 10)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 10) == expected


def test_word_encoder_matches_tokenizer_across_unicode(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    code_points = [*range(0x3400), *range(0xE000, 0x1F000, 7)]
    texts = [
        f"{char} Σ{char}. {char}{char}'S ᄀ{char}" for char in map(chr, code_points)
    ]
    assert WordEncoder(tokenizer).ids(pa.array(texts)).to_pylist() == encode_texts(
        tokenizer, texts
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_cases_round_trip_through_sequences(spark, tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    documents = corpus.make_edge_case_documents()
    docs_df = corpus.table(spark, documents)
    packed_df = packing.pack_documents(
        docs_df, path, 2, capacity=500, group_pieces=50, with_ids=True
    )
    pieces = packed_df.collect()
    assert_packed(pieces, documents, path, 500)
    sequences = {
        row[0]: row for row in packing.assemble_sequences(packed_df, -1, 500).collect()
    }
    for piece in pieces:
        ids = sequences[piece.sequence_id].ids[
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) == piece.ids_crc32
    for row in sequences.values():
        assert len(row.ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 500)
        assert row.ids.count(-1) == len(row.ids) - row.n_tokens


def test_duplicate_rows_are_distributed_evenly_across_groups(spark, tokenizer_dir):
    docs_df = corpus.table(spark, [(7, "word")] * 1000)
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    pieces = packing.pack_documents(docs_df, path, 2, group_pieces=100).collect()
    assert list(Counter(piece.sequence_id for piece in pieces).values()) == [100] * 10


def test_empty_table(spark):
    assert queries.pack_training_sequences(corpus.table(spark, [])).isEmpty()


def test_sample_padding_is_below_one_percent(spark, medium, sample, tokenizer_dir):
    pieces = queries.packed_pieces(spark, medium).collect()
    documents = [(doc["doc_id"], doc["text"]) for doc in sample]
    assert (
        assert_packed(pieces, documents, f"{tokenizer_dir}/word_bpe_49k.json", 4096)
        < 0.01
    )
