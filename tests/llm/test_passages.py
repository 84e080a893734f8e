"""Test passage detection against injected repeats, exhaustive search and dynamic programming."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from basketweave.llm.kernels import chaining, words
from basketweave.llm.kernels.chaining import Match
from tests.llm import corpus


def reference_edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def assert_sound_and_complete(documents, passages):
    """Assert that passages align as reported and fully cover every verbatim 50-word repeat."""
    words_by_doc = {
        doc_id: corpus.words(corpus.lowercase_ascii(text))
        for doc_id, text in documents
        if doc_id is not None
    }
    covered = {
        doc_id: np.zeros(len(doc_words), bool)
        for doc_id, doc_words in words_by_doc.items()
    }
    for passage in passages:
        a = words_by_doc[passage.doc_id][passage.start : passage.end]
        b = words_by_doc[passage.source_doc_id][
            passage.source_start : passage.source_end
        ]
        assert passage.source_doc_id < passage.doc_id and passage.identity >= 0.75
        assert len(a) == passage.end - passage.start >= 50
        assert a == b or len(a) > 400 or reference_edit_distance(a, b) <= passage.edits
        covered[passage.doc_id][passage.start : passage.end] = True
    first_doc_by_window = {}
    for doc_id, doc_words in sorted(words_by_doc.items()):
        for start in range(len(doc_words) - 49):
            if (
                first_doc_by_window.setdefault(
                    hash(tuple(doc_words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert covered[doc_id][start : start + 50].all()


def embed_in_random_text(seed, passage):
    return (
        corpus.generate_words(seed, 30 + seed % 50)
        + passage
        + corpus.generate_words(seed + 5000, 40)
    )


def replace_words(text, positions):
    """Return a copy with the words at the given positions replaced by placeholders."""
    return [f"changed{i}" if i in positions else word for i, word in enumerate(text)]


def test_detects_passage_despite_low_identity_suffix():
    source = np.arange(400)
    mutated = np.where((source >= 60) & (source % 3 == 0), -1, source)
    chain = [Match(0, 0, 60), *(Match(i, i, 2) for i in range(61, 398, 3))]
    (start, end, *_), *_ = chaining.align(
        mutated, source, chain, chaining.PassageRules()
    )
    assert start == 0 and end >= 60


def make_overlapping_excerpts(passage, seed=None, length=14, step=12):
    """Concatenate overlapping excerpts in reverse order or, if seeded, shuffled with filler words."""
    starts = range(0, len(passage) - 2, step)[::-1]
    if seed is None:
        return [word for start in starts for word in passage[start : start + length]]
    shuffled = random.Random(seed).sample(starts, len(starts))
    excerpts = [
        passage[start : start + length] + corpus.generate_words(seed * 99 + start, 25)
        for start in shuffled
    ]
    return sum(excerpts, [])


def has_alignment(a, b, min_words=50):
    """Return whether a span of ``a`` aligns within ``b`` at >= 75% identity, with matching ends."""
    a, b = np.array(a), np.array(b)
    match_matrix = a[:, None] == b
    positions = np.arange(len(b))
    for start in np.flatnonzero(match_matrix.any(axis=1)):
        edits = np.where(match_matrix[start], 0, len(a))
        for length, matches in enumerate(match_matrix[start + 1 :], 2):
            edits = np.minimum.accumulate(edits - positions) + positions
            diagonal = np.append(len(a), edits[:-1])
            if length >= min_words and (4 * diagonal[matches] <= length).any():
                return True
            edits = np.minimum(diagonal + ~matches, edits + 1)
    return False


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\x00\x85 \n", max_size=40)))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = words.word_hashes32(pa.array(texts, pa.string()))
    tokenized = [corpus.words(corpus.lowercase_ascii(text)) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(hashes, sum(tokenized, []))))
        == len(set(hashes))
        == len(set(sum(tokenized, [])))
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=12)] * 2)
def test_edit_distance(a, b):
    distance = reference_edit_distance(a, b)
    assert chaining.edit_distance(np.array(a), np.array(b), 5) == (
        distance if distance <= 5 else None
    )


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_matches_a_quadratic_search(seed):
    rng = random.Random(seed)
    matches = [
        Match(30 * n, rng.randrange(900), rng.randrange(6, 30)) for n in range(30)
    ]

    def gap_penalty(a, b):
        return 0.1 * (b.x + b.y - a.x - a.y - 2 * a.length)

    best_scores = {}
    for b in matches:
        gains = [
            score - gap_penalty(a, b)
            for a, score in best_scores.items()
            if a.y + a.length - 6 < b.y
        ]
        best_scores[b] = b.length + max([0, *gains])
    best_chain, *other_chains = chaining.find_best_chains(matches, 6)
    score = sum(match.length for match in best_chain) - sum(
        map(gap_penalty, best_chain, best_chain[1:])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(sum(other_chains, best_chain)) == matches
