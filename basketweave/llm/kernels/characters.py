"""Character n-gram counting and cross-entropy scoring under Kneser-Ney models."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.llm.kernels.arrays import (
    lengths_to_offsets,
    list_sums,
    parent_indices,
    ranges,
)
from basketweave.llm.kernels.words import window_hashes

_SPACE = ord(" ")
# Per-character probability of the uniform distribution that every model's unigrams back off to.
_UNIFORM_PROBABILITY = 1 / 65_536


@dataclass(frozen=True)
class HashArray:
    """Lookup table from n-gram to value, using binary search over sorted n-gram hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.Array, values: np.ndarray) -> "HashArray":
        """Build a table from a non-empty array of n-grams, which may differ in length."""
        code_points, offsets = _code_points(ngrams)
        lengths = np.diff(offsets)
        hashes = np.zeros(len(ngrams), np.int64)
        for length in np.unique(lengths):
            mask = lengths == length
            hashes[mask] = window_hashes(code_points, length)[offsets[:-1][mask]]
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each hash, or ``default`` where it is missing."""
        idx = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[idx] == hashes, self.values[idx], default)


@dataclass(frozen=True)
class CharacterModel:
    """Interpolated character n-gram model.

    P(c | context) = own[context + c] + backoff[context] * P(c | context[1:]).
    """

    own: HashArray
    backoff: HashArray


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def _normalize_texts(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase letters, combining marks and single spaces.

    Returns:
        The code points, with each text left-padded with spaces as initial context; the start index
        of each n-gram; and the offsets of each text's n-grams. Texts without letters have none.
    """
    code_points, offsets = _code_points(texts)
    freqs = np.bincount(code_points, minlength=1)
    char_map = np.full(len(freqs), _SPACE, np.uint32)
    is_letter = np.zeros(len(freqs), bool)
    for code in np.flatnonzero(freqs):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    has_letter = list_sums(is_letter[code_points], offsets) > 0
    padded = np.insert(char_map[code_points], np.repeat(offsets, order), _SPACE)
    starts = offsets + order * np.arange(len(offsets))
    keep_mask = padded != _SPACE
    keep_mask[1:] |= padded[:-1] != _SPACE
    # The first padding space terminates the previous text; the rest are never collapsed.
    keep_mask[ranges(starts + 1, np.full(len(starts), order - 1))] = True
    starts = lengths_to_offsets(keep_mask)[starts + 1]
    counts = (np.diff(starts) - order + 1) * has_letter
    return padded[keep_mask], ranges(starts[:-1], counts), lengths_to_offsets(counts)


def _distinct_ngrams(
    code_points: np.ndarray, starts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams as rows of code points, and the row index for each start."""
    encoded = pa.array(window_hashes(code_points, order)[starts]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    positions = np.zeros(len(encoded.dictionary), np.int64)
    positions[ngram_ids] = starts
    return code_points[positions[:, None] + np.arange(order)], ngram_ids


def count_grams(docs: pa.RecordBatch, order: int) -> pa.RecordBatch:
    """Count the highest-order n-grams, grouped by ``lang`` and ``gram``."""
    code_points, starts, offsets = _normalize_texts(docs["text"], order)
    ngrams, ngram_ids = _distinct_ngrams(code_points, starts, order)
    langs = docs["lang"].dictionary_encode()
    n_langs = len(langs.dictionary)
    keys = (
        ngram_ids.astype(np.int64) * n_langs
        + langs.indices.to_numpy()[parent_indices(offsets)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    ngram_strings = pa.array(ngrams.view(f"<U{order}").ravel().tolist(), pa.string())
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(keys % n_langs),
            "gram": ngram_strings.take(keys // n_langs),
            "count": counts,
        }
    )


def cross_entropies(
    docs: pa.RecordBatch, models: list[CharacterModel], order: int
) -> pa.RecordBatch:
    """Replace ``text`` with ``n_chars`` and per-model ``entropies``, in bits per character."""
    code_points, starts, offsets = _normalize_texts(docs["text"], order)
    ngrams, ngram_ids = _distinct_ngrams(code_points, starts, order)

    def hash_spans(start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        hashes = window_hashes(ngrams.ravel(), stop - start)[start::order][
            : len(ngrams)
        ]
        return np.unique(hashes, return_inverse=True)

    levels = [
        (hash_spans(i, order), hash_spans(i, order - 1)) for i in reversed(range(order))
    ]
    lengths = np.diff(offsets)
    entropies = np.zeros((len(docs), len(models)))
    for col, model in enumerate(models):
        prob = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for (suffixes, suffix_idx), (contexts, context_idx) in levels:
            prob *= model.backoff.get(contexts, 1)[context_idx]
            prob += model.own.get(suffixes, 0)[suffix_idx]
        entropies[:, col] = list_sums(
            (-np.log2(prob))[ngram_ids], offsets
        ) / np.maximum(lengths, 1)
    result = docs.append_column("n_chars", pa.array(lengths)).drop_columns("text")
    return result.append_column(
        "entropies", pa.array(list(entropies), pa.list_(pa.float64()))
    )
