"""Context-tree weighting from counts (Willems, Shtarkov and Tjalkens, 1995).

An *n-gram* packs a byte and the ``depth`` bytes before it into one little-endian integer, so the
byte itself is the most significant, followed by its nearest context. Each byte is decomposed into
eight binary decisions, and each of the 255 bit *prefixes*, encoded with a leading 1, has its own
context tree. A *node* is ``context << 8 | prefix``.

The Krichevsky-Trofimov probability of a node's bits depends only on their counts, so the trees can
be weighted without rescanning the text, one *tier* (the levels from ``depth`` up to ``top``) at a
time. Truncating an n-gram to ``top`` bytes of context gives its *stem*, which is an n-gram of the
parent tier. A *branch* groups the n-grams whose stems share a context, and is weighted
independently.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from basketweave.llm.kernels.arrays import to_list_array

_GAMMA_TABLE_LIMIT = 64
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(n / 2) for n in range(1, 2 * _GAMMA_TABLE_LIMIT + 1))]
)


class TreeLevel(NamedTuple):
    """The nodes at one depth, with their bit counts and log weighted probabilities."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for multiples of 0.5: table lookup if small, else Stirling's series."""
    series = (
        (x - 0.5) * np.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
    )
    return np.where(
        x < _GAMMA_TABLE_LIMIT,
        _LOG_GAMMA_OF_HALVES[(2 * np.minimum(x, _GAMMA_TABLE_LIMIT)).astype(int)],
        series,
    )


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _next_bit_probability(
    level: TreeLevel, idx: np.ndarray, bits: np.ndarray | int
) -> np.ndarray:
    zeros, ones = level.zeros[idx], level.ones[idx]
    return (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)


def _weight_nodes(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray
) -> tuple[TreeLevel, np.ndarray]:
    """Average each node's KT estimate with its children's joint probability.

    Returns:
        The weighted level, and the posterior weight of each node's KT estimate.
    """
    log_kt = _log_kt_estimate(zeros, ones)
    log_sum = np.logaddexp(log_kt, log_children)
    return TreeLevel(nodes, zeros, ones, log_sum - math.log(2)), np.exp(
        log_kt - log_sum
    )


def _build_parent_level(level: TreeLevel) -> tuple[TreeLevel, np.ndarray, np.ndarray]:
    """Return the parent level, its nodes' posterior weights, and each child's parent index."""
    nodes, idx = np.unique(
        level.node >> 16 << 8 | level.node & 255, return_inverse=True
    )
    return (
        *_weight_nodes(
            nodes, *(np.bincount(idx, col, len(nodes)) for col in level[1:])
        ),
        idx,
    )


def _to_bit_rows(column: pa.Array) -> np.ndarray:
    """Transpose a column of eight-element lists into one row per bit position."""
    return column.flatten().to_numpy().reshape(-1, 8).T


def _to_ngram_lists(values: list[np.ndarray]) -> pa.Array:
    flat = np.column_stack(values).ravel()
    return to_list_array(flat, np.arange(0, len(flat) + 1, 8))


def _mix_up_to_ancestor(
    rows: pa.RecordBatch, depth: int, top: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``log_weighted``, ``own`` and ``passed`` at each n-gram's stem, per bit position.

    P(bit at the stem's node) = ``own`` + ``passed`` * P(bit at the n-gram's node). Without a
    ``log_weighted`` column the n-grams are leaves, and ``passed`` is zero.
    """
    ngrams = rows["unit"].to_numpy()
    counts = rows["count"].to_numpy()
    log_probs = (
        _to_bit_rows(rows["log_weighted"])
        if "log_weighted" in rows.column_names
        else None
    )
    symbols, contexts = np.divmod(ngrams, 256**depth)
    for pos in range(8):
        bits = symbols >> (7 - pos) & 1
        nodes, idx = np.unique(
            contexts << 8 | (symbols | 256) >> (8 - pos), return_inverse=True
        )
        zeros = np.bincount(idx, counts * (1 - bits))
        ones = np.bincount(idx, counts * bits)
        level = TreeLevel(nodes, zeros, ones, _log_kt_estimate(zeros, ones))
        if log_probs is None:
            own = _next_bit_probability(level, idx, bits)
            passed = np.zeros(len(rows))
        else:
            level.log_weighted[idx] = log_probs[pos]
            own = np.zeros(len(rows))
            passed = np.ones(len(rows))
        for _ in range(depth - top):
            level, posterior, parent_idx = _build_parent_level(level)
            idx = parent_idx[idx]
            own += posterior[idx] * (_next_bit_probability(level, idx, bits) - own)
            passed *= 1 - posterior[idx]
        yield level.log_weighted[idx], own, passed


def _mix_from_root(
    rows: pa.RecordBatch, depth: int, top: int
) -> tuple[pa.RecordBatch, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the n-gram rows and their per-bit mixtures, given branches and their stem mixtures."""
    ngrams = rows.filter(rows["own"].is_null())
    parents = rows.filter(rows["own"].is_valid())
    stem_units = ngrams["unit"].to_numpy() >> 8 * (depth - top)
    # The top tier has no stem rows, so lookups return -1 and select the appended identity mixture.
    stem_idx = pd.Index(parents["unit"].to_numpy()).get_indexer(stem_units)

    def iter_bit_mixtures() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        tiers = zip(
            _mix_up_to_ancestor(ngrams, depth, top),
            _to_bit_rows(parents["own"]),
            _to_bit_rows(parents["passed"]),
        )
        for (_, own, passed), parent_own, parent_passed in tiers:
            tier_weight = np.append(parent_passed, 1)[stem_idx]
            yield np.append(parent_own, 0)[
                stem_idx
            ] + tier_weight * own, tier_weight * passed

    return ngrams, iter_bit_mixtures()


def stems(rows: pa.RecordBatch, depth: int, top: int) -> pa.RecordBatch:
    """Aggregate complete branches by stem, computing ``count`` and per-bit ``log_weighted``."""
    stem_units = rows["unit"].to_numpy() >> 8 * (depth - top)
    units, first, stem_idx = np.unique(
        stem_units, return_index=True, return_inverse=True
    )
    weighted = _to_ngram_lists(
        [
            log_weighted[first]
            for log_weighted, *_ in _mix_up_to_ancestor(rows, depth, top)
        ]
    )
    counts = np.bincount(stem_idx, rows["count"].to_numpy())
    return pa.record_batch({"unit": units, "count": counts, "log_weighted": weighted})


def mixtures(rows: pa.RecordBatch, depth: int, top: int) -> pa.RecordBatch:
    """Compute the mixture coefficients for each bit of each n-gram.

    P(bit) = ``own`` + ``passed`` * P(bit at the n-gram's node).
    """
    ngrams, bit_mixtures = _mix_from_root(rows, depth, top)
    own, passed = map(_to_ngram_lists, zip(*bit_mixtures))
    return pa.record_batch({"unit": ngrams["unit"], "own": own, "passed": passed})


def gram_scores(rows: pa.RecordBatch, depth: int, top: int) -> pa.RecordBatch:
    """Add a ``score`` column, log10 P(byte | context), to the n-grams of the deepest tier."""
    ngrams, bit_mixtures = _mix_from_root(rows, depth, top)
    scores = sum(np.log10(prob) for prob, _ in bit_mixtures)
    return ngrams.drop_columns(["branch", "own", "passed"]).append_column(
        "score", pa.array(scores)
    )
