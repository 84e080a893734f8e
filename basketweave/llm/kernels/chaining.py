"""Collinear chaining of seed matches between two word sequences, and alignment along the chains.

``x`` is a word's position in the later document and ``y`` its position in the earlier (source) one.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from math import ceil, inf
from typing import NamedTuple

import numpy as np

# Chaining penalty per word skipped in either text. Each matched word scores 1.
_GAP_COST = 0.1
# Extension penalty per edit, in words, and the number of edits without improvement before stopping.
_EDIT_COST, _FRUITLESS_EDITS = 3, 6
# Fallback for passages that would be too short: allows extensions where every other word matches.
_LENIENT_EDIT_COST = 1.4
# Minimum seeds per chain. Unrelated texts often share a phrase that produces one or two seeds.
_CHAIN_SEEDS = 3


@dataclass(frozen=True)
class PassageRules:
    """Thresholds that define a duplicate passage, and the seed parameters derived from them."""

    min_words: int = 50
    min_identity: float = 0.75
    # A passage is split where the edit distance of the gap between two matches exceeds this.
    max_gap_edits: int = 16

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "min_words must be positive, and min_identity above 0 and at most 1"
            )

    def surviving_seeds(self, width: int) -> int:
        """Return the minimum intact seeds per passage, as each edit breaks at most ``width``."""
        return (
            ceil(self.min_words * (1 - width * (1 - self.min_identity)) - 1e-9)
            - width
            + 1
        )

    @cached_property
    def seed_words(self) -> int:
        """The largest seed width that guarantees every passage enough seeds for a chain."""
        widths = range(1, self.min_words + 1)
        return max(
            (w for w in widths if self.surviving_seeds(w) >= _CHAIN_SEEDS), default=1
        )

    @property
    def long_seed_words(self) -> int:
        """The seed width for text whose short seeds have mostly been seen before."""
        return min(2 * self.seed_words, self.min_words)

    @cached_property
    def chain_seeds(self) -> int:
        """The minimum number of seeds a chain needs to be aligned."""
        return min(_CHAIN_SEEDS, self.surviving_seeds(self.seed_words))


class Match(NamedTuple):
    """A run of consecutive seeds on one diagonal, from the first seed's start to the last's end."""

    x: int
    y: int
    length: int


class MaxFenwickTree:
    """Fenwick tree for O(log n) prefix-maximum queries over (score, index) entries."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-inf, -1)] * (size + 1)

    def offer(self, pos: int, entry: tuple[float, int]) -> None:
        """Update a zero-based position to the maximum of its current value and ``entry``."""
        pos += 1
        while pos < len(self._nodes):
            self._nodes[pos] = max(self._nodes[pos], entry)
            pos += pos & -pos

    def best_before(self, pos: int) -> tuple[float, int]:
        """Return the maximum entry over all positions before ``pos``."""
        best = self._nodes[0]
        while pos:
            best = max(best, self._nodes[pos])
            pos -= pos & -pos
        return best


def find_best_chains(matches: list[Match], seed_words: int) -> list[list[Match]]:
    """Split matches sorted by ``x`` into chains that also ascend in ``y``, highest score first.

    The gap cost is linear in both texts, so it separates into one term per match. A match's best
    predecessor is then a prefix maximum over the matches whose last seed precedes it in the source.
    """
    last_seeds = sorted({y + length - seed_words for _, y, length in matches})
    tree = MaxFenwickTree(len(last_seeds))
    scores = []
    predecessors = {}
    for index, (x, y, length) in enumerate(matches):
        gain, best_index = tree.best_before(bisect_left(last_seeds, y))
        gain -= _GAP_COST * (x + y)
        scores.append(length + max(gain, 0))
        predecessors[index] = best_index if gain > 0 else None
        pos = bisect_left(last_seeds, y + length - seed_words)
        tree.offer(pos, (scores[-1] + _GAP_COST * (x + y + 2 * length), index))
    chains = []
    for index in sorted(predecessors, key=scores.__getitem__, reverse=True):
        chains.append([])
        while index in predecessors:
            chains[-1].append(matches[index])
            index = predecessors.pop(index)
    return [chain[::-1] for chain in chains if chain]


def _wavefronts(a: list[int], b: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest position in ``a`` on each diagonal, for 0, 1, 2... edits.

    A diagonal is the position in ``b`` minus the position in ``a``.
    """
    front = {0: 0}
    while True:
        for diag, pos in front.items():
            while pos < len(a) and pos + diag < len(b) and a[pos] == b[pos + diag]:
                pos += 1
            front[diag] = pos
        yield front
        for diag, pos in list(front.items()):
            for new_diag, new_pos in (
                (diag, pos + 1),
                (diag - 1, pos + 1),
                (diag + 1, pos),
            ):
                if front.get(new_diag, -1) < new_pos <= min(len(a), len(b) - new_diag):
                    front[new_diag] = new_pos


def edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> int | None:
    """Return the Levenshtein distance of two sequences, or None if it exceeds ``max_edits``."""
    for edits, front in enumerate(
        islice(_wavefronts(a.tolist(), b.tolist()), max_edits + 1)
    ):
        if front.get(len(b) - len(a)) == len(a):
            return edits
    return None


def _extend_alignment(
    a: np.ndarray, b: np.ndarray, edit_cost: float
) -> tuple[int, int, int]:
    """Return both prefix lengths and the edit count of the best-scoring prefix alignment."""
    best_score, best = 0, (0, 0, 0)
    for edits, front in enumerate(_wavefronts(a.tolist(), b.tolist())):
        for diag, pos in front.items():
            if (score := pos + diag / 2 - edit_cost * edits) > best_score:
                best_score, best = score, (pos, pos + diag, edits)
        if edits - best[2] >= _FRUITLESS_EDITS:
            break
    return best


def _find_valid_passages(
    points: list[tuple[int, int, int]], rules: PassageRules
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the longest valid passages between (x, y, cumulative edits) alignment points."""
    if points[-1][0] - points[0][0] < rules.min_words:
        return
    xs, ys, edits = np.array(points).T
    covered_end = 0
    for x, y, start_edits in points:
        max_edits = (1 - rules.min_identity) * np.maximum(xs - x, ys - y) + 1e-9
        ends = np.flatnonzero(
            (xs - x >= rules.min_words) & (edits - start_edits <= max_edits)
        )
        if len(ends) and xs[ends[-1]] > covered_end:
            covered_end = xs[ends[-1]]
            yield x, covered_end, y, ys[ends[-1]], edits[ends[-1]] - start_edits
        if covered_end == xs[-1]:
            return


def align(
    a: np.ndarray, b: np.ndarray, chain: list[Match], rules: PassageRules
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the passages along a chain as ``(a_start, a_end, b_start, b_end, edits)``."""
    segments = []
    x_end = y_end = edits = 0
    for x, y, length in chain:
        overlap = max(x_end - x, y_end - y, 0)
        if overlap >= length:
            continue
        x, y, length = x + overlap, y + overlap, length - overlap
        gap_edits = (
            edit_distance(a[x_end:x], b[y_end:y], rules.max_gap_edits)
            if segments
            else None
        )
        if gap_edits is None:
            segments.append([])
        x_end, y_end, start_edits = x + length, y + length, edits + (gap_edits or 0)
        edits = start_edits + np.count_nonzero(a[x:x_end] != b[y:y_end])
        segments[-1] += [(x, y, start_edits), (x_end, y_end, edits)]
    left_limit, right_limits = 0, [*(segment[0][0] for segment in segments[1:]), len(a)]
    for segment, right_limit in zip(segments, right_limits):
        (x, y, start_edits), (x_end, y_end, edits) = segment[0], segment[-1]
        left = [words[::-1][: rules.min_words] for words in (a[left_limit:x], b[:y])]
        right = [
            words[: rules.min_words] for words in (a[x_end:right_limit], b[y_end:])
        ]
        for cost in (_EDIT_COST, _LENIENT_EDIT_COST):
            left_x, left_y, left_edits = _extend_alignment(*left, cost)
            right_x, right_y, right_edits = _extend_alignment(*right, cost)
            first = x - left_x, y - left_y, start_edits - left_edits
            last = x_end + right_x, y_end + right_y, edits + right_edits
            if passages := list(_find_valid_passages([first, *segment, last], rules)):
                left_limit = passages[-1][1]
                yield from passages
                break


def align_chains(
    a: np.ndarray, b: np.ndarray, matches: list[Match], rules: PassageRules
) -> Iterator[tuple[int, int, int, int, int]]:
    """Chain the matches and yield their passages, skipping chains covered by better ones."""
    uncovered = np.ones(len(a), bool)
    for chain in find_best_chains(matches, rules.seed_words):
        n_seeds = sum(length - rules.seed_words + 1 for *_, length in chain)
        if n_seeds >= rules.chain_seeds and any(
            uncovered[x : x + n].any() for x, _, n in chain
        ):
            for passage in align(a, b, chain, rules):
                uncovered[passage[0] : passage[1]] = False
                yield passage
