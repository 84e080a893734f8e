"""Find matching passages in batches of text segment pairs using seed-chain-align."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from basketweave.llm.kernels.arrays import (
    lengths_to_offsets,
    list_sums,
    parent_indices,
    ranges,
    run_offsets,
    unpack_lists,
)
from basketweave.llm.kernels.chaining import Match, PassageRules, align_chains
from basketweave.llm.kernels.words import mix64, window_hashes

_PASSAGE_COLUMNS = [
    "doc_id",
    "start",
    "end",
    "source_doc_id",
    "source_start",
    "source_end",
    "edits",
]
# Substitutions are optimal for gaps of up to this many words between seeds on the same diagonal.
_PLAIN_GAP = 2
_WORDS_PER_BATCH = 1 << 16
_HITS_PER_BATCH = 1 << 20


class Stretches(NamedTuple):
    """A batch of text segments, where segment ``i`` is ``words[at[i]:at[i] + length[i]]``."""

    words: np.ndarray
    at: np.ndarray
    length: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "Stretches":
        """Build segments from an Arrow table or record batch."""
        words, offsets = unpack_lists(batch["words"], np.uint32)
        doc_id = batch["doc_id"].to_numpy()
        start = batch["start"].to_numpy()
        return cls(words, offsets[:-1], np.diff(offsets), doc_id, start)

    def take(self, indices: np.ndarray | slice) -> "Stretches":
        """Select segments by index. Indices may be unordered or repeated."""
        return Stretches(self.words, *(column[indices] for column in self[1:]))

    def part(self, first: np.ndarray, stop: np.ndarray) -> "Stretches":
        """Slice each segment to the word range ``[first, stop)``, clipped to its bounds."""
        first = np.clip(first, 0, self.length)
        stop = np.clip(stop, 0, self.length)
        return self._replace(
            at=self.at + first, length=stop - first, start=self.start + first
        )

    def seeds(
        self, width: int, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment index, position and hash of each seed.

        Hashes are salted by group, so seeds only match within the same group.
        """
        counts = np.maximum(self.length - width + 1, 0)
        segment = parent_indices(lengths_to_offsets(counts))
        pos = ranges(np.zeros_like(counts), counts)
        hashes = window_hashes(
            self.words[ranges(self.at, self.length)].astype(np.uint64), width
        )
        salts = mix64(groups.astype(np.uint64)).view(np.int64)
        return (
            segment,
            pos,
            hashes[lengths_to_offsets(self.length)[segment] + pos] ^ salts[segment],
        )


class Pairs(NamedTuple):
    """Query segments (``own``) paired with their source segments.

    Query position ``x`` aligns within ``drift`` words of source position ``x + shift``.
    """

    own: Stretches
    sources: Stretches
    shift: np.ndarray
    drift: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Pairs":
        """Select pairs by index."""
        queries = self.own.take(indices)
        sources = self.sources.take(indices)
        return Pairs(queries, sources, self.shift[indices], self.drift[indices])


def _find_seed_hits(
    pairs: Pairs, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pair index, query position ``x`` and source position ``y`` of each seed hit.

    Any query seed present in the source is a hit, regardless of where it first occurred. If the
    source contains it more than once, only the occurrence nearest the expected position is used,
    so hits never outnumber words, even for texts that repeat a single word.
    """
    pair_ids = np.arange(len(pairs.shift))
    bits = int(pairs.sources.length.max()).bit_length()
    _, source_pos, source_keys = pairs.sources.seeds(width, pair_ids)
    pair, x, seeds = pairs.own.seeds(width, pair_ids)
    if not len(source_keys):
        return pair[:0], x[:0], x[:0]
    source_keys = np.sort(source_keys >> bits << bits | source_pos)
    query_keys = seeds >> bits << bits | np.clip(
        x + pairs.shift[pair], 0, (1 << bits) - 1
    )
    idx = np.searchsorted(source_keys, query_keys)
    below = source_keys.take(idx - 1, mode="clip")
    above = source_keys.take(idx, mode="clip")
    is_below = (query_keys - below).view(np.uint64) < (above - query_keys).view(
        np.uint64
    )
    nearest = np.where(is_below, below, above)
    is_hit = nearest >> bits == query_keys >> bits
    return pair[is_hit], x[is_hit], nearest[is_hit] & (1 << bits) - 1


def _find_matches(pairs: Pairs, width: int, max_step: int) -> np.ndarray:
    """Merge hits at most ``max_step`` apart on a diagonal into ``(pair, x, y, length)`` rows."""
    pair, x, y = _find_seed_hits(pairs, width)
    runs = run_offsets(pair, y - x, np.cumsum(np.diff(x, prepend=0) > max_step))
    first, last = runs[:-1], runs[1:] - 1
    return np.c_[pair[first], x[first], y[first], x[last] + width - x[first]]


def _prefilter_pairs(pairs: Pairs, rules: PassageRules) -> np.ndarray:
    """Return indices of pairs with enough word hits near the expected diagonal for a passage."""
    pair, x, y = _find_seed_hits(pairs, 1)
    in_band = abs(y - x - pairs.shift[pair]) <= pairs.drift[pair]
    # Score words relative to min_identity. A sentinel penalty stops runs from spanning pairs.
    offsets = lengths_to_offsets(pairs.own.length + 1)
    scores = np.full(offsets[-1], -rules.min_identity, float)
    scores[(offsets[pair] + x)[in_band]] += 1
    scores[offsets[1:] - 1] = -offsets[-1]
    sums = np.append(0, np.cumsum(scores))
    best_scores = (
        sums[rules.min_words :] - np.minimum.accumulate(sums)[: -rules.min_words]
    )
    return np.unique(parent_indices(offsets)[np.flatnonzero(best_scores > -1e-3)])


def _iter_passages(pairs: Pairs, rules: PassageRules) -> Iterator[tuple[int, ...]]:
    """Yield ``(pair, start, end, source_start, source_end, edits)`` for each passage."""
    queries, sources = pairs.own, pairs.sources
    matches = _find_matches(pairs, rules.seed_words, rules.seed_words + _PLAIN_GAP)
    for first, stop in pairwise(run_offsets(matches[:, 0])):
        pair = matches[first, 0]
        a, b = (
            side.words[side.at[pair] :][: side.length[pair]]
            for side in (queries, sources)
        )
        pair_matches = list(map(Match._make, matches[first:stop, 1:].tolist()))
        yield from (
            (pair, *passage) for passage in align_chains(a, b, pair_matches, rules)
        )
    # Chaining may truncate an exact repeat in favor of another match, so emit exact repeats too.
    # Among repeats that start close together, the first and last cover the rest.
    repeats = _find_matches(pairs, rules.min_words, 1)
    runs = run_offsets(repeats[:, 0], repeats[:, 1] // rules.min_words)
    for pair, x, y, length in repeats[np.union1d(runs[:-1], runs[1:] - 1)].tolist():
        yield pair, x, x + length, y, y + length, 0


def align_pairs(pairs: Pairs, rules: PassageRules) -> tuple[np.ndarray, pa.RecordBatch]:
    """Align pairs and return each passage's pair index and the passages in document coordinates."""
    passages = []
    word_offsets = lengths_to_offsets(pairs.own.length + pairs.sources.length)[:-1]
    for first, stop in pairwise(run_offsets(word_offsets // _WORDS_PER_BATCH)):
        candidates = first + _prefilter_pairs(pairs.take(slice(first, stop)), rules)
        if len(candidates):
            passages += [
                (candidates[i], *rest)
                for i, *rest in _iter_passages(pairs.take(candidates), rules)
            ]
    pair, x, x_end, y, y_end, edits = np.array(passages, np.int64).reshape(-1, 6).T
    queries, sources, *_ = pairs.take(pair)
    columns = [queries.doc_id, queries.start + x, queries.start + x_end]
    columns += [sources.doc_id, sources.start + y, sources.start + y_end, edits]
    return pair, pa.record_batch(columns, _PASSAGE_COLUMNS)


def align_requests(
    requests: pa.Table, block: pa.Table, rules: PassageRules
) -> pa.Table:
    """Align each request with the source segments it hits in ``block`` and return the passages."""
    block = block.sort_by([("address", "ascending"), ("start", "ascending")])
    queries = Stretches.of(requests)
    block_segments = Stretches.of(block)
    first, stop, min_diag, max_diag, expected_diag = map(
        np.asarray, requests["request"].flatten()
    )
    addresses = block["address"].to_numpy() + block_segments.start
    first_row = np.searchsorted(addresses, first, "right") - 1
    counts = np.searchsorted(addresses, stop) - first_row
    query_idx = parent_indices(lengths_to_offsets(counts))
    source_idx = ranges(first_row, counts)
    queries = queries.take(query_idx)
    full_sources = block_segments.take(source_idx)
    min_diag, max_diag, expected_diag = (
        diag[query_idx] - addresses[source_idx]
        for diag in (min_diag, max_diag, expected_diag)
    )
    sources = full_sources.part(
        min_diag - rules.max_gap_edits, max_diag + queries.length + rules.max_gap_edits
    )
    shift = expected_diag + full_sources.start - sources.start
    drift = max_diag - min_diag + rules.max_gap_edits
    return pa.table(align_pairs(Pairs(queries, sources, shift, drift), rules)[1])


def _rank_sources_by_votes(
    segments: Stretches, tiles: np.ndarray, is_query: np.ndarray, rules: PassageRules
) -> Iterator[tuple[np.ndarray, Pairs]]:
    """Yield query indices and candidate pairs, ranking each query's sources by descending votes.

    Each query seed casts one vote per occurrence in a source with a smaller ``doc_id`` in the same
    tile. Votes on nearby diagonals are summed into one band. Sources with identical vote patterns
    are equivalent for a query, so only the first is kept.
    """
    segment, pos, seeds = segments.seeds(rules.seed_words, tiles)
    query_seeds = np.flatnonzero(is_query[segment])
    source_seeds = np.flatnonzero(~is_query[segment])
    # Consecutive repeats of a word fall on adjacent diagonals, so keep only the first.
    source_seeds = source_seeds[
        run_offsets(segment[source_seeds], seeds[source_seeds])[:-1]
    ]
    source_seeds = source_seeds[np.argsort(seeds[source_seeds])]
    starts = np.searchsorted(seeds[source_seeds], seeds[query_seeds])
    counts = np.searchsorted(seeds[source_seeds], seeds[query_seeds], "right") - starts
    max_len = int(segments.length.max())
    shape = len(tiles), len(tiles), 2 * max_len + rules.max_gap_edits + 1, max_len
    query_offsets = run_offsets(segment[query_seeds])
    hit_offsets = lengths_to_offsets(counts)[query_offsets[:-1]]
    for first, stop in pairwise(
        query_offsets[run_offsets(hit_offsets // _HITS_PER_BATCH)]
    ):
        a = np.repeat(query_seeds[first:stop], counts[first:stop])
        b = source_seeds[ranges(starts[first:stop], counts[first:stop])]
        is_earlier = segments.doc_id[segment[b]] < segments.doc_id[segment[a]]
        a, b = a[is_earlier], b[is_earlier]
        hit_coords = segment[a], segment[b], max_len + pos[b] - pos[a], pos[a]
        keys = np.sort(np.ravel_multi_index(hit_coords, shape))
        bands = run_offsets(
            np.cumsum(np.diff(keys // max_len, prepend=0) > rules.max_gap_edits)
        )
        first_keys = keys[bands[:-1]]
        votes = np.diff(bands)
        x = keys % max_len
        query_idx, source_idx, diagonal, first_x = np.unravel_index(first_keys, shape)
        drift = (
            keys[bands[1:] - 1] // max_len - first_keys // max_len + rules.max_gap_edits
        )
        pattern = (keys - np.repeat(first_keys - first_x, votes)).view(np.uint64)
        pattern = list_sums(mix64(pattern).view(np.int64), bands)
        span = np.maximum.reduceat(x, bands[:-1]) - np.minimum.reduceat(x, bands[:-1])
        has_min_span = span + rules.seed_words >= rules.surviving_seeds(1)
        order = np.flatnonzero(
            has_min_span & (votes >= rules.surviving_seeds(rules.seed_words))
        )
        order = order[np.lexsort((pattern[order], -votes[order], query_idx[order]))]
        order = order[run_offsets(query_idx[order], pattern[order])[:-1]]
        queries = segments.take(query_idx[order])
        sources = segments.take(source_idx[order])
        yield query_idx[order], Pairs(
            queries, sources, diagonal[order] - max_len, drift[order]
        )


def align_tiles(batch: pa.RecordBatch, rules: PassageRules) -> pa.RecordBatch:
    """Align queries with sources in a batch of complete tiles and return the passages.

    Each query tries its ranked sources in rounds of doubling size, until a passage covers its
    position ``x`` or no sources remain.
    """
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    x = batch["x"].to_numpy()
    results = [pa.record_batch([x[:0]] * len(_PASSAGE_COLUMNS), _PASSAGE_COLUMNS)]
    is_pending = is_query.copy()
    for query_idx, pairs in _rank_sources_by_votes(
        Stretches.of(batch), batch["tile"].to_numpy(), is_query, rules
    ):
        counts = np.diff(run_offsets(query_idx))
        rounds = np.log2(ranges(np.ones_like(counts), counts)).astype(int)
        for round_num in np.unique(rounds):
            candidates = np.flatnonzero((rounds == round_num) & is_pending[query_idx])
            pair, passages = align_pairs(pairs.take(candidates), rules)
            row = query_idx[candidates[pair]]
            start = passages["start"].to_numpy()
            end = passages["end"].to_numpy()
            is_pending[row[(start <= x[row]) & (x[row] < end)]] = False
            results.append(passages)
    return pa.concat_batches(results)


def drop_redundant_passages(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Drop passages fully covered by the remaining ones, starting with the lowest ranked.

    The batch must contain all passages of each document, grouped by document and sorted best first.
    """
    starts = passages["start"].to_numpy()
    ends = passages["end"].to_numpy()
    keep_mask = np.zeros(len(passages), bool)
    for first, last in pairwise(run_offsets(passages["doc_id"].to_numpy())):
        end_counts = np.bincount(ends[first:last])
        coverage = np.cumsum(
            np.bincount(starts[first:last], minlength=len(end_counts)) - end_counts
        )
        for i in reversed(range(first, last)):
            keep_mask[i] = coverage[starts[i] : ends[i]].min() == 1
            coverage[starts[i] : ends[i]] -= not keep_mask[i]
    return passages.filter(keep_mask)
