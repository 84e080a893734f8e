"""Prefix filtering of shingle sets, and exact Jaccard matching within groups of bounded size."""

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketweave.llm.kernels.arrays import (
    SLICE_SIZE,
    Batches,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    packed,
    ranges,
    run_offsets,
    slice_batches,
    partial_sum_by,
    unpack_lists,
)
from basketweave.llm.kernels.words import shingle_sets

_SHORT_LIST_THRESHOLD = 16
_SETS_PER_BATCH = 256
_LISTS_PER_PRODUCT = 2048


def repeated_shingles(batches: Batches, width: int) -> Batches:
    """Compute partial document frequencies (``holders``) of shingles shared within a slice."""

    def count_repeated(rows: pa.RecordBatch) -> pa.Table:
        shingles, doc_freqs = np.unique(
            shingle_sets(rows["text"], width)[0], return_counts=True
        )
        return pa.table({"shingle": shingles, "holders": doc_freqs}).filter(
            doc_freqs > 1
        )

    return partial_sum_by("shingle", map(count_repeated, slice_batches(batches)))


def count_skippable_signatures(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return how many signatures each set may skip: about 1/30 of the minimum overlap to match."""
    return (sizes * percent + 2000) // 3000


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return prefix lengths at which two similar sets share two more elements than both skip."""
    min_overlap = -(-sizes * percent // 100)
    n_skippable = count_skippable_signatures(
        sizes, percent
    ) + count_skippable_signatures(sizes * 100 // percent, percent)
    return np.minimum(sizes, sizes - min_overlap + n_skippable + 2)


def set_prefixes(
    rows: pa.RecordBatch, width: int, percent: int, common: pd.Series
) -> pa.RecordBatch:
    """Compute the ``prefix`` (rarest shingles first) and metadata of each text's shingle set."""
    shingles, offsets = shingle_sets(rows["text"], width)
    doc_freqs = np.append(common.to_numpy(), 0)[common.index.get_indexer(shingles)]
    order = np.argsort(parent_indices(offsets) << 40 | doc_freqs, kind="stable")
    sizes = np.diff(offsets)
    lengths = prefix_lengths(sizes, percent)
    prefix_idx = order[ranges(offsets[:-1], lengths)]
    prefix_offsets = lengths_to_offsets(lengths)
    posting_lengths = np.concatenate([[0, 0], doc_freqs[prefix_idx]])
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ],
            "prefix": to_list_array(shingles[prefix_idx], prefix_offsets),
            "spares": count_skippable_signatures(sizes, percent),
            "longest_list": posting_lengths[prefix_offsets[1:] + 1] * (lengths > 0),
            "second_list": posting_lengths[prefix_offsets[1:]] * (lengths > 1),
        }
    )


def tile_links(rows: pa.RecordBatch, width: int, percent: int) -> pa.RecordBatch:
    """Link each ``node`` to the ``leader`` of its similarity component, for complete tiles."""
    nodes = rows["node"].to_numpy()
    leaders = nodes.copy()
    for tile, overlap, union in _compare_tiles(rows, width):
        leaders[tile] = nodes[tile][_label_components(100 * overlap >= percent * union)]
    return pa.record_batch({"node": nodes, "leader": leaders}).filter(nodes != leaders)


def find_similar_pairs(tile: pa.Table, width: int, percent: int) -> pa.Table:
    """Return all ``node`` pairs in a tile with similar texts, and their Jaccard ``similarity``."""
    nodes = tile["node"].to_numpy()
    ((_, overlap, union),) = _compare_tiles(pa.concat_batches(tile.to_batches()), width)
    pairs = np.nonzero((100 * overlap >= percent * union) & (nodes[:, None] < nodes))
    columns = [nodes[pairs[0]], nodes[pairs[1]], overlap[pairs] / union[pairs]]
    return pa.table(columns, ["doc_id", "other_id", "similarity"])


def majority_sets(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Compute each component's ``pivot``: the shingles found in over half of its input texts."""
    shingles, offsets = shingle_sets(rows["text"], width)
    groups = run_offsets(rows["component_id"].to_numpy())
    pivots = []
    for start, stop in pairwise(groups):
        distinct, counts = np.unique(
            shingles[offsets[start] : offsets[stop]], return_counts=True
        )
        pivots.append(distinct[2 * counts > stop - start].tobytes())
    return (
        rows.select(["component_id"])
        .take(groups[:-1])
        .append_column("pivot", pa.array(pivots))
    )


def pivot_differences(rows: pa.RecordBatch, width: int, percent: int) -> pa.RecordBatch:
    """Add each set's ``slack`` and its symmetric ``difference`` with the pivot.

    Rows whose shingle set doesn't hash to their ``digest`` are dropped.
    """
    shingles, offsets = shingle_sets(rows["text"], width)
    pivots, pivot_offsets = unpack_lists(rows["pivot"], np.int64)
    sets = np.split(shingles, offsets[1:-1])
    pairs = zip(sets, np.split(pivots, pivot_offsets[1:-1]))
    differences = [
        np.setxor1d(doc_set, pivot, assume_unique=True) for doc_set, pivot in pairs
    ]
    lengths = np.array(list(map(len, differences)))
    slack = (100 - percent) * np.diff(offsets) - (100 + percent) * lengths
    result = rows.drop_columns(["text", "pivot"]).append_column(
        "slack", pa.array(slack)
    )
    difference = packed(np.concatenate(differences), lengths_to_offsets(lengths))
    digest_matches = pc.equal(
        rows["digest"], pa.array(list(map(xxhash.xxh3_128_digest, sets)))
    )
    return result.append_column("difference", difference).filter(digest_matches)


def tile_link_counts(rows: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """For each set, sum the ``copies`` of sets that match it only through shared pivot differences.

    A pair is counted only in its first shared bucket (venue), in the tile for its two blocks. Rows
    must form complete tiles sorted by block. Blocks are compared a few hundred sets at a time.
    """
    copies, blocks, other_blocks = (
        rows[c].to_numpy() for c in ("copies", "block", "other_block")
    )
    counts = np.zeros(len(rows), np.int64)
    for start, stop in pairwise(run_offsets(rows["tile"].to_numpy())):
        splits = start + run_offsets(
            blocks[start:stop], np.arange(stop - start) // _SETS_PER_BATCH
        )
        chunks = [np.arange(*bounds) for bounds in pairwise(splits)]
        for left, right in combinations_with_replacement(chunks, 2):
            if other_blocks[left[0]] == blocks[right[0]]:
                linked = _borderline_links(rows.take(np.union1d(left, right)), percent)
                linked = linked[: len(left), -len(right) :] & (left[:, None] < right)
                counts[left] += linked @ copies[right]
                counts[right] += copies[left] @ linked
    return pa.record_batch({"digest": rows["digest"], "n_links": counts}).filter(
        counts > 0
    )


def _borderline_links(sets: pa.RecordBatch, percent: int) -> np.ndarray:
    """Flag pairs that match despite a negative combined slack and share no ``earlier_venues``."""
    differences, offsets = unpack_lists(sets["difference"], np.int64)
    overlap = _intersection_sizes(differences, parent_indices(offsets), len(sets))
    slack = sets["slack"].to_numpy()
    deficit = -slack[:, None] - slack
    linked = (deficit > 0) & (2 * (100 + percent) * overlap >= deficit)
    earlier = sets["earlier_venues"]
    buckets = earlier.flatten().to_numpy()
    set_ids = earlier.value_parent_indices().to_numpy()
    return (
        linked & (_intersection_sizes(buckets, set_ids, len(sets)) == 0)
        if len(buckets)
        else linked
    )


def _compare_tiles(
    rows: pa.RecordBatch, width: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice and the pairwise intersection and union sizes of its sets."""
    tile_offsets = run_offsets(rows["tile"].to_numpy())
    byte_offsets = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())[
        tile_offsets[:-1]
    ]
    for first, last in pairwise(run_offsets(byte_offsets // SLICE_SIZE)):
        first_row = tile_offsets[first]
        shingles, set_offsets = shingle_sets(
            rows["text"][first_row : tile_offsets[last]], width
        )
        for start, stop in pairwise(tile_offsets[first : last + 1]):
            offsets = set_offsets[start - first_row : stop - first_row + 1]
            sizes = np.diff(offsets)
            overlap = _intersection_sizes(
                shingles[offsets[0] : offsets[-1]], parent_indices(offsets), len(sizes)
            )
            yield slice(start, stop), overlap, sizes[:, None] + sizes - overlap


def _intersection_sizes(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute the pairwise intersection sizes of the sets.

    Short posting lists are scanned directly; long ones use matrix multiplication.
    """
    order = np.argsort(shingles, kind="stable")
    set_ids = set_ids[order]
    offsets = run_offsets(shingles[order])
    starts, lengths = offsets[:-1], np.diff(offsets)
    overlap = np.zeros((n_sets, n_sets), np.int64)
    short_lists = np.flatnonzero(lengths <= _SHORT_LIST_THRESHOLD)
    for distance in range(1, min(n_sets, _SHORT_LIST_THRESHOLD)):
        short_lists = short_lists[lengths[short_lists] > distance]
        idx = ranges(starts[short_lists], lengths[short_lists] - distance)
        np.add.at(overlap.ravel(), set_ids[idx] * n_sets + set_ids[idx + distance], 1)
    overlap += overlap.T
    long_lists = np.flatnonzero(lengths > _SHORT_LIST_THRESHOLD)
    for first in range(0, len(long_lists), _LISTS_PER_PRODUCT):
        batch = long_lists[first : first + _LISTS_PER_PRODUCT]
        incidence = np.zeros((len(batch), n_sets), np.float32)
        incidence[
            parent_indices(lengths_to_offsets(lengths[batch])),
            set_ids[ranges(starts[batch], lengths[batch])],
        ] = 1
        overlap += (incidence.T @ incidence).astype(np.int64)
    return overlap


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with its connected component's first row."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
