"""Compute tiles of the product-by-product overlap matrix in chunks, without materializing them.

Items are split into partitions called sides, and each tile covers one pair of sides.
"""

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Denominator = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# A payload holds packed columns for one side. Member payloads are labelled with the key of their
# first group. The payload with a null label holds the side's item metadata.
PARCEL_SCHEMA = "destination int, side int, label string, packed array<binary>"
OVERLAP_COLUMNS = ("item", "norm", "partner", "partner_norm", "dot")

_PARCEL_TYPES = {
    "destination": pa.int32(),
    "side": pa.int32(),
    "label": pa.string(),
    "packed": pa.list_(pa.binary()),
}
_HEADER = "<IB"
_BATCHES_PER_DEAL = 64
_PAIRS_PER_STRIP = 1 << 16
_PAIRS_PER_LOT = 1 << 19


class Ranking(NamedTuple):
    """Settings for selecting the ``top`` partners by ``dot / denominator``.

    Only partners with a dot product of at least ``min_dot`` are ranked.
    """

    denominator: Denominator
    top: int
    min_dot: int


class _TileSide(NamedTuple):
    """One side of a tile, with items sorted ascending and members sorted by group."""

    number: int
    items: np.ndarray
    norms: np.ndarray
    signatures: list[np.ndarray]
    groups: int
    group_of: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    offered: np.ndarray


def _find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    is_first = np.ones(len(keys[0]), bool)
    is_first[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (starts + sizes - sizes.cumsum()).repeat(sizes) + np.arange(sizes.sum())


def _pack_ints(values: np.ndarray) -> bytes:
    """Compress integers in the narrowest type that fits, byte-shuffled for a better ratio."""
    bits = max(int(values.max()), ~int(values.min())).bit_length()
    width = next(width for width in (1, 2, 4, 8) if bits < 8 * width)
    shuffled_bytes = (
        values.astype(f"<i{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    )
    return struct.pack(_HEADER, len(values), width) + pa.compress(
        shuffled_bytes, "zstd", True
    )


def _unpack_ints(packed: pa.BinaryScalar) -> np.ndarray:
    buffer = packed.as_buffer()
    count, width = struct.unpack_from(_HEADER, buffer)
    shuffled_bytes = pa.decompress(
        buffer[struct.calcsize(_HEADER) :], count * width, "zstd"
    )
    byte_planes = np.frombuffer(shuffled_bytes, np.uint8).reshape(width, count)
    return np.stack(byte_planes, axis=1).view(f"<i{width}").ravel()


def _build_payload_table(payloads: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(_PARCEL_TYPES, payload)) for payload in payloads]
    return pa.Table.from_pylist(records, pa.schema(_PARCEL_TYPES))


def _tile_number(side: int, other_side: int, sides: int) -> int:
    # Tiles are numbered by distance from the diagonal; tiles on the diagonal are half the size.
    level = sides - 1 - abs(side - other_side)
    return level * (level + 1) // 2 + min(side, other_side)


def _build_member_payloads(
    members: list[np.ndarray], sides: int, is_whole: bool
) -> Iterator[tuple]:
    """Yield payloads for complete groups, or for one group that may have more members elsewhere."""
    items, weights, side_ids, *key_cols = members
    label = str([int(col[0]) for col in key_cols])
    side_ids = side_ids.astype(np.min_scalar_type(sides))
    starts, sizes = _find_runs(*key_cols)
    group_ids = np.arange(len(starts), dtype=np.int32).repeat(sizes)
    for other_side in range(sides):
        member_counts = np.bincount(
            group_ids[side_ids == other_side], minlength=len(starts)
        )
        groups = np.flatnonzero(member_counts) if is_whole else [0]
        rows = _concat_ranges(starts[groups], sizes[groups])
        rows = rows[side_ids[rows].argsort(kind="stable")]
        for start, count in zip(*_find_runs(side_ids[rows])):
            side = int(side_ids[rows[start]])
            side_rows = rows[start : start + count]
            if is_whole and side == other_side:
                side_rows = side_rows[member_counts[group_ids[side_rows]] > 1]
            if len(side_rows):
                columns = (
                    _find_runs(group_ids[side_rows])[1],
                    items[side_rows],
                    weights[side_rows],
                )
                yield _tile_number(side, other_side, sides), side, label, [
                    *map(_pack_ints, columns)
                ]


def deal_members(
    batches: Iterable[pa.RecordBatch], sides: int
) -> Iterator[pa.RecordBatch]:
    """Build tile payloads from rows of item, weight, side and group key, sorted by that key.

    A member is routed to every tile that pairs its side with a side on which its group has other
    members. The two payloads a tile receives under one label therefore list the same groups in the
    same order.
    """
    for chunk in batched(filter(len, batches), _BATCHES_PER_DEAL):
        members = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        (starts, sizes), num_rows = _find_runs(*members[3:]), len(members[0])
        # The first and last groups may span chunk boundaries, so each gets its own label.
        for start, end in pairwise(sorted({0, sizes[0], starts[-1], num_rows})):
            columns = [column[start:end] for column in members]
            payloads = _build_member_payloads(
                columns, sides, is_whole=start > 0 and end < num_rows
            )
            yield from _build_payload_table(payloads).to_batches()


def replicate_item_metadata(metadata: pa.Table, sides: int) -> pa.Table:
    """Replicate a side's item, norm, could_win and signature columns to each of its tiles."""
    metadata = metadata.sort_by("item")
    columns = [
        np.diff(metadata["item"].to_numpy(), prepend=0),
        metadata["norm"].to_numpy(),
        metadata["could_win"].to_numpy(),
        *pc.list_flatten(metadata["signature"]).to_numpy().reshape(len(metadata), -1).T,
    ]
    side = metadata["side"][0].as_py()
    packed = [*map(_pack_ints, columns)]
    return _build_payload_table(
        (_tile_number(side, other_side, sides), side, None, packed)
        for other_side in range(sides)
    )


def _read_side(
    number: int, payloads: dict[str | None, list], labels: list[str]
) -> _TileSide:
    """Unpack a side's payloads for the given labels, dropping members with no item metadata."""
    item_deltas, norms, could_win, *signatures = (
        _unpack_ints(column).astype(np.int64) for column in payloads[None][0]
    )
    items = item_deltas.cumsum()
    sizes = np.concatenate(
        [
            sum(_unpack_ints(part[0]).astype(np.int32) for part in payloads[label])
            for label in labels
        ]
    )

    def read_column(i: int) -> np.ndarray:
        return np.concatenate(
            [_unpack_ints(part[i]) for label in labels for part in payloads[label]]
        )

    codes = (
        pc.index_in(pa.array(read_column(1)), pa.array(items)).fill_null(-1).to_numpy()
    )
    has_metadata = codes >= 0
    codes = codes[has_metadata]
    weights = read_column(2)[has_metadata]
    group_ids = np.arange(len(sizes), dtype=np.int32).repeat(sizes)[has_metadata]
    # A weight of 0 marks a member of an oversized group.
    is_candidate = (weights > 0) | (could_win > 0)[codes]
    return _TileSide(
        number,
        items,
        norms,
        signatures,
        len(sizes),
        group_ids,
        codes,
        weights,
        is_candidate,
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of the values for each key."""
    shift = int(values.max()).bit_length()
    if int(keys.max()).bit_length() + shift < 64:
        # Sorting bit-packed key-value pairs is several times faster than argsort.
        packed = np.sort(keys << shift | values)
        keys = packed >> shift
        values = packed & (1 << shift) - 1
    else:
        order = keys.argsort()
        keys, values = keys[order], values[order]
    ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
    return keys[ends], np.diff(values.cumsum()[ends], prepend=0)


def _sparse_dot_products(
    own: _TileSide, other: _TileSide
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the codes and dot products of pairs that share a group, in chunks of ``own`` items."""
    other_codes = other.codes[other.offered]
    other_weights = other.weights[other.offered]
    lengths = np.bincount(other.group_of[other.offered], minlength=other.groups).astype(
        np.int32
    )
    starts = lengths.cumsum(dtype=np.int32) - lengths
    members = np.flatnonzero((lengths > 0)[own.group_of])
    for offset in range(0, len(members), _PAIRS_PER_LOT):
        member_batch = members[offset : offset + _PAIRS_PER_LOT]
        member_batch |= own.codes[member_batch].astype(np.int64) << 32
    members.sort()

    shift = len(other.items).bit_length()
    mask = (1 << shift) - 1
    pairs = dots = np.zeros(0, np.int64)
    for offset in range(0, len(members), _PAIRS_PER_LOT):
        member_batch = members[offset : offset + _PAIRS_PER_LOT]
        keys = member_batch >> 32 << shift
        rows = member_batch & 0xFFFFFFFF
        groups = own.group_of[rows]
        weights = own.weights[rows].astype(np.int64)
        sizes = lengths[groups].astype(np.int64)
        for start, count in zip(*_find_runs(sizes.cumsum() // _PAIRS_PER_STRIP)):
            chunk = slice(start, start + count)
            positions = _concat_ranges(starts[groups[chunk]], sizes[chunk])
            pairs, dots = _sum_by_key(
                np.append(
                    pairs, keys[chunk].repeat(sizes[chunk]) | other_codes[positions]
                ),
                np.append(
                    dots, weights[chunk].repeat(sizes[chunk]) * other_weights[positions]
                ),
            )
            # The last item may have more groups, so carry its partial sums into the next chunk.
            num_complete = pairs.searchsorted(keys[chunk][-1])
            yield pairs[:num_complete] >> shift, pairs[:num_complete] & mask, dots[
                :num_complete
            ]
            pairs = pairs[num_complete:]
            dots = dots[num_complete:]
    yield pairs >> shift, pairs & mask, dots


def _prune_pairs(
    own: np.ndarray,
    norms: np.ndarray,
    partners: np.ndarray,
    partner_norms: np.ndarray,
    dots: np.ndarray,
    ranking: Ranking,
) -> np.ndarray:
    """Return the indices of the pairs that could be in their item's top k.

    ``own`` holds the item codes in ascending order. Scores are rounded, which can create ties but
    never reverses their order. A pair tied at the cutoff is kept unless ``top`` partners with lower
    ids have the same norm and dot product.
    """
    scores = (dots / ranking.denominator(dots, norms, partner_norms)).astype(np.float32)
    keys = (own << 32) - scores.view(np.int32)
    starts, sizes = _find_runs(own)
    cutoffs = np.sort(keys)[starts + np.minimum(sizes, ranking.top) - 1].repeat(sizes)
    keep_mask = keys < cutoffs
    tied = np.flatnonzero(keys == cutoffs)
    tied = tied[
        np.lexsort((partners[tied], dots[tied], partner_norms[tied], own[tied]))
    ]
    starts, sizes = _find_runs(dots[tied], partner_norms[tied], own[tied])
    keep_mask[tied[_concat_ranges(starts, np.minimum(sizes, ranking.top))]] = True
    return np.flatnonzero(keep_mask)


def _iter_candidates(
    own: _TileSide, other: _TileSide, ranking: Ranking
) -> Iterator[np.ndarray]:
    """Yield chunks of top-k candidates for ``own``, stacked as code, partner code, dot product."""
    for codes, partners, dots in _sparse_dot_products(own, other):
        for own_weights, other_weights in zip(own.signatures, other.signatures):
            dots = dots + own_weights[codes] * other_weights[partners]
        is_eligible = dots >= ranking.min_dot
        if own is other:
            is_eligible &= codes != partners
        if not is_eligible.all():
            codes = codes[is_eligible]
            partners = partners[is_eligible]
            dots = dots[is_eligible]
        top_idx = _prune_pairs(
            codes, own.norms[codes], partners, other.norms[partners], dots, ranking
        )
        yield np.stack([codes[top_idx], partners[top_idx], dots[top_idx]])


def _bucket_pairs(
    chunks: Iterable[np.ndarray], items: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Regroup chunks of pairs into numbered buckets, each covering ``items`` consecutive codes."""
    bucket_id, pending = 0, []
    for chunk in chunks:
        bucket_ids = chunk[0] // items
        for start, count in zip(*_find_runs(bucket_ids)):
            if pending and bucket_ids[start] != bucket_id:
                yield bucket_id, np.hstack(pending)
                pending = []
            bucket_id = int(bucket_ids[start])
            pending.append(chunk[:, start : start + count])
    if pending:
        yield bucket_id, np.hstack(pending)


def find_tile_candidates(tile: pa.Table, sides: int, ranking: Ranking) -> pa.Table:
    """Return each item's top partners on the tile's other side, as one payload per item bucket."""
    payloads = defaultdict(lambda: defaultdict(list))
    for side, label, packed in zip(tile["side"], tile["label"], tile["packed"]):
        payloads[side.as_py()][label.as_py()].append(packed)
    min_side, max_side = min(payloads), max(payloads)
    shared_labels = payloads[min_side].keys() & payloads[max_side].keys()
    has_both_sides = (
        _tile_number(min_side, max_side, sides) == tile["destination"][0].as_py()
    )
    if not (has_both_sides and shared_labels > {None}):
        return _build_payload_table([])
    tile_sides = [
        _read_side(side, payloads[side], sorted(shared_labels - {None}))
        for side in payloads
    ]

    results = []
    items_per_bucket = 1 + _PAIRS_PER_LOT // (sides * (1 + ranking.top))
    for own, other in zip(tile_sides, reversed(tile_sides)):
        for bucket_id, (codes, partners, dots) in _bucket_pairs(
            _iter_candidates(own, other, ranking), items_per_bucket
        ):
            starts, sizes = _find_runs(codes)
            codes = codes[starts]
            item_columns = own.items[codes], own.norms[codes], sizes
            columns = *item_columns, other.items[partners], other.norms[partners], dots
            results.append(
                (
                    bucket_id * sides + own.number,
                    own.number,
                    None,
                    [*map(_pack_ints, columns)],
                )
            )
    return _build_payload_table(results)


def merge_candidates(bucket: pa.Table, ranking: Ranking) -> pa.Table:
    """Merge each item's candidates from all its tiles, keeping those that could be in its top k."""
    items, norms, sizes, partners, partner_norms, dots = (
        np.concatenate([*map(_unpack_ints, parts)], dtype=np.int64)
        for parts in zip(*bucket["packed"])
    )
    order = items.argsort()
    rows = _concat_ranges((sizes.cumsum() - sizes)[order], sizes[order])
    run_idx = order.repeat(sizes[order])
    codes = np.unique(items, return_inverse=True)[1][run_idx]
    columns = (
        items[run_idx],
        norms[run_idx],
        partners[rows],
        partner_norms[rows],
        dots[rows],
    )
    top_idx = _prune_pairs(codes, *columns[1:], ranking)
    return pa.table(
        {name: column[top_idx] for name, column in zip(OVERLAP_COLUMNS, columns)}
    )
