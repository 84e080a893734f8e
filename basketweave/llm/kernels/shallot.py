"""Shallot nearest-centroid search (Borgelt, "Even Faster Exact k-Means Clustering", 2020).

Each point tracks its nearest and second-nearest centroids, an upper bound on the distance to the
nearest and a lower bound on the distance to all others. Bounds are doubles, rounded outwards, and
are only used to prune candidates. The remaining ones are compared by integer squared distance.

A point or centroid is *wide* if a squared distance to it could overflow 64 bits. Wide vectors use
the same search with arbitrary-precision Python integers, so outliers are handled exactly without
slowing down other points.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.llm.kernels.arrays import (
    Batches,
    to_list_array,
    packed,
    run_offsets,
    unpack_lists,
)

# Arbitrary-precision sums are serialized as digits of this many bits.
DIGIT_BITS = 62
_UP, _DOWN = 1 + 1e-12, 1 - 1e-12
_LARGEST_SQUARE = 2**1000
_ROWS = pa.schema(
    {
        "vec_id": pa.int64(),
        "point": pa.binary(),
        "cluster": pa.int32(),
        "second": pa.int32(),
        "upper": pa.float64(),
        "lower": pa.float64(),
        "digit": pa.int32(),
        "totals": pa.list_(pa.int64()),
    }
)


class Bounds(NamedTuple):
    """Per-point assignments and distance bounds carried between iterations."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, points: int, centroids: int) -> "Bounds":
        """Return initial bounds that are valid for any points."""
        initial_ids = (
            np.full(points, centroid_id, np.int32) for centroid_id in (0, centroids - 1)
        )
        return cls(*initial_ids, np.full(points, np.inf), np.zeros(points))


def _is_wide(vectors: np.ndarray, scale: int = 1) -> np.ndarray:
    return abs(vectors).max(axis=1) > 2**30 / math.sqrt(vectors.shape[1]) / scale


def quantize(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Return ``floor(scale * x)`` as int32, or as Python integers if any vector is wide."""
    vectors = vectors.astype(np.float64)
    if not _is_wide(vectors, scale).any():
        return np.floor(vectors * scale).astype(np.int32)

    def quantize_value(value: float) -> int:
        return (
            math.floor(scale * value)
            if math.isfinite(scale * value)
            else scale * int(value)
        )

    return np.frompyfunc(quantize_value, 1, 1)(vectors)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the exact squared Euclidean distances between corresponding rows."""
    differences = np.subtract(
        points, others, dtype=np.result_type(points, others, np.int64)
    )
    return np.einsum("ij,ij->i", differences, differences)


def _sqrt_lower_bound(squares: np.ndarray) -> np.ndarray:
    """Return a lower bound on the square root of each integer."""
    clamped = (
        np.minimum(squares, _LARGEST_SQUARE) if squares.dtype == object else squares
    )
    return np.sqrt(clamped.astype(np.float64)) * _DOWN


def _sqrt_upper_bound(squares: np.ndarray) -> np.ndarray:
    """Return an upper bound on the square root of each integer."""
    if squares.dtype == object:
        squares = np.where(squares > _LARGEST_SQUARE, np.inf, squares)
    return np.sqrt(squares.astype(np.float64)) * _UP


class Centroids:
    """One iteration's centroids, with each one's shift and its neighbours sorted by distance."""

    def __init__(self, positions: np.ndarray, before: np.ndarray) -> None:
        self._is_wide = _is_wide(positions)
        self._narrow = np.where(self._is_wide[:, None], 0, positions).astype(np.int64)
        self.places = positions.astype(object) if self._is_wide.any() else self._narrow
        self._moves = _sqrt_upper_bound(squared_distances(self.places, before))
        second_max_shift, max_shift = np.sort(np.append(self._moves, 0))[-2:]
        self._other_moves = np.where(
            self._moves == max_shift, second_max_shift, max_shift
        )
        distance_matrix = np.array([self._gaps_from(i) for i in range(len(positions))])
        np.fill_diagonal(distance_matrix, np.inf)
        self._neighbours = np.argsort(distance_matrix, axis=1)
        self._gaps = np.sort(distance_matrix, axis=1)

    def _gaps_from(self, number: int) -> np.ndarray:
        position = (self.places if self._is_wide[number] else self._narrow)[number]
        repeated = np.broadcast_to(position, self.places.shape)
        return _sqrt_lower_bound(self.distances(repeated, np.arange(len(repeated))))

    def distances(self, points: np.ndarray, centroid_ids: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each point to its centroid in ``centroid_ids``."""
        if points.dtype == object:
            return squared_distances(points, self.places[centroid_ids])
        result = squared_distances(points, self._narrow[centroid_ids]).astype(
            self.places.dtype
        )
        wide_rows = np.flatnonzero(self._is_wide[centroid_ids])
        result[wide_rows] = squared_distances(
            points[wide_rows], self.places[centroid_ids[wide_rows]]
        )
        return result

    def assign(self, points: np.ndarray, bounds: Bounds) -> Bounds:
        """Return new bounds with the nearest centroid as ``cluster``. Ties go to the lower id."""
        cluster = bounds.cluster.copy()
        second = bounds.second.copy()
        upper = (bounds.upper + self._moves[cluster]) * _UP
        lower = (bounds.lower - self._other_moves[cluster]) * _DOWN
        prune_threshold = np.maximum(lower, self._gaps[cluster, 0] / 2)
        unpruned = np.flatnonzero(upper >= prune_threshold)
        assigned_distances = self.distances(points[unpruned], cluster[unpruned])
        upper[unpruned] = _sqrt_upper_bound(assigned_distances)
        needs_search = upper[unpruned] >= prune_threshold[unpruned]
        unpruned = unpruned[needs_search]
        assigned_distances = assigned_distances[needs_search]
        previous_nearest = np.stack([cluster[unpruned], second[unpruned]])
        nearest, distances = self._search(
            points[unpruned], previous_nearest, assigned_distances
        )
        cluster[unpruned], second[unpruned] = nearest
        upper[unpruned], lower[unpruned] = _sqrt_upper_bound(
            distances[0]
        ), _sqrt_lower_bound(distances[1])
        return Bounds(cluster, second, upper, lower)

    def _search(
        self, points: np.ndarray, nearest: np.ndarray, own: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the two nearest centroids and their squared distances, starting from two candidates.

        Both lie in a ball around the closer candidate. Its radius is the point's distance to that
        candidate plus its distance to the current second-nearest centroid. The candidate's
        neighbours are scanned by increasing distance, shrinking the radius as closer ones are found.
        """
        distances = np.stack([own, self.distances(points, nearest[1])])

        def sort_nearest(rows: np.ndarray) -> None:
            first, second = zip(distances[:, rows], nearest[:, rows])
            rows = rows[_is_closer(*second, *first)]
            nearest[:, rows], distances[:, rows] = (
                nearest[::-1, rows],
                distances[::-1, rows],
            )

        active = np.arange(len(points))
        sort_nearest(active)
        (centre, initial_second), centre_distance = nearest.copy(), _sqrt_upper_bound(
            distances[0]
        )
        for rank in range(len(self.places) - 1):
            radius = centre_distance[active] + _sqrt_upper_bound(distances[1, active])
            active = active[self._gaps[centre[active], rank] <= radius]
            if not len(active):
                break
            rows = active[
                self._neighbours[centre[active], rank] != initial_second[active]
            ]
            candidate = self._neighbours[centre[rows], rank]
            candidate_distance = self.distances(points[rows], candidate)
            closer = _is_closer(
                candidate_distance, candidate, distances[1, rows], nearest[1, rows]
            )
            nearest[1, rows[closer]], distances[1, rows[closer]] = (
                candidate[closer],
                candidate_distance[closer],
            )
            sort_nearest(rows[closer])
        return nearest, distances


def _is_closer(
    distance: np.ndarray,
    number: np.ndarray,
    other_distance: np.ndarray,
    other_number: np.ndarray,
) -> np.ndarray:
    return (distance < other_distance) | (distance == other_distance) & (
        number < other_number
    )


def _split_by_width(
    batches: Batches, dimension: int, scale: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches into narrow and wide rows, yielding each subset with its stored coordinates.

    Input rows either have a raw ``vector`` or come from a previous iteration. Narrow rows are
    stored as quantized int32 points, and wide rows as the original float64 vectors.
    """
    for batch in filter(len, batches):
        if "vector" in batch.column_names:
            vectors = (
                batch["vector"]
                .flatten()
                .to_numpy()
                .reshape(-1, dimension)
                .astype(np.float64)
            )
            wide_mask = _is_wide(vectors, scale)
            for is_wide in np.unique(wide_mask):
                subset = vectors[wide_mask == is_wide]
                yield batch.filter(wide_mask == is_wide), (
                    subset if is_wide else quantize(subset, scale)
                )
        else:
            wide_mask = pc.binary_length(batch["point"]).to_numpy() == 8 * dimension
            for is_wide in np.unique(wide_mask):
                sub_batch = batch.filter(wide_mask == is_wide)
                values, _ = unpack_lists(
                    sub_batch["point"], np.float64 if is_wide else np.int32
                )
                yield sub_batch, values.reshape(-1, dimension)


def _assign_points(
    batch: pa.RecordBatch, coords: np.ndarray, centroids: Centroids, scale: int
) -> tuple[np.ndarray, Bounds]:
    """Return the quantized points and updated bounds for an all-narrow or all-wide batch."""
    points = quantize(coords, scale) if coords.dtype == np.float64 else coords
    if "vector" in batch.column_names:
        bounds = Bounds.unknown(len(batch), len(centroids.places))
    else:
        bounds = Bounds(*(batch[name].to_numpy() for name in Bounds._fields))
    return points, centroids.assign(points, bounds)


def _build_iteration_batch(size: int, **columns: object) -> pa.RecordBatch:
    return pa.record_batch(
        [columns.get(f.name, pa.nulls(size, f.type)) for f in _ROWS], _ROWS
    )


def _split_totals_into_digits(totals: np.ndarray) -> Batches:
    """Emit one row per ``digit`` of each non-empty cluster's totals. Digits keep the total's sign."""
    cluster_ids = np.flatnonzero(totals[:, -1]).astype(np.int32)
    signs = np.sign(totals[cluster_ids]).ravel()
    magnitudes = abs(totals[cluster_ids]).ravel()
    offsets = np.arange(len(cluster_ids) + 1) * totals.shape[1]
    for digit, shift in enumerate(
        range(0, max(magnitudes, default=0).bit_length(), DIGIT_BITS)
    ):
        values = to_list_array(
            (signs * ((magnitudes >> shift) % 2**DIGIT_BITS)).astype(np.int64), offsets
        )
        digits = np.full(len(cluster_ids), digit, np.int32)
        yield _build_iteration_batch(
            len(cluster_ids), cluster=cluster_ids, digit=digits, totals=values
        )


def one_round(batches: Batches, centroids: Centroids, scale: int) -> Batches:
    """Yield every point with updated bounds, then each cluster's sum and count as ``totals``."""
    num_clusters, dimension = centroids.places.shape
    totals = np.zeros((num_clusters, dimension + 1), object)
    for batch, coords in _split_by_width(batches, dimension, scale):
        points, bounds = _assign_points(batch, coords, centroids, scale)
        order = np.argsort(bounds.cluster)
        starts = run_offsets(bounds.cluster[order])[:-1]
        points_with_counts = np.c_[points[order], np.ones(len(batch), np.int64)]
        totals[bounds.cluster[order[starts]]] += np.add.reduceat(
            points_with_counts, starts
        )
        packed_points = packed(coords.ravel(), np.arange(len(batch) + 1) * dimension)
        yield _build_iteration_batch(
            len(batch), vec_id=batch["vec_id"], point=packed_points, **bounds._asdict()
        )
    yield from _split_totals_into_digits(totals)


def final_assignment(batches: Batches, centroids: Centroids, scale: int) -> Batches:
    """Yield each point's ``cluster`` and squared ``distance``, which is null on int64 overflow."""
    for batch, coords in _split_by_width(batches, centroids.places.shape[1], scale):
        points, (cluster, *_) = _assign_points(batch, coords, centroids, scale)
        exact_distance = centroids.distances(points, cluster)
        overflows = exact_distance > np.iinfo(np.int64).max
        distance = pa.array(
            np.where(overflows, 0, exact_distance).astype(np.int64), mask=overflows
        )
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance}
        )
