"""Per-shard nearest-neighbour graph with robust pruning (Subramanya et al., "DiskANN", 2019).

``edges`` holds one row of neighbours per node, padded with ``NO_NODE``. Searching and pruning are
vectorized: a whole batch of queries or nodes advances one step at a time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from basketweave.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)

NO_NODE = -1
# A beam entry packs a distance's float bits, a node id and an expanded flag into one sort key.
_EMPTY_KEY = np.iinfo(np.int64).max
_VALUES_PER_BATCH = 1 << 20
_VISITED_FLAGS_PER_BATCH = 1 << 25
# Nodes inserted together can't link to each other, so each batch is a small fraction of the graph.
_GROWTH_RATE = 0.2


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return values.reshape(len(vectors), -1).astype(np.float64)


def _to_float32(vectors: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Cast vectors to float32, after centring and scaling so that the shard fits its range."""
    centre = np.median(shard[:: 1 + len(shard) // 256], axis=0)
    scale = np.median(abs(shard - centre).max(axis=1)) or 1
    return np.clip((vectors - centre) / scale, -1e15, 1e15).astype(np.float32)


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    batch_size = max(batch_size, 1)
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", differences, differences)


def _beam_sort_keys(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    differences = points.take(nodes, axis=0)
    differences -= queries[:, None]
    return (
        _squared_norms(differences).view(np.int32).astype(np.int64) << 32 | nodes << 1
    )


def _nodes(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entries: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each query batch's slice, the ``width`` nearest nodes found, and all expanded nodes.

    Each search expands the nearest unexpanded node in its beam until none remain.
    """
    size = min(
        _VALUES_PER_BATCH // (edges.shape[1] * points.shape[1]),
        _VISITED_FLAGS_PER_BATCH // len(points),
    )
    for batch in _batch_slices(len(queries), size):
        query_vecs = queries[batch]
        beams = np.full((len(query_vecs), width), _EMPTY_KEY)
        visited = np.zeros((len(query_vecs), len(points) + 1), bool)
        visited[:, NO_NODE] = True
        active, paths = np.arange(len(query_vecs)), []
        for chunk in _batch_slices(len(entries), edges.shape[1]):
            _update_beams(
                points,
                query_vecs,
                beams,
                visited,
                active,
                np.tile(entries[chunk], (len(query_vecs), 1)),
            )
        while True:
            pos = (beams[active] & 1).argmin(axis=1)
            has_unexpanded = beams[active, pos] & 1 == 0
            active = active[has_unexpanded]
            pos = pos[has_unexpanded]
            if not len(active):
                break
            beams[active, pos] |= 1
            paths.append(np.full(len(query_vecs), NO_NODE, np.int32))
            paths[-1][active] = expanded = _nodes(beams[active, pos])
            _update_beams(points, query_vecs, beams, visited, active, edges[expanded])
        yield batch, _nodes(beams), np.column_stack(paths)


def _update_beams(
    points: np.ndarray,
    queries: np.ndarray,
    beams: np.ndarray,
    visited: np.ndarray,
    active: np.ndarray,
    nodes: np.ndarray,
) -> None:
    """Merge a row of candidate nodes into each active beam, skipping nodes already visited."""
    keys = np.where(
        visited[active[:, None], nodes],
        _EMPTY_KEY,
        _beam_sort_keys(points, nodes, queries[active]),
    )
    visited[active[:, None], nodes] = True
    beams[active] = np.sort(np.hstack([beams[active], keys]))[:, : beams.shape[1]]


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours in diverse directions from each node's unique candidates.

    Candidates are selected nearest first, skipping any that are closer to a selected neighbour than
    to the node. A second pass fills the remaining slots, skipping only those that are ``alpha``
    times closer to a selected neighbour, which adds long-range edges.
    """
    neighbours = np.full(
        (len(nodes), max(degree, candidates.shape[1])), NO_NODE, np.int32
    )
    count = candidates.shape[1]
    for batch in _batch_slices(
        len(nodes), _VALUES_PER_BATCH // (count * max(count, points.shape[1]))
    ):
        node_vecs = points[nodes[batch]]
        ids = candidates[batch]
        ids = _nodes(
            np.sort(
                np.where(
                    ids == NO_NODE, _EMPTY_KEY, _beam_sort_keys(points, ids, node_vecs)
                )
            )
        )
        differences = points.take(ids, axis=0) - node_vecs[:, None]
        sq_dists = _squared_norms(differences)
        selected = np.zeros(ids.shape, bool)
        free_slots = np.full(len(ids), degree)
        dot_products = differences @ differences.transpose(0, 2, 1)
        for factor in (1, alpha**2):
            is_occluded = ids == NO_NODE
            for i in range(count):
                should_select = ~is_occluded[:, i] & ~selected[:, i] & (free_slots > 0)
                selected[:, i] |= should_select
                free_slots -= should_select
                pair_sq_dists = (
                    sq_dists[:, i, None] + sq_dists[:, i:] - 2 * dot_products[:, i, i:]
                )
                is_closer = factor * pair_sq_dists < sq_dists[:, i:]
                is_occluded[:, i:] |= selected[:, i, None] & is_closer
        selected_ids = np.take_along_axis(
            np.where(selected, ids, NO_NODE), np.argsort(~selected), axis=1
        )
        neighbours[batch, :count] = selected_ids
    return neighbours[:, :degree]


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add edges back to new nodes from their neighbours, pruning adjacency lists that overflow."""
    sources, cols = np.nonzero(edges[new_nodes] != NO_NODE)
    targets = edges[new_nodes[sources], cols]
    capacity = edges.shape[1]
    order = np.argsort(targets, kind="stable")
    sources = new_nodes[sources[order]]
    targets = targets[order]
    while len(targets):
        offsets = run_offsets(targets)
        nodes = targets[offsets[:-1]]
        row_idx = parent_indices(offsets)
        out_degrees = np.count_nonzero(edges[nodes] != NO_NODE, axis=1)
        slots = ranges(out_degrees, np.diff(offsets))
        padded = np.pad(
            edges[nodes], [(0, 0), (0, 1 + capacity // 2)], constant_values=NO_NODE
        )
        fits = slots < padded.shape[1]
        padded[row_idx[fits], slots[fits]] = sources[fits]
        overflows = padded[:, capacity] != NO_NODE
        pruned = robust_prune(
            points, nodes[overflows], padded[overflows], degree, alpha
        )
        padded[overflows, :degree], padded[overflows, degree:] = pruned, NO_NODE
        edges[nodes] = padded[:, :capacity]
        sources, targets = sources[~fits], targets[~fits]


def _select_landmarks(points: np.ndarray) -> np.ndarray:
    """Select the most central node, then sample a few well-separated others as in k-means++.

    All edges of a tight cluster are internal, so a search can only find it by starting inside it.
    """
    landmarks = [_squared_norms(points - points.mean(axis=0)).argmin()]
    sq_dists = np.inf
    for draw in np.random.default_rng(0).random(int(2 * np.sqrt(len(points)))):
        sq_dists = np.minimum(sq_dists, _squared_norms(points - points[landmarks[-1]]))
        cum_weights = np.cumsum(sq_dists, dtype=np.float64)
        landmarks.append(np.searchsorted(cum_weights, draw * cum_weights[-1]))
    return np.array(list(dict.fromkeys(landmarks)))


def _select_entry_nodes(edges: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Return the landmarks plus any extra entry nodes needed to make every node reachable."""
    visited = np.zeros(len(edges) + 1, bool)
    entries = []
    frontier = landmarks
    visited[NO_NODE] = True
    while len(frontier):
        entries.extend(frontier)
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier][~visited[edges[frontier]]])
        frontier = np.flatnonzero(~visited)[:1]
    return np.array(entries)


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph over randomly ordered points and return its edges and entry nodes.

    A node may accumulate up to 1.5 * ``degree`` edges before it is pruned back to ``degree``.
    """
    edges = np.full((len(points), degree + degree // 2), NO_NODE, np.int32)
    landmarks, n_added = _select_landmarks(points), 1
    order = np.append(landmarks, np.delete(np.arange(len(points)), landmarks))
    while n_added < len(points):
        new_nodes = order[n_added:][: 1 + int(_GROWTH_RATE * n_added)]
        entries = landmarks[:n_added]
        for batch, _, expanded in beam_search(
            points, edges, entries, points[new_nodes], width
        ):
            batch_nodes = new_nodes[batch]
            edges[batch_nodes, :degree] = robust_prune(
                points, batch_nodes, expanded, degree, alpha
            )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        n_added += len(new_nodes)
    return edges, _select_entry_nodes(edges, landmarks)


def index_shard(rows: pa.Table, degree: int, width: int, alpha: float) -> pa.Table:
    """Sort a shard by ``digest`` and add ``is_entry`` and ``edges`` (row indices in that order)."""
    rows = rows.sort_by("digest")
    vectors = _to_matrix(rows["vector"])
    edges, entries = build_graph(_to_float32(vectors, vectors), degree, width, alpha)
    is_edge = edges != NO_NODE
    indexed = rows.append_column(
        "edges", to_list_array(edges[is_edge], lengths_to_offsets(is_edge.sum(axis=1)))
    )
    return indexed.append_column(
        "is_entry", pa.array(np.isin(np.arange(len(rows)), entries))
    )


def search_shard(rows: pa.Table, queries: pa.Table, count: int, width: int) -> pa.Table:
    """Search a shard for each query's ``count`` nearest rows, with a float64 distance ``score``."""
    rows = rows.sort_by("digest")
    parts = [(np.arange(0), np.arange(0), np.zeros(0))]
    if len(rows) and len(queries):
        vectors = _to_matrix(rows["vector"])
        query_vecs = _to_matrix(queries["vector"])
        adjacency = rows["edges"].combine_chunks()
        ids = rows["first_id"].to_numpy()
        degrees = adjacency.value_lengths().to_numpy()
        edges = np.full((len(rows), max(degrees.max(), 1)), NO_NODE, np.int32)
        edges[np.arange(edges.shape[1]) < degrees[:, None]] = (
            adjacency.flatten().to_numpy()
        )
        graph = (
            _to_float32(vectors, vectors),
            edges,
            np.flatnonzero(rows["is_entry"].to_numpy()),
        )
        for batch, hits, _ in beam_search(
            *graph, _to_float32(query_vecs, vectors), width
        ):
            sq_dists = np.column_stack(
                [_squared_norms(vectors[idx] - query_vecs[batch]) for idx in hits.T]
            )
            scores = np.sqrt(sq_dists)
            top_k = np.lexsort((ids[hits], scores, hits == NO_NODE))[:, :count]
            hits, scores = (
                np.take_along_axis(arr, top_k, axis=1) for arr in (hits, scores)
            )
            is_node = hits != NO_NODE
            parts.append(
                (batch.start + np.nonzero(is_node)[0], hits[is_node], scores[is_node])
            )
    query_idx, node, score = map(np.concatenate, zip(*parts))
    result = (
        rows.select(["digest", "first_id"])
        .take(node)
        .append_column("score", pa.array(score))
    )
    return result.append_column("query_id", queries["vec_id"].take(query_idx))
