"""Score batches of vectors against a small matrix of targets."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from basketweave.kernels.dense import (
    DenseBatch,
    Matrix,
    top_k_columns,
    to_dense_batches,
    deserialize_batches,
    with_columns,
)

Score = Callable[[DenseBatch, Matrix], np.ndarray]
Run = tuple[Matrix, Matrix | None, Score]

# Compare scores at this precision so that floating-point summation order never breaks a tie.
TIE_DECIMALS = 12

TOTALS_SCHEMA = "run bigint, segment_id bigint, category_id bigint, total double, members bigint, joined bigint"
TOTALS_KEY = ["run", "segment_id", "category_id"]
TOTALS_SUM_COLUMNS = ["total", "members", "joined"]


def _dots_and_norms(
    vectors: DenseBatch, targets: Matrix
) -> tuple[np.ndarray, np.ndarray]:
    sq_norms, target_sq_norms = (
        np.einsum("ij,ij->i", m.weights, m.weights) for m in (vectors, targets)
    )
    return (
        vectors.weights @ targets.aligned(vectors.categories).T,
        sq_norms[:, None] + target_sq_norms,
    )


def _tanimoto(dots: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.divide(dots, norms - dots, out=np.zeros_like(dots), where=norms > 0)


def tanimoto(vectors: DenseBatch | Matrix, targets: Matrix) -> np.ndarray:
    """Return ``a.b / (a.a + b.b - a.b)`` for every vector-target pair, or 0 if both are zero."""
    return _tanimoto(*_dots_and_norms(vectors, targets))


def closeness(vectors: DenseBatch, targets: Matrix) -> np.ndarray:
    """Return the squared Euclidean distance, negated so that higher is better."""
    dots, norms = _dots_and_norms(vectors, targets)
    return 2 * dots - norms


def _find_nearest(
    vectors: DenseBatch, models: Sequence[Matrix], score_fn: Score
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every vector's nearest centroid id and its score, for each model.

    All models are scored with a single matrix multiplication.
    """
    categories = np.unique(np.concatenate([model.categories for model in models]))
    weights = np.vstack([model.aligned(categories) for model in models])
    all_scores = score_fn(vectors, Matrix(np.arange(len(weights)), categories, weights))
    ends = np.cumsum([len(model.ids) for model in models])
    for model, scores in zip(models, np.hsplit(all_scores, ends[:-1])):
        best_idx = scores.round(TIE_DECIMALS).argmax(axis=1)
        yield model.ids[best_idx], scores[np.arange(len(scores)), best_idx]


def top_matches(
    batches: Iterable[pa.RecordBatch], targets: Matrix, keep: list[str], top: int
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's most similar targets as rank, target_id, dot_product and similarity."""
    for vectors in to_dense_batches(_split_batches(batches, len(targets.ids))):
        dots, norms = _dots_and_norms(vectors, targets)
        similarity = _tanimoto(dots, norms)
        rows, columns, ranks = top_k_columns(similarity.round(TIE_DECIMALS), top)
        yield with_columns(
            vectors.rows.select(keep).take(rows),
            rank=ranks,
            target_id=targets.ids[columns],
            dot_product=dots[rows, columns],
            similarity=similarity[rows, columns],
        )


def assignments(
    batches: Iterable[pa.RecordBatch],
    models: Sequence[Matrix],
    keep: list[str],
    score_fn: Score,
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's nearest centroid in every model as segment_id_<n> and similarity_<n>."""
    for vectors in to_dense_batches(batches):
        columns = {}
        for run_id, (segments, similarity) in enumerate(
            _find_nearest(vectors, models, score_fn)
        ):
            columns[f"segment_id_{run_id}"] = segments.astype(np.int32)
            columns[f"similarity_{run_id}"] = similarity
        yield with_columns(vectors.rows.select(keep), **columns)


def distances_to_means(
    batches: Iterable[pa.RecordBatch], centroids: Matrix, means: Matrix, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's nearest segment_id and its squared_distance to that segment's mean."""
    for vectors in to_dense_batches(batches):
        segments, _ = next(_find_nearest(vectors, [centroids], closeness))
        mean_idx = np.arange(len(segments)), np.searchsorted(means.ids, segments)
        yield with_columns(
            vectors.rows.select(keep),
            segment_id=segments.astype(np.int32),
            squared_distance=np.abs(closeness(vectors, means)[mean_idx]),
        )


def _split_batches(
    batches: Iterable[pa.RecordBatch], num_cols: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to bound the size of a dense matrix with ``num_cols`` columns."""
    max_rows = 1 + 1_000_000 // (1 + num_cols)
    return (
        batch[i : i + max_rows]
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def co_purchase_products(
    batches: Iterable[pa.RecordBatch], basis: Matrix
) -> Iterator[pa.RecordBatch]:
    """Multiply ``basis`` by a partition's category co-occurrence matrix without building it."""
    total = np.zeros_like(basis.weights)
    for _, categories, purchases in to_dense_batches(batches):
        columns = basis.categories.searchsorted(categories)
        total[:, columns] += basis.weights[:, columns] @ purchases.T @ purchases
    yield pa.record_batch({"cell": np.flatnonzero(total), "value": total[total != 0]})


def top_unbought(
    batches: Iterable[pa.RecordBatch],
    tastes: Matrix,
    loadings: np.ndarray,
    base: np.ndarray,
    keep: list[str],
    top: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's top unpurchased categories by ``vector . tastes . loadings + base``."""
    for vectors in to_dense_batches(_split_batches(batches, len(base))):
        factor_scores = vectors.weights @ tastes.aligned(vectors.categories).T
        scores = (factor_scores @ loadings + base).round(TIE_DECIMALS)
        purchases = Matrix(np.arange(len(scores)), vectors.categories, vectors.weights)
        scores[purchases.aligned(tastes.categories) > 0] = -np.inf
        rows, columns, ranks = top_k_columns(scores, top)
        yield with_columns(
            vectors.rows.select(keep).take(rows),
            rank=ranks,
            category_id=tastes.categories[columns],
            score=scores[rows, columns],
        )


def merge_totals(totals: pa.Table) -> pa.Table:
    """Sum the rows of ``segment_totals`` by key."""
    sums = totals.group_by(TOTALS_KEY, use_threads=False).aggregate(
        [(name, "sum") for name in TOTALS_SUM_COLUMNS]
    )
    return sums.rename_columns({f"{name}_sum": name for name in TOTALS_SUM_COLUMNS})


def _batch_totals(
    vectors: DenseBatch, runs: dict[int, Run], score_fn: Score
) -> pa.Table:
    """Compute one batch's segment totals for runs, keyed by id, that share a scoring function."""
    models = [model for run in runs.values() for model in run[:2] if model is not None]
    nearest = _find_nearest(vectors, models, score_fn)
    run_results = []
    for run_id, (_, prev_centroids, _) in runs.items():
        segments, similarity = next(nearest)
        prev_segments = segments if prev_centroids is None else next(nearest)[0]
        ids = np.unique(segments)
        is_member = (segments == ids[:, None]).astype(np.float64)
        sums = is_member @ similarity, is_member @ (segments != prev_segments)
        run_results.append((np.full(len(ids), run_id), ids, is_member, *sums))
    run_ids, ids, is_member, scores, reassigned_counts = map(
        np.concatenate, zip(*run_results)
    )
    totals = np.column_stack([scores, is_member @ vectors.weights])
    segment_idx, col_idx = np.indices(totals.shape).reshape(2, -1)
    return pa.table(
        {
            "run": run_ids[segment_idx],
            "segment_id": ids[segment_idx],
            "category_id": pa.array(
                np.r_[0, vectors.categories][col_idx], mask=col_idx == 0
            ),
            "total": totals.ravel(),
            "members": is_member.sum(axis=1).astype(np.int64)[segment_idx],
            "joined": reassigned_counts.astype(np.int64)[segment_idx],
        }
    )


def segment_totals(
    batches: Iterable[pa.RecordBatch], runs: Sequence[Run]
) -> Iterator[pa.RecordBatch]:
    """Assign a partition's vectors to centroids and sum them per segment and category.

    Each run is a tuple of current centroids, previous centroids and scoring function. A segment's
    null-category row holds its summed scores, member count and number of newly assigned members.
    """
    runs_by_score_fn: dict[Score, dict[int, Run]] = {}
    for run_id, run in enumerate(runs):
        runs_by_score_fn.setdefault(run[2], {})[run_id] = run
    totals: list[pa.Table] = []
    for vectors in to_dense_batches(deserialize_batches(batches)):
        partials = [
            _batch_totals(vectors, group, fn) for fn, group in runs_by_score_fn.items()
        ]
        totals = (
            [merge_totals(pa.concat_tables(totals + partials))] if totals else partials
        )
    for table in totals:
        yield from table.to_batches()
