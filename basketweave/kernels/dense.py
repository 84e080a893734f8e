"""Convert batches of sparse vectors to dense matrices."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_CELLS = 4_000_000


class Matrix(NamedTuple):
    """A small dense matrix with one row per id and one column per category, both ascending."""

    ids: np.ndarray
    categories: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_entries(cls, entries: Iterable[tuple[int, int | None, float]]) -> "Matrix":
        """Build a matrix from (id, category, weight) entries. A null category only adds the row."""
        entries = list(entries)
        non_null = [entry for entry in entries if entry[1] is not None]
        ids = np.unique(np.array([entry[0] for entry in entries], np.int64))
        categories, columns = np.unique(
            np.array([entry[1] for entry in non_null], np.int64), return_inverse=True
        )
        rows = np.searchsorted(
            ids, np.array([entry[0] for entry in non_null], np.int64)
        )
        weights = np.zeros((len(ids), len(categories)))
        weights[rows, columns] = [entry[2] for entry in non_null]
        return cls(ids, categories, weights)

    def entries(self) -> list[tuple[int, int, float]]:
        """Return (id, category, weight) for every non-zero cell."""
        rows, columns = np.nonzero(self.weights)
        arrays = (self.ids[rows], self.categories[columns], self.weights[rows, columns])
        return list(zip(*(array.tolist() for array in arrays)))

    def aligned(self, categories: np.ndarray) -> np.ndarray:
        """Return the weights reindexed to ``categories``, filling missing columns with zeros."""
        weights = np.zeros((len(self.ids), len(categories)))
        _, source_idx, target_idx = np.intersect1d(
            self.categories, categories, return_indices=True
        )
        weights[:, target_idx] = self.weights[:, source_idx]
        return weights


class DenseBatch(NamedTuple):
    """Rows of a vector table and their dense weight matrix, with one column per category used."""

    rows: pa.RecordBatch
    categories: np.ndarray
    weights: np.ndarray


def to_dense_batches(
    batches: Iterable[pa.RecordBatch],
    dtype: type = np.float64,
    max_cells: float = MAX_CELLS,
) -> Iterator[DenseBatch]:
    """Densify ``items`` and ``weights`` (default 1), halving batches that exceed ``max_cells``."""
    for batch in batches:
        encoded = batch["items"].flatten().dictionary_encode()
        if batch.num_rows > 1 and batch.num_rows * len(encoded.dictionary) > max_cells:
            mid = batch.num_rows // 2
            yield from to_dense_batches([batch[:mid], batch[mid:]], dtype, max_cells)
        elif batch.num_rows:
            categories, code_to_col = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            rows = np.repeat(np.arange(batch.num_rows), batch["items"].value_lengths())
            values = (
                batch["weights"].flatten() if "weights" in batch.schema.names else 1
            )
            weights = np.zeros((batch.num_rows, len(categories)), dtype)
            weights[rows, code_to_col[encoded.indices.to_numpy()]] = values
            yield DenseBatch(batch, categories, weights)


def to_dense_block(block: pa.Table, dtype: type = np.float64) -> DenseBatch:
    """Densify a non-empty block as a single batch. The caller must bound the block's size."""
    return next(
        to_dense_batches(block.combine_chunks().to_batches(), dtype, max_cells=np.inf)
    )


def to_matrix(block: pa.Table, key: str) -> Matrix:
    """Convert a size-bounded block of vectors to a matrix with one row per ``key``."""
    if not block.num_rows:
        return Matrix.from_entries([])
    rows, categories, weights = to_dense_block(block.sort_by(key))
    return Matrix(rows[key].to_numpy().astype(np.int64), categories, weights)


def seal_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch to one binary value so Spark can return it without row conversion."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"sealed": [sink.getvalue().to_pybytes()]})


def deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of ``seal_batches``. Other batches pass through unchanged."""
    for batch in batches:
        if batch.schema.names != ["sealed"]:
            yield batch
            continue
        for payload in batch["sealed"]:
            yield from pa.ipc.open_stream(payload.as_buffer())


def top_k_columns(
    scores: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of the ``top`` highest finite scores in each row.

    Ties are broken by the lowest column index.
    """
    scores = scores.copy()
    row_idx = np.arange(len(scores))
    results = [np.empty((3, 0), np.int64)]
    for rank in range(1, min(top, scores.shape[1]) + 1):
        columns = scores.argmax(axis=1)
        candidates = np.stack([row_idx, columns, np.full(len(scores), rank)])
        results.append(candidates[:, np.isfinite(scores[row_idx, columns])])
        scores[row_idx, columns] = -np.inf
    rows, columns, ranks = np.hstack(results)
    return rows, columns, ranks.astype(np.int32)


def with_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    """Return a new batch with the given columns added or replaced."""
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})
