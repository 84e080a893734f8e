"""Locality-sensitive sort keys and exact nearest-neighbour search within a block."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from basketweave.kernels.dense import (
    Matrix,
    top_k_columns,
    to_dense_batches,
    to_dense_block,
    with_columns,
)
from basketweave.kernels.similarity import TIE_DECIMALS, tanimoto

_DRAWS_PER_KEY = 6
_BITS_PER_DRAW = 10


def sort_keys(
    batches: Iterable[pa.RecordBatch], key: str, num_orderings: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute one weighted MinHash sort key per non-zero vector and ordering.

    Each draw gives every category an exponential random value, divides it by the vector's squared
    weight and selects the category with the minimum. Vectors with the same high-weight categories
    tend to select the same ones, so their keys share a prefix.
    """
    for rows, categories, weights in to_dense_batches(batches, np.float32):
        rngs = [
            np.random.default_rng([seed, abs(item)]) for item in categories.tolist()
        ]
        draws = np.stack(
            [rng.exponential(size=(num_orderings, _DRAWS_PER_KEY)) for rng in rngs], -1
        )
        hash_codes = np.array([rng.integers(1 << _BITS_PER_DRAW) for rng in rngs])
        squared_weights = weights**2
        for ordering, ordering_draws in enumerate(draws.astype(np.float32)):
            keys = np.zeros(len(weights), np.int64)
            for draw in ordering_draws:
                keys = (
                    keys << _BITS_PER_DRAW
                    | hash_codes[(squared_weights / draw).argmax(axis=1)]
                )
            ordering_ids = np.full(len(keys), ordering)
            yield with_columns(rows.select([key]), order_no=ordering_ids, sort_key=keys)


def find_block_neighbours(block: pa.Table, key: str, top: int) -> pa.Table:
    """Return each vector's ``top`` nearest neighbours in the block as target_id and similarity."""
    vectors = to_dense_block(block.sort_by(key))
    ids = vectors.rows[key].to_numpy()
    similarity = tanimoto(vectors, Matrix(ids, vectors.categories, vectors.weights))
    np.fill_diagonal(similarity, -np.inf)
    rows, columns, _ = top_k_columns(similarity.round(TIE_DECIMALS), top)
    return pa.table(
        {
            key: ids[rows],
            "target_id": ids[columns],
            "similarity": similarity[rows, columns],
        }
    )
