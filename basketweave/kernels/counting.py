"""Count id pairs in batches of baskets using matrix multiplication."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from basketweave.kernels.dense import to_dense_batches, with_columns


def pair_counts(batches: Iterable[pa.RecordBatch], by: str) -> Iterator[pa.RecordBatch]:
    """Compute each group's item co-occurrence matrix and yield its upper triangle.

    Each basket is weighted by ``sign``. A final row with null items holds the group's basket count.
    """
    for rows, items, baskets in to_dense_batches(batches, np.float32):
        groups = rows[by].dictionary_encode(null_encoding="encode").indices.to_numpy()
        signs = rows["sign"].to_numpy().astype(np.float32)
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(groups)]):
            counts = np.triu(
                (baskets[start:end].T * signs[start:end]) @ baskets[start:end]
            )
            row_idx, col_idx = np.nonzero(counts)
            is_total = np.arange(len(row_idx) + 1) == len(row_idx)
            yield with_columns(
                rows.select([by]).take(np.full(len(is_total), start)),
                item_a=pa.array(np.r_[items[row_idx], 0], mask=is_total),
                item_b=pa.array(np.r_[items[col_idx], 0], mask=is_total),
                freq=np.r_[counts[row_idx, col_idx], signs[start:end].sum()].astype(
                    np.int64
                ),
            )


def step_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count transitions from ``items`` to ``next_items`` and sum their ``gap`` per item pair.

    Every row also counts toward a null item on each side, which gives the marginal totals.
    """
    for rows, antecedents, baskets in to_dense_batches(batches):
        next_batch = pa.record_batch({"items": rows["next_items"], "gap": rows["gap"]})
        offset = 0
        for chunk, consequents, next_baskets in to_dense_batches([next_batch]):
            left = np.c_[np.ones(len(chunk)), baskets[offset : offset + len(chunk)]].T
            right = np.c_[np.ones(len(chunk)), next_baskets]
            offset = offset + len(chunk)
            counts = left @ right
            gap_sums = (left * chunk["gap"].to_numpy()) @ right
            row_idx, col_idx = np.nonzero(counts)
            yield pa.record_batch(
                {
                    "antecedent": pa.array(
                        np.r_[0, antecedents][row_idx], mask=row_idx == 0
                    ),
                    "consequent": pa.array(
                        np.r_[0, consequents][col_idx], mask=col_idx == 0
                    ),
                    "freq": counts[row_idx, col_idx].astype(np.int64),
                    "gaps": gap_sums[row_idx, col_idx].astype(np.int64),
                }
            )
