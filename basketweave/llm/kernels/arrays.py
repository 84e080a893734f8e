"""Helpers for ragged arrays, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

SLICE_SIZE = 2 << 20
_MAX_BUFFERED_ROWS = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list. Empty lists sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack lists into a binary column to avoid per-element serialization in Spark."""
    buffers = (offsets * values.itemsize).astype(np.int32), np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def unpack_lists(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column produced by ``packed`` into values and offsets."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    data, offsets = to_byte_buffers(array)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def slice_batches(batches: Batches, column: str = "text") -> Batches:
    """Split batches into slices with about ``SLICE_SIZE`` bytes or list elements in ``column``.

    Rows are never split, so memory use scales with the slice size or the largest row.
    """
    for batch in filter(len, batches):
        is_list = pa.types.is_nested(batch[column].type)
        length_func = pc.list_value_length if is_list else pc.binary_length
        starts = lengths_to_offsets(length_func(batch[column]).fill_null(0).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(run_offsets(starts // SLICE_SIZE)):
            yield batch.slice(start, stop - start)


def on_slices(
    batches: Batches, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], column: str
) -> Batches:
    """Apply a kernel to every slice."""
    yield from map(kernel, slice_batches(batches, column))


def on_whole_groups(
    batches: Batches,
    kernel: Callable[[pa.RecordBatch], pa.RecordBatch],
    keys: list[str],
) -> Batches:
    """Apply a kernel to batches of complete groups. The input must be sorted by ``keys``."""
    pending = []
    for batch in filter(len, batches):
        last_start = run_offsets(*(batch[key].to_numpy() for key in keys))[-2]
        if (
            last_start
            or pending
            and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            yield kernel(pa.concat_batches([*pending, batch.slice(0, last_start)]))
            pending = []
        pending.append(batch.slice(last_start))
    if pending:
        yield kernel(pa.concat_batches(pending))


def partial_sum_by(key: str, tables: Iterable[pa.Table]) -> Batches:
    """Partially sum the non-key columns by key in a bounded buffer. Output keys may repeat."""
    pending = []
    for table in tables:
        pending.append(table)
        if sum(map(len, pending[1:])) > _MAX_BUFFERED_ROWS // 2:
            pending = [_sum_by(key, pending)]
            if len(pending[0]) > _MAX_BUFFERED_ROWS:
                yield from pending.pop().to_batches(1 << 16)
    if pending:
        yield from _sum_by(key, pending).to_batches(1 << 16)


def _sum_by(key: str, tables: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(tables)
    keys = combined[key].to_numpy()
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    values = combined.drop_columns(key)
    sums = {
        name: list_sums(values[name].to_numpy()[order], offsets)
        for name in values.column_names
    }
    return pa.table({key: keys[order[offsets[:-1]]], **sums})
