"""Mine and count category itemsets in blocks of baskets stored as bitmaps.

Each block is one row with ``size`` (the basket count), ``items`` (sorted ascending) and ``bits``
(one bitmap per item, with a bit set for each basket that contains the item).
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched

import numpy as np
import pyarrow as pa

from basketweave.kernels.dense import with_columns

Batches = Iterable[pa.RecordBatch]

_SETS_PER_STEP = 4096
_GENERATORS_PER_ROW = 2048
_WORDS_PER_STEP = 1 << 18
_PENDING_COUNTS = 1 << 23
_SETS = pa.list_(pa.list_(pa.int64()))


def to_bitmap_block(baskets: pa.Table, keep: list[str]) -> pa.Table:
    """Encode baskets as one bitmap block, taking the ``keep`` columns from the first basket."""
    itemsets = baskets["items"].combine_chunks()
    items, item_idx = np.unique(itemsets.flatten().to_numpy(), return_inverse=True)
    basket_idx = np.repeat(
        np.arange(len(itemsets), dtype=np.uint64), itemsets.value_lengths()
    )
    bits = np.zeros((len(items), len(itemsets) // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (item_idx, basket_idx // 64), 1 << basket_idx % 64)
    block = {"size": [len(itemsets)], "items": [items], "bits": [bits.tobytes()]}
    return pa.table({name: baskets[name][:1] for name in keep} | block)


def _iter_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _item_bitmaps(block: pa.RecordBatch, items: np.ndarray) -> np.ndarray:
    """Return the bitmap of each requested item, all zeros if the item is not in the block."""
    block_items = block["items"][0].values.to_numpy()
    num_words = block["size"][0].as_py() // 64 + 1
    stored = np.frombuffer(block["bits"][0].as_py(), np.uint64).reshape(
        len(block_items), num_words
    )
    bits = np.zeros((len(items), num_words), np.uint64)
    is_present = np.isin(items, block_items)
    bits[is_present] = stored[block_items.searchsorted(items[is_present])]
    return bits


def _itemset_bitmaps(
    bits: np.ndarray, members: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Intersect the item bitmaps of each non-empty itemset. ``members`` indexes into ``bits``."""
    starts = np.cumsum(lengths) - lengths
    itemset_bits = bits[members[starts]]
    for offset in range(1, lengths.max()):
        itemset_bits &= bits[members[starts + np.minimum(offset, lengths - 1)]]
    return itemset_bits


def _popcount(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=-1, dtype=np.int64)


def frequent_in_blocks(
    blocks: Batches, keep: list[str], support: Fraction, max_size: float
) -> Iterator[pa.RecordBatch]:
    """Yield the itemsets that meet ``support`` in each block, with ``freq`` and block ``size``.

    Each block's search is hash-partitioned into ``shares`` by the first two items of an itemset.
    An input row mines only the partition given by its ``share``.
    """
    for block in _iter_rows(blocks):
        size, shard, num_shards = (
            block[name][0].as_py() for name in ("size", "share", "shares")
        )
        min_count = max(1, math.ceil(support * size))

        def mine_itemsets(
            prefix: tuple, items: np.ndarray, bits: np.ndarray
        ) -> Iterator[tuple]:
            counts = _popcount(bits)
            is_frequent = counts >= min_count
            items = items[is_frequent]
            bits = bits[is_frequent]
            for i, (item, count) in enumerate(
                zip(items.tolist(), counts[is_frequent].tolist())
            ):
                itemset = (*prefix, item)
                in_shard = len(itemset) > 2 or hash(itemset) % num_shards == shard
                if in_shard:
                    yield itemset, count
                if (
                    (in_shard or not prefix)
                    and i + 1 < len(items)
                    and len(itemset) < max_size
                ):
                    yield from mine_itemsets(
                        itemset, items[i + 1 :], bits[i + 1 :] & bits[i]
                    )

        block_items = block["items"][0].values.to_numpy()
        for chunk in batched(
            mine_itemsets((), block_items, _item_bitmaps(block, block_items)),
            _SETS_PER_STEP,
        ):
            itemsets, freqs = zip(*chunk)
            rows = block.select([*keep, "size"]).take(np.zeros(len(chunk), int))
            yield with_columns(rows, items=pa.array(itemsets), freq=pa.array(freqs))


def count_in_blocks(blocks: Batches, keep: list[str]) -> Iterator[pa.RecordBatch]:
    """For each itemset in a block's ``sets`` column, count the block's baskets that contain it."""
    for block in _iter_rows(blocks):
        itemsets = block["sets"][0].values
        for start in range(0, len(itemsets), _SETS_PER_STEP):
            chunk = itemsets[start : start + _SETS_PER_STEP]
            items, members = np.unique(chunk.flatten().to_numpy(), return_inverse=True)
            itemset_bits = _itemset_bitmaps(
                _item_bitmaps(block, items), members, chunk.value_lengths().to_numpy()
            )
            rows = block.select(keep).take(np.zeros(len(chunk), int))
            yield with_columns(rows, items=chunk, freq=_popcount(itemset_bits))


def count_extensions(blocks: Batches, keep: list[str]) -> Iterator[pa.RecordBatch]:
    """Count the baskets containing each generator plus each item in ``order``, per ``lot``.

    A ``lot`` identifies a chunk of ``generators``, each a list of indices into ``order``. Counts
    are pre-aggregated across the blocks of a task.
    """
    pending: dict[int, tuple[pa.RecordBatch, np.ndarray]] = {}

    def flush_pending() -> Iterator[pa.RecordBatch]:
        while pending:
            row, counts = pending.popitem()[1]
            yield with_columns(row, counts=pa.array([counts.ravel()]))

    for block in _iter_rows(blocks):
        bits = _item_bitmaps(block, block["order"][0].values.to_numpy())
        generators = block["generators"][0].values
        chunk_id = block["lot"][0].as_py()
        if chunk_id not in pending:
            if sum(counts.size for _, counts in pending.values()) > _PENDING_COUNTS:
                yield from flush_pending()
            pending[chunk_id] = block.select(keep).take([0]), np.zeros(
                (len(generators), len(bits)), int
            )
        generator_bits = _itemset_bitmaps(
            bits, generators.flatten().to_numpy(), generators.value_lengths().to_numpy()
        )
        step = 1 + _WORDS_PER_STEP // bits.size
        for start in range(0, len(generator_bits), step):
            pending[chunk_id][1][start : start + step] += _popcount(
                generator_bits[start : start + step, None] & bits
            )
    yield from flush_pending()


def close_generators(
    partial_counts: Batches, keep: list[str]
) -> Iterator[pa.RecordBatch]:
    """Reduce one chunk's ``count_extensions`` output to ``closed`` itemsets and new ``generators``.

    A generator's closure adds the items present in every basket that contains the generator. It is
    kept only if no added item precedes the generator's last item (prefix-preserving closure
    extension), so every closed itemset is produced exactly once.
    """
    counts = 0
    for row in _iter_rows(partial_counts):
        counts += row["counts"][0].values.to_numpy()
    order = row["order"][0].values.to_numpy()
    min_count = row["min_count"][0].as_py()
    closed, next_generators = [], []
    for generator, freqs in zip(
        row["generators"][0].as_py(), counts.reshape(-1, len(order))
    ):
        last_idx, freq = generator[-1], freqs[generator[-1]]
        closure = np.flatnonzero(freqs == freq).tolist()
        if set(closure[: closure.index(last_idx)]).issubset(generator):
            extensions = np.flatnonzero((min_count <= freqs) & (freqs < freq))
            closed.append(
                (np.sort(order[closure]), freq, order[extensions], freqs[extensions])
            )
            next_generators += [
                [*closure, i] for i in extensions[extensions > last_idx].tolist()
            ]
    chunks = list(batched(next_generators, _GENERATORS_PER_ROW)) or [None]
    int_list = pa.list_(pa.int64())
    fields = {
        "items": int_list,
        "freq": pa.int64(),
        "extensions": int_list,
        "extension_freqs": int_list,
    }
    yield with_columns(
        row.select(keep).take(np.zeros(len(chunks), int)),
        generators=pa.array(chunks, _SETS),
        closed=pa.array(
            [closed] + [None] * (len(chunks) - 1), pa.list_(pa.struct(fields))
        ),
    )
