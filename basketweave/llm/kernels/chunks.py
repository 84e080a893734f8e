"""Cached tokenization: texts are split at token boundaries into short, often repeated chunks."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.llm.kernels.arrays import to_list_array, to_byte_buffers

_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 130


def split_chunks(texts: pa.Array, can_split: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts between adjacent bytes a and b wherever ``can_split[a, b]`` is true.

    Returns:
        The chunks, and the offsets of each text's chunks.
    """
    data, offsets = to_byte_buffers(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = can_split.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(splits, offsets)


class ChunkCache:
    """Memory-bounded cache of token ids that avoids re-encoding repeated chunks.

    Args:
        encode: Returns the token ids of each given chunk, packed as 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def ids(self, chunks: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, given all chunks and the offsets of each text's chunks."""
        if self._bytes > _CACHE_BYTES:
            self._known, self._bytes = {}, 0
        dict_array = chunks.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = pa.array(list(map(self._known.get, distinct)), pa.large_binary())
        is_miss = packed_ids.is_null()
        misses = distinct[is_miss.to_numpy(zero_copy_only=False)].tolist()
        encoded = list(self._encode(misses))
        self._known.update(zip(misses, encoded, strict=True))
        self._bytes += (
            _ENTRY_BYTES * len(misses) + sum(map(len, misses)) + sum(map(len, encoded))
        )
        packed_ids = pc.replace_with_mask(
            packed_ids, is_miss, pa.array(encoded, packed_ids.type)
        )
        data, byte_offsets = to_byte_buffers(packed_ids.take(dict_array.indices))
        return to_list_array(data.view(np.int32), byte_offsets[offsets] // 4)
