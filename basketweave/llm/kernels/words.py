"""Vectorized word splitting and 64-bit hashing of words and word shingles."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from basketweave.llm.kernels.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_byte_buffers,
    ranges,
    slice_batches,
)

# The odd multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning words and per-text offsets. Null texts have no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(non_empty),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH3 hash of every string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[encoded.indices.to_numpy()]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words, with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return hash_strings(words), offsets


def word_hashes32(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 32-bit word hashes and per-text offsets, several times faster than ``word_hashes``.

    Suitable for comparing a word with a few others, but too collision-prone for a whole vocabulary.
    """
    data, offsets = to_byte_buffers(pc.ascii_lower(texts.fill_null("")))
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = byte_windows[positions] << (64 - 8 * np.minimum(remaining, 8)).view(
            np.uint64
        )
        return mix64(chunks + remaining.view(np.uint64) * np.uint64(_STEP))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, num_extra_chunks)
    chunk_offsets = 8 * ranges(np.ones_like(long_words), num_extra_chunks)
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
    )
    return (hashes >> np.uint64(32)).astype(np.uint32), np.searchsorted(starts, offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values in place and return them."""
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` unsigned values."""
    hashes = np.full(max(len(values) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        hashes *= np.uint64(_STEP)
        hashes += values[offset : offset + len(hashes)]
    return mix64(hashes).view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    hashes, offsets = word_hashes(texts)
    lengths = np.diff(offsets)
    # Zero-pad each text so that short texts still fill one window.
    starts = lengths_to_offsets(lengths + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ranges(starts[:-1], lengths)] = hashes
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = window_hashes(padded, width)[ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def make_sketcher(width: int, k: int) -> Callable[[pa.Array], pa.Array]:
    """Return a function that computes a bottom-k sketch of each text.

    A sketch holds the text's ``k`` smallest shingle hashes, or all of them if there are fewer.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = [pa.array([], pa.list_(pa.int64()))]
        for batch in slice_batches(iter([pa.record_batch({"text": texts})])):
            shingles, offsets = shingle_sets(batch["text"], width)
            lengths = np.minimum(np.diff(offsets), k)
            sketches.append(
                to_list_array(
                    shingles[ranges(offsets[:-1], lengths)], lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(sketches)

    return compute_sketches
