"""Count and score language model units (word tokens and byte n-grams), encoded as int64.

Word hashes and the end-of-text token are negative. Byte n-grams (a byte and its context) are
non-negative, so both kinds can share one table without colliding.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.llm.kernels.arrays import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    to_byte_buffers,
    list_sums,
    ranges,
    slice_batches,
    partial_sum_by,
)
from basketweave.llm.kernels.words import hash_strings, split_words

# This byte never occurs in UTF-8. It marks the end of a text and pads the context before its start.
END_BYTE = 0xFF
_END_TOKEN = -1


def _units(texts: pa.Array, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word tokens and then the byte n-grams, each with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    tokens = (hash_strings(words) | np.uint64(1 << 63)).view(np.int64)
    yield np.insert(tokens, offsets[1:], _END_TOKEN), offsets + np.arange(len(offsets))

    word_lists = pa.LargeListArray.from_arrays(offsets, words)
    data, offsets = to_byte_buffers(
        pc.binary_join(word_lists, pa.scalar(" ", words.type))
    )
    padded = np.insert(data, np.repeat(offsets, 8), END_BYTE)
    byte_windows = np.ndarray(len(padded) - 7, "<i8", padded, strides=1)
    lengths = np.diff(offsets) + 1
    ngrams = byte_windows[
        ranges(offsets[:-1] + 8 * np.arange(1, len(offsets)) - depth, lengths)
    ]
    ngrams &= 256 ** (depth + 1) - 1
    yield ngrams, lengths_to_offsets(lengths)


def count_units(batches: Batches, depth: int) -> Batches:
    """Pre-aggregate each unit's ``occurrences`` in all texts and ``count`` in training texts."""

    def iter_partial_counts() -> Iterator[pa.Table]:
        for batch in slice_batches(batches):
            train_flags = batch["train"].to_numpy(zero_copy_only=False)
            for units, offsets in _units(batch["text"], depth):
                is_training = np.repeat(train_flags, np.diff(offsets))
                for weight in (0, 1):
                    distinct, counts = np.unique(
                        units[is_training == weight], return_counts=True
                    )
                    yield pa.table(
                        {
                            "unit": distinct,
                            "occurrences": counts,
                            "count": counts * weight,
                        }
                    )

    return partial_sum_by("unit", iter_partial_counts())


def score_common_units(batches: Batches, depth: int, common: pa.Table) -> Batches:
    """Sum each text's scores for the units in ``common``, and list its other units as rare."""
    unit_index = pd.Index(common["unit"].to_numpy())
    # Missing units get index -1, which selects the default value appended to each array.
    scores = np.append(common["score"].to_numpy(), 0.0)
    is_known = np.append(common["count"].to_numpy() > 0, False)
    for batch in slice_batches(batches):
        columns = {"doc_id": batch["doc_id"], "train": batch["train"]}
        for kind, (units, offsets) in zip(
            ("tokens", "bytes"), _units(batch["text"], depth)
        ):
            indices = unit_index.get_indexer(units)
            missing = np.flatnonzero(indices < 0)
            columns[f"n_{kind}"] = np.diff(offsets)
            columns[f"{kind}_score"] = list_sums(scores[indices], offsets)
            columns[f"rare_{kind}"] = to_list_array(
                units[missing], missing.searchsorted(offsets)
            )
            if kind == "tokens":
                columns["n_known"] = list_sums(is_known[indices], offsets)
        yield pa.record_batch(columns)
