"""Tokenize documents, split them into pieces, and pack the pieces with first-fit bin packing."""

import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from basketweave.llm.kernels.arrays import (
    Batches,
    to_list_array,
    ranges,
    run_offsets,
    slice_batches,
)
from basketweave.llm.kernels.chunks import ChunkCache, split_chunks
from basketweave.llm.kernels.words import split_words


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode each full text to token ids without adding special tokens."""
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


class _TranslationTable(dict[int, str]):
    """Lazy ``str.translate`` table that normalizes letters and maps other characters to a space."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, point: int) -> str:
        probe = f"a{chr(point)}a"
        normalized = (
            self._normalizer.normalize_str(probe) if self._normalizer else probe
        )
        parts = self._splitter.pre_tokenize_str(normalized) if self._splitter else []
        self[point] = parts[0][0][1:-1] if probe.isalpha() and len(parts) == 1 else " "
        return self[point]


class WordEncoder:
    """Encodes texts word by word, for tokenizers that split on whitespace and punctuation."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer, self._cache = tokenizer, ChunkCache(self._encode_words)
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = (
            True
        )
        self._spelling = _TranslationTable(tokenizer)

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = split_words(texts)
        chunks, word_offsets = split_chunks(words, self._may_cut)
        return self._cache.ids(chunks, word_offsets[text_offsets])

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Yield the token ids of each word as packed bytes.

        Letter-only words go directly to the model, at a third of the cost of the full tokenizer.
        """
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            normalized = word.translate(self._spelling)
            if " " in normalized or not unicodedata.is_normalized("NFKC", word):
                ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            else:
                ids = [token.id for token in tokenize(normalized)]
            yield array("i", ids).tobytes()


def cut_pieces(
    batches: Batches,
    definition: str,
    by_word: bool,
    end_id: int,
    capacity: int,
    with_ids: bool,
) -> Batches:
    """Tokenize documents and split each into pieces of ``capacity`` tokens plus any remainder."""
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    encoder = WordEncoder(tokenizer)
    for batch in slice_batches(batches):
        if by_word:
            id_lists = encoder.ids(batch["text"])
        else:
            id_lists = pa.array(
                encode_texts(tokenizer, batch["text"].to_pylist()), pa.list_(pa.int32())
            )
        doc_offsets = id_lists.offsets.to_numpy().astype(np.int64)
        ids = np.insert(id_lists.values.to_numpy(), doc_offsets[1:], end_id).astype(
            "<i4", copy=False
        )
        token_counts = np.diff(doc_offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        piece_offsets = np.append(
            doc_offsets[doc_indices] + doc_indices + starts, len(ids)
        )
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "ids_crc32": np.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(piece_offsets)], np.int64
            ),
            "doc_tokens": token_counts[doc_indices],
        }
        yield pa.record_batch(
            columns | ({"ids": to_list_array(ids, piece_offsets)} if with_ids else {})
        )


def first_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place each item, in order, in the first bin it fits and return the (bin, offset) pairs.

    Each node of a tournament tree stores the maximum free space of the bins below it, so a
    placement takes logarithmic time.
    """
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node > 1 and free_space[node // 2] > (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return placements


def place_pieces(pieces: pa.RecordBatch, capacity: int, groups: int) -> pa.RecordBatch:
    """Bin-pack each group of pieces and add the ``sequence_id`` and ``offset`` columns.

    The batch must contain complete groups, each sorted by descending length.
    """
    group_ids = pieces["group"].to_numpy()
    lengths = pieces["length"].to_pylist()
    placements = [
        first_fit(lengths[a:b], capacity) for a, b in pairwise(run_offsets(group_ids))
    ]
    bins, offsets = np.concatenate(placements).T
    placed = pieces.append_column("sequence_id", pa.array(bins * groups + group_ids))
    return placed.append_column("offset", pa.array(offsets)).drop_columns("group")
