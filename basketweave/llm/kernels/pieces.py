"""Exact left-to-right byte-pair encoding (BPE) and decoding.

A token sequence matches the BPE output if and only if every adjacent pair is the BPE output for its
own concatenated text. The encoder therefore takes the longest token at each position, tries shorter
ones until one is compatible with the previous token, and backtracks if none is.
"""

from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketweave.llm.kernels.arrays import Batches, to_byte_buffers, slice_batches
from basketweave.llm.kernels.chunks import ChunkCache, split_chunks

SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 18
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary with byte fallback. Pieces use plain spaces instead of ``SPACE_MARK``."""

    scores: dict[str, float]
    # Contains only the pieces that merging can produce.
    ids: dict[str, int]
    byte_ids: list[int]
    unknown_id: int
    # Indexed by token id: the decoded bytes, and whether the piece starts with SPACE_MARK.
    surfaces: pa.Array
    opens_word: np.ndarray
    # Prepended to every text by the model: a space or the empty string.
    prefix: str


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
    parts = list(text)
    pair_scores = [scores.get(left + right, -inf) for left, right in pairwise(parts)]
    while (best_score := max(pair_scores, default=-inf)) > -inf:
        pos = pair_scores.index(best_score)
        parts[pos] += parts.pop(pos + 1)
        del pair_scores[pos]
        for i in range(max(pos - 1, 0), min(pos + 1, len(pair_scores))):
            pair_scores[i] = scores.get(parts[i] + parts[i + 1], -inf)
    return parts


class BacktrackingEncoder:
    """BPE encoder that runs in time linear in the chunk length."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = vocabulary.ids
        self._byte_ids = vocabulary.byte_ids
        scores = vocabulary.scores
        # Match in reverse so that the longest piece starting at each position is reported first.
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        for piece in self._ids:
            self._automaton.add_word(piece[::-1], piece)
            for length in range(1, len(piece)):
                if length == 1 or piece[:length] in self._ids:
                    self._shorter[piece] = piece[:length]
        self._automaton.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            lambda left, right: merge(left + right, scores) == [left, right]
        )

    def tokens(self, chunk: str) -> list[str]:
        """Split a chunk into tokens. Each out-of-vocabulary character becomes its own token."""
        next_prefix = self._shorter.get
        is_compatible = self._compatible
        last_pos = len(chunk) - 1
        longest_matches = dict(reversed(list(self._automaton.iter(chunk[::-1]))))
        failed_bitset = bytearray(len(chunk) // 8 + 1)
        tokens, pos = [], 0
        while pos <= last_pos:
            token = longest_matches.get(last_pos - pos) or chunk[pos]
            end = pos + len(token)
            while failed_bitset[end >> 3] >> (end & 7) & 1 or (
                pos and not is_compatible(tokens[-1], token)
            ):
                while not (token := next_prefix(token)):
                    failed_bitset[pos >> 3] |= 1 << (pos & 7)
                    token = tokens.pop()
                    pos -= len(token)
                end = pos + len(token)
            tokens.append(token)
            pos = end
        return tokens

    def encode(self, chunk: str) -> list[int]:
        """Encode a chunk to token ids, using byte fallback for unknown characters."""
        ids = []
        for token in self.tokens(chunk):
            if token in self._ids:
                ids.append(self._ids[token])
            else:
                ids.extend(self._byte_ids[byte] for byte in token.encode())
        return ids


def _find_safe_splits(vocabulary: Vocabulary) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no piece."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {
        pair for piece in vocabulary.scores for pair in pairwise(piece.encode())
    }:
        can_split[pair] = False
    return can_split


def encode_rows(batches: Batches, vocabulary: Vocabulary, decoded: bool) -> Batches:
    """Encode each text to ``ids``, adding the round-tripped ``text`` if ``decoded`` is set."""
    encoder = BacktrackingEncoder(vocabulary)
    can_split = _find_safe_splits(vocabulary)
    cache = ChunkCache(
        lambda chunks: (array("i", encoder.encode(chunk)).tobytes() for chunk in chunks)
    )
    for batch in slice_batches(batches):
        texts = pc.replace_substring(batch["text"], SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(texts, 0, 0, vocabulary.prefix)
        ids = cache.ids(
            *split_chunks(pc.if_else(pc.equal(texts, ""), texts, prefixed), can_split)
        )
        encoded = pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
        yield (
            encoded.append_column("text", _decode(ids, vocabulary))
            if decoded
            else encoded
        )


def decode_rows(rows: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Decode each row's ``ids`` to ``text``."""
    return pa.record_batch(
        {"doc_id": rows["doc_id"], "text": _decode(rows["ids"], vocabulary)}
    )


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, byte_offsets = to_byte_buffers(vocabulary.surfaces.take(ids))
    list_offsets = id_lists.offsets.to_numpy()
    # Control tokens have no text, but the bytes on either side must not combine into one character.
    control_offsets = byte_offsets[1:][np.diff(byte_offsets) == 0]
    texts = []
    for start, stop in pairwise(byte_offsets[list_offsets - list_offsets[0]]):
        if (
            start < stop
            and vocabulary.opens_word[
                ids[byte_offsets.searchsorted(start, "right") - 1]
            ]
        ):
            start += len(vocabulary.prefix)
        splits = [
            start,
            *control_offsets[slice(*control_offsets.searchsorted([start, stop]))],
            stop,
        ]
        texts.append(
            "".join(_decode_utf8(data[a:b].tobytes()) for a, b in pairwise(splits))
        )
    return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
