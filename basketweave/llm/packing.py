"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from basketweave.llm.frames import map_groups, select_texts
from basketweave.llm.kernels import packing
from basketweave.runtime.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
)
# Covers all ASCII whitespace and sentence punctuation, next to words whose tokenization would
# change if it depended on those characters.
_PROBE_TEXT = " It's  a\ttest,\n\nof: the; 12\r\nword\x0bends\x0c. \u00c9 \u0301x 's e.g. so?! no!, "


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    group_pieces: int = 8192,
    seed: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize the documents and pack all tokens into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``, and is split only if it
    exceeds the capacity. A seeded hash assigns the pieces to groups of about ``group_pieces``, so a
    sequence mixes documents from across the corpus, and each group is packed independently. Only
    piece metadata is shuffled, unless ``with_ids`` also requests the token ``ids``.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null id. Pieces of equal length are placed in ``doc_id`` order, so runs are
    reproducible. Long texts are split into as many pieces as needed, and empty input gives none.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.

    Returns:
        One row per piece: ``doc_id``; ``start``, its token offset in the document; ``length``;
        ``ids_crc32``, computed over little-endian 32-bit ids; ``doc_tokens``; ``sequence_id``; and
        its ``offset`` in that sequence.
    """
    if min(capacity, group_pieces) < 1:
        raise ValueError("capacity and group_pieces must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize_and_split = partial(
        packing.cut_pieces,
        definition=tokenizer.to_str(),
        by_word=_supports_word_encoding(tokenizer),
        end_id=end_id,
        capacity=capacity,
        with_ids=with_ids,
    )
    schema = _PIECES_SCHEMA + (", ids array<int>" if with_ids else "")
    pieces = materialize(
        select_texts(docs).mapInArrow(tokenize_and_split, schema), "pieces"
    )
    num_groups = max(1, math.ceil(pieces.count() / group_pieces))
    return map_groups(
        _assign_groups(pieces, num_groups, seed),
        ["group"],
        packing.place_pieces,
        f"{schema}, sequence_id bigint, offset bigint",
        order=[desc("length"), "doc_id", "start", "ids_crc32"],
        capacity=capacity,
        groups=num_groups,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Build one row per ``sequence_id`` from pieces packed with ``with_ids=True``.

    ``ids`` is padded to the capacity unless ``n_tokens`` is already a power of two. The piece
    ``offsets`` mark the document boundaries for an attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    num_tokens = col("n_tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens).cast("int")
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            concat(flatten("parts.ids"), array_repeat(lit(pad_id), pad_length)).alias(
                "ids"
            ),
            col("parts.offset").alias("offsets"),
        )
    )


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether per-word and full-text encoding match, so each word can be encoded just once."""
    probes = [
        _PROBE_TEXT,
        *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
    ]
    word_encoded = packing.WordEncoder(tokenizer).ids(pa.array(probes)).to_pylist()
    return word_encoded == packing.encode_texts(tokenizer, probes)


def _assign_groups(pieces: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Assign each piece to a ``group`` by seeded hash, distributing duplicates round-robin."""
    num_copies, salt = col("count"), col("turn")
    base_group = pmod(
        xxhash64(lit(seed), "doc_id", "start", "ids_crc32"), lit(num_groups)
    )
    return (
        pieces.groupBy(pieces.columns)
        .count()
        .withColumn(
            "turn", explode(sequence(lit(1), least(num_copies, lit(num_groups))))
        )
        .withColumn("copy", explode(sequence(salt, num_copies, lit(num_groups))))
        .select(*pieces.columns, ((base_group + salt) % num_groups).alias("group"))
    )
