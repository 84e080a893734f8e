"""Document encoding and decoding that matches the SentencePiece library for BPE models."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from sentencepiece import SentencePieceProcessor

from basketweave.llm.frames import map_slices, select_texts
from basketweave.llm.kernels import pieces
from basketweave.llm.kernels.pieces import SPACE_MARK, Vocabulary

# Unsupported models encode double spaces, compatibility forms and rare characters differently.
_PROBE_TEXT = (
    "  Ｕnbelievably  ﬁne\ttokenisations of é and \U00013000 are indistinguishable "
)


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a model's vocabulary. It is serialized with tasks, so executors don't need the file.

    Raises:
        ValueError: If the model is not a BPE model with byte fallback and no text normalization.
    """
    model = SentencePieceProcessor(model_file=model_path)
    tokens = [model.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(len(model))]
    ids, surfaces = {}, []
    for token_id, token in enumerate(tokens):
        if model.is_byte(token_id):
            surfaces.append(bytes.fromhex(token[3:5]))
        elif model.is_control(token_id) or model.is_unknown(token_id):
            surfaces.append(model.decode([token_id]).encode())
        else:
            surfaces.append(token.encode())
            ids[token] = token_id
    scores = {token: model.get_score(i) for token, i in ids.items()}
    vocabulary = Vocabulary(
        scores=scores,
        ids={
            token: i
            for token, i in ids.items()
            if pieces.merge(token, scores) == [token]
        },
        byte_ids=[model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
        unknown_id=model.unk_id(),
        surfaces=pa.array(surfaces, pa.large_binary()),
        opens_word=np.array([token.startswith(" ") for token in tokens]),
        prefix=" " if model.normalize("a").startswith(SPACE_MARK) else "",
    )
    probe_ids = pieces.BacktrackingEncoder(vocabulary).encode(
        vocabulary.prefix + _PROBE_TEXT
    )
    if probe_ids != model.encode(_PROBE_TEXT):
        raise ValueError(
            f"{model_path} isn't a plain merge-type model with byte fallback"
        )
    return vocabulary


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids`` (no BOS or EOS), without a shuffle.

    A null or empty text has no ids. Rows are encoded independently and never truncated, so
    duplicate rows and null ids need no special handling. Empty input gives empty output.
    ``decoded`` adds the ``text`` that ``decode_documents`` would return, in the same pass.
    """
    encode = partial(pieces.encode_rows, vocabulary=vocabulary, decoded=decoded)
    schema = "doc_id bigint, ids array<int>" + (", text string" if decoded else "")
    return select_texts(docs).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its token ``ids``.

    A null array decodes to an empty string, a null or unknown id to the model's unknown token, and
    an invalid UTF-8 byte to the replacement character.
    """
    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    df = encoded.select(col("doc_id").cast("bigint"), ids)
    schema = "doc_id bigint, text string"
    return map_slices(df, pieces.decode_rows, schema, "ids", vocabulary=vocabulary)
