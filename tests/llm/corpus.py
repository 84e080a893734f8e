"""Small corpora for the text operators. All texts are made up for the tests."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketweave.runtime.sizing import create_local_df

Document = tuple[int | None, str | None]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row words tokens lines line key count rank size score start x ids train verdict kept spans "
    "dropped sketch component_id n_words text_hash group _salt odd.name"
).split()


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the set of word shingles in the text."""
    tokens = words(lowercase_ascii(text))
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate a reproducible list of random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def edited(text: Sequence[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    rng, tokens = random.Random(seed), list(text)
    for edit_index in range(num_edits):
        pos = rng.randrange(len(tokens))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        tokens[pos : pos + num_removed] = [f"edit{seed}x{edit_index}"] * num_added
    return tokens


def make_documents(texts: Sequence[str | Sequence[str]]) -> list[Document]:
    """Build documents from strings or word lists, with sequential IDs starting at 0."""
    return [
        (i, text if isinstance(text, str) else " ".join(text))
        for i, text in enumerate(texts)
    ]


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, blanks, extreme IDs, duplicates, unusual Unicode and long text."""
    long_text = " ".join(generate_words(1, 60_000))
    duplicate_text = " ".join(generate_words(2, 70))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "\n\n"),
        (5, "One"),
        (6, "oNE"),
        (7, "ÉCOLE İstanbul ΟΔΟΣ no break here\x85\x1c\x00 é ́ ▁ ▁▁x"),
        (
            8,
            "😀 \U00013000 日本語のテキスト <s> </s> <unk> <0x41> <|endoftext|> it's 12345",
        ),
        (9, "12345 !!! ### 67"),
        (10, long_text),
        (11, "x" * 30_000 + " " * 300 + "ab" * 2_000),
        (12, "again " * 3_000),
        (13, duplicate_text),
        (13, duplicate_text),
        (None, duplicate_text),
        (-(2**63), " leading and  trailing\r\n spaces "),
        (2**63 - 1, long_text.upper()),
    ]


def table(spark: SparkSession, documents: Sequence[Document]) -> DataFrame:
    """Create a three-partition document DataFrame that also has the ``CONFLICTING_COLUMNS``."""
    df = create_local_df(spark, documents, "doc_id bigint, text string").repartition(3)
    return df.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def assert_columns_preserved(
    input_df: DataFrame, output_df: DataFrame
) -> list[Document]:
    """Assert that the extra columns added by ``table`` are preserved, and return the documents."""
    assert output_df.dtypes == input_df.dtypes
    rows = output_df.collect()
    assert all(list(row[:-2]) == CONFLICTING_COLUMNS for row in rows)
    return sort_rows(row[-2:] for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
