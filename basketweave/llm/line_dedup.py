"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and notices."""

import string
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    md5,
    octet_length,
    posexplode,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from basketweave.llm.frames import WORD_PATTERN, bind, text_or_empty, select_texts
from basketweave.llm.line_index import LineIndex
from basketweave.operators.joins import lookup_join, salted_join
from basketweave.runtime.scratch import keeps_only_result, materialize, new_scratch_path

# The text hash distinguishes rows that have the same id but different text.
_VERSION_KEY = ["doc_id", "text_hash"]


def hash_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the ``line_number`` and 128-bit ``line_hash`` of each normalized line.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. Those that end up shorter
    than ``min_chars`` are skipped.
    """
    key = col("key")
    is_ascii = length(key) == octet_length(key)
    ascii_lowered = translate(key, string.ascii_uppercase, string.ascii_lowercase)
    line_hash = unhex(md5(when(is_ascii, lower(key)).otherwise(ascii_lowered)))
    return (
        select_texts(docs, xxhash64(text_or_empty()).alias("text_hash"))
        .filter(col("doc_id").isNotNull())
        .select(
            *_VERSION_KEY, posexplode(split("text", "\n")).alias("line_number", "line")
        )
        .withColumn("key", btrim("line", lit(string.whitespace)))
        .filter(length(key) >= min_chars)
        .select(line_hash.alias("line_hash"), *_VERSION_KEY, "line_number")
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 3,
    fanout: int = 2,
) -> DataFrame:
    """Remove lines duplicated across documents from ``text``, preserving all rows and columns.

    A normalized line with at least ``min_chars`` code points that occurs in at least
    ``min_documents`` documents is removed from all but the document with the largest id. Lines are
    added to a ``LineIndex`` in ``batches`` descending id ranges; the number of batches does not
    affect the result.

    Null text stays null, and text with every line removed becomes empty. Rows with the same id
    count as one document and are all returned. Rows with a null id are neither counted nor changed.
    Texts are never truncated, and empty input gives an empty result.
    """
    return _restore_documents(
        _deduplicate_lines(docs, min_chars, min_documents, batches, fanout)
    )


def drop_repeated_lines_and_remnants(
    docs: DataFrame,
    min_words: int,
    min_percent: int,
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 3,
    fanout: int = 2,
) -> DataFrame:
    """Like ``drop_repeated_lines``, but also drop documents that have too little text left.

    A document is dropped if it lost lines and retains fewer than ``min_words`` words or less than
    ``min_percent`` percent of its words. A document that lost no lines is always kept, even if its
    text is null or empty.
    """
    cleaned = _deduplicate_lines(docs, min_chars, min_documents, batches, fanout)
    words_before, words_after = (
        regexp_count(text, lit(WORD_PATTERN)) for text in ("row.text", "text")
    )
    threshold = greatest(lit(min_words), words_before * (min_percent / 100))
    return _restore_documents(
        cleaned.filter(
            when(col("n_dropped") > 0, words_after >= threshold).otherwise(True)
        )
    )


def repeated_line_report(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 3,
    fanout: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` for each row.

    Lines are removed as in ``drop_repeated_lines``. A null or empty text counts as one line.
    """
    cleaned = _deduplicate_lines(
        docs.select("doc_id", "text"), min_chars, min_documents, batches, fanout
    )
    return cleaned.drop("row")


def _restore_documents(cleaned: DataFrame) -> DataFrame:
    row = col("row").withField("text", col("text"))
    return cleaned.select(row.alias("row")).select("row.*")


def _deduplicate_lines(
    docs: DataFrame, min_chars: int, min_documents: int, batches: int, fanout: int
) -> DataFrame:
    lines_to_drop = _doomed_lines(docs, min_chars, min_documents, batches, fanout)
    rows = docs.select("doc_id", struct("*").alias("row"))
    text = col("row.text")
    dropped = col("dropped")
    non_null_text = coalesce(text, lit(""))

    def concat_remaining_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return concat_ws("\n", transform(kept_indices, lambda i: lines[i]))

    lines = split(non_null_text, "\n")
    joined = salted_join(rows, lines_to_drop, "doc_id", "left")
    return joined.withColumn(
        "dropped", try_element_at("by_text", xxhash64(non_null_text))
    ).select(
        "row",
        "doc_id",
        size(lines).cast("bigint").alias("n_lines"),
        coalesce(array_size(dropped), lit(0)).cast("bigint").alias("n_dropped"),
        when(dropped.isNull(), text)
        .otherwise(bind(lines, concat_remaining_lines))
        .alias("text"),
    )


@keeps_only_result
def _doomed_lines(
    docs: DataFrame, min_chars: int, min_documents: int, batches: int, fanout: int
) -> DataFrame:
    """Return each affected ``doc_id`` with a ``by_text`` map of text hash to line numbers to drop."""
    spark = docs.sparkSession
    lines = materialize(hash_lines(docs, min_chars), "lines")
    index = LineIndex(spark, new_scratch_path(spark, "line-index"), fanout)
    batch_duplicates = [
        index.add(lines.filter(in_range), f"range-{batch_index}")
        for batch_index, in_range in enumerate(_descending_ranges(lines, batches))
    ]
    duplicates = reduce(DataFrame.union, batch_duplicates)
    # Add one for the document that owns the line, which is not among the duplicates.
    doc_counts = duplicates.groupBy("line_hash").agg(
        (count_distinct("doc_id") + 1).alias("holders")
    )
    shared_lines = materialize(
        doc_counts.filter(col("holders") >= min_documents), "shared-lines"
    )
    return (
        lookup_join(duplicates, shared_lines, "line_hash", "semi")
        .groupBy(_VERSION_KEY)
        .agg(collect_set("line_number").alias("numbers"))
        .groupBy("doc_id")
        .agg(
            map_from_entries(collect_list(struct("text_hash", "numbers"))).alias(
                "by_text"
            )
        )
    )


def _descending_ranges(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Return ``doc_id`` range predicates that split the lines about evenly, largest ids first."""
    if num_ranges < 1:
        raise ValueError("batches must be at least 1")
    quantiles = lines.approxQuantile(
        "doc_id", [i / num_ranges for i in range(num_ranges)], 0.01
    )
    bounds = sorted(
        {int(quantile) for quantile in quantiles[1:] if quantile < 2**63}, reverse=True
    )
    predicates = [lit(False), *(col("doc_id") > bound for bound in bounds), lit(True)]
    return [wider & ~narrower for narrower, wider in pairwise(predicates)]
