"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the input to later stages. Line deduplication precedes
near-duplicate detection so that boilerplate neither causes nor masks a match. With three or more
copies, it leaves the last intact and reduces the others to fragments that no longer match anything,
so those are dropped immediately. Pseudonymization runs just before packing, on retained rows only.

Every stage handles texts of any length without truncation and returns empty output for empty input.
All but the last pass through every other column, including nulls, regardless of its name.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from basketweave.llm import (
    jaccard_join,
    line_dedup,
    packing,
    pseudonyms,
    quality,
    queries,
)
from basketweave.runtime.scratch import keeps_only_result, materialize
from basketweave.sources.tables import write_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Below this share of unique content, a document overlaps others as much as a near-duplicate does.
_MIN_UNIQUE_PERCENT = 25


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, calibrated on the documents labelled good.

    Null and empty texts are dropped. Each row is evaluated, including duplicates and null ids.
    """
    return quality.filter_by_quality(
        docs, queries.fit_quality_model_from_labels(docs, sf_dir)
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the last one.

    A document is dropped if this makes it too short for the quality rules or removes over 75% of
    its words. Null and empty texts and rows with null ids are unchanged. Duplicate rows count as
    one document and are kept or dropped together.
    """
    deduped = line_dedup.drop_repeated_lines_and_remnants(
        docs, quality.MIN_WORDS, _MIN_UNIQUE_PERCENT
    )
    return _recompute_char_counts(deduped)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of near-duplicates.

    Null and empty texts never match and are kept, as are rows with null ids. Among rows with the
    same id, the first in text order is kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) in the documents with pseudonyms.

    Null and empty texts are unchanged. Every row is kept, including duplicates and null ids.
    """
    return _recompute_char_counts(
        pseudonyms.pseudonymize(docs, queries.get_session_secret(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute the position of every document chunk in the training sequences.

    Null or empty text yields only the end token. Duplicate rows and null ids are packed too.
    """
    return queries.pack_training_sequences(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_copies),
    ("pseudonyms", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    return _through_stages(queries.read_documents(spark, sf_dir), sf_dir, STAGES)


def build_training_sequences(
    spark: SparkSession, sf_dir: str, pad_id: int
) -> DataFrame:
    """Build the token id sequences for the packing layout that ``run`` produces."""
    docs = _through_stages(queries.read_documents(spark, sf_dir), sf_dir, STAGES[:-1])
    return packing.assemble_sequences(
        queries.pack_training_sequences(docs, with_ids=True), pad_id
    )


@keeps_only_result
def _through_stages(
    docs: DataFrame, sf_dir: str, stages: list[tuple[str, Stage]]
) -> DataFrame:
    for name, stage in stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir), name)
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line. Cluster settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the training sequences")
    parser.add_argument(
        "--pad-id", type=int, default=0, help="token id that fills up sequences"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    if not spark.conf.get(queries.SECRET_CONFIG_KEY, None):
        parser.error(
            f"set {queries.SECRET_CONFIG_KEY}, or anyone could undo the pseudonyms"
        )
    write_table(build_training_sequences(spark, args.corpus, args.pad_id), args.output)


if __name__ == "__main__":
    main()
