"""Run the operators with default settings on a folder's ``documents`` or ``embeddings`` table."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, crc32, lit, sha2, size

from basketweave.llm import (
    clustering,
    jaccard_join,
    language_id,
    language_model,
    line_dedup,
    manifest,
    packing,
    pseudonyms,
    quality,
    sentence_pieces,
    vector_search,
)
from basketweave.llm.frames import text_or_empty
from basketweave.runtime.scratch import keeps_only_result, new_scratch_path
from basketweave.runtime.sizing import estimate_size_bytes

logger = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.basketweave.pseudonyms.secret"
# For demo runs only: this secret is public, so anyone can reverse pseudonyms generated with it.
_DEMO_SECRET = "basketweave trial"
_END_OF_DOCUMENT = 2
_MIN_TASK_BYTES = 2 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of the corpus, repartitioning a single small file to use idle cores."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    n_tasks = estimate_size_bytes(docs) // _MIN_TASK_BYTES
    is_small = (
        1 < n_tasks <= spark.sparkContext.defaultParallelism
        and len(docs.inputFiles()) == 1
    )
    return docs.repartition(n_tasks) if is_small else docs


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of the embeddings table."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def fit_quality_model_from_labels(docs: DataFrame, folder: str) -> quality.QualityModel:
    """Fit a quality model, using the folder's ``labels`` table to select trusted documents."""
    labels = docs.sparkSession.read.parquet(f"{folder}/labels.parquet")
    return quality.fit_quality_model(
        docs, quality.sample_trusted_documents(docs, labels)
    )


def get_session_secret(spark: SparkSession) -> str:
    """Return the configured pseudonymization secret, or warn and return the public demo secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        logger.warning("%s is unset: anyone can undo pseudonyms", SECRET_CONFIG_KEY)
    return secret or _DEMO_SECRET


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Pack documents into sequences of 4,096 word-BPE tokens."""
    path = _tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return packing.pack_documents(docs, path, _END_OF_DOCUMENT, with_ids=with_ids)


def context_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's predictability with a language model trained on 6/7 of the corpus."""
    return language_model.score_documents(
        read_documents(spark, folder), train=_fold_id(7) != 2
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's group and link count at 75% Jaccard similarity of 5-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_documents(spark, folder), count_links=True
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text with its PII pseudonymized, plus a summary of the replacements."""
    return pseudonyms.pseudonym_report(
        read_documents(spark, folder), get_session_secret(spark)
    )


def sentence_piece_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    path = _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    vocabulary = sentence_pieces.load_vocabulary(path)
    docs = read_documents(spark, folder)
    return sentence_pieces.encode_documents(docs, vocabulary, decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on the labels of 2/3 of the corpus."""
    docs = read_documents(spark, folder)
    held_out = _fold_id(3) == 1
    identifier = language_id.fit_language_identifier(docs.filter(~held_out))
    languages = language_id.identify_languages(docs, identifier)
    return languages.select(
        "doc_id", held_out.alias("held_out"), *languages.columns[1:]
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_training_sequences(read_documents(spark, folder), tokenizer_dir)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_documents(spark, folder)
    return quality.score_quality(docs, fit_quality_model_from_labels(docs, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the retained text."""
    report = line_dedup.repeated_line_report(read_documents(spark, folder))
    return report.withColumn("kept_sha256", sha2(text_or_empty(), 256)).drop("text")


@keeps_only_result
def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    vectors = read_embeddings(spark, folder)
    index = vector_search.build_index(vectors, new_scratch_path(spark, "vector-index"))
    return vector_search.nearest_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), index
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign embeddings to 40 clusters, with centroid distance and cluster and total inertia."""
    assignments, clusters = clustering.cluster_vectors(
        read_embeddings(spark, folder), dimension=64, clusters=40, rounds=5, seed=2
    )
    inertia = clusters.agg(clustering.exact_sum("inertia")).first()[0]
    cluster_stats = clusters.select(
        "cluster",
        col("inertia").try_cast("bigint").alias("cluster_inertia"),
        lit(inertia).try_cast("bigint").alias("inertia"),
        sha2("components", 256).alias("centroid_sha256"),
    )
    joined = assignments.join(broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the corpus and per-language root hashes, with an inclusion proof for each document."""
    return manifest.build_manifest(read_documents(spark, folder))


def _fold_id(n_folds: int) -> Column:
    """Assign each document to a deterministic fold that other systems can reproduce."""
    return crc32(col("doc_id").cast("string")) % n_folds


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
