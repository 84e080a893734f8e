"""Document quality filtering using only built-in Spark SQL functions.

Token unigrams and bigrams are hashed into buckets. One multinomial over the buckets is estimated
from trusted documents and one from the whole raw corpus. A document's score is its log-likelihood
ratio between the two per n-gram (based on Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023). Typical text scores near 0, while text dominated by n-grams that
occur in the corpus but not in trusted documents scores much lower.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketweave.llm.frames import WORD_PATTERN, text_or_empty

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Drop a document if its average n-gram is under 60% as likely in trusted text as in the corpus.
DEFAULT_THRESHOLD = math.log(0.6)

# A token is a run of ASCII punctuation or a run of other non-whitespace characters.
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOLS = "#*$%&|<>"
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, in thousandths so sums are exact."""

    log_ratios: tuple[int, ...]


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = 20_000
) -> DataFrame:
    """Sample up to ``max_documents`` documents labelled ``quality`` 1, selected in hash order."""
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    matched_ids = trusted_ids.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_ids = matched_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    return docs.join(broadcast(sampled_ids), "doc_id", "semi")


def fit_quality_model(
    docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 15, smoothing: float = 8.0
) -> QualityModel:
    """Fit the raw and trusted multinomials on all texts in ``docs`` and ``trusted``.

    Raw counts are scaled to the size of the trusted text before ``smoothing`` is added to both, so
    a bucket with few observations has a ratio near 1. Without trusted text, all ratios are 1.
    """
    raw_counts = _bucket_counts(docs, buckets)
    trusted_counts = _bucket_counts(trusted, buckets)
    scale = sum(trusted_counts.values()) / max(sum(raw_counts.values()), 1)
    ratios = (
        (trusted_counts.get(bucket, 0) + smoothing)
        / (raw_counts.get(bucket, 0) * scale + smoothing)
        for bucket in range(buckets)
    )
    return QualityModel(
        tuple(round(_UNITS_PER_NAT * math.log(ratio)) for ratio in ratios)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute quality metrics and a pass/fail verdict for each row, without a shuffle.

    Rows are scored independently, so duplicate rows and null ids need no special handling. A null
    or empty text gets 0 for all counts and the score, and fails the length check. A score equal to
    the threshold passes. Texts are never truncated, and empty input gives empty output.

    Returns:
        ``doc_id``; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
        occurrences of ``#*$%&|<>``; ``n_dup_lines``, the lines that contain a word and duplicate an
        earlier line; ``n_repeat_words``, the words in trigrams that occur more than once;
        ``base_failed``, true if there are under 50 words or over half are repeated; ``kept``; and
        ``log_ratio``, the score in nats per n-gram.
    """
    return _with_quality_verdict(docs, model, threshold).select(
        "row.doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all original columns."""
    return (
        _with_quality_verdict(docs, model, threshold)
        .filter("verdict.kept")
        .select("row.*")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _ngram_buckets(token: Column, previous: Column, buckets: int) -> list[Column]:
    """Return the hash buckets of a token's unigram and of the bigram ending at that token."""
    return [
        pmod(F.hash(*ngram), lit(buckets)) for ngram in ([token], [previous, token])
    ]


def _previous_tokens(tokens_col: str) -> Column:
    return F.slice(array_prepend(tokens_col, ""), 1, size(tokens_col))


def _bucket_counts(docs: DataFrame, buckets: int) -> dict[int, int]:
    hashed_ngrams = (
        docs.select(_tokenize(text_or_empty()).alias("token"))
        .select(
            inline(arrays_zip("token", _previous_tokens("token").alias("previous")))
        )
        .select(stack(lit(2), *_ngram_buckets(col("token"), col("previous"), buckets)))
    )
    return dict(hashed_ngrams.toDF("bucket").groupBy("bucket").count().collect())


def _log_ratio(tokens_col: str, model: QualityModel) -> Column:
    # A single string constant-folds into an array; a list literal would add a plan node per bucket.
    ratios = split(lit(",".join(map(str, model.log_ratios))), ",").cast("array<bigint>")

    def score_token(token: Column, previous: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, previous, len(model.log_ratios))
        return get(ratios, unigram) + get(ratios, bigram)

    total = _sum(zip_with(tokens_col, _previous_tokens(tokens_col), score_token))
    return total / greatest(size(tokens_col), lit(1)) / (2 * _UNITS_PER_NAT)


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Count the words in repeated trigrams of each ``words`` array, using an O(n log n) sort.

    Each trigram is packed into one integer, with its hash in the high bits and its position in the
    low bits. Sorting makes equal trigrams adjacent, and their words are then compared.
    """
    words, windows, starts, shift = map(col, ("words", "windows", "starts", "shift"))

    def trigram_at(start: Column) -> list[Column]:
        return [get(words, start), get(words, start + 1), get(words, start + 2)]

    def pack(start: Column) -> Column:
        return call_function(
            "shiftleft", xxhash64(*trigram_at(start)), shift
        ).bitwiseOR(start)

    def unpack_start(i: Column) -> Column:
        return get(windows, i).bitwiseAND(col("mask")).cast("int")

    def equals_next(i: Column) -> Column:
        difference = get(windows, i).bitwiseXOR(get(windows, i + 1))
        same_hash = call_function("shiftrightunsigned", difference, shift) == 0
        trigram, next_trigram = (array(trigram_at(unpack_start(j))) for j in (i, i + 1))
        return same_hash & (trigram == next_trigram)

    def index_range(count: Column) -> Column:
        return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())

    def count_newly_covered(start: Column, i: Column) -> Column:
        return least(start - get(starts, i - 1), lit(3))

    dup_indices = F.filter(index_range(size(windows) - 1), equals_next)
    start_pairs = transform(
        dup_indices, lambda i: array(unpack_start(i), unpack_start(i + 1))
    )
    return (
        df.withColumn("shift", coalesce(length(F.bin(size(words))), lit(1)))
        .withColumn(
            "mask", call_function("shiftleft", lit(1).cast("bigint"), shift) - 1
        )
        .withColumn(
            "windows", sort_array(transform(index_range(size(words) - 2), pack))
        )
        .withColumn("starts", sort_array(flatten(start_pairs)))
        .withColumn("n_repeat_words", _sum(transform(starts, count_newly_covered)))
    )


def _with_quality_verdict(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return each original ``row`` and its quality ``verdict`` as two struct columns."""
    text = col("text")
    tokenized = docs.select(
        struct("*").alias("row"), text_or_empty().alias("text")
    ).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "tokens": _tokenize(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    metrics = _with_repeated_word_count(
        tokenized.withColumns({**counts, "log_ratio": _log_ratio("tokens", model)})
    )
    n_words = col("n_words").cast("bigint")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    verdict = struct(
        *(col(name).cast("bigint").alias(name) for name in [*counts, "n_repeat_words"]),
        failed.alias("base_failed"),
        (~failed & (col("log_ratio") >= threshold)).alias("kept"),
        "log_ratio",
    )
    # The generator blocks predicate pushdown, which would re-evaluate all the expressions above.
    return metrics.select("row", explode(array(verdict)).alias("verdict"))
