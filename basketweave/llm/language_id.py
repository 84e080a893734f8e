"""Language identification using one interpolated Kneser-Ney character model per language."""

import math
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    count_distinct,
    count_if,
    exp,
    explode,
    get,
    left,
    lit,
    right,
    sort_array,
    sqrt,
    transform,
    when,
    xxhash64,
)

from basketweave.llm.frames import map_slices, select_texts
from basketweave.llm.kernels import characters
from basketweave.llm.kernels.characters import CharacterModel, HashArray
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import materialize, scratch_scope

UNDETERMINED = "und"
_NGRAMS_SCHEMA = "lang string, gram string, count bigint"
_NUM_FOLDS = 3
# Number of closest competing languages to compare each calibration text against.
_NUM_COMPETING_LANGUAGES = 4
# Number of texts at which a language's own spread has the same weight as the pooled spread.
_PRIOR_TEXTS = 10
# Floor on a language's relative entropy spread, in case its sample is small and homogeneous.
_MIN_SPREAD = 0.02
# Rejection threshold without calibration data: three quarters of the cost of an unseen character.
_UNCALIBRATED_LIMIT = 12.0
_SHARPNESS_GRID = np.geomspace(0.01, 10, 61)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models sorted by language, with parameters calibrated on held-out texts."""

    order: int
    models: dict[str, CharacterModel]
    # Per-language cross-entropy threshold above which a text is rejected.
    limits: list[float]
    # Converts cross-entropy differences, multiplied by sqrt(text length), into log odds.
    sharpness: float


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_documents: int = 2000,
    max_chars: int = 4_000_000,
    rejection_rate: float = 0.01,
    max_grams: int = 10_000_000,
) -> LanguageIdentifier:
    """Fit an identifier on the ``text`` and ``lang`` of a bounded sample of the labelled rows.

    For each language, distinct texts are sampled in hash order until ``max_documents`` or
    ``max_chars`` is reached. Confidence scores and rejection thresholds are calibrated by 3-fold
    cross-fitting: each text is scored by models fitted on the other folds. The thresholds reject
    about ``rejection_rate`` of in-language texts. Calibration is pooled across languages, so even a
    language with a single text gets a threshold.

    Rows with a null label, a null text or no letters are ignored, and empty input yields no models.
    Duplicate rows count once. Texts longer than ``max_chars`` are not truncated.

    Args:
        max_grams: Maximum total number of n-grams. Fitting fails above this limit because the
            models are sent to every executor.
    """
    if order < 1 or not 0 < rejection_rate < 1:
        raise ValueError("order must be positive and rejection_rate between 0 and 1")
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            _sample_documents(docs, max_documents, max_chars), "language-sample"
        )
        weights = materialize(_fit_kneser_ney(sample, order), "weights")
        if weights.where(col("without") == _NUM_FOLDS).count() > max_grams:
            raise ValueError(
                f"the models have over {max_grams} n-grams; lower order or max_chars"
            )
        cv_results = pa.concat_tables(
            _evaluate_fold(sample, weights, fold, order) for fold in range(_NUM_FOLDS)
        )
        models = _collect_models(weights, without=_NUM_FOLDS)
    thresholds = _calibrate_thresholds(cv_results, list(models), rejection_rate)
    return LanguageIdentifier(
        order, models, thresholds, _calibrate_sharpness(cv_results)
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of each row from its full text, without a shuffle.

    A row is rejected as ``und`` with score 0 if its text is null or has no letters, or if the
    identifier has no models. Ties go to the first language by name. Rows are scored independently,
    regardless of length, so duplicates and null ids need no special handling. Empty input yields
    empty output.

    Returns:
        ``doc_id``; ``lang_pred``, the language with the lowest ``cross_entropy`` in bits per
        character; ``score``, the probability that it is correct among the trained languages; and
        ``rejected``, whether the cross-entropy exceeds that language's threshold.
    """
    scored = _cross_entropies(select_texts(docs), identifier.models, identifier.order)
    min_entropy = col("cross_entropy")
    lang_index = array_position("entropies", min_entropy).cast("int") - 1
    languages = lit(list(identifier.models)).cast("array<string>")
    thresholds = lit(identifier.limits).cast("array<double>")
    scale = identifier.sharpness * sqrt("n_chars")
    normalizer = aggregate(
        "entropies", lit(0.0), lambda acc, x: acc + exp(scale * (min_entropy - x))
    )
    return scored.withColumn(
        "cross_entropy", when(col("n_chars") > 0, array_min("entropies"))
    ).select(
        "doc_id",
        coalesce(get(languages, lang_index), lit(UNDETERMINED)).alias("lang_pred"),
        when(min_entropy.isNotNull(), 1 / normalizer).otherwise(0.0).alias("score"),
        "cross_entropy",
        coalesce(min_entropy > get(thresholds, lang_index), lit(True)).alias(
            "rejected"
        ),
    )


def _sample_documents(docs: DataFrame, max_documents: int, max_chars: int) -> DataFrame:
    """Return a per-language sample with ``lang``, ``text`` and ``fold`` columns.

    Documents are selected by hash, so the selection step shuffles no text.
    """
    labelled = docs.select(
        col("lang").cast("string"),
        "text",
        xxhash64("text").alias("draw"),
        F.length("text").alias("chars"),
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    candidates = labelled.select("lang", "draw", "chars").distinct()
    preceding_chars = F.sum("chars").over(
        Window.partitionBy("lang").orderBy("rank")
    ) - col("chars")
    sampled_keys = (
        top_per_group(candidates, ["lang"], ["draw"], max_documents)
        .withColumn("before", preceding_chars)
        .where(col("before") < max_chars)
        .select("lang", "draw", (col("rank") % _NUM_FOLDS).alias("fold"))
    )
    texts = lookup_join(labelled, materialize(sampled_keys, "chosen"), ["lang", "draw"])
    return texts.select("lang", "text", "fold").distinct()


def _fit_kneser_ney(sample: DataFrame, order: int) -> DataFrame:
    """Compute the weights of all models at once, with one discount per model and n-gram order.

    Each language has one model per held-out fold, identified by ``without``, plus a model fitted on
    the full sample, for which ``without`` is ``_NUM_FOLDS``.
    """
    ngram = col("gram")
    count = col("count")
    model_keys = ["lang", "without"]

    def count_fold_ngrams(fold: int) -> DataFrame:
        texts = sample.where(col("fold") == fold)
        other_folds = lit([other for other in range(_NUM_FOLDS + 1) if other != fold])
        fold_counts = map_slices(
            texts, characters.count_grams, _NGRAMS_SCHEMA, order=order
        )
        return fold_counts.withColumn("without", explode(other_folds))

    partial_counts = reduce(DataFrame.union, map(count_fold_ngrams, range(_NUM_FOLDS)))
    top_order_counts = materialize(
        partial_counts.groupBy(*model_keys, "gram").agg(F.sum(count).alias("count")),
        "grams",
    )
    # Lower orders use continuation counts: the number of distinct characters preceding the n-gram.
    continuation_counts = [
        top_order_counts.groupBy(
            *model_keys, right(ngram, lit(length)).alias("gram")
        ).agg(count_distinct(right(ngram, lit(length + 1))))
        for length in range(1, order)
    ]
    counts = reduce(DataFrame.union, continuation_counts, top_order_counts).withColumn(
        "length", F.length(ngram)
    )
    n1 = count_if(count == 1) + 1
    n2 = count_if(count == 2) + 1
    discounts = counts.groupBy(*model_keys, "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_window = Window.partitionBy(*model_keys, "context")
    context_total = F.sum(count).over(context_window)
    return (
        lookup_join(
            counts, materialize(discounts, "discounts"), [*model_keys, "length"]
        )
        .withColumn("context", left(ngram, col("length") - 1))
        .select(
            *model_keys,
            "gram",
            "context",
            ((count - col("discount")) / context_total).alias("own"),
            (col("discount") * F.count("*").over(context_window) / context_total).alias(
                "backoff"
            ),
        )
    )


def _collect_models(weights: DataFrame, without: int) -> dict[str, CharacterModel]:
    table = weights.where(col("without") == without).toArrow()
    models = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        rows = table.filter(pc.field("lang") == language)
        contexts = rows.group_by(["context", "backoff"]).aggregate([])
        models[language] = CharacterModel(
            HashArray.of(rows["gram"].combine_chunks(), rows["own"].to_numpy()),
            HashArray.of(
                contexts["context"].combine_chunks(), contexts["backoff"].to_numpy()
            ),
        )
    return models


def _cross_entropies(
    docs: DataFrame, models: dict[str, CharacterModel], order: int
) -> DataFrame:
    schema = (
        f"{docs.drop('text').schema.toDDL()}, n_chars bigint, entropies array<double>"
    )
    kernel = characters.cross_entropies
    return map_slices(docs, kernel, schema, models=list(models.values()), order=order)


def _evaluate_fold(
    sample: DataFrame, weights: DataFrame, fold: int, order: int
) -> pa.Table:
    """Score the texts of a held-out fold with the models fitted on the other folds.

    ``entropy`` is the cross-entropy under the true language. ``leads`` holds the margins to the
    closest competing languages: their cross-entropy minus ``entropy``, times sqrt(text length).
    """
    models = _collect_models(weights, without=fold)
    held_out = sample.where((col("fold") == fold) & col("lang").isin(*models))
    lang_index = (
        array_position(lit(list(models)).cast("array<string>"), col("lang")) - 1
    )
    label_entropy = get("entropies", lang_index.cast("int"))
    competing_entropies = F.slice(
        sort_array(F.filter("entropies", lambda _, i: i != lang_index)),
        1,
        _NUM_COMPETING_LANGUAGES,
    )
    margins = transform(
        competing_entropies, lambda x: (x - label_entropy) * sqrt("n_chars")
    )
    scored = _cross_entropies(held_out.select("lang", "text"), models, order).where(
        "n_chars > 0"
    )
    return scored.select(
        "lang", label_entropy.alias("entropy"), margins.alias("leads")
    ).toArrow()


def _calibrate_thresholds(
    cv_results: pa.Table, languages: list[str], rejection_rate: float
) -> list[float]:
    """Compute the cross-entropy rejection threshold for each language.

    In log space, a threshold is the language's median entropy plus a shared multiple of its spread.
    The multiplier is the conformal quantile of all standardized entropies. If there are too few for
    that quantile, it is the larger of their maximum and the normal quantile.
    """
    if not len(cv_results):
        return [_UNCALIBRATED_LIMIT] * len(languages)
    log_entropies = np.log1p(cv_results["entropy"].to_pandas())
    labels = cv_results["lang"].to_pandas()
    medians = log_entropies.groupby(labels).median()
    deviations = log_entropies - labels.map(medians)
    abs_dev_by_lang = deviations.abs().groupby(labels)
    pooled_prior = _PRIOR_TEXTS * deviations.abs().mean()
    spreads = (
        (abs_dev_by_lang.sum() + pooled_prior)
        / (abs_dev_by_lang.size() - 1 + _PRIOR_TEXTS)
    ).clip(lower=_MIN_SPREAD)
    scores = np.sort(deviations / labels.map(spreads))
    rank = math.ceil((len(scores) + 1) * (1 - rejection_rate))
    normal_quantile = NormalDist(sigma=math.sqrt(math.pi / 2)).inv_cdf(
        1 - rejection_rate
    )
    multiplier = (
        scores[rank - 1] if rank <= len(scores) else max(scores[-1], normal_quantile)
    )
    thresholds = np.expm1(medians + multiplier * spreads)
    return thresholds.reindex(languages).fillna(_UNCALIBRATED_LIMIT).tolist()


def _calibrate_sharpness(cv_results: pa.Table) -> float:
    """Grid-search for the sharpness that minimizes log loss.

    A weak prior near 1 regularizes the result when no text is misclassified.
    """
    margins = np.full((len(cv_results), _NUM_COMPETING_LANGUAGES), np.inf)
    margin_lists = cv_results["leads"].combine_chunks()
    margins[
        np.arange(_NUM_COMPETING_LANGUAGES)
        < margin_lists.value_lengths().to_numpy()[:, None]
    ] = margin_lists.flatten()

    def compute_loss(sharpness: float) -> float:
        log_losses = np.logaddexp.reduce(-sharpness * margins, axis=1, initial=0)
        return log_losses.sum() + math.log(sharpness) ** 2 / 2

    return float(min(_SHARPNESS_GRID, key=compute_loss))
