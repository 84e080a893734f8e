"""Score document predictability with byte-level context-tree weighting (CTW).

The model is a table with one row per byte context, so it grows with the corpus. A word unigram
model with add-one smoothing serves as a baseline. One pass over the texts counts the units (word
tokens and byte n-grams) for both models, and a second pass scores them: the most frequent units
use a broadcast lookup, and the rest use a join.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    shiftright,
    when,
)

from basketweave.llm.frames import most_frequent_filter, map_groups, select_texts
from basketweave.llm.kernels import context_tree, units
from basketweave.runtime.scratch import keeps_only_result, materialize
from basketweave.runtime.sizing import create_local_df, get_shuffle_partitions

MAX_DEPTH = 6
# A branch is skewed if it has more n-grams than an average shuffle partition, clamped to this range.
_HEAVY_BRANCH = 1 << 10, 1 << 16
_COUNTS = "unit bigint, occurrences bigint, count bigint"
_STEMS = "unit bigint, count double, log_weighted array<double>"
_MIXTURES = "unit bigint, own array<double>, passed array<double>"
_PARTIAL_SCORES = (
    "doc_id bigint, train boolean, "
    "n_tokens bigint, tokens_score double, rare_tokens array<bigint>, n_known bigint, "
    "n_bytes bigint, bytes_score double, rare_bytes array<bigint>"
)


@keeps_only_result
def score_documents(
    docs: DataFrame, train: Column, depth: int = 5, max_broadcast_units: int = 1 << 20
) -> DataFrame:
    """Fit both models on the rows where ``train`` is true, then score every row.

    Each text is split into words, with A-Z lowercased, followed by an end-of-text marker. The CTW
    model reads the bytes of the words joined by single spaces; the unigram model identifies words
    by 63-bit hashes.

    A null or empty text consists of only the end marker. Every row is counted and scored, including
    duplicates and rows with a null id. Texts are never truncated, and empty input gives an empty
    result. With no training rows, every byte costs eight bits.

    Args:
        depth: Context length in bytes, from 1 to 6. The trees are weighted one or two levels at a
            time, so a group has at most 256 * 256 n-grams regardless of corpus size.
        max_broadcast_units: Maximum number of scores to broadcast. Does not affect the result.

    Returns:
        ``doc_id``; ``held_out``; ``n_tokens``, the word count plus the end marker; ``n_known``, how
        many of those were seen in training; ``train_tokens``, the training token count, identical
        in every row; ``base_score`` and ``score``, the text's log10 probability under the unigram
        and CTW models respectively; ``n_bytes``; ``bits_per_byte``.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 1 to {MAX_DEPTH}")
    texts = select_texts(docs, coalesce(train, lit(False)).alias("train"))
    sum_exprs = [F.sum(name).alias(name) for name in ("occurrences", "count")]
    partial_counts = texts.mapInArrow(partial(units.count_units, depth=depth), _COUNTS)
    counts = materialize(partial_counts.groupBy("unit").agg(*sum_exprs), "unit-counts")

    tokens = counts.filter(_is_token())
    total, vocab_size = tokens.agg(F.sum("count"), count_if(col("count") > 0)).first()
    total = total or 0
    unigrams = tokens.withColumn(
        "score", log10((col("count") + 1) / (total + vocab_size + 1))
    )
    ngrams = _map_tiers(
        counts.filter(~_is_token()),
        depth,
        context_tree.gram_scores,
        f"{_COUNTS}, score double",
    )
    model = materialize(unigrams.union(ngrams), "model")

    return _apply_model(model, texts, depth, max_broadcast_units).select(
        "doc_id",
        (~col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(total).cast("bigint").alias("train_tokens"),
        col("tokens_score").alias("base_score"),
        col("bytes_score").alias("score"),
        "n_bytes",
        (-col("bytes_score") * log2(lit(10)) / col("n_bytes")).alias("bits_per_byte"),
    )


def _is_token() -> Column:
    return col("unit") < 0


def _branch_key(depth: int, top: int) -> Column:
    return shiftright("unit", 8 * (depth - top)) % 256**top


def _choose_tier_top(ngrams: DataFrame, depth: int) -> int:
    """Return the tier's top depth: two levels up, or one if two would produce a skewed branch."""
    if depth < 2:
        return 0
    branch_sizes = ngrams.groupBy(_branch_key(depth, depth - 2)).count()
    total, largest = branch_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    min_limit, max_limit = _HEAVY_BRANCH
    skew_limit = min(
        max(total / get_shuffle_partitions(ngrams.sparkSession), min_limit), max_limit
    )
    return depth - 1 if largest > skew_limit else depth - 2


def _map_tiers(
    ngrams: DataFrame, depth: int, kernel: Callable, schema: str
) -> DataFrame:
    """Apply a kernel to each branch of n-grams, along with its mixture from the tiers above.

    Counts and weighted probabilities are aggregated bottom-up; mixture weights propagate top-down.
    """
    top = _choose_tier_top(ngrams, depth)
    map_branches = partial(map_groups, keys=["branch"], depth=depth, top=top)
    keyed = ngrams.withColumn("branch", _branch_key(depth, top))
    if top:
        roots = materialize(
            map_branches(keyed, kernel=context_tree.stems, schema=_STEMS), "stems"
        )
        mixtures = _map_tiers(roots, top, context_tree.mixtures, _MIXTURES)
    else:
        mixtures = create_local_df(ngrams.sparkSession, [], _MIXTURES)
    mixtures = mixtures.withColumn("branch", col("unit") % 256**top)
    combined = keyed.unionByName(mixtures, allowMissingColumns=True)
    return map_branches(combined, kernel=kernel, schema=schema)


def _apply_model(
    model: DataFrame, texts: DataFrame, depth: int, max_broadcast_units: int
) -> DataFrame:
    """Sum the unit scores for each text. Frequent units are broadcast, which avoids join skew."""
    is_common = most_frequent_filter(model, "occurrences", max_broadcast_units)
    common_units = model.filter(is_common).select("unit", "count", "score").toArrow()
    score_batches = partial(units.score_common_units, depth=depth, common=common_units)
    partial_scores = materialize(
        texts.mapInArrow(score_batches, _PARTIAL_SCORES).withColumn(
            "row", monotonically_increasing_id()
        ),
        "partial-scores",
    )
    agg_exprs = {
        "n_known": count_if(_is_token() & (col("count") > 0)),
        "tokens_score": F.sum(when(_is_token(), col("score"))),
        "bytes_score": F.sum(when(~_is_token(), col("score"))),
    }
    rare_scores = (
        partial_scores.select(
            "row", explode(concat("rare_tokens", "rare_bytes")).alias("unit")
        )
        .join(model.filter(~is_common).hint("merge"), "unit")
        .groupBy("row")
        .agg(*(expr.alias(f"more_{name}") for name, expr in agg_exprs.items()))
    )
    totals = {name: col(name) + coalesce(f"more_{name}", lit(0)) for name in agg_exprs}
    return partial_scores.join(rare_scores, "row", "left").withColumns(totals)
