"""Segment summaries and diagnostics for clustering quality and stability."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    lit,
    sequence,
    try_divide,
    when,
)

from basketweave.functions import money
from basketweave.functions.itemsets import meets_min_share
from basketweave.functions.ratios import ratio_sort_key
from basketweave.kernels.dense import Matrix
from basketweave.operators import segmentation
from basketweave.operators.baskets import customer_profiles
from basketweave.operators.counting import item_counts
from basketweave.operators.joins import spread_join
from basketweave.operators.ranking import top_per_group
from basketweave.runtime.scratch import materialize
from basketweave.runtime.sizing import create_local_df, repartition_by_keys
from basketweave.settings import SegmentSettings

NO_SEGMENT = -1


def fit_trace(
    spark: SparkSession, fit: segmentation.FitState, passes: int
) -> DataFrame:
    """Return the size, newly assigned customer count and mean similarity per segment and pass.

    If a run converged early, its last pass is repeated for all later ones, which would be identical.
    """
    schema = (
        "pass_no int, segment_id int, customer_count bigint, joined_count bigint,"
        " mean_similarity double"
    )
    end_pass = when(col("pass_no") == fit.passes, passes).otherwise(col("pass_no"))
    return create_local_df(spark, fit.trace, schema).withColumn(
        "pass_no", explode(sequence("pass_no", end_pass))
    )


def _fit_runs(
    baskets: DataFrame, seeds: list[Matrix], settings: SegmentSettings
) -> tuple[DataFrame, list[Matrix]]:
    """Fit one run per set of seeds using shared scans, and return the profiles and centroids."""
    profiles = materialize(customer_profiles(baskets), "profiles")
    initial_states = segmentation.initial_centroids(baskets, seeds, settings.normalize)
    fits = segmentation.fit_centroids(profiles, initial_states, settings.passes)
    return profiles, [fit.centroids for fit in fits]


def _segment_sizes(assignments: DataFrame, *keys: str) -> DataFrame:
    return assignments.groupBy("run", "segment_id", *keys).agg(
        count("*").alias("customers"), F.sum("similarity").alias("similarity")
    )


def sweep_segment_counts(
    baskets: DataFrame,
    k_values: Sequence[int],
    settings: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Compare fits with different numbers of segments, one row per value of ``k``."""
    sampled = segmentation.seed_centroids(
        segmentation.sample_seeds(baskets, max(k_values), settings.seed)
    )
    seeds = [
        Matrix(sampled.ids[:k], sampled.categories, sampled.weights[:k])
        for k in k_values
    ]
    profiles, models = _fit_runs(baskets, seeds, settings)
    return (
        _segment_sizes(segmentation.nearest_centroids(profiles, models, []))
        .groupBy(get(lit(list(k_values)), col("run")).alias("k"))
        .agg(
            count("*").cast("int").alias("live_segments"),
            F.min("customers").alias("smallest_segment"),
            F.max("customers").alias("largest_segment"),
            (F.sum("similarity") / F.sum("customers")).alias("mean_similarity"),
        )
    )


def seed_stability(
    baskets: DataFrame,
    seeds: Sequence[int],
    settings: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Compare fits from different random seeds against the first as a baseline, one row per seed.

    ``agreement`` is the Rand index: the fraction of customer pairs that both fits group together or
    both separate. It is computed from the contingency table, so no pairs are enumerated.
    """
    samples = [
        segmentation.sample_seeds(baskets, settings.segments, seed) for seed in seeds
    ]
    seed_centroids = [segmentation.seed_centroids(sample) for sample in samples]
    profiles, models = _fit_runs(baskets, seed_centroids, settings)
    assignments = segmentation.nearest_centroids(
        profiles, models, [], beside_first=True
    )
    overlap = col("customers").cast("double")
    baseline_size, segment_size = (
        F.sum(overlap).over(Window.partitionBy("run", segment_col))
        for segment_col in ("first_segment", "segment_id")
    )
    num_customers = F.sum(overlap)
    return (
        _segment_sizes(assignments, "first_segment")
        .withColumn("disputed", overlap * (baseline_size + segment_size - 2 * overlap))
        .groupBy(get(lit(list(seeds)), col("run")).alias("seed"))
        .agg(
            count_distinct("segment_id").cast("int").alias("live_segments"),
            (F.sum("similarity") / num_customers).alias("mean_similarity"),
            (
                1 - try_divide(F.sum("disputed"), num_customers * (num_customers - 1))
            ).alias("agreement"),
        )
    )


def segment_summary(baskets: DataFrame, segments: DataFrame) -> DataFrame:
    """Summarize customer count, basket count, margin and mean similarity per segment."""
    per_customer = (
        repartition_by_keys(baskets, "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("baskets"), money.total("margin").alias("margin"))
    )
    return (
        spread_join(per_customer, segments, "customer_id")
        .groupBy("segment_id")
        .agg(
            count("*").alias("customer_count"),
            F.sum("baskets").alias("basket_count"),
            money.total("margin").alias("margin"),
            (money.total("margin").cast("double") / count("*")).alias(
                "margin_per_customer"
            ),
            avg("similarity").alias("mean_similarity"),
        )
    )


def signature_categories(
    baskets: DataFrame, by: str, min_support: float = 0.02, top: int = 10
) -> DataFrame:
    """Return each segment's frequent categories with the highest ``lift`` over all baskets."""
    # Rows with a null category hold the basket totals, so their sum is the maximum overall_freq.
    candidates = (
        item_counts(baskets, by)
        .withColumn(
            "overall_freq", F.sum("freq").over(Window.partitionBy("category_id"))
        )
        .withColumn("overall_count", F.max("overall_freq").over(Window.partitionBy(by)))
        .dropna(subset="category_id")
        .filter(meets_min_share("freq", "basket_count", min_support))
    )
    order = [
        ratio_sort_key(col("freq"), col("overall_freq")).desc(),
        desc("freq"),
        "category_id",
    ]
    lift = expr("(freq / basket_count) / (overall_freq / overall_count)")
    return top_per_group(candidates, [by], order, top).select(
        by, "rank", "category_id", "freq", lift.alias("lift")
    )


def segment_migration(
    dated_baskets: DataFrame, centroids: Matrix, split_date: date
) -> DataFrame:
    """Count customers by segment before and on or after ``split_date``; -1 means no baskets."""
    is_later = col("is_later")
    keys = ["customer_id", "is_later"]
    with_period = dated_baskets.withColumn("is_later", col("the_date") >= split_date)
    profiles = customer_profiles(with_period, keys)

    def get_segment(in_period: Column) -> Column:
        return coalesce(F.max(when(in_period, col("segment_id"))), lit(NO_SEGMENT))

    from_segment_size = F.sum("customer_count").over(Window.partitionBy("from_segment"))
    return (
        segmentation.nearest_centroid(profiles, centroids, keys)
        .groupBy("customer_id")
        .agg(
            get_segment(~is_later).alias("from_segment"),
            get_segment(is_later).alias("to_segment"),
        )
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customer_count"))
        .withColumn("share", col("customer_count") / from_segment_size)
    )
