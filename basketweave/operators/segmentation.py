"""Customer segmentation using k-means with Tanimoto similarity.

Centroids are initialized from sampled baskets, refined by one pass over all baskets, and then
fitted in a fixed number of passes over the customer profiles. Only centroid data reaches the
driver: each pass sends the centroids to the tasks and collects one sum per segment and category.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    row_number,
    size,
    stack,
    when,
)

from basketweave.kernels import similarity as kernel
from basketweave.kernels.dense import Matrix, seal_batches
from basketweave.operators.baskets import BASKET_KEY, customer_profiles
from basketweave.operators.vectors import (
    extend_schema,
    sum_vectors,
    unpack_vectors,
    select_vector_columns,
)
from basketweave.runtime.scratch import cached, materialize
from basketweave.runtime.sizing import create_local_df
from basketweave.settings import SegmentSettings

# Above this partition count, partial sums are merged in Spark before being collected to the driver.
MAX_FETCHED_PARTITIONS = 64


class SegmentPass(NamedTuple):
    """Assignment metrics for one segment in one pass."""

    pass_no: int
    segment_id: int
    customer_count: int
    joined_count: int | None
    mean_similarity: float


@dataclass(frozen=True)
class FitState:
    """The state of one clustering run after some number of passes.

    Attributes:
        normalize: ``"max"`` or ``"mean"``, as in ``SegmentSettings``.
        score: Scores vectors against centroids; higher is better.
        keep_zero: Whether to keep a segment whose members are all zero vectors.
        tolerance: Also stop once the relative improvement in mean score is at most this value.
        earlier: The previous centroids, which the last pass used for assignment.
        settled: Whether the run has converged: the last pass changed no assignments, so further
            passes would be identical, or its improvement was within ``tolerance``.
        trace: The metrics of each pass that this process ran.
    """

    centroids: Matrix
    normalize: str = "max"
    score: kernel.Score = kernel.tanimoto
    keep_zero: bool = False
    tolerance: float | None = None
    passes: int = 0
    earlier: Matrix | None = None
    settled: bool = False
    trace: tuple[SegmentPass, ...] = ()

    def is_finished(self, passes: float) -> bool:
        """Return whether the run has completed ``passes`` passes, converged or has no centroids."""
        return self.passes >= passes or self.settled or not len(self.centroids.ids)


@dataclass(frozen=True)
class Segmentation:
    """A finished run together with the profiles it was fitted on."""

    profiles: DataFrame
    fit: FitState

    @property
    def segments(self) -> DataFrame:
        """Each customer's segment_id and similarity."""
        return customer_segments(self.profiles, self.fit.centroids)


def sample_seeds(baskets: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Draw ``k`` non-empty baskets, numbered as segment_id from 0.

    The draw follows a digest of each basket's key, so it doesn't depend on row order or layout.
    """
    digest = md5(concat_ws(":", lit(seed), *BASKET_KEY))
    eligible = baskets.filter(size("items") > 0).withColumn("digest", digest)
    sampled = eligible.orderBy("digest").limit(k)
    segment_id = row_number().over(Window.orderBy("digest")) - 1
    return sampled.select(segment_id.alias("segment_id"), *BASKET_KEY, "items")


def seed_centroids(seeds: DataFrame) -> Matrix:
    """Convert seed baskets, one per segment_id, to binary centroids."""
    rows = seeds.select("segment_id", "items").collect()
    return Matrix.from_entries(
        (segment, item, 1.0) for segment, items in rows for item in items
    )


def centroids_to_dataframe(spark: SparkSession, centroids: Matrix) -> DataFrame:
    """Convert centroids to a long-format vector DataFrame."""
    schema = "segment_id int, category_id bigint, weight double"
    return create_local_df(spark, centroids.entries(), schema)


def nearest_centroids(
    vectors: DataFrame,
    models: Sequence[Matrix],
    keep: list[str],
    score: kernel.Score = kernel.tanimoto,
    beside_first: bool = False,
) -> DataFrame:
    """Score packed vectors against several sets of centroids in one scan, without a shuffle.

    Returns:
        One row per vector and model: the ``keep`` columns, the model's index as ``run``, and the
        best segment_id with its similarity. Ties go to the lowest ID. Empty if any model has no
        centroids. ``beside_first`` adds ``first_segment``, the vector's segment in the first model.
    """
    runs = range(len(models))
    score_fields = ", ".join(
        f"segment_id_{run} int, similarity_{run} double" for run in runs
    )
    has_centroids = all(len(centroids.ids) for centroids in models)
    scored = (
        select_vector_columns(vectors, keep)
        .filter(lit(has_centroids))
        .mapInArrow(
            lambda batches: kernel.assignments(batches, models, keep, score),
            extend_schema(vectors, keep, score_fields),
        )
    )
    stack_args = chain(
        *((lit(run), f"segment_id_{run}", f"similarity_{run}") for run in runs)
    )
    stacked = stack(lit(len(models)), *stack_args).alias(
        "run", "segment_id", "similarity"
    )
    baseline_cols = [col("segment_id_0").alias("first_segment")] if beside_first else []
    return scored.select(*keep, *baseline_cols, stacked)


def nearest_centroid(
    vectors: DataFrame,
    centroids: Matrix,
    keep: list[str],
    score: kernel.Score = kernel.tanimoto,
) -> DataFrame:
    """Return each packed vector's ``keep`` columns, with its best segment_id and similarity."""
    return nearest_centroids(vectors, [centroids], keep, score).drop("run")


def customer_segments(profiles: DataFrame, centroids: Matrix) -> DataFrame:
    """Return each customer's segment_id and similarity."""
    return nearest_centroid(profiles, centroids, ["customer_id"])


def group_sums(members: DataFrame, by: str) -> DataFrame:
    """Sum packed vectors by group: category_id, weight_sum, member_count and largest_sum.

    Each group also has a row with a null category, which preserves groups with only zero vectors.
    """
    window = Window.partitionBy(by)
    is_total = col("category_id").isNull()
    sums = sum_vectors(unpack_vectors(members, [by], count_rows=True), [by])
    return sums.select(
        by,
        "category_id",
        col("weight").alias("weight_sum"),
        F.max(when(is_total, col("weight")))
        .over(window)
        .cast("bigint")
        .alias("member_count"),
        F.max(when(~is_total, col("weight"))).over(window).alias("largest_sum"),
    )


def update_centroids(
    assignments: DataFrame, by: str = "segment_id", normalize: str = "max"
) -> DataFrame:
    """Return the rows of ``group_sums`` with each sum normalized to a centroid ``weight``."""
    divisor = {"max": "largest_sum", "mean": "member_count"}[normalize]
    return group_sums(assignments, by).withColumn(
        "weight", col("weight_sum") / col(divisor)
    )


def _run_pass(
    vectors: DataFrame, fits: Sequence[FitState], merge_in_spark: bool
) -> list[FitState]:
    """Advance several runs by one pass, in a single scan.

    Fuses ``nearest_centroid`` and ``update_centroids`` to avoid materializing the assignments.
    """
    runs = [(fit.centroids, fit.earlier, fit.score) for fit in fits]
    partial_totals = vectors.mapInArrow(
        lambda batches: kernel.segment_totals(batches, runs), kernel.TOTALS_SCHEMA
    )
    if merge_in_spark:
        sums = [F.sum(name).alias(name) for name in kernel.TOTALS_SUM_COLUMNS]
        partial_totals = partial_totals.groupBy(kernel.TOTALS_KEY).agg(*sums)
    totals = (
        kernel.merge_totals(partial_totals.toArrow()).sort_by("segment_id").to_pylist()
    )
    return [
        _update_fit_state(fit, [row for row in totals if row["run"] == run])
        for run, fit in enumerate(fits)
    ]


def _update_fit_state(fit: FitState, totals: list[dict]) -> FitState:
    segments = [row for row in totals if row["category_id"] is None]
    sums = Matrix.from_entries(
        (r["segment_id"], r["category_id"], r["total"]) for r in totals
    )
    max_sums = sums.weights.max(axis=1, initial=0)
    divisors = (
        max_sums
        if fit.normalize == "max"
        else np.array([s["members"] for s in segments])
    )
    keep_mask = (max_sums > 0) | fit.keep_zero
    weights = sums.weights[keep_mask] / divisors[keep_mask, None]
    current_metrics = tuple(
        SegmentPass(
            pass_no=fit.passes + 1,
            segment_id=segment["segment_id"],
            customer_count=segment["members"],
            joined_count=None if fit.earlier is None else segment["joined"],
            mean_similarity=segment["total"] / segment["members"],
        )
        for segment in segments
    )
    prev_metrics = [entry for entry in fit.trace if entry.pass_no == fit.passes]
    prev_score, current_score = (
        sum(entry.customer_count * entry.mean_similarity for entry in metrics)
        for metrics in (prev_metrics, current_metrics)
    )
    within_tolerance = bool(
        fit.tolerance and prev_metrics
    ) and current_score - prev_score <= fit.tolerance * abs(prev_score)
    return replace(
        fit,
        centroids=Matrix(sums.ids[keep_mask], sums.categories, weights),
        passes=fit.passes + 1,
        earlier=fit.centroids,
        settled=within_tolerance
        or all(segment.joined_count == 0 for segment in current_metrics),
        trace=fit.trace + current_metrics,
    )


def fit_centroids(
    vectors: DataFrame,
    initial_states: Sequence[FitState],
    passes: float = 50,
    after_pass: Callable[[FitState], None] = lambda fit: None,
) -> list[FitState]:
    """Fit several runs until each has completed ``passes`` passes, sharing every scan among them.

    A run stops early only when it has converged, which doesn't change its result. A segment that
    becomes empty is dropped permanently, and the others keep their IDs.
    """
    fits = list(initial_states)
    vectors = select_vector_columns(vectors, [])
    merge_in_spark = vectors.rdd.getNumPartitions() > MAX_FETCHED_PARTITIONS
    # Converting rows to Arrow costs far more than scoring them, so cache the batches across passes.
    serialized = vectors.mapInArrow(seal_batches, "sealed binary")
    with cached(serialized) if passes > 1 else nullcontext(vectors) as source:
        while active_runs := [
            run for run, fit in enumerate(fits) if not fit.is_finished(passes)
        ]:
            updated_fits = _run_pass(
                source, [fits[run] for run in active_runs], merge_in_spark
            )
            for run, fit in zip(active_runs, updated_fits):
                fits[run] = fit
                after_pass(fit)
    return fits


def initial_centroids(
    baskets: DataFrame, seeds: Sequence[Matrix], normalize: str = "max"
) -> list[FitState]:
    """Build an initial fit state from each set of seeds, using one pass over all baskets."""
    refined = fit_centroids(
        baskets, [FitState(centroids, normalize) for centroids in seeds], passes=1
    )
    return [FitState(fit.centroids, normalize) for fit in refined]


def initialize_fit(
    baskets: DataFrame, settings: SegmentSettings, seeds: DataFrame | None = None
) -> FitState:
    """Build the initial state of a single run from the given seed baskets, or from sampled ones."""
    if seeds is None:
        seeds = sample_seeds(baskets, settings.segments, settings.seed)
    return initial_centroids(baskets, [seed_centroids(seeds)], settings.normalize)[0]


def segment_customers(
    baskets: DataFrame,
    settings: SegmentSettings = SegmentSettings(),
    seeds: DataFrame | None = None,
) -> Segmentation:
    """Run the full segmentation on a materialized basket table, which is scanned three times.

    Args:
        seeds: Baskets with a segment_id to initialize from, instead of sampled ones.
    """
    profiles = materialize(customer_profiles(baskets), "profiles")
    (fit,) = fit_centroids(
        profiles, [initialize_fit(baskets, settings, seeds)], settings.passes
    )
    return Segmentation(profiles, fit)
