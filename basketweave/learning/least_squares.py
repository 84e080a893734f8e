"""Standard k-means on customer profiles, as a baseline for the Tanimoto segmentation."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from basketweave.kernels.dense import Matrix
from basketweave.kernels.similarity import closeness, distances_to_means
from basketweave.operators import segmentation
from basketweave.operators.segmentation import FitState
from basketweave.operators.vectors import select_vector_columns
from basketweave.settings import SegmentSettings


def _sample_initial_fits(
    baskets: DataFrame, settings: SegmentSettings, num_starts: int
) -> list[FitState]:
    k = settings.segments
    sample = segmentation.sample_seeds(baskets, k * num_starts, settings.seed)
    candidates = segmentation.seed_centroids(sample)
    chunks = [candidates.weights[i : i + k] for i in range(0, len(candidates.ids), k)]
    seeds = [
        Matrix(np.arange(len(chunk)), candidates.categories, chunk) for chunk in chunks
    ]
    return [FitState(centroids, "mean", keep_zero=True) for centroids in seeds]


def _explained_sum_of_squares(fit: FitState) -> float:
    """Return the profiles' mean squared norm minus their mean squared distance to the centroid."""
    sizes = [step.customer_count for step in fit.trace if step.pass_no == fit.passes]
    return round(float((fit.centroids.weights**2).sum(axis=1) @ sizes) / sum(sizes), 12)


def run_lloyd(
    vectors: DataFrame, initial_fits: list[FitState], tolerance: float
) -> list[FitState]:
    """Run Lloyd's algorithm to convergence, starting from each initial fit's cluster means."""
    mean_fits = segmentation.fit_centroids(vectors, initial_fits, passes=1)
    overrides = {
        "score": closeness,
        "tolerance": tolerance,
        "earlier": None,
        "trace": (),
    }
    return segmentation.fit_centroids(
        vectors, [replace(fit, **overrides) for fit in mean_fits], math.inf
    )


def fit_least_squares_segments(
    baskets: DataFrame,
    settings: SegmentSettings = SegmentSettings(),
    num_sampled_starts: int = 4,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Return each customer's segment_id and squared_distance to that segment's centroid.

    Lloyd's algorithm runs from several initializations in shared scans, and the lowest-cost fit is
    kept. One initialization is the Tanimoto segmentation, so the result never has a higher cost.
    Unlike a randomly initialized fit, it doesn't depend on how the input is partitioned.

    A run stops when no assignment changes or a pass's relative cost decrease is below
    ``tolerance``.
    """
    tanimoto = segmentation.segment_customers(baskets, settings)
    vectors = select_vector_columns(tanimoto.profiles, ["customer_id"])
    if not len(tanimoto.fit.centroids.ids):
        zeros = [lit(0).alias("segment_id"), lit(0.0).alias("squared_distance")]
        return vectors.select("customer_id", *zeros)
    initial_fits = [
        FitState(tanimoto.fit.centroids, "mean", keep_zero=True),
        *_sample_initial_fits(baskets, settings, num_sampled_starts),
    ]
    best = max(
        run_lloyd(vectors, initial_fits, tolerance), key=_explained_sum_of_squares
    )
    centroids = best.earlier
    final_means = best.centroids
    return vectors.mapInArrow(
        lambda batches: distances_to_means(
            batches, centroids, final_means, ["customer_id"]
        ),
        "customer_id bigint, segment_id int, squared_distance double",
    )
