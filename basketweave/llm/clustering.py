"""K-means over embeddings, using integer arithmetic for deterministic results on any Spark cluster.

Each iteration is a single scan that shuffles no vectors: each task assigns its points by Shallot
search, writes them with their updated bounds, and emits one partial sum per cluster.
"""

from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    every,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sha2,
    split,
    transform,
    when,
)

from basketweave.llm.frames import select_finite_vectors
from basketweave.llm.kernels import shallot
from basketweave.runtime.scratch import new_scratch_path, scratch_scope
from basketweave.runtime.sizing import create_local_df
from basketweave.sources.tables import write_table

# Every task holds all pairwise centroid distances in memory, at 16 bytes per pair.
MAX_CLUSTERS = 4096
_ITERATION_SCHEMA = (
    "vec_id bigint, point binary, cluster int, second int, upper double, lower double, "
    "digit int, totals array<bigint>"
)
_ASSIGNMENTS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_EXACT_DECIMAL = "decimal(38)"


class Clustering(NamedTuple):
    """The result of ``cluster_vectors``.

    Attributes:
        assignments: Each ``vec_id`` with its ``cluster`` and squared ``distance`` to the centroid.
        clusters: Each ``cluster``'s ``centroid``, ``size`` and ``inertia`` (sum of ``distance``).
            ``components`` is the centroid as a comma-separated string. It includes values that
            overflow a bigint, which are null in ``centroid``.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    clusters: int,
    rounds: int,
    scale: int = 256,
    seed: int = 0,
) -> Clustering:
    """Cluster a vector table, quantizing each component x to the integer ``floor(scale * x)``.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to its nearest centroid, breaking ties by lowest index, and sets
    each non-empty cluster's centroid to the floor of its mean. A final assignment pass follows.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are
    dropped. All other rows are kept, including duplicates and rows with a null id; the latter sort
    last during initialization. With fewer vectors than clusters, each vector seeds one cluster.
    Empty input yields empty tables. Components of any magnitude are exact. A distance that
    overflows a bigint is null, as is its cluster's inertia.
    """
    if not 1 <= clusters <= MAX_CLUSTERS or rounds < 0 or min(dimension, scale) < 1:
        raise ValueError(
            f"needs 1 to {MAX_CLUSTERS} clusters, and a positive dimension and scale"
        )
    spark = vectors.sparkSession
    path = new_scratch_path(vectors.sparkSession, "assignments")
    points = select_finite_vectors(vectors).filter(F.size("vector") == dimension)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    seed_rows = (
        points.orderBy(sample_key.asc_nulls_last(), "vector").limit(clusters).collect()
    )
    coords = shallot.quantize(
        np.reshape([row.vector for row in seed_rows], (-1, dimension)), scale
    )
    assignments = create_local_df(spark, [], _ASSIGNMENTS_SCHEMA)
    if seed_rows:
        with scratch_scope(spark):
            points, centroids = _fit_centroids(
                points, shallot.Centroids(coords, coords), rounds, scale
            )
            assign = partial(shallot.final_assignment, centroids=centroids, scale=scale)
            assignments = write_table(
                points.mapInArrow(assign, _ASSIGNMENTS_SCHEMA), path
            )
            coords = centroids.places
    return Clustering(assignments, _summarize_clusters(assignments, coords))


def exact_sum(col_name: str) -> Column:
    """Sum a column, such as distance or inertia, as an exact decimal; null if any value is null."""
    return when(every(isnotnull(col_name)), F.sum(col(col_name).cast(_EXACT_DECIMAL)))


def _fit_centroids(
    points: DataFrame, centroids: shallot.Centroids, rounds: int, scale: int
) -> tuple[DataFrame, shallot.Centroids]:
    """Run k-means and return the points with their latest bounds, and the centroids.

    Iterations alternate between two scratch paths, so at most two copies of the points are stored.
    """
    paths = [new_scratch_path(points.sparkSession, "bounds") for _ in range(2)]
    for path in islice(cycle(paths), rounds):
        assign = partial(shallot.one_round, centroids=centroids, scale=scale)
        iteration_output = write_table(
            points.mapInArrow(assign, _ITERATION_SCHEMA), path
        )
        points = iteration_output.filter(isnull("totals")).drop("totals")
        prev_coords = centroids.places
        centroids = shallot.Centroids(
            _update_centroids(iteration_output, prev_coords), prev_coords
        )
        if np.array_equal(centroids.places, prev_coords):
            break
    return points, centroids


def _update_centroids(
    iteration_output: DataFrame, prev_coords: np.ndarray
) -> np.ndarray:
    partial_sums = iteration_output.select(
        "cluster", "digit", posexplode("totals").alias("place", "total")
    )
    sums = (
        partial_sums.groupBy("cluster", "place", "digit")
        .agg(exact_sum("total"))
        .toArrow()
    )
    clusters, dims, digits, values = (column.to_pylist() for column in sums.columns)
    shifted = [
        int(value) << shallot.DIGIT_BITS * digit for value, digit in zip(values, digits)
    ]
    totals = np.zeros((len(prev_coords), prev_coords.shape[1] + 1), object)
    np.add.at(totals, (clusters, dims), np.array(shifted, object))
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), prev_coords)


def _summarize_clusters(assignments: DataFrame, coords: np.ndarray) -> DataFrame:
    stats = assignments.groupBy("cluster").agg(count("*"), exact_sum("distance"))
    stats_by_cluster = {
        cluster: (size, inertia) for cluster, size, inertia in stats.collect()
    }
    serialized = (",".join(map(str, vector)) for vector in coords.tolist())
    rows = [
        (i, *stats_by_cluster.get(i, (0, 0)), text) for i, text in enumerate(serialized)
    ]
    schema = f"cluster int, size bigint, inertia {_EXACT_DECIMAL}, components string"
    clusters = create_local_df(assignments.sparkSession, rows, schema)
    centroid = transform(split("components", ","), lambda text: text.try_cast("bigint"))
    return clusters.select("cluster", centroid.alias("centroid"), *clusters.columns[1:])
