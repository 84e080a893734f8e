"""Incremental updates for customer profiles, segment assignments and centroids."""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    lit,
    size,
    timestamp_diff,
    to_timestamp_ntz,
)

from basketweave.functions.itemsets import empty_id_set
from basketweave.jobs.basket_table import add_sales, to_signed_deltas
from basketweave.kernels.dense import Matrix
from basketweave.kernels.similarity import TIE_DECIMALS, tanimoto
from basketweave.operators import segmentation
from basketweave.operators.baskets import (
    BASKET_KEY,
    customer_profiles,
    enrich_lines,
    profiles_from_counts,
    sales_lines,
)
from basketweave.operators.vectors import sum_vectors
from basketweave.runtime.scratch import materialize
from basketweave.runtime.sizing import collect_bounded, repartition_by_keys
from basketweave.settings import SegmentSettings
from basketweave.sources.table_store import Commit, Table
from basketweave.streaming.runner import Update

_CUSTOMER_COLUMNS = {"customer_id": "bigint", "basket_count": "bigint"}

PROFILES = Table(
    "profiles",
    {
        **_CUSTOMER_COLUMNS,
        "items": "array<bigint>",
        "counts": "array<bigint>",
        "weights": "array<double>",
    },
    key=("customer_id",),
    bucket_by="customer_id",
)
ASSIGNMENTS = Table(
    "assignments",
    {**_CUSTOMER_COLUMNS, "segment_id": "int", "similarity": "double"},
    key=("customer_id",),
    bucket_by="customer_id",
)
CENTROIDS = Table(
    "centroids",
    {
        "segment_id": "int",
        "category_id": "bigint",
        "weight": "double",
        "evidence": "double",
        "as_of": "timestamp_ntz",
    },
    key=("segment_id", "category_id"),
)


def _update_profiles(commit: Commit, changes: DataFrame) -> None:
    """Upsert the profiles of customers whose baskets changed."""
    deltas = to_signed_deltas(changes).select(
        "customer_id", col("sign").alias("basket_count"), "items"
    )
    stored = commit.store.lookup(PROFILES, changes.select("customer_id").distinct())
    # Shuffle baskets and profiles as arrays, and explode them only in the aggregating task.
    combined = deltas.unionByName(stored.drop("weights"), allowMissingColumns=True)
    counts = coalesce("counts", array_repeat("basket_count", size("items")))
    entries = arrays_zip(
        array_append("items", lit(None).cast("bigint")),
        array_append(counts, col("basket_count")),
    )
    category_counts = repartition_by_keys(combined, "customer_id").select(
        "customer_id", inline(entries).alias("category_id", "baskets")
    )
    commit.upsert(PROFILES, profiles_from_counts(category_counts))


def make_profile_update(catalog: DataFrame) -> Update:
    """Build an update that maintains ``PROFILES``. A basket split across batches counts once."""
    return lambda commit, sales: _update_profiles(
        commit, add_sales(commit, sales, catalog)
    )


def make_assignment_update(catalog: DataFrame, centroids: Matrix) -> Update:
    """Build an update that maintains ``ASSIGNMENTS``: each customer's nearest fixed centroid."""

    def update(commit: Commit, sales: DataFrame) -> None:
        _update_profiles(commit, add_sales(commit, sales, catalog))
        profiles = commit.written(PROFILES)
        commit.upsert(
            ASSIGNMENTS,
            segmentation.nearest_centroid(profiles, centroids, [*_CUSTOMER_COLUMNS]),
        )

    return update


def _fill_missing_centroids(
    active: Matrix, changes: DataFrame, settings: SegmentSettings
) -> Matrix:
    """Assign unused segment ids to the batch's centroids least similar to the active ones."""
    unused_ids = sorted(set(range(settings.segments)) - set(active.ids.tolist()))
    if not unused_ids:
        return active
    fitted = segmentation.segment_customers(changes, settings).fit.centroids
    similarity = tanimoto(fitted, active).max(axis=1, initial=0).round(TIE_DECIMALS)
    selected = [i for i in np.argsort(similarity, kind="stable") if similarity[i] < 1][
        : len(unused_ids)
    ]
    added = Matrix(
        np.array(unused_ids[: len(selected)], int),
        fitted.categories,
        fitted.weights[selected],
    )
    return Matrix.from_entries(active.entries() + added.entries())


def _extract_new_evidence(
    lines: DataFrame, changes: DataFrame, centroids: Matrix
) -> DataFrame:
    """Return one row per category newly added to a basket, with its earliest load time."""
    segments = segmentation.customer_segments(customer_profiles(changes), centroids)
    new_categories = array_except("items", coalesce("before.items", empty_id_set()))
    first_load_times = (
        lines.withColumn("category_id", explode("categories"))
        .groupBy(*BASKET_KEY, "category_id")
        .agg(F.min("loaded_at").alias("as_of"))
    )
    return (
        changes.join(segments, "customer_id")
        .withColumn("category_id", explode(new_categories))
        .join(first_load_times, [*BASKET_KEY, "category_id"])
        .select("segment_id", "category_id", lit(1.0).alias("evidence"), "as_of")
    )


def _apply_time_decay(
    evidence: DataFrame, now: Column, half_life_days: float
) -> DataFrame:
    half_life_micros = timedelta(days=half_life_days) / timedelta(microseconds=1)
    age_micros = timestamp_diff("MICROSECOND", "as_of", now)
    weight = col("evidence") * F.pow(0.5, age_micros / half_life_micros)
    return evidence.select("segment_id", "category_id", weight.alias("weight"))


def make_centroid_update(
    catalog: DataFrame,
    settings: SegmentSettings = SegmentSettings(),
    half_life_days: float = 90.0,
) -> Update:
    """Build an update that adapts ``CENTROIDS`` to recent purchases without refitting.

    Each customer is assigned a segment from their baskets in the batch, and those baskets are added
    to the segment's ``evidence``: its basket count per category. A basket's contribution halves
    every ``half_life_days`` after loading, so the total is independent of the trigger interval.
    ``weight`` is evidence divided by the segment's maximum. A segment with no new data keeps its
    centroid. While there are too few segments, each batch is clustered to initialize more.
    """

    def update(commit: Commit, sales: DataFrame) -> None:
        sales = materialize(sales, "batch")
        changes = add_sales(commit, sales, catalog)
        stored = commit.store.read(CENTROIDS)
        current_weights = stored.select("segment_id", "category_id", "weight")
        active = Matrix.from_entries(
            collect_bounded(current_weights, "the centroid table")
        )
        lines = enrich_lines(sales_lines(sales), catalog)
        observed = _extract_new_evidence(
            lines, changes, _fill_missing_centroids(active, changes, settings)
        )
        timestamps = sales.select("loaded_at").union(stored.select("as_of"))
        now = to_timestamp_ntz(
            lit(timestamps.agg(F.max("loaded_at").cast("string")).first()[0])
        )
        decayed = _apply_time_decay(
            observed.union(stored.drop("weight")), now, half_life_days
        )
        evidence = sum_vectors(decayed, ["segment_id"])
        max_weight = F.max("weight").over(Window.partitionBy("segment_id"))
        columns = {
            "evidence": col("weight"),
            "weight": col("weight") / max_weight,
            "as_of": now,
        }
        commit.replace(
            CENTROIDS, evidence.filter(col("weight") > 0).withColumns(columns)
        )

    return update
