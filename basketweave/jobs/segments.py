"""Jobs that fit the segment model and refresh the customer-to-segment table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, when, xxhash64

from basketweave.operators import segmentation
from basketweave.operators.baskets import BASKET_KEY, customer_profiles
from basketweave.runtime.scratch import materialize
from basketweave.settings import SegmentSettings
from basketweave.sources.models import (
    SegmentModel,
    load_model,
    save_model,
    iter_saved_models,
)
from basketweave.sources.table_store import Table, TableStore

logger = logging.getLogger(__name__)

SEGMENTS = Table(
    "segments",
    {"customer_id": "bigint", "segment_id": "int"},
    key=("customer_id",),
    bucket_by="customer_id",
)


def fit_segment_model(
    baskets: DataFrame, model_path: str, settings: SegmentSettings = SegmentSettings()
) -> segmentation.Segmentation:
    """Fit centroids on a stored basket table, checkpointing after every pass.

    Resumes from the latest checkpoint if its input digest and settings match.
    """
    spark = baskets.sparkSession
    digest = str(baskets.agg(bit_xor(xxhash64(*BASKET_KEY, "items"))).first()[0])

    def save_checkpoint(state: segmentation.FitState) -> None:
        logger.info("pass %d left %d segments", state.passes, len(state.centroids.ids))
        is_finished = state.is_finished(settings.passes)
        model = SegmentModel(
            state.centroids, settings, digest, state.passes, is_finished
        )
        save_model(spark, model_path, model)

    checkpoint = next(iter_saved_models(spark, model_path), None)
    if checkpoint is not None and (checkpoint.settings, checkpoint.input_digest) == (
        settings,
        digest,
    ):
        initial_state = segmentation.FitState(
            checkpoint.centroids,
            settings.normalize,
            passes=checkpoint.passes,
            settled=checkpoint.finished,
        )
    else:
        initial_state = segmentation.initialize_fit(baskets, settings)
        save_checkpoint(initial_state)
    profiles = materialize(customer_profiles(baskets), "profiles")
    (final_state,) = segmentation.fit_centroids(
        profiles, [initial_state], settings.passes, after_pass=save_checkpoint
    )
    return segmentation.Segmentation(profiles, final_state)


def publish_segments(
    baskets: DataFrame,
    store: TableStore,
    model_path: str,
    settings: SegmentSettings = SegmentSettings(),
) -> None:
    """Fit and save a model, then overwrite the segment table with its assignments."""
    fit_result = fit_segment_model(baskets, model_path, settings)
    with store.commit() as commit:
        commit.replace(SEGMENTS, fit_result.segments)


def refresh_segments(
    baskets: DataFrame, store: TableStore, model_path: str
) -> DataFrame:
    """Assign every customer using the saved centroids, without refitting, and upsert the changes.

    Returns:
        Each customer's old_segment_id, segment_id and ``action``: inserted, moved or kept.
    """
    centroids = load_model(store.spark, model_path).centroids
    existing = store.read(SEGMENTS).withColumnRenamed("segment_id", "old_segment_id")
    old_id = col("old_segment_id")
    new_id = col("segment_id")
    action = (
        when(old_id.isNull(), "inserted")
        .when(old_id != new_id, "moved")
        .otherwise("kept")
    )
    assignments = materialize(
        segmentation.customer_segments(customer_profiles(baskets), centroids)
        .join(existing, "customer_id", "left")
        .select("customer_id", old_id, new_id, action.alias("action")),
        "segment-changes",
    )
    with store.commit() as commit:
        commit.upsert(SEGMENTS, assignments.filter(col("action") != "kept"))
    return assignments
