"""Customer segmentation stages and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.jobs import segments as segment_jobs
from basketweave.operators import baskets, segment_reports, segmentation
from basketweave.operators.joins import spread_join
from basketweave.plans.inputs import (
    SECOND_HALF_START,
    SEGMENT,
    TIER,
    RetailWarehouse,
    materialize_baskets,
    with_text_items,
)
from basketweave.runtime.scratch import keeps_only_result
from basketweave.settings import SegmentSettings
from basketweave.sources.models import load_model
from basketweave.sources.tables import write_table


def _load_baskets(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return materialize_baskets(RetailWarehouse(spark, data_dir).baskets(), *extra_cols)


@keeps_only_result
def seed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of four baskets used to initialize the segmentation."""
    return with_text_items(
        segmentation.sample_seeds(RetailWarehouse(spark, data_dir).baskets())
    )


@keeps_only_result
def initial_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centroids after assigning each basket to the most similar of the four seeds."""
    baskets_df = _load_baskets(spark, data_dir)
    seed_centroids = segmentation.seed_centroids(segmentation.sample_seeds(baskets_df))
    basket_count_col = col("weight_sum").cast("bigint").alias("holding_baskets")
    return (
        segmentation.update_centroids(
            segmentation.nearest_centroid(baskets_df, seed_centroids, ["items"])
        )
        .dropna(subset="category_id")
        .select(SEGMENT, "category_id", basket_count_col, "weight")
    )


@keeps_only_result
def segment_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the segment model, then reload it and return its centroids."""
    path = RetailWarehouse(spark, data_dir, output).path("segment-model")
    segment_jobs.fit_segment_model(_load_baskets(spark, data_dir), path)
    return segmentation.centroids_to_dataframe(spark, load_model(spark, path).centroids)


@keeps_only_result
def customer_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each customer's segment and similarity to its centroid."""
    result = segmentation.segment_customers(_load_baskets(spark, data_dir))
    return write_table(
        result.segments,
        RetailWarehouse(spark, data_dir, output).path("customer-segments"),
    )


@keeps_only_result
def customer_segments_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers using mean centroids.

    Mean centroids converge in cases where peak-normalized ones oscillate or collapse.
    """
    settings = SegmentSettings(normalize="mean")
    return segmentation.segment_customers(
        _load_baskets(spark, data_dir), settings
    ).segments


def _segmented_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets_df = _load_baskets(spark, data_dir)
    return baskets.segment_baskets(
        baskets_df, segmentation.segment_customers(baskets_df).segments, SEGMENT
    )


@keeps_only_result
def segment_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's categories and customer segment, the input to bundle mining."""
    segmented_df = _segmented_baskets(spark, data_dir)
    return with_text_items(segmented_df.select(*baskets.BASKET_KEY, SEGMENT, "items"))


@keeps_only_result
def basket_nearest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's nearest segment alongside its customer's assigned segment."""
    baskets_df = _load_baskets(spark, data_dir)
    result = segmentation.segment_customers(baskets_df)
    nearest_df = segmentation.nearest_centroid(
        baskets_df, result.fit.centroids, baskets.BASKET_KEY
    )
    customer_segment_col = "customer_segment_id"
    segments_df = result.segments.withColumnRenamed(SEGMENT, customer_segment_col)
    return baskets.segment_baskets(
        nearest_df, segments_df, customer_segment_col
    ).select(*nearest_df.columns, customer_segment_col)


@keeps_only_result
def segment_table_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the first half-year's segment table with all baskets and return the changes."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("segment-table")
    model_path = f"{store.root}/model"
    baskets_df = materialize_baskets(warehouse.baskets())
    if store.is_new():
        first_half_df = warehouse.dated(baskets_df).filter(
            col("the_date") < SECOND_HALF_START
        )
        segment_jobs.publish_segments(
            materialize_baskets(first_half_df), store, model_path
        )
    return segment_jobs.refresh_segments(baskets_df, store, model_path)


@keeps_only_result
def segment_fit_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each segment per iteration to check for convergence, oscillation or lost segments."""
    settings = SegmentSettings()
    result = segmentation.segment_customers(_load_baskets(spark, data_dir), settings)
    return segment_reports.fit_trace(spark, result.fit, settings.passes)


@keeps_only_result
def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fits with two to eight segments to help choose the segment count."""
    return segment_reports.sweep_segment_counts(
        _load_baskets(spark, data_dir), range(2, 9)
    )


@keeps_only_result
def segment_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit with five seeds and measure each fit's agreement with the first."""
    return segment_reports.seed_stability(_load_baskets(spark, data_dir), range(42, 47))


@keeps_only_result
def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, activity, margin and cohesion of each segment."""
    baskets_df = _load_baskets(spark, data_dir, "margin")
    return segment_reports.segment_summary(
        baskets_df, segmentation.segment_customers(baskets_df).segments
    )


@keeps_only_result
def segment_signature_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top ten categories by lift."""
    return (
        segment_reports.signature_categories(
            _segmented_baskets(spark, data_dir), SEGMENT
        )
        .join(
            RetailWarehouse(spark, data_dir).table("category_list"),
            "category_id",
            "left",
        )
        .select(SEGMENT, "rank", "category_id", "category_name", "freq", "lift")
    )


@keeps_only_result
def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions, new customers and churn between the two half-years."""
    baskets_df = _load_baskets(spark, data_dir)
    centroids = segmentation.segment_customers(baskets_df).fit.centroids
    dated_baskets_df = RetailWarehouse(spark, data_dir).dated(baskets_df)
    return segment_reports.segment_migration(
        dated_baskets_df, centroids, SECOND_HALF_START
    )


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a centroid for each card tier, to compare with the fitted segment centroids."""
    warehouse = RetailWarehouse(spark, data_dir)
    tiers_df = warehouse.table("shoppers").dropna(subset=TIER)
    tier_profiles_df = spread_join(warehouse.profiles(), tiers_df, "customer_id")
    centroids_df = segmentation.update_centroids(tier_profiles_df, TIER).dropna(
        subset="category_id"
    )
    return centroids_df.select(TIER, "category_id", "weight")
