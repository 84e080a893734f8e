"""Machine learning models. Those evaluated on holdout baskets log and save their metrics."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from basketweave.learning import (
    customer_value,
    demand,
    least_squares,
    newcomers,
    propensity,
    recommendations,
    uplift,
)
from basketweave.operators import segmentation
from basketweave.operators.baskets import enrich_lines, segment_baskets
from basketweave.operators.bundles import top_bundles
from basketweave.operators.joins import catalog_join, lookup_join
from basketweave.plans.inputs import (
    FORECAST_START,
    LAST_QUARTER_START,
    NEXT_YEAR_START,
    SECOND_HALF_START,
    SEGMENT,
    TIER,
    RetailWarehouse,
    materialize_baskets,
    with_text_items,
)
from basketweave.runtime import files
from basketweave.runtime.scratch import keeps_only_result, materialize

logger = logging.getLogger(__name__)


def _report_holdout_metrics(
    warehouse: RetailWarehouse, model_name: str, metrics: dict
) -> None:
    path = warehouse.path(f"{model_name}-quality")
    files.append_entry(warehouse.spark, path, metrics)
    logger.info("held-out quality of %s: %s, saved in %s", model_name, metrics, path)


def _load_pickup_lines(warehouse: RetailWarehouse) -> DataFrame:
    return warehouse.dated(
        enrich_lines(warehouse.table("pickup_sales"), warehouse.catalog())
    )


@keeps_only_result
def learned_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments that minimize squared distance, to compare with the Tanimoto segments."""
    return least_squares.fit_least_squares_segments(
        materialize_baskets(RetailWarehouse(spark, data_dir).baskets())
    )


@keeps_only_result
def category_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five new categories per customer in the first half-year; evaluate on the second."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    baskets_df = materialize_baskets(warehouse.dated(warehouse.baskets()), "the_date")
    recommendations_df, metrics = recommendations.recommend_and_evaluate(
        baskets_df, SECOND_HALF_START
    )
    _report_holdout_metrics(warehouse, "recommendations", metrics)
    return recommendations_df


@keeps_only_result
def bundle_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each customer's probability of buying each of their tier's bundles in Q4."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    baskets_df = materialize_baskets(
        warehouse.dated(warehouse.baskets(TIER)).dropna(subset=TIER), TIER, "the_date"
    )
    horizon = NEXT_YEAR_START - LAST_QUARTER_START
    predictions_df, metrics = propensity.predict_and_evaluate(
        baskets_df, TIER, LAST_QUARTER_START, horizon
    )
    _report_holdout_metrics(warehouse, "propensity", metrics)
    return with_text_items(predictions_df)


@keeps_only_result
def segment_from_first_basket(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict new customers' segments from their first basket, alongside their actual segments."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    baskets_df = materialize_baskets(
        warehouse.dated(warehouse.baskets(), "left"), "the_date"
    )
    segments_df = segmentation.segment_customers(baskets_df).segments
    model_path = warehouse.path(f"basket-classifier-{uuid4().hex}")
    predictions_df, metrics = newcomers.train_and_evaluate_classifier(
        baskets_df, segments_df, SECOND_HALF_START, model_path
    )
    _report_holdout_metrics(warehouse, "newcomers", {**metrics, "model": model_path})
    return predictions_df


@keeps_only_result
def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of offers on point-of-sale margin per customer segment and bundle.

    Uses pickup counter sales, because only those have offer data for every day.
    """
    warehouse = RetailWarehouse(spark, data_dir)
    baskets_df = materialize_baskets(warehouse.baskets())
    segments_df = materialize(
        segmentation.segment_customers(baskets_df).segments, "segments"
    )
    bundles_df = top_bundles(
        materialize_baskets(segment_baskets(baskets_df, segments_df, SEGMENT), SEGMENT),
        SEGMENT,
    )
    catalog_df = warehouse.catalog()
    sales_df = warehouse.dated(warehouse.table("pickup_sales"))
    pickups_df = materialize(
        lookup_join(sales_df, segments_df, "customer_id"), "segment-pickups"
    )
    lines_df = materialize(
        catalog_join(pickups_df, catalog_df, "left"), "listed-pickups"
    )
    bundle_days_df = uplift.bundle_days(
        lines_df, bundles_df, catalog_df, warehouse.offers(), SEGMENT
    )
    count_cols = [
        zeroifnull(name).alias(name) for name in ("trip_count", "exposed_trips")
    ]
    estimate_cols = "uplift_per_trip", "extra_margin", "standard_error"
    uplift_df = bundles_df.join(
        uplift.estimate_promotion_uplift(bundle_days_df, SEGMENT),
        [SEGMENT, "rank"],
        "left",
    )
    return with_text_items(
        uplift_df.select(SEGMENT, "rank", "items", *count_cols, *estimate_cols)
    )


def promotion_demand_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast four weeks of pickup demand per store and category for inventory planning.

    The forecast accounts for planned offers.
    """
    warehouse = RetailWarehouse(spark, data_dir, output)
    forecast_df = demand.forecast_demand(
        _load_pickup_lines(warehouse), warehouse.offers(), FORECAST_START
    )
    _report_holdout_metrics(warehouse, "forecast", demand.forecast_errors(forecast_df))
    return forecast_df


def customer_value_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each customer's Q4 trips and margin from Q1-Q3 history, for budgeting."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    baskets_df = warehouse.dated(warehouse.baskets())
    horizon = NEXT_YEAR_START - LAST_QUARTER_START
    forecast_df = customer_value.forecast_customer_value(
        baskets_df, LAST_QUARTER_START, horizon, past_periods=3
    )
    _report_holdout_metrics(
        warehouse, "customer-value", customer_value.forecast_errors(forecast_df)
    )
    return forecast_df
