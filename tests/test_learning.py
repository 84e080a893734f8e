"""Tests for ML models: holdout performance, temporal leakage and recovery of known effects."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, min_by

from basketweave.kernels.dense import Matrix
from basketweave.learning import (
    customer_value,
    demand,
    least_squares,
    newcomers,
    propensity,
    recommendations,
    uplift,
)
from basketweave.operators.baskets import enrich_lines
from basketweave.operators.offers import daily_offers
from basketweave.operators.segmentation import FitState, segment_customers
from basketweave.plans import predictions, predictions_sql
from basketweave.plans.inputs import (
    FORECAST_START,
    LAST_QUARTER_START,
    NEXT_YEAR_START,
    SECOND_HALF_START,
    TIER,
    RetailWarehouse,
    materialize_baskets,
)
from basketweave.runtime.sizing import create_local_df
from basketweave.sources.schemas import TABLES, to_ddl
from tests.support import (
    assert_rows,
    collect_dense_profiles,
    make_packed_vector_df,
    rows,
    run_sql,
)

QUARTER = NEXT_YEAR_START - LAST_QUARTER_START


def dated_baskets(spark, warehouse):
    retail = RetailWarehouse(spark, warehouse)
    return materialize_baskets(
        retail.dated(retail.baskets(TIER), "left"), TIER, "the_date"
    )


@pytest.fixture(scope="module")
def baskets(spark, medium):
    return dated_baskets(spark, medium)


@pytest.fixture(scope="module")
def odd_baskets(spark, odd):
    return dated_baskets(spark, odd)


def squared_distances(weights, segments):
    centroids = {
        segment: weights[segments == segment].mean(axis=0) for segment in set(segments)
    }
    return ((weights - [centroids[segment] for segment in segments]) ** 2).sum(axis=1)


def test_least_squares_segments_are_tighter_than_tanimoto_and_deterministic(
    odd_baskets,
):
    tanimoto_fit = segment_customers(odd_baskets)
    _, weights = collect_dense_profiles(tanimoto_fit.profiles)
    segments_df = least_squares.fit_least_squares_segments(odd_baskets)
    segments_pdf = segments_df.orderBy("customer_id").toPandas()
    tanimoto_pdf = tanimoto_fit.segments.orderBy("customer_id").toPandas()
    assert set(segments_pdf.segment_id) == {0, 1, 2, 3}
    distances = squared_distances(weights, segments_pdf.segment_id)
    np.testing.assert_allclose(segments_pdf.squared_distance, distances, atol=1e-9)
    assert distances.sum() <= squared_distances(weights, tanimoto_pdf.segment_id).sum()
    repartitioned_df = materialize_baskets(odd_baskets.repartition(5, "time_id"))
    assert_rows(
        least_squares.fit_least_squares_segments(repartitioned_df), rows(segments_df)
    )


def test_lloyd_converges_from_poor_initialization(spark):
    collinear_df = make_packed_vector_df(
        spark, {n: {1: n} for n in range(1, 601)}, "customer_id"
    ).coalesce(1)
    initial_state = FitState(
        Matrix.from_entries((n, 1, n + 1.0) for n in range(3)), "mean", keep_zero=True
    )
    (strict,), (loose,) = (
        least_squares.run_lloyd(collinear_df, [initial_state], tol)
        for tol in (1e-9, 0.01)
    )
    assert strict.settled and loose.settled and strict.passes > max(15, loose.passes)
    np.testing.assert_allclose(
        strict.centroids.weights.ravel(), [100, 300, 500], atol=2
    )


def test_recommender_handles_thousands_of_co_purchased_categories(spark):
    preferences = {n: dict.fromkeys(range(n % 2, 2500, 2), 0.5) for n in range(20)}
    vectors = preferences | {20: dict.fromkeys(range(2500), 0.5), 21: {1: 1, 3: 1}}
    profiles_df = make_packed_vector_df(spark, vectors, "customer_id")
    model, _ = recommendations.fit_recommenders(profiles_df)
    recommended = rows(
        model.recommend(profiles_df.where("customer_id = 21")), "category_id"
    )
    assert [category % 2 for (category,) in recommended] == [1] * 5


def test_recommendations_beat_popularity_baseline(baskets):
    recommendations_df, metrics = recommendations.recommend_and_evaluate(
        baskets, SECOND_HALF_START
    )
    holdout_df = baskets.where(col("the_date") >= SECOND_HALF_START)
    purchases = set(rows(holdout_df.select("customer_id", explode("items"))))
    assert metrics["model_hits"] == len(
        purchases & set(rows(recommendations_df, "customer_id", "category_id"))
    )
    assert metrics["model_hits"] > 1.05 * metrics["baseline_hits"]


def test_recommendations_exclude_past_purchases_and_fill_top_k(odd_baskets):
    purchases = defaultdict(set)
    recommended = defaultdict(list)
    train_df = odd_baskets.where(col("the_date") < SECOND_HALF_START)
    for customer, items in rows(train_df, "customer_id", "items"):
        purchases[customer].update(items)
    recommendations_df, _ = recommendations.recommend_and_evaluate(
        odd_baskets, SECOND_HALF_START
    )
    for row in recommendations_df.orderBy("rank").collect():
        recommended[row.customer_id].append(row)
    all_categories = set().union(*purchases.values())
    for customer, purchased in purchases.items():
        scores = [row.score for row in recommended[customer]]
        assert scores == sorted(scores, reverse=True)
        new_categories = {row.category_id for row in recommended[customer]} & (
            all_categories - purchased
        )
        assert (
            len(new_categories)
            == len(scores)
            == min(5, len(all_categories - purchased))
        )


def test_propensity_is_accurate_without_holdout_leakage(baskets):
    scores_df, metrics = propensity.predict_and_evaluate(
        baskets, TIER, LAST_QUARTER_START, QUARTER
    )
    holdout_df = baskets.where(col("the_date") >= LAST_QUARTER_START)
    holdout_trips = defaultdict(list)
    for customer, items in rows(holdout_df, "customer_id", "items"):
        holdout_trips[customer].append(set(items))
    scores_pdf = scores_df.toPandas()
    pairs = zip(scores_pdf.customer_id, scores_pdf["items"])
    labels = np.array(
        [
            any(set(items) <= trip for trip in holdout_trips[customer_id])
            for customer_id, items in pairs
        ]
    )
    auc = (scores_pdf.probability.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.001)
    squared_errors = (scores_pdf.probability - labels) ** 2
    assert metrics["mean_squared_error"] == pytest.approx(squared_errors.mean())
    assert auc >= 0.8
    assert metrics["mean_squared_error"] < metrics["baseline_squared_error"]
    train_df = baskets.where(col("the_date") < LAST_QUARTER_START)
    repartitioned_df = materialize_baskets(train_df.repartition(3), TIER, "the_date")
    train_only_scores_df, _ = propensity.predict_and_evaluate(
        repartitioned_df, TIER, LAST_QUARTER_START, QUARTER
    )
    assert_rows(train_only_scores_df, rows(scores_df))


def test_propensity_handles_missing_training_period(odd_baskets):
    recent_df = odd_baskets.where(col("the_date") >= date(2024, 8, 1))
    scores_df, _ = propensity.predict_and_evaluate(
        recent_df, TIER, LAST_QUARTER_START, QUARTER
    )
    min_probability, max_probability = scores_df.agg(
        F.min("probability"), F.max("probability")
    ).first()
    assert 0 < min_probability < max_probability < 1


def test_new_customer_classifier_is_accurate_and_matches_saved_model(baskets, tmp_path):
    segments_df = segment_customers(baskets).segments
    path = f"{tmp_path}/model"
    predictions_df, metrics = newcomers.train_and_evaluate_classifier(
        baskets, segments_df, SECOND_HALF_START, path
    )
    assert metrics["newcomers"] == predictions_df.count() >= 100
    assert metrics["accuracy"] >= 0.65
    first_baskets_df = baskets.groupBy("customer_id").agg(
        min_by("items", "the_date").alias("items")
    )
    reloaded_predictions_df = newcomers.predict_segments(
        PipelineModel.load(path), first_baskets_df
    )
    columns = ("customer_id", "predicted_segment")
    assert set(rows(predictions_df, *columns)) <= set(
        rows(reloaded_predictions_df, *columns)
    )


@pytest.mark.parametrize("extra_chance", [0.0, 0.2])
def test_uplift_recovers_known_effect_despite_confounding(spark, extra_chance):
    rng, monday = random.Random(17), date(2024, 1, 1)
    lines, promotions = [], []
    for store, week in np.ndindex(20, 30):
        # Offers favour stores and weeks with high baseline demand, which biases a naive comparison.
        base_rate, day = store / 80 + week / 120, monday + timedelta(weeks=week)
        on_offer = rng.random() < 2 * base_rate
        promotions += [(1, item, store, day, day, 10) for item in (1, 2) if on_offer]
        for customer in range(40):
            item = 1 if rng.random() < base_rate + extra_chance * on_offer else 9
            lines.append(("a", customer, store, day, [item], 3.0, 1.0))
    schema = (
        "segment string, customer_id bigint, store_id bigint, the_date date,"
        " categories array<bigint>, store_sales double, store_cost double"
    )
    sales_df = create_local_df(spark, lines, schema)
    offers_df = daily_offers(
        create_local_df(spark, promotions, to_ddl(TABLES["promotions"])), sales_df
    )
    bundle_df = create_local_df(
        spark, [("a", 1, [1, 2])], "segment string, rank int, items array<bigint>"
    )
    catalog_df = create_local_df(
        spark, [(1, [1]), (2, [2])], "product_id bigint, categories array<bigint>"
    )
    bundle_days_df = uplift.bundle_days(
        sales_df, bundle_df, catalog_df, offers_df, "segment"
    )
    mean_by_exposure = dict(
        rows(bundle_days_df.groupBy("exposure").agg(F.sum("lines") / F.sum("trips")))
    )
    assert mean_by_exposure[1.0] - mean_by_exposure[0.0] > extra_chance + 0.05
    estimate = uplift.estimate_promotion_uplift(bundle_days_df, "segment").first()
    assert estimate.extra_lines_per_trip == pytest.approx(extra_chance, abs=0.02)
    assert (
        abs(estimate.uplift_per_trip - 2 * extra_chance)
        < 3 * estimate.standard_error
        < 0.06
    )


def fit_dummy_variable_regression(
    trips: pd.DataFrame, weights: np.ndarray | float = 1.0
) -> float | None:
    """Return the exposure coefficient with store and week fixed effects, or None if unidentifiable."""
    dummies = [pd.get_dummies(trips[name]) for name in ("store_id", "week")]
    design = (np.column_stack([trips["exposure"], *dummies]).T * np.sqrt(weights)).T
    if np.linalg.matrix_rank(design) == np.linalg.matrix_rank(design[:, 1:]):
        return None
    return float(np.linalg.lstsq(design, trips["margin"] * np.sqrt(weights))[0][0])


@pytest.mark.parametrize(("effect", "noise"), [(0, 0), (1.5, 1)])
@pytest.mark.parametrize("old_stores_close", [False, True])
def test_uplift_matches_least_squares_on_unbalanced_panel(
    spark, effect, noise, old_stores_close
):
    rng, records = random.Random(5), []
    for store, day in np.ndindex(10, 280):
        is_new_store = store >= 5
        is_second_half = day >= 140
        trips = rng.randint(1, 50)
        if is_second_half == is_new_store or not (is_new_store or old_stores_close):
            exposure = rng.choice([0.25, 1]) * (rng.random() < day / 280)
            margin = (
                store
                + day // 7 / 4
                + effect * exposure
                + noise * rng.gauss(0, trips**-0.5)
            )
            records.append(
                (store, date(2024, 1, 1) + timedelta(day), trips, exposure, margin)
            )
    panel_pdf = pd.DataFrame(
        records, columns=["store_id", "the_date", "trips", "exposure", "margin"]
    )
    totals_pdf = panel_pdf.assign(
        segment="a", rank=1, lines=0, margin=panel_pdf["margin"] * panel_pdf["trips"]
    )
    collinear_pdf = totals_pdf.assign(rank=2, exposure=totals_pdf["store_id"] % 3 / 3)
    bundle_days_df = spark.createDataFrame(pd.concat([totals_pdf, collinear_pdf]))
    estimate, unidentifiable = (
        uplift.estimate_promotion_uplift(bundle_days_df, "segment")
        .orderBy("rank")
        .collect()
    )
    with_week_pdf = panel_pdf.assign(
        week=[day.isocalendar().week for day in panel_pdf["the_date"]]
    )
    expected = fit_dummy_variable_regression(
        with_week_pdf, panel_pdf["trips"].to_numpy()
    )
    assert estimate.uplift_per_trip == pytest.approx(expected, abs=1e-9)
    assert (
        abs(estimate.uplift_per_trip - effect)
        <= 3 * estimate.standard_error + 1e-9
        < 0.1
    )
    assert {unidentifiable[name] for name in ("uplift_per_trip", "extra_margin")} == {
        None
    }


@pytest.mark.parametrize("warehouse", ["small", "odd"])
def test_uplift_matches_trip_level_regression(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    columns, records = run_sql(warehouse_dir, predictions_sql.BUNDLE_TRIPS)
    expected = []
    for bundle_key, trips in pd.DataFrame(records, columns=columns).groupby(
        ["segment_id", "rank"]
    ):
        slope = fit_dummy_variable_regression(trips)
        exposure = trips["exposure"]
        extra_margin = None if slope is None else slope * float(exposure.sum())
        expected.append(
            (
                *map(int, (*bundle_key, len(trips), sum(exposure > 0))),
                slope,
                extra_margin,
            )
        )
    actual_df = predictions.promotion_uplift(spark, warehouse_dir)
    assert_rows(
        actual_df.where("trip_count > 0").drop("items", "standard_error"), expected
    )
    assert actual_df.where(
        "isnull(standard_error) <> isnull(uplift_per_trip)"
    ).isEmpty()


def test_demand_forecast_beats_baseline_without_holdout_leakage(spark, medium):
    retail = RetailWarehouse(spark, medium)
    lines_df = retail.dated(
        enrich_lines(retail.table("pickup_sales"), retail.catalog())
    )
    forecast_df = demand.forecast_demand(lines_df, retail.offers(), FORECAST_START)
    errors = demand.forecast_errors(forecast_df)
    assert errors["forecast_store_error"] < errors["baseline_store_error"]
    assert errors["forecast_chain_error"] <= 0.9 * errors["baseline_chain_error"]

    weekly_units = defaultdict(int)
    for store, day, items, units in rows(
        lines_df, "store_id", "the_date", "categories", "unit_sales"
    ):
        for item in items:
            weekly_units[store, item, (day - FORECAST_START).days // 7] += int(
                units or 0
            )
    expected = [
        (
            *series_key,
            FORECAST_START + timedelta(weeks=week),
            recent_units / 4,
            weekly_units[*series_key, week],
        )
        for series_key in {key[:2] for key in weekly_units if key[2] < 0}
        for recent_units in [
            sum(weekly_units[*series_key, week] for week in range(-4, 0))
        ]
        for week in range(4)
    ]
    assert_rows(forecast_df.drop("forecast_units"), expected)
    assert forecast_df.agg(F.min("forecast_units")).first()[0] >= 0
    train_df = lines_df.where(col("the_date") < FORECAST_START)
    train_only_forecast_df = demand.forecast_demand(
        train_df, retail.offers(), FORECAST_START
    )
    assert_rows(
        train_only_forecast_df.drop("actual_units"),
        rows(forecast_df.drop("actual_units")),
    )


def test_customer_value_forecast_beats_baseline_without_holdout_leakage(spark, medium):
    retail = RetailWarehouse(spark, medium)
    baskets_df = materialize_baskets(
        retail.dated(retail.baskets()), "the_date", "margin"
    )
    forecast_df = predictions.customer_value_forecast(spark, medium)
    errors = customer_value.forecast_errors(forecast_df)
    assert errors["forecast_baskets_error"] < 0.85 * errors["baseline_baskets_error"]
    assert errors["forecast_margin_error"] < 0.95 * errors["baseline_margin_error"]

    train = defaultdict(list)
    holdout = defaultdict(list)
    for customer, day, margin in rows(baskets_df, "customer_id", "the_date", "margin"):
        (train if day < LAST_QUARTER_START else holdout)[customer].append(margin)
    expected = [
        (
            customer_id,
            len(margins) / 3,
            float(sum(margins)) / 3,
            len(holdout[customer_id]),
            sum(holdout[customer_id], Decimal()),
        )
        for customer_id, margins in train.items()
    ]
    assert_rows(forecast_df.drop("forecast_baskets", "forecast_margin"), expected)
    train_df = baskets_df.where(col("the_date") < LAST_QUARTER_START)
    train_only_forecast_df = customer_value.forecast_customer_value(
        train_df, LAST_QUARTER_START, QUARTER, 3
    )
    assert_rows(
        train_only_forecast_df.select(train_only_forecast_df.columns[:3]),
        rows(forecast_df, *train_only_forecast_df.columns[:3]),
    )


def test_trip_model_recovers_simulation_parameters(spark):
    rng = np.random.default_rng(1)
    customers = []
    holdout_trips = 0
    for tenure in rng.integers(30, 300, 8000).tolist():
        trip_rate, churn_rate = rng.gamma([2.0, 0.3], 1 / 50)
        trip_days = np.cumsum(rng.exponential(1 / trip_rate, 400))
        trip_days = trip_days[trip_days * churn_rate < rng.exponential()]
        observed_days = np.append(0, trip_days[trip_days < tenure])
        customers.append(
            (len(observed_days), tenure, round(tenure - observed_days[-1]))
        )
        holdout_trips += np.count_nonzero(
            (tenure <= trip_days) & (trip_days < tenure + 90)
        )
    customers_df = create_local_df(
        spark, customers, "trips bigint, first int, last int"
    )
    model = customer_value.fit_trip_model(customers_df)
    assert model == pytest.approx((2.0, 0.3, 50), rel=0.25)
    predicted_trips = customers_df.agg(
        F.sum(customer_value.expected_trips(model, 90))
    ).first()[0]
    assert predicted_trips == pytest.approx(holdout_trips, rel=0.1)
