"""Forecast each customer's trip count and margin over the coming months.

Trips follow the Pareto/NBD model (Schmittlein, Morrison and Colombo, "Counting Your Customers",
1987): each customer visits at a constant rate until an unobserved churn time. Trip and churn rates
are gamma distributed across customers, here with a shared scale, which gives closed forms. New
customers are thus not penalized for the months before their first trip, and lapsed regulars are
treated as churned. Margin per trip is shrunk toward the chain-wide mean, more so with fewer trips.
"""

import math
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expm1,
    lit,
    log,
    log1p,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from basketweave.functions import money
from basketweave.runtime.scratch import keeps_only_result, materialize

# Each grid search pass scales the parameters by these powers of a progressively smaller step.
_POWERS = range(-2, 3)
_STEPS = (6.0, 2.4, 1.5, 1.2)


class TripModel(NamedTuple):
    """Gamma shape parameters for the trip and churn rates, and their shared scale in days."""

    trips: float | Column
    leaving: float | Column
    days: float | Column


@keeps_only_result
def forecast_customer_value(
    baskets: DataFrame, start: date, horizon: timedelta, past_periods: float
) -> DataFrame:
    """Forecast baskets and margin from ``start`` for each customer with an earlier dated basket.

    Args:
        baskets: Dated baskets with their margin. Those from ``start`` on are used only as actuals.
        past_periods: Length of the history in forecast periods. The baseline is the period mean.

    Returns:
        customer_id with the ``forecast_``, ``baseline_`` and ``actual_`` number of ``baskets``, and
        the same three columns for ``margin``.
    """
    customers = materialize(
        _build_customer_histories(baskets, start, horizon), "customer-histories"
    )
    forecast_trips = expected_trips(fit_trip_model(customers), horizon.days)
    return customers.select(
        "customer_id",
        forecast_trips.alias("forecast_baskets"),
        (forecast_trips * _margin_per_trip(customers)).alias("forecast_margin"),
        (col("trips") / past_periods).alias("baseline_baskets"),
        (col("earned") / past_periods).alias("baseline_margin"),
        "actual_baskets",
        "actual_margin",
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors of the forecast and baseline, for baskets and margin."""

    def sum_squared_error(source: str, metric: str) -> Column:
        residual = col(f"{source}_{metric}") - col(f"actual_{metric}")
        return zeroifnull(F.sum(residual * residual)).alias(f"{source}_{metric}_error")

    pairs = product(("forecast", "baseline"), ("baskets", "margin"))
    return forecast.agg(*(sum_squared_error(*pair) for pair in pairs)).first().asDict()


def fit_trip_model(customers: DataFrame) -> TripModel:
    """Fit the model by maximum likelihood, using coarse-to-fine grid search with one scan per grid.

    Args:
        customers: Per-customer number of ``trips``, and days since the ``first`` and ``last`` trip.
    """
    patterns = materialize(
        customers.groupBy("trips", "first", "last").count(), "trip-patterns"
    )
    trip_histogram = patterns.groupBy("trips").agg(F.sum("count")).collect()
    best = TripModel(trips=1.0, leaving=0.05, days=30.0)
    for step in _STEPS:
        grid = patterns
        for name, value in best._asdict().items():
            values = lit([value * step**power for power in _POWERS])
            grid = grid.withColumn(f"trial_{name}", explode(values))
        trial = TripModel(*map(col, grid.columns[-len(best) :]))
        sums = (
            grid.groupBy(*trial)
            .agg(F.sum(col("count") * _timing_log_likelihood(trial)))
            .collect()
        )
        scores = {
            TripModel(*model): timing_ll
            + _count_log_likelihood(model[0], trip_histogram)
            for *model, timing_ll in sums
        }
        best = max(
            sorted(scores), key=lambda model: round(scores[model], 6), default=best
        )
    return best


def expected_trips(model: TripModel, days: int) -> Column:
    """Return expected trips in the next ``days`` days: P(active) times expected trips if active."""
    active, churned = _active_and_churned_likelihoods(model)
    log_span = log1p(days / (model.days + col("first")))
    decay = model.leaving - 1
    active_time = -expm1(-decay * log_span) / decay if decay else log_span
    return active / (active + churned) * (model.trips + col("trips") - 1) * active_time


def _count_log_likelihood(shape: float, trip_histogram: list[tuple[int, int]]) -> float:
    """Return the log-likelihood term that depends only on trip counts."""
    terms = (
        n * (math.lgamma(shape + x - 1) - math.lgamma(shape)) for x, n in trip_histogram
    )
    return math.fsum(terms)


def _timing_log_likelihood(model: TripModel) -> Column:
    """Return the remaining, timing-dependent terms of a customer's log-likelihood."""
    until_last = _likelihood_exponent(model) * log(
        model.days + col("first") - col("last")
    )
    since_last = log(sum(_active_and_churned_likelihoods(model)))
    return (model.trips + model.leaving) * log(model.days) - until_last + since_last


def _likelihood_exponent(model: TripModel) -> Column:
    return col("trips") - 1 + model.trips + model.leaving


def _active_and_churned_likelihoods(model: TripModel) -> tuple[Column, Column]:
    """Return the likelihoods of no trip since the last one, for the active and churned cases."""
    posterior_scale = model.days + col("first")
    active = F.pow(
        (posterior_scale - col("last")) / posterior_scale, _likelihood_exponent(model)
    )
    return active, model.leaving / _likelihood_exponent(model) * (1 - active)


def _build_customer_histories(
    baskets: DataFrame, start: date, horizon: timedelta
) -> DataFrame:
    age = datediff(lit(start), "the_date")
    margin = col("margin")
    is_history = age > 0
    in_horizon = age.between(1 - horizon.days, 0)
    customers = baskets.groupBy("customer_id").agg(
        count_if(is_history).alias("trips"),
        F.max(age).alias("first"),
        F.min(when(is_history, age)).alias("last"),
        money.total(when(is_history, margin)).cast("double").alias("earned"),
        var_pop(when(is_history, margin)).alias("variance"),
        count_if(in_horizon).alias("actual_baskets"),
        money.total(when(in_horizon, margin)).alias("actual_margin"),
    )
    return customers.filter("trips > 0")


def _margin_per_trip(customers: DataFrame) -> Column:
    """Shrink each customer's mean margin toward the global mean by Bühlmann-Straub credibility."""
    trips = col("trips").cast("double")
    margin = col("earned")
    terms = (
        trips,
        trips * trips,
        margin,
        margin * margin / trips,
        trips * col("variance"),
    )
    num_customers, total_trips, trips_ss, total_margin, explained_ss, residual_ss = (
        customers.agg(count("*"), *map(F.sum, terms)).first()
    )
    if num_customers < 2:
        return margin / trips
    mean = total_margin / total_trips
    within_var = residual_ss / max(total_trips - num_customers, 1)
    between_var = max(
        explained_ss - total_margin * mean - (num_customers - 1) * within_var, 0
    ) / (total_trips - trips_ss / total_trips)
    credibility = zeroifnull(
        try_divide(trips * between_var, trips * between_var + within_var)
    )
    return mean + credibility * (margin / trips - mean)
