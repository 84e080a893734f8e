"""Forecast weekly demand per store and category, given the planned offers.

Products with the same list of categories form a *range*. An offer lifts every range that has its
category, and through those ranges its ancestor and descendant categories. A range's daily units in
a store are modeled as::

    range level * store share * (1 + range response * discount)

The response compares days with and without an offer within the same month, and is shrunk toward
related ranges when data is sparse. The level is a recency-weighted mean adjusted for past offers,
so it tracks demand drift. Sales are first aggregated by range, store and day, so later stages don't
grow with sales volume.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from basketweave.functions import money
from basketweave.operators.offers import STORE_DAY
from basketweave.runtime.scratch import (
    keeps_only_result,
    materialize,
    materialize_or_inline,
)

# Prior strengths: the number of units at which an estimate and its prior have equal weight.
_RESPONSE_PRIOR, _SHARE_PRIOR = 30.0, 400.0


@keeps_only_result
def forecast_demand(
    lines: DataFrame,
    offers: DataFrame,
    start: date,
    weeks: int = 4,
    half_life_days: float = 35.0,
) -> DataFrame:
    """Forecast weekly units from ``start`` for each store and category with earlier sales.

    Args:
        lines: Dated sales lines with categories. Those from ``start`` on are used only as actuals.
        offers: The ``daily_offers``, past and planned.

    Returns:
        store_id, category_id and week_start with ``forecast_units``; ``baseline_units``, the mean
        of the last four weeks; and ``actual_units``.
    """
    age = datediff(lit(start), "the_date")
    week = date_add(lit(start), (7 * floor(-age / 7)).cast("int")).alias("week_start")
    daily_units = lines.groupBy("categories", *STORE_DAY).agg(
        F.sum(money.quantity()).alias("units")
    )
    daily_units = materialize(daily_units, "daily-units")
    history = daily_units.filter(age > 0)
    history_days = history.agg(F.max(age)).first()[0] or 1
    shares = _store_shares(history)
    range_offers = materialize(
        _expand_offers(history, offers.filter(age <= history_days), shares), "offered"
    )
    ranges = _fit_ranges(
        history, range_offers.filter(age > 0), age, history_days, half_life_days
    )

    category = explode("categories").alias("category_id")
    key_cols = ["store_id", "category_id"]
    range_categories = ranges.select(category, "level")
    levels = range_categories.groupBy("category_id").agg(F.sum("level").alias("level"))
    uplift = (
        range_offers.filter(age <= 0)
        .join(ranges, "categories")
        .select(
            "store_id",
            category,
            week,
            F.expr("level * response * discount").alias("extra"),
        )
        .groupBy(*key_cols, "week_start")
        .agg(F.sum("extra").alias("extra"))
    )
    by_category = daily_units.select(*STORE_DAY, "units", category)
    actuals = (
        by_category.filter(age <= 0)
        .groupBy(*key_cols, week)
        .agg(F.sum("units").alias("actual"))
    )
    smoothed_units = greatest("units", lit(0)) + _SHARE_PRIOR * col("share")
    week_starts = lit([start + timedelta(weeks=offset) for offset in range(weeks)])
    forecast = col("share") * (7 * col("level") + zeroifnull("extra"))
    return (
        by_category.filter(age > 0)
        .groupBy(key_cols)
        .agg(
            F.sum("units").alias("units"),
            F.sum(when(age <= 28, col("units"))).alias("recent"),
        )
        .join(shares, "store_id")
        .withColumn(
            "share",
            smoothed_units
            / F.sum(smoothed_units).over(Window.partitionBy("category_id")),
        )
        .join(levels, "category_id")
        .withColumn("week_start", explode(week_starts))
        .join(uplift, [*key_cols, "week_start"], "left")
        .join(actuals, [*key_cols, "week_start"], "left")
        .select(
            *key_cols,
            "week_start",
            forecast.alias("forecast_units"),
            (zeroifnull("recent") / 4).alias("baseline_units"),
            zeroifnull("actual").alias("actual_units"),
        )
    )


def forecast_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the sum of squared errors of the forecast and baseline, at store and chain level."""
    unit_sums = [
        F.sum(name).alias(name)
        for name in ("forecast_units", "baseline_units", "actual_units")
    ]
    by_level = {
        "store": forecast,
        "chain": forecast.groupBy("category_id", "week_start").agg(*unit_sums),
    }
    errors = {}
    for level, df in by_level.items():
        squared_errors = {
            f"{name}_{level}_error": F.pow(
                col(f"{name}_units") - col("actual_units"), 2
            )
            for name in ("forecast", "baseline")
        }
        totals = df.agg(
            *(F.sum(error).alias(name) for name, error in squared_errors.items())
        )
        errors |= totals.fillna(0).first().asDict()
    return errors


def _store_shares(history: DataFrame) -> DataFrame:
    sizes = history.groupBy("store_id").agg((F.sum(F.abs("units")) + 1).alias("size"))
    sizes = materialize_or_inline(sizes, "store-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 1
    return sizes.select("store_id", (col("size") / total).alias("share"))


def _expand_offers(
    history: DataFrame, offers: DataFrame, shares: DataFrame
) -> DataFrame:
    """Return one row per range, store and day on offer, with ``discount`` and store ``share``."""
    range_categories = (
        history.select("categories").distinct().withColumn("key", explode("categories"))
    )
    return (
        offers.select(*STORE_DAY, explode("offers"))
        .join(range_categories, "key")
        .groupBy("categories", *STORE_DAY)
        .agg((F.max("value.discount_pct") / 100).alias("discount"))
        .filter("discount > 0")
        .join(shares, "store_id")
    )


def _shrink_to_prior(numerator: Column, denominator: Column, prior: Column) -> Column:
    return (numerator + _RESPONSE_PRIOR * prior) / (denominator + _RESPONSE_PRIOR)


def _fit_ranges(
    history: DataFrame,
    range_offers: DataFrame,
    age: Column,
    history_days: int,
    half_life_days: float,
) -> DataFrame:
    """Estimate each range's ``level`` (chain-wide daily units without offers) and ``response``."""
    decay = 0.5 ** (1 / half_life_days)
    weight = F.pow(decay, age - 1)
    month = floor((age - 1) / 28)
    weighted_discount = col("share") * col("discount")
    measures = {
        "with_offer": when(col("discount") > 0, col("units")),
        "without": when(isnull("discount"), col("units")),
        "reach": col("share"),
        "dose": weighted_discount,
        "faded_units": weight * col("units"),
        "faded_dose": weight * weighted_discount,
    }
    # Mantel-Haenszel ratio: incremental units ("gain") over discount-weighted base units ("draw").
    month_days = least(lit(28), history_days - 28 * col("month"))
    non_offer_days = month_days - col("reach")
    incremental_units = (
        col("with_offer") * non_offer_days - col("without") * col("reach")
    ) / month_days
    range_stats = materialize_or_inline(
        history.join(range_offers, ["categories", *STORE_DAY], "full")
        .groupBy("categories", month.alias("month"))
        .agg(*(zeroifnull(F.sum(expr)).alias(name) for name, expr in measures.items()))
        .groupBy("categories")
        .agg(
            F.sum(incremental_units).alias("gain"),
            greatest(F.sum(col("without") * col("dose") / month_days), lit(0)).alias(
                "draw"
            ),
            greatest(F.sum("faded_units"), lit(0)).alias("faded_units"),
            F.sum("faded_dose").alias("faded_dose"),
        ),
        "range-evidence",
    )
    global_response = (
        range_stats.agg(F.sum("gain") / (F.sum("draw") + 1)).first()[0] or 0.0
    )
    range_categories = range_stats.withColumn("category_id", explode("categories"))
    category_window = Window.partitionBy("category_id")
    category_totals = {
        name: F.sum(name).over(category_window) for name in ("gain", "draw")
    }
    category_response = _shrink_to_prior(
        category_totals["gain"], category_totals["draw"], lit(global_response)
    )
    response = _shrink_to_prior(col("gain"), col("draw"), col("related"))
    exposure = (1 - decay**history_days) / (1 - decay) + col("response") * col(
        "faded_dose"
    )
    return materialize_or_inline(
        range_categories.withColumns(
            {"related": category_response, "kin_draw": category_totals["draw"]}
        )
        .groupBy(range_stats.columns)
        .agg(F.max(struct("kin_draw", "related"))["related"].alias("related"))
        .withColumn("response", greatest(response, lit(0)))
        .select(
            "categories", "response", (col("faded_units") / exposure).alias("level")
        ),
        "ranges",
    )
