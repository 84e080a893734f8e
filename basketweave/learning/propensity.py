"""Predict each customer's probability of buying each of their segment's bundles in the next period.

A logistic regression is trained on the last period's outcomes with features from the preceding
history, and is then applied to the full history. The features are visit frequency, the share of
visits that contain the bundle, and recency.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    expm1,
    lit,
    log,
)

from basketweave.operators.bundles import match_bundles, top_bundles
from basketweave.operators.joins import lookup_join
from basketweave.runtime.scratch import materialize
from basketweave.settings import BundleSettings

_FEATURES = ["log_share", "log_visit_rate", "log_absence"]
# Pseudocounts that smooth the bundle share and visit rate of customers with a short history.
_PRIOR_BASKETS = 8
_PRIOR_VISITS = 2
_PRIOR_DAYS = 90


def _build_examples(
    baskets: DataFrame, bundles: DataFrame, by: str, as_of: date, horizon: timedelta
) -> DataFrame:
    """Build one row per known customer and bundle, with pre-``as_of`` features and the outcome."""
    is_history = col("the_date") < as_of
    age = datediff(lit(as_of), "the_date")
    visits = (
        baskets.filter(is_history)
        .groupBy("customer_id", by)
        .agg(
            count("*").alias("visits"),
            F.max(age).alias("tenure"),
            F.min(age).alias("absence"),
        )
    )
    purchases = (
        match_bundles(
            baskets.filter(col("the_date") < as_of + horizon), bundles, by, scope="own"
        )
        .groupBy("customer_id", "rank")
        .agg(
            count_if(is_history).alias("held"),
            count_if(~is_history).alias("held_later"),
        )
    )
    share = (col("held") + col("support") * _PRIOR_BASKETS) / (
        col("visits") + _PRIOR_BASKETS
    )
    visit_rate = (col("visits") + _PRIOR_VISITS) / (col("tenure") + _PRIOR_DAYS)
    features = [log(value) for value in (share, visit_rate, col("absence"))]
    examples = (
        lookup_join(visits, bundles, by)
        .join(purchases, ["customer_id", "rank"], "left")
        .fillna(0, ["held", "held_later"])
        .withColumns(dict(zip(_FEATURES, features)))
        .withColumn("outcome", (col("held_later") > 0).cast("double"))
        .select("customer_id", "rank", by, "items", *_FEATURES, "outcome")
    )
    return materialize(examples, "cases")


def _fit_probability(training: DataFrame, horizon: timedelta) -> Column:
    """Fit the model and return its predicted probability as an expression over the features."""
    min_label, max_label = training.agg(F.min("outcome"), F.max("outcome")).first()
    if min_label == max_label:
        # Without both classes to train on, fall back to the historical purchase rate.
        return -expm1(-exp(col("log_share") + col("log_visit_rate")) * horizon.days)
    examples = training.select(
        array_to_vector(array(_FEATURES)).alias("features"), "outcome"
    )
    model = LogisticRegression(labelCol="outcome", regParam=1e-4).fit(examples)
    # Round away floating-point noise caused by the order in which tasks sum their gradients.
    intercept, *coefs = (
        round(value, 6) for value in (model.intercept, *model.coefficients)
    )
    logit = sum(
        (col(name) * coef for name, coef in zip(_FEATURES, coefs)), lit(intercept)
    )
    return 1 / (1 + exp(-logit))


def _quality(scored: DataFrame, by: str) -> dict[str, float | None]:
    """Return ROC AUC, MSE, and the MSE of a baseline that predicts each bundle's observed rate."""
    row_count = count("*")
    positive_rate = avg("outcome")
    errors = (
        scored.groupBy(by, "rank")
        .agg(
            row_count.alias("rows"),
            F.sum((col("probability") - col("outcome")) ** 2).alias("model"),
            (row_count * positive_rate * (1 - positive_rate)).alias("baseline"),
        )
        .agg(
            (F.sum("model") / F.sum("rows")).alias("mean_squared_error"),
            (F.sum("baseline") / F.sum("rows")).alias("baseline_squared_error"),
        )
        .first()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="outcome"
    )
    auc = evaluator.evaluate(scored) if errors.baseline_squared_error else None
    return {"area_under_roc": auc, **errors.asDict()}


def predict_and_evaluate(
    dated_baskets: DataFrame,
    by: str,
    as_of: date,
    horizon: timedelta,
    settings: BundleSettings = BundleSettings(),
) -> tuple[DataFrame, dict[str, float | None]]:
    """Predict purchases over the ``horizon`` starting at ``as_of``, and evaluate against actuals.

    Bundles, features and model all come from baskets before ``as_of``. Later baskets are used only
    for the evaluation metrics.
    """
    history = dated_baskets.filter(col("the_date") < as_of)
    basket_counts = history.groupBy(by).agg(count("*").alias("basket_count"))
    support = (col("freq") / col("basket_count")).alias("support")
    ranked = top_bundles(history, by, settings).join(basket_counts, by)
    bundles = materialize(ranked.select(by, "rank", "items", support), "bundles")
    probability = _fit_probability(
        _build_examples(history, bundles, by, as_of - horizon, horizon), horizon
    )
    test_examples = _build_examples(dated_baskets, bundles, by, as_of, horizon)
    scored = test_examples.withColumn("probability", probability)
    return scored.select("customer_id", "rank", by, "items", "probability"), _quality(
        scored, by
    )
