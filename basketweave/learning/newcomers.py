"""Predict a new customer's segment from their first basket alone.

A multinomial naive Bayes model learns the category distribution of each segment's baskets.
"""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit, min_by, struct

from basketweave.operators.counting import item_counts
from basketweave.operators.joins import spread_join
from basketweave.runtime.scratch import materialize
from basketweave.runtime.sizing import collect_bounded, repartition_by_keys


def _with_tokens(baskets: DataFrame) -> DataFrame:
    return baskets.withColumn("tokens", col("items").cast("array<string>"))


def fit_basket_classifier(baskets: DataFrame) -> PipelineModel | None:
    """Fit a model that predicts segment_id from basket items. Return ``None`` for empty input."""
    counts = collect_bounded(item_counts(baskets, "segment_id"), "the category counts")
    if not counts:
        return None
    segments = [str(segment) for segment in sorted({row.segment_id for row in counts})]
    # The empty token keeps the vocabulary valid when no basket has a category.
    vocabulary = sorted(
        {str(row.category_id) for row in counts if row.category_id is not None}
    ) or [""]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "tokens", "features")
    label = array_position(lit(segments), col("segment_id").cast("string")) - 1
    examples = vectorizer.transform(_with_tokens(baskets)).select(
        "features", label.alias("label")
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_segment", labels=segments
    )
    return PipelineModel([vectorizer, NaiveBayes().fit(examples), decoder])


def predict_segments(model: PipelineModel, baskets: DataFrame) -> DataFrame:
    """Add a ``predicted_segment`` column to the baskets."""
    predictions = model.transform(_with_tokens(baskets))
    return predictions.select(*baskets.columns, col("predicted_segment").cast("int"))


def train_and_evaluate_classifier(
    baskets: DataFrame, segments: DataFrame, split_date: date, model_path: str
) -> tuple[DataFrame, dict[str, float | None]]:
    """Train on existing customers, save the model, and evaluate it on new customers.

    Args:
        baskets: Baskets with a nullable ``the_date`` column.
        split_date: Customers whose first dated basket is on or after this date count as new.
        model_path: A new path for the model; load it with ``PipelineModel.load``.
    """
    first_basket = min_by("items", struct("the_date", "time_id")).alias("items")
    customers = materialize(
        repartition_by_keys(baskets.filter(col("the_date").isNotNull()), "customer_id")
        .groupBy("customer_id")
        .agg((F.min("the_date") >= split_date).alias("is_new"), first_basket)
        .transform(
            spread_join, segments.select("customer_id", "segment_id"), "customer_id"
        ),
        "first-baskets",
    )
    existing_customers = customers.filter(~col("is_new")).select(
        "customer_id", "segment_id"
    )
    model = fit_basket_classifier(
        spread_join(baskets, existing_customers, "customer_id")
    )
    new_customers = customers.filter("is_new").withColumnRenamed(
        "segment_id", "true_segment"
    )
    if model is None:
        predictions = new_customers.withColumn(
            "predicted_segment", lit(None).cast("int")
        ).filter("false")
    else:
        model.save(model_path)
        predictions = predict_segments(model, new_customers)
    is_correct = (col("predicted_segment") == col("true_segment")).cast("double")
    metrics = predictions.agg(
        count("*").alias("newcomers"), avg(is_correct).alias("accuracy")
    ).first()
    return (
        predictions.select("customer_id", "predicted_segment", "true_segment"),
        metrics.asDict(),
    )
