"""Recommend categories that a customer hasn't bought yet but similar customers have.

The model is the closed-form item-to-item regression of Steck (WWW 2019): each category is predicted
from all others by ridge regression. Under strong regularization only the leading eigenvectors of
the co-purchase matrix matter. Spark finds them in a few scans by subspace iteration, so the matrix
is never materialized, and the model stores a fixed number of values per category.
"""

from datetime import date
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from basketweave.kernels.dense import Matrix
from basketweave.kernels.similarity import co_purchase_products, top_unbought
from basketweave.operators.baskets import customer_profiles
from basketweave.operators.vectors import select_vector_columns
from basketweave.runtime.scratch import materialize

# Popularity only breaks ties where the regression has no signal, such as for an empty profile.
_POPULARITY_WEIGHT = 1e-6


class Recommender(NamedTuple):
    """Low-rank model that scores each category as ``profile . tastes . loadings + base``."""

    tastes: Matrix
    loadings: np.ndarray
    base: np.ndarray

    def recommend(self, profiles: DataFrame, top: int = 5) -> DataFrame:
        """Return rank, category_id and score for each customer's ``top`` unpurchased categories."""
        return select_vector_columns(profiles, ["customer_id"]).mapInArrow(
            partial(top_unbought, **self._asdict(), keep=["customer_id"], top=top),
            "customer_id bigint, rank int, category_id bigint, score double",
        )


def _multiply_by_co_purchases(profiles: DataFrame, basis: Matrix) -> np.ndarray:
    partial_products = profiles.select("items").mapInArrow(
        partial(co_purchase_products, basis=basis), "cell bigint, value double"
    )
    sums = partial_products.groupBy("cell").sum("value").toArrow()
    product = np.zeros(basis.weights.size)
    product[sums[0].to_numpy()] = sums[1].to_numpy()
    return product.reshape(basis.weights.shape)


def fit_recommenders(
    profiles: DataFrame,
    shrinkage: float = 1.5,
    num_factors: int = 64,
    num_iterations: int = 3,
    seed: int = 42,
) -> tuple[Recommender, Recommender]:
    """Fit the regression model and a popularity baseline that ranks categories by buyer count.

    Args:
        shrinkage: The ridge penalty per customer. A weak penalty mostly relearns the taxonomy.
        num_factors: The number of eigenvectors to keep.
    """
    buyer_counts = (
        profiles.select(explode("items").alias("item"))
        .groupBy("item")
        .count()
        .toArrow()
    )
    categories, counts = (column.to_numpy() for column in buyer_counts.sort_by("item"))
    num_customers = max(1, profiles.count())
    rank = min(num_factors, len(categories))
    product = np.random.default_rng(seed).normal(size=(rank, len(categories)))
    for _ in range(num_iterations):
        basis = Matrix(np.arange(rank), categories, np.linalg.qr(product.T)[0].T)
        product = _multiply_by_co_purchases(profiles, basis) / num_customers
    eigenvalues, rotation = np.linalg.eigh(product @ basis.weights.T)
    eigenvectors = basis._replace(weights=rotation.T @ basis.weights)
    shrunk_weights = (
        eigenvectors.weights * (eigenvalues / (eigenvalues + shrinkage))[:, None]
    )
    # Apply the zero-diagonal constraint so that no category predicts itself.
    loadings = shrunk_weights / (
        1 - (shrunk_weights * eigenvectors.weights).sum(axis=0)
    )
    return (
        Recommender(
            eigenvectors, loadings, counts / num_customers * _POPULARITY_WEIGHT
        ),
        Recommender(eigenvectors, np.zeros_like(loadings), counts / num_customers),
    )


def count_hits(
    recommendations: dict[str, DataFrame], holdout_baskets: DataFrame
) -> dict[str, int]:
    """Count how many recommendations in each named list were purchased in the holdout baskets."""
    join_keys = ["customer_id", "category_id"]
    labeled = [
        df.select(*join_keys, lit(name).alias("list"))
        for name, df in recommendations.items()
    ]
    purchases = holdout_baskets.select(
        "customer_id", explode("items").alias("category_id")
    ).distinct()
    hits = (
        reduce(DataFrame.union, labeled)
        .join(purchases, join_keys)
        .groupBy("list")
        .count()
    )
    return dict.fromkeys(recommendations, 0) | dict(hits.collect())


def recommend_and_evaluate(
    dated_baskets: DataFrame, split_date: date, top: int = 5
) -> tuple[DataFrame, dict[str, int]]:
    """Recommend from baskets before ``split_date``; count model and baseline hits on the rest."""
    is_history = col("the_date") < split_date
    profiles = materialize(
        customer_profiles(dated_baskets.filter(is_history)), "profiles"
    )
    model_recs, baseline_recs = (
        model.recommend(profiles, top) for model in fit_recommenders(profiles)
    )
    recommendations = {"model_hits": model_recs, "baseline_hits": baseline_recs}
    return model_recs, count_hits(recommendations, dated_baskets.filter(~is_history))
