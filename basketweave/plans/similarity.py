"""Similarity analyses for customers, stores and products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketweave.operators import campaigns, neighbours, partners, segmentation, vectors
from basketweave.operators.baskets import customer_profiles
from basketweave.operators.joins import spread_join
from basketweave.plans.inputs import HOME_STORE, RetailWarehouse, materialize_baskets
from basketweave.runtime.scratch import keeps_only_result, materialize


def _join_store_customers(warehouse: RetailWarehouse, profiles: DataFrame) -> DataFrame:
    return spread_join(
        profiles, warehouse.table("shoppers").dropna(subset=HOME_STORE), "customer_id"
    )


def store_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summed, mean and max-normalized customer category weights per home store."""
    warehouse = RetailWarehouse(spark, data_dir)
    weight_sum = col("weight_sum")
    return (
        segmentation.group_sums(
            _join_store_customers(warehouse, warehouse.profiles()), HOME_STORE
        )
        .dropna(subset="category_id")
        .select(
            HOME_STORE,
            "category_id",
            "member_count",
            weight_sum,
            (weight_sum / col("member_count")).alias("mean_weight"),
            (weight_sum / col("largest_sum")).alias("peak_weight"),
        )
    )


@keeps_only_result
def customer_store_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three stores by similarity to the store's mean profile."""
    warehouse = RetailWarehouse(spark, data_dir)
    profiles = materialize(warehouse.profiles(), "profiles")
    centroids = segmentation.update_centroids(
        _join_store_customers(warehouse, profiles), HOME_STORE, "mean"
    )
    store_vectors = vectors.pack_vectors(centroids, [HOME_STORE]).withColumnRenamed(
        HOME_STORE, "target_id"
    )
    matches = vectors.tanimoto_join(profiles, store_vectors, ["customer_id"], top=3)
    return matches.withColumnRenamed("target_id", "store_id")


@keeps_only_result
def lookalike_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer outside the top 100 by margin to the most similar top-100 customer."""
    baskets = materialize_baskets(RetailWarehouse(spark, data_dir).baskets(), "margin")
    profiles = materialize(customer_profiles(baskets), "profiles")
    return campaigns.lookalike_audience(baskets, profiles)


@keeps_only_result
def approx_similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours per customer without an all-pairs comparison."""
    return neighbours.approx_similar_customers(
        RetailWarehouse(spark, data_dir).profiles()
    )


def product_audience_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the exact top five products by audience similarity."""
    return partners.audience_similarity(
        RetailWarehouse(spark, data_dir).table("sales_fact")
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the exact top five co-purchased products by all-confidence."""
    return partners.pair_affinity(RetailWarehouse(spark, data_dir).table("sales_fact"))


@keeps_only_result
def approx_heavy_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with at least 0.1% basket support. The reported estimates are exact."""
    return partners.frequent_product_pairs(
        RetailWarehouse(spark, data_dir).table("sales_fact")
    )
