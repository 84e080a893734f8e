"""Sales lines, baskets and customer profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from basketweave.functions.itemsets import format_ids
from basketweave.operators import baskets, vectors
from basketweave.plans.inputs import RetailWarehouse
from basketweave.runtime.scratch import keeps_only_result, materialize
from basketweave.sources.schemas import PRICES

_LINE_COLUMNS = ["product_id", "time_id", "customer_id", "quantity"]


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cardholder sales lines, with units truncated to integer quantities."""
    return baskets.sales_lines(
        RetailWarehouse(spark, data_dir).table("sales_fact")
    ).select(_LINE_COLUMNS)


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich basket lines with categories and prices from the price list."""
    return (
        RetailWarehouse(spark, data_dir)
        .lines()
        .select(*_LINE_COLUMNS, format_ids("categories"), *PRICES)
    )


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sales lines into baskets of products and quantities, including unlisted products."""
    return baskets.build_baskets(sales_lines(spark, data_dir))


def basket_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units by basket and category."""
    return baskets.basket_quantities(RetailWarehouse(spark, data_dir).lines())


def basket_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each basket as a binary category vector."""
    return baskets.basket_presence(basket_category_units(spark, data_dir))


def basket_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basket's gross margin at catalog prices."""
    return baskets.basket_margin(RetailWarehouse(spark, data_dir).lines())


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each customer's baskets that contain each category."""
    return baskets.explode_profiles(RetailWarehouse(spark, data_dir).profiles())


def sum_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units purchased by customer and category, as ``weight``."""
    units = basket_category_units(spark, data_dir).withColumnRenamed("units", "weight")
    return vectors.sum_vectors(units, ["customer_id"])


@keeps_only_result
def scale_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average units per basket by customer and category, as ``weight``."""
    lines = materialize(
        RetailWarehouse(spark, data_dir)
        .lines()
        .select(*_LINE_COLUMNS[1:], "categories"),
        "lines",
    )
    units = baskets.basket_quantities(lines).withColumnRenamed("units", "weight")
    basket_counts = lines.groupBy("customer_id").agg(
        count_distinct("time_id").alias("divisor")
    )
    return vectors.scale_vectors(
        vectors.sum_vectors(units, ["customer_id"]), basket_counts, ["customer_id"]
    )
