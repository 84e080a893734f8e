"""Purchase behavior analyses: next-trip association rules and repurchase cycles."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.operators import habits
from basketweave.plans.inputs import RetailWarehouse


def next_trip_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category association rules between consecutive trips, to choose next-visit coupons."""
    warehouse = RetailWarehouse(spark, data_dir)
    return habits.next_trip_rules(warehouse.dated(warehouse.baskets()))


def repurchase_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the next purchase date of each customer's regular products, to schedule offers."""
    warehouse = RetailWarehouse(spark, data_dir)
    return habits.repurchase_cycles(warehouse.dated(warehouse.table("sales_fact")))
