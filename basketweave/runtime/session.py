"""Default Spark session settings for this library's jobs."""

from pyspark.sql import SparkSession


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults for any unset config keys and return the same session."""
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        # Also the minimum split size. Sales lines compress well: 4 MB holds half a million rows.
        "spark.sql.files.openCostInBytes": "1m",
        # Tables are partitioned by day, and listing a partition is far cheaper than a task launch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * parallelism
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
