"""Size checks that guard broadcasts, driver-side collects and large shuffles."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Model size is linear or quadratic in the number of categories and independent of sales volume.
MAX_MODEL_ROWS = 2_000_000
# Sales lines compress well, so grouping them takes about 25 times their file size in task memory.
FILE_BYTES_PER_TASK = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the input files. Doesn't trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count from the input file sizes; return 0 if any size is unknown.

    Sums the leaf sizes because the optimizer multiplies them across joins. Doesn't trigger a job.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return (
        math.ceil(sum(sizes) / FILE_BYTES_PER_TASK) if max(sizes) < default_size else 0
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with the input size."""
    num_partitions = estimate_partition_count(df)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def collect_bounded(
    df: DataFrame, label: str, max_rows: int = MAX_MODEL_ROWS
) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` if the count exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"{label} has more than {max_rows} rows; use fewer or coarser categories"
        )
    return rows


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows, via Arrow so the planner knows its size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
