"""Parquet I/O for warehouse input tables and published output tables."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketweave.runtime import files
from basketweave.sources import schemas

# Matches the files and directories left by a complete or partial Spark write.
_SPARK_OUTPUT = re.compile(
    r"part-\d+.*|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*|\w+=.*"
)


@dataclass(frozen=True)
class Warehouse:
    """A directory that stores each table in ``schemas.TABLES`` as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = schemas.to_ddl(schemas.TABLES[name])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def checked_table(self, name: str, required_columns: schemas.Columns) -> DataFrame:
        """Read a table with its stored schema and validate the required columns and types."""
        df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        schemas.require_columns(df, required_columns, name)
        return df

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read a table as a file stream, including files added later."""
        # The stream reader rejects single-file paths, but a glob matches a file or a directory.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(schemas.to_ddl(schemas.TABLES[name]))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern)
        )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than Spark output."""
    for name in files.list_names(spark, path):
        if not _SPARK_OUTPUT.fullmatch(name):
            raise FileExistsError(
                f"won't replace {path}: {name} isn't part of an earlier output"
            )


def write_table(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and read it back."""
    spark = table.sparkSession
    require_replaceable(spark, path)
    table.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(path).select(table.columns)
