"""Read and write CSV files with headers: raw exports, the catalog, its dictionary and reports.

Readers accept a file or a directory. They resolve columns by name, ignore extra columns, and fail
on a row with the wrong number of fields or a value that can't be cast to its declared type. Writers
produce a directory of ordered part files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullif,
    raise_error,
    trim,
    when,
)

from basketweave.functions.itemsets import format_ids, parse_ids
from basketweave.sources import schemas
from basketweave.sources.editions import current_path
from basketweave.sources.tables import require_replaceable

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RETAIL_TABLES = {
    "classes": schemas.CLASSES,
    "products": schemas.PRODUCTS,
    "sales": schemas.SALES,
}


def _parse_column(text: Column, name: str, kind: str) -> Column:
    if kind == "string":
        return text
    cast_attempts = [text.try_cast(kind)]
    if kind == "bigint":
        # Cast ids such as 104.0000 via decimal, because a double would lose precision.
        decimal_value = text.try_cast("decimal(38,10)")
        cast_attempts.append(when(decimal_value % 1 == 0, decimal_value.try_cast(kind)))
    error_message = concat(lit(f"{name} must be a {kind}, found: "), text)
    return coalesce(*cast_attempts, when(trim(text) != "", raise_error(error_message)))


def read_csv(
    spark: SparkSession, path: str, columns: schemas.Columns, line_breaks: bool = False
) -> DataFrame:
    """Read the given columns of a CSV file and cast them to their declared types.

    Args:
        line_breaks: Whether quoted values may span lines. If false, Spark can split a large
            file across tasks, and a multiline value fails the read as a malformed record.
    """
    # Disable column pruning so the parser detects rows with the wrong number of fields.
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "columnPruning": False,
    }
    raw_df = spark.read.options(**_DIALECT, **strict_options).csv(
        path, multiLine=line_breaks
    )
    header_map = {header.strip().lower(): header for header in raw_df.columns}
    missing_columns = [name for name in columns if name not in header_map]
    if missing_columns:
        raise schemas.SchemaError(
            f"{path}: the header lacks {', '.join(missing_columns)}"
        )
    return raw_df.select(
        [
            _parse_column(raw_df[header_map[name]], name, dtype).alias(name)
            for name, dtype in columns.items()
        ]
    )


def write_csv(table: DataFrame, path: str, order_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV, overwriting previous output. Writes a header even with no rows."""
    require_replaceable(table.sparkSession, path)
    output_df = table.orderBy(*order_by) if order_by else table
    output_df.write.options(**_DIALECT).csv(path, mode="overwrite")


def read_retail_csv(
    spark: SparkSession, path: str, table: str, line_breaks: bool = False
) -> DataFrame:
    """Read a raw export; ``table`` is ``"classes"``, ``"products"`` or ``"sales"``."""
    return read_csv(spark, path, _RETAIL_TABLES[table], line_breaks)


def decode_catalog(price_list: DataFrame) -> DataFrame:
    """Decode a stored catalog by parsing ``categories`` into a set of ids."""
    return price_list.withColumn("categories", parse_ids("categories"))


def encode_catalog(catalog: DataFrame) -> DataFrame:
    """Encode a catalog for storage, with dash-separated category ids and prices rounded to cents."""
    price_columns = [col(name).cast(dtype) for name, dtype in schemas.PRICES.items()]
    return catalog.select("product_id", format_ids("categories"), *price_columns)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog file. A blank category list is the empty set and a blank price is null."""
    return decode_catalog(
        read_csv(spark, current_path(spark, path), schemas.PRICE_LIST)
    )


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write ``product_id,categories,SRP,wholesale_price,inventory_cost`` in product order."""
    encoded_df = encode_catalog(catalog).withColumn(
        "categories", nullif("categories", lit(""))
    )
    write_csv(encoded_df.withColumnRenamed("srp", "SRP"), path, ["product_id"])


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary file, preserving category names exactly as written."""
    return read_csv(
        spark, current_path(spark, path), schemas.DICTIONARY, line_breaks=True
    )


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write ``category_id,category_name`` in id order."""
    write_csv(dictionary.select(*schemas.DICTIONARY), path, ["category_id"])
