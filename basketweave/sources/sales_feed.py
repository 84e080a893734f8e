"""Parsing and validation of the sales files that stores deliver, one text line per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    coalesce,
    col,
    get,
    least,
    lit,
    size,
    split,
    substring_index,
    when,
)

from basketweave.sources.schemas import SALES

POSITION_COLUMNS = ["file_name", "line_no"]

_TRIM_CHARS = ' \r"'
_REQUIRED_COLUMNS = ("product_id", "time_id", "store_id")
# Valid fields are empty or match their column type: an id like 104.0 or an amount like -3.5000.
_PATTERNS_BY_TYPE = {
    "bigint": r"\A([0-9]{1,18}([.]0+)?)?\z",
    "double": r"\A(-?[0-9]{1,6}([.][0-9]{1,4})?)?\z",
}


def is_accepted() -> Column:
    """Return a predicate matching valid sales lines."""
    return col("status") == "ok"


def is_skipped() -> Column:
    """Return a predicate matching blank and header lines."""
    return col("status").isin("blank", "header")


def is_rejected() -> Column:
    """Return a predicate matching malformed lines that should be quarantined."""
    return ~is_accepted() & ~is_skipped()


def _classify_line() -> Column:
    well_formed = least(
        *[col(name).rlike(_PATTERNS_BY_TYPE[dtype]) for name, dtype in SALES.items()]
    )
    return (
        when((col("field_count") == 1) & (col("product_id") == ""), "blank")
        .when(col("product_id") == "product_id", "header")
        .when(col("field_count") != len(SALES), "field_count")
        .when(~well_formed, "bad_number")
        .when(array_contains(array(*_REQUIRED_COLUMNS), ""), "missing_key")
        .otherwise("ok")
    )


def _parse_field(name: str, dtype: str) -> Column:
    digits = substring_index(name, ".", 1) if dtype == "bigint" else col(name)
    return when(is_accepted(), digits.try_cast(dtype)).alias(name)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse each feed line into a ``status`` and, if the status is ``ok``, typed values.

    Resent lines are deduplicated by file name and line number. The other statuses, in order of
    precedence, are ``blank``, ``header``, ``field_count``, ``bad_number`` and ``missing_key``.
    """
    fields = {
        name: btrim(get("fields", index), lit(_TRIM_CHARS))
        for index, name in enumerate(SALES)
    }
    return (
        feed.dropDuplicates(POSITION_COLUMNS)
        .withColumn("fields", split(coalesce("line_text", lit("")), ","))
        .withColumns({"field_count": size("fields"), **fields})
        .withColumn("status", _classify_line())
        .select(
            *POSITION_COLUMNS,
            "line_text",
            "status",
            *[_parse_field(*column) for column in SALES.items()]
        )
    )
