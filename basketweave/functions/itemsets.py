"""Column expressions for ID sets, represented as ascending arrays of distinct values."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    lit,
    sort_array,
    split,
    trim,
)

ID_SEPARATOR = "-"


def id_set_literal(ids: Iterable[int]) -> Column:
    """Return the given IDs as a sorted array literal."""
    return lit(sorted(ids)).cast("array<bigint>")


def empty_id_set() -> Column:
    """Return an empty ID set literal."""
    return id_set_literal([])


def parse_ids(text: Column | str) -> Column:
    """Parse a string like ``88-9-140`` into an ID set. Null or empty input gives an empty set."""
    tokens = array_remove(split(trim(coalesce(text, lit(""))), ID_SEPARATOR), "")
    return sort_array(array_distinct(tokens.cast("array<bigint>")))


def format_ids(col_name: str) -> Column:
    """Format an ID set column as a string like ``9-88-140``, keeping the column name."""
    return array_join(col(col_name).cast("array<string>"), ID_SEPARATOR).alias(col_name)


def union_agg(id_sets: Column | str) -> Column:
    """Aggregate ID sets into their union. Identical sets are buffered only once."""
    return sort_array(array_distinct(flatten(collect_set(id_sets))))


def contains_all(itemset: str, target_ids: str) -> Column:
    """Check whether ``itemset`` contains every ID in ``target_ids``; both are SQL expressions.

    This runs several times per basket. Probing the first IDs individually stays within codegen
    and short-circuits nearly every case before a hash set has to be built.
    """
    probes = [
        f"array_contains({itemset}, get({target_ids}, {i})) IS NOT FALSE"
        for i in range(3)
    ]
    subset_check = (
        f"(size({target_ids}) <= 3 OR size(array_except({target_ids}, {itemset})) = 0)"
    )
    return expr(" AND ".join([*probes, subset_check]))


def contains_at_least(itemset: str, target_ids: str, min_count: int) -> Column:
    """Check whether ``itemset`` has at least ``min_count`` of ``target_ids``, a much larger set."""
    probes = [
        f"array_contains({target_ids}, get({itemset}, {i})) IS TRUE"
        for i in range(min_count)
    ]
    overlap_check = f"size(array_intersect({target_ids}, {itemset})) >= {min_count}"
    return expr(f"{' AND '.join(['true', *probes])} OR {overlap_check}")


def explode_with_total(ids: Column | str) -> Column:
    """Explode an ID set with a null appended, so one groupBy gives per-ID and total row counts."""
    return explode(concat(ids, array(lit(None).cast("bigint"))))


def share_to_fraction(share: float) -> Fraction:
    """Convert a share to a fraction, removing floating-point error (e.g. 0.07 becomes 7/100)."""
    return Fraction(share).limit_denominator(1_000_000)


def meets_min_share(count_col: str, total_col: str, min_share: float) -> Column:
    """Check whether ``count_col`` is at least ``min_share`` of ``total_col`` using integer math."""
    fraction = share_to_fraction(min_share)
    return col(count_col) * fraction.denominator >= col(total_col) * fraction.numerator
