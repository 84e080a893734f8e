"""Exact ordering of ratios between counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, struct

_KEY_SCALE = 10**18


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders ratios between 0 and 1 without floating-point error.

    Two different ratios can round to the same double once counts exceed about 10^8. The key holds
    the first 36 decimal places of the quotient, enough to distinguish any two ratios with
    denominators below 10^18.
    """

    def scale_up(count: Column) -> Column:
        return count.cast("decimal(19,0)") * lit(_KEY_SCALE).cast("decimal(19,0)")

    return struct(
        call_function("div", scale_up(numerator), denominator),
        call_function("div", scale_up(scale_up(numerator) % denominator), denominator),
    )
