"""Referential integrity check that every sold product exists in the catalog."""

from pyspark.sql import DataFrame

from basketweave.operators.baskets import validate_products_in_catalog, unlisted_lines
from basketweave.operators.quality import unlisted_summary
from basketweave.sources.tables import write_table


def quarantine_unlisted(
    sales: DataFrame,
    catalog: DataFrame,
    products: DataFrame,
    path: str,
    strict: bool = False,
) -> DataFrame:
    """Write sales of unlisted products to ``path`` unchanged and return a per-product summary.

    Args:
        strict: Raise an error naming an unlisted product instead of quarantining its lines.
    """
    if strict:
        validate_products_in_catalog(sales, catalog)
    return unlisted_summary(write_table(unlisted_lines(sales, catalog), path), products)
