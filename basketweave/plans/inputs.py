"""Derived tables and constants shared across analyses."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from basketweave.functions.itemsets import format_ids
from basketweave.operators import baskets
from basketweave.operators.offers import daily_offers
from basketweave.runtime.scratch import new_application_path, materialize
from basketweave.sources.csv_files import decode_catalog
from basketweave.sources.table_store import TableStore
from basketweave.sources.tables import Warehouse

TIER = "card_tier"
HOME_STORE = "home_store_id"
SEGMENT = "segment_id"

SECOND_HALF_START = date(2024, 7, 1)
LAST_QUARTER_START = date(2024, 10, 1)
FORECAST_START = date(2024, 11, 4)
NEXT_YEAR_START = date(2025, 1, 1)

# A subcategory is dominant if it accounts for at least 1/N of all sales lines.
DOMINANT_SHARE_DIVISOR = 60


@dataclass(frozen=True)
class RetailWarehouse(Warehouse):
    """Warehouse with accessors for derived retail tables and an optional output directory."""

    output: str | None = None

    def path(self, name: str) -> str:
        """Return the output path for ``name``, or a new scratch path if ``output`` is unset."""
        return (
            f"{self.output}/{name}"
            if self.output
            else new_application_path(self.spark, name)
        )

    def store(self, name: str) -> TableStore:
        """Return the table store at ``path(name)``."""
        return TableStore(self.spark, self.path(name))

    def catalog(self) -> DataFrame:
        """Return the current price list with its category lists decoded."""
        return decode_catalog(self.table("price_list"))

    def raw_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the product class, product and sales tables used to build a new catalog."""
        return (
            self.table("product_classes"),
            self.table("products"),
            self.table("sales_fact"),
        )

    def dominance_threshold(self) -> int:
        """Return the minimum sales line count for a subcategory to be dominant."""
        return self.table("sales_fact").count() // DOMINANT_SHARE_DIVISOR

    def lines(self) -> DataFrame:
        """Return cardholder sales lines for listed products, with categories and prices."""
        return baskets.enrich_lines(
            baskets.sales_lines(self.table("sales_fact")), self.catalog()
        )

    def baskets(self, segment_col: str | None = None, **measures: Column) -> DataFrame:
        """Return all baskets, left-joining ``segment_col`` from the shoppers table if given."""
        baskets_df = baskets.category_baskets(self.lines(), **measures)
        return (
            baskets.segment_baskets(baskets_df, self.table("shoppers"), segment_col)
            if segment_col
            else baskets_df
        )

    def dated(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``table`` to the calendar to add the sales date and month."""
        return baskets.with_dates(table, self.table("calendar_days"), how)

    def offers(self) -> DataFrame:
        """Return the active pickup counter offers by store and day."""
        return daily_offers(self.table("promotions"), self.table("calendar_days"))

    def profiles(self) -> DataFrame:
        """Return each customer's category profile."""
        return baskets.customer_profiles(self.baskets())

    def tier_baskets(self) -> DataFrame:
        """Materialize and return the baskets with a non-null card tier."""
        return materialize_baskets(
            self.baskets(TIER).filter(col(TIER).isNotNull()), TIER
        )


def materialize_baskets(baskets_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize only the basket key, ``items`` and ``extra_cols`` for reuse across passes."""
    return materialize(
        baskets_df.select(*baskets.BASKET_KEY, "items", *extra_cols), "baskets"
    )


def with_text_items(table: DataFrame) -> DataFrame:
    """Format the ``items`` column as a dash-separated string of IDs."""
    return table.withColumn("items", format_ids("items"))
