"""Sales feed ingestion and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.jobs import feed, nightly, returns
from basketweave.jobs.basket_table import store_baskets
from basketweave.jobs.screening import quarantine_unlisted
from basketweave.operators import offers, quality
from basketweave.plans.inputs import RetailWarehouse, with_text_items
from basketweave.sources import schemas
from basketweave.sources.tables import write_table


def load_sales_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the sales feed files and return each line once, with its status and values."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("feed")
    feed.load_feed(store, warehouse.table("sales_feed"))
    return feed.read_loaded_lines(store)


def basket_table_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving files into the stored basket table and return the updated table."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("baskets")
    if store.is_new():
        store_baskets(store, warehouse.table("sales_fact"), warehouse.catalog())
    return with_text_items(
        feed.merge_feed(store, warehouse.table("sales_feed"), warehouse.catalog())
    )


def bundle_report_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply late-arriving files to the bundle report; return changes since segments were fitted."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("nightly")
    if store.is_new():
        nightly.initialize_report(
            store, warehouse.table("sales_fact"), warehouse.catalog()
        )
    nightly.refresh_report(store, warehouse.table("sales_feed"), warehouse.catalog())
    return with_text_items(nightly.report_changes(store))


def input_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows failing each of twelve quality checks. Raise on a schema mismatch."""
    warehouse = RetailWarehouse(spark, data_dir)
    return quality.integrity_report(
        warehouse.checked_table("sales_fact", schemas.SALES),
        warehouse.checked_table("products", schemas.PRODUCTS),
        warehouse.checked_table("product_classes", schemas.CLASSES),
        warehouse.checked_table("price_list", schemas.PRICE_LIST),
    )


def unlisted_product_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine sales lines for products missing from the price list and return those products."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    sales = warehouse.table("sales_fact")
    products = warehouse.table("products")
    return quarantine_unlisted(
        sales, warehouse.catalog(), products, warehouse.path("unlisted-sales")
    )


def margin_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile POS margin against margin at catalog prices, by store and month."""
    warehouse = RetailWarehouse(spark, data_dir)
    return quality.margin_reconciliation(
        warehouse.dated(warehouse.table("sales_fact")), warehouse.catalog()
    )


def promotion_line_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish audited pickup sales lines and summarize applied, missed and misapplied offers."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    sales = warehouse.table("pickup_sales")
    promotions = warehouse.table("promotions")
    audited = offers.audit_lines(
        sales, promotions, warehouse.catalog(), warehouse.table("calendar_days")
    )
    return offers.audit_totals(write_table(audited, warehouse.path("audited-lines")))


def return_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match returns to their original purchases, and store net purchases and unmatched returns."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    lines = warehouse.dated(warehouse.table("sales_fact"), "left")
    return returns.net_out_returns(lines, warehouse.store("returns"))
