"""Taxonomy, price and catalog analyses."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.itemsets import format_ids
from basketweave.jobs import catalog as catalog_jobs
from basketweave.operators import catalog, prices, taxonomy
from basketweave.plans.inputs import RetailWarehouse
from basketweave.settings import CatalogSettings
from basketweave.sources import csv_files
from basketweave.sources.schemas import CLASSES
from basketweave.sources.tables import write_table

_LINE_COLUMNS = ["product_id", "time_id", "customer_id", "store_id"]


def taxonomy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each product class's subcategory, category and department into one row per label."""
    return taxonomy.taxonomy_labels(
        RetailWarehouse(spark, data_dir).table("product_classes")
    )


def category_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one label-to-id dictionary across three levels, write it to CSV and read it back."""
    path = RetailWarehouse(spark, data_dir, output).path("dictionary")
    csv_files.write_dictionary(
        taxonomy.category_dictionary(taxonomy_labels(spark, data_dir)), path
    )
    return csv_files.read_dictionary(spark, path)


def category_list_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the latest taxonomy labels into a stored copy of the current category dictionary."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("catalog")
    catalog_jobs.store_catalog(store, warehouse.table("category_list"))
    return catalog_jobs.merge_labels(store, warehouse.table("product_classes"))


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join products to their four taxonomy labels, dropping products with an unknown class."""
    classes, products, _ = RetailWarehouse(spark, data_dir).raw_tables()
    return taxonomy.classify_products(products, classes)


def classified_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a table of sales lines enriched with their product's four taxonomy labels."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    classes, products, sales = warehouse.raw_tables()
    labeled_sales = taxonomy.classify_sales(sales, products, classes)
    columns = [*_LINE_COLUMNS, "store_sales", "unit_sales", *CLASSES]
    return write_table(
        labeled_sales.select(columns), warehouse.path("classified-sales")
    )


def _subcategory_frequency(warehouse: RetailWarehouse) -> DataFrame:
    classes, products, sales = warehouse.raw_tables()
    return taxonomy.subcategory_frequency(sales, products, classes)


def subcategory_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales lines per subcategory, ascending, and flag those the frequency filter removes."""
    warehouse = RetailWarehouse(spark, data_dir)
    is_dominant = taxonomy.is_dominant_subcategory(warehouse.dominance_threshold())
    return _subcategory_frequency(warehouse).withColumn("dominant", is_dominant)


def dominant_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subcategories the frequency filter removes, as they would dominate all bundles."""
    warehouse = RetailWarehouse(spark, data_dir)
    frequency = _subcategory_frequency(warehouse)
    return taxonomy.dominant_subcategories(frequency, warehouse.dominance_threshold())


def prune_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product class labels that pass the frequency filter."""
    blacklist = dominant_subcategories(spark, data_dir)
    return taxonomy.prune_labels(taxonomy_labels(spark, data_dir), blacklist)


def _encode_filtered_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    classes, products, _ = RetailWarehouse(spark, data_dir).raw_tables()
    dictionary = taxonomy.category_dictionary(prune_labels(spark, data_dir))
    labels = taxonomy.taxonomy_labels(classes)
    return catalog.encode_categories(products, classes, labels, dictionary)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each product's labels as category ids; flag it if the frequency filter removed any."""
    return _encode_filtered_categories(spark, data_dir).withColumn(
        "categories", format_ids("categories")
    )


def blank_filtered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's category ids, clearing all of them if any label was filtered out."""
    cleared = catalog.clear_filtered_categories(
        _encode_filtered_categories(spark, data_dir)
    )
    return cleared.withColumn("categories", format_ids("categories"))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unit price and unit cost of each sales line."""
    lines = prices.unit_economics(RetailWarehouse(spark, data_dir).table("sales_fact"))
    return lines.select(*_LINE_COLUMNS, "unit_price", "unit_cost")


def unit_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's exact median unit price and its min, median and max unit cost."""
    return prices.unit_price_stats(unit_economics(spark, data_dir))


def approx_unit_price_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's median unit price and cost with bounded-size quantile sketches."""
    return prices.approx_unit_price_medians(unit_economics(spark, data_dir))


def product_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded retail price, wholesale price and holding cost of each product sold."""
    return prices.product_costs(RetailWarehouse(spark, data_dir).table("sales_fact"))


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely data entry errors: lines priced above 4x or below 1/4 of the product median."""
    outliers = prices.price_outliers(
        RetailWarehouse(spark, data_dir).table("sales_fact")
    )
    return outliers.select(*_LINE_COLUMNS, "unit_price", "median_unit_price")


def priced_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new priced catalog from the raw warehouse tables, using all four taxonomy levels."""
    tables = RetailWarehouse(spark, data_dir).raw_tables()
    prepared = catalog.prepare_catalog(*tables, CatalogSettings(depth=4))
    return prepared.catalog.withColumn("categories", format_ids("categories"))


def price_list_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert recomputed prices and categories into a stored copy of the current price list."""
    warehouse = RetailWarehouse(spark, data_dir, output)
    store = warehouse.store("catalog")
    catalog_jobs.store_catalog(
        store, warehouse.table("category_list"), warehouse.table("price_list")
    )
    return catalog_jobs.upsert_price_list(store, *warehouse.raw_tables())


def taxonomy_label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line, basket and customer counts and margin per label, to choose a mining depth."""
    warehouse = RetailWarehouse(spark, data_dir)
    classes, products, _ = warehouse.raw_tables()
    return taxonomy.label_reach(warehouse.lines(), products, classes)
