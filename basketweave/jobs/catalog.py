"""Jobs that publish a new catalog or update the current one."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.itemsets import format_ids
from basketweave.functions.money import unit_margin
from basketweave.operators import catalog, taxonomy
from basketweave.operators.prices import product_costs
from basketweave.runtime.scratch import (
    materialize,
    scratch_scope,
    materialize_or_inline,
)
from basketweave.settings import CatalogSettings
from basketweave.sources import csv_files, schemas
from basketweave.sources.editions import publish_outputs
from basketweave.sources.table_store import Commit, Table, TableStore
from basketweave.sources.tables import require_replaceable

PRICE_LIST = Table(
    "price_list", schemas.PRICE_LIST, key=("product_id",), bucket_by="product_id"
)
DICTIONARY = Table("dictionary", schemas.DICTIONARY, key=("category_id",))


class RawFiles(NamedTuple):
    """Paths of the three CSV exports used to build a catalog."""

    classes: str
    products: str
    sales: str


def run_catalog_job(
    spark: SparkSession,
    raw: RawFiles,
    catalog_path: str,
    dictionary_path: str,
    settings: CatalogSettings = CatalogSettings(),
) -> None:
    """Build the catalog and dictionary CSVs from raw exports, overwriting existing output.

    A malformed line in any export fails the job and leaves existing output intact. Both files are
    published atomically, so an interrupted run never pairs new category IDs with old names.
    """
    if len({catalog_path, dictionary_path} - set(raw)) < 2:
        raise ValueError("the catalog and the dictionary each need a path of their own")
    for path in (catalog_path, dictionary_path):
        require_replaceable(spark, path)
    with scratch_scope(spark):
        classes = csv_files.read_retail_csv(
            spark, raw.classes, "classes", line_breaks=True
        )
        products = csv_files.read_retail_csv(
            spark, raw.products, "products", settings.line_breaks
        )
        sales = csv_files.read_retail_csv(spark, raw.sales, "sales")
        # Parse each export once and in full, regardless of what downstream steps read.
        tables = materialize_or_inline(classes, "classes"), *map(
            materialize, (products, sales), raw._fields[1:]
        )
        prepared = catalog.prepare_catalog(*tables, settings)
        outputs = {
            catalog_path: (
                materialize(prepared.catalog, "catalog"),
                csv_files.write_catalog,
            ),
            dictionary_path: (prepared.dictionary, csv_files.write_dictionary),
        }
        publish_outputs(spark, outputs)


def inspect_catalog(
    spark: SparkSession, catalog_path: str, dictionary_path: str
) -> DataFrame:
    """Return a readable catalog view; ``unknown_ids`` flags IDs missing from the dictionary."""
    catalog_df = csv_files.read_catalog(spark, catalog_path).withColumnRenamed(
        "categories", "items"
    )
    return catalog.with_category_names(
        catalog_df, csv_files.read_dictionary(spark, dictionary_path)
    ).select(
        "product_id",
        format_ids("items"),
        "category_names",
        "unknown_ids",
        *schemas.PRICES,
        unit_margin().alias("unit_margin"),
    )


def store_catalog(
    store: TableStore, dictionary: DataFrame, price_list: DataFrame | None = None
) -> None:
    """Write the current dictionary and optional price list, skipping tables that already exist."""
    with store.commit() as commit:
        for table, df in ((DICTIONARY, dictionary), (PRICE_LIST, price_list)):
            if df is not None and not store.has(table):
                commit.replace(table, df)


def _extend_dictionary(commit: Commit, labels: DataFrame) -> DataFrame:
    extended = taxonomy.extend_dictionary(commit.store.read(DICTIONARY), labels)
    commit.replace(DICTIONARY, extended)
    return commit.written(DICTIONARY)


def merge_labels(
    store: TableStore, classes: DataFrame, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Merge current labels into the stored dictionary and return it with each name's ``status``."""
    labels = taxonomy.taxonomy_labels(classes, settings.selected_levels)
    with store.commit() as commit:
        return _extend_dictionary(commit, labels)


def upsert_price_list(
    store: TableStore,
    classes: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Upsert prices from recent sales, preserving existing category IDs and unsold products.

    The price list and the extended dictionary are updated in a single commit. Only the taxonomy
    levels and the wholesale share are used from ``settings``.

    Returns:
        The new price list, with each product's ``action``: inserted, updated or kept.
    """
    labels = taxonomy.taxonomy_labels(classes, settings.selected_levels)
    with store.commit() as commit:
        dictionary = _extend_dictionary(commit, labels)
        new_catalog = catalog.build_priced_catalog(
            catalog.encode_categories(products, classes, labels, dictionary),
            product_costs(sales, settings.wholesale_share),
        )
        changes = catalog.refresh_prices(
            store.read(PRICE_LIST), csv_files.encode_catalog(new_catalog)
        )
        commit.upsert(PRICE_LIST, changes)
    actions = commit.written(PRICE_LIST).select("product_id", "action")
    return (
        store.read(PRICE_LIST)
        .join(actions, "product_id", "left")
        .fillna({"action": "kept"})
    )
