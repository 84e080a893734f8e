"""Build the catalog of category ids and prices for each product."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode_outer,
    lit,
    sort_array,
    struct,
    when,
)

from basketweave.functions.itemsets import empty_id_set
from basketweave.functions.money import round_to_cents
from basketweave.operators import taxonomy
from basketweave.operators.joins import lookup_join
from basketweave.operators.prices import product_costs
from basketweave.runtime.scratch import materialize_or_inline
from basketweave.settings import CatalogSettings
from basketweave.sources.schemas import PRICES

NAME_SEPARATOR = "|"
UNKNOWN_NAME = "?"


class PreparedCatalog(NamedTuple):
    """A catalog and the dictionary that maps its category ids to names."""

    catalog: DataFrame
    dictionary: DataFrame


def encode_categories(
    products: DataFrame, classes: DataFrame, labels: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Encode each classified product's labels as a set of ids in ``categories``.

    ``has_filtered`` is true if any of its labels is missing from the dictionary. Labels are
    encoded once per class, so products need a single lookup and no aggregation.
    """
    is_filtered = col("category_name").isNotNull() & col("category_id").isNull()
    encoded_classes = (
        classes.select("product_class_id")
        .join(
            labels.join(dictionary, "category_name", "left"), "product_class_id", "left"
        )
        .groupBy("product_class_id")
        .agg(
            sort_array(collect_set("category_id")).alias("categories"),
            bool_or(is_filtered).alias("has_filtered"),
        )
    )
    encoded = lookup_join(
        products, materialize_or_inline(encoded_classes, "classes"), "product_class_id"
    )
    return encoded.select("product_id", "categories", "has_filtered")


def clear_filtered_categories(encoded: DataFrame) -> DataFrame:
    """Clear ``categories`` for products with a filtered label, keeping their rows."""
    return encoded.withColumn(
        "categories",
        when(col("has_filtered"), empty_id_set()).otherwise(col("categories")),
    )


def build_priced_catalog(encoded: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the products that have both a class and sales, with prices rounded to cents."""
    prices = [round_to_cents(col(name)).alias(name) for name in PRICES]
    return encoded.join(costs, "product_id").select("product_id", "categories", *prices)


def prepare_catalog(
    classes: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    settings: CatalogSettings = CatalogSettings(),
) -> PreparedCatalog:
    """Derive the catalog and its dictionary from the taxonomy, the product master and sales."""
    labels = retained_labels = taxonomy.taxonomy_labels(
        classes, settings.selected_levels
    )
    if settings.threshold is not None:
        frequency = taxonomy.subcategory_frequency(sales, products, classes)
        dominant = taxonomy.dominant_subcategories(frequency, settings.threshold)
        retained_labels = taxonomy.prune_labels(labels, dominant)
    dictionary = materialize_or_inline(
        taxonomy.category_dictionary(retained_labels, settings.zero_index), "names"
    )
    encoded = encode_categories(products, classes, labels, dictionary)
    if settings.skip_filtered:
        encoded = clear_filtered_categories(encoded)
    costs = product_costs(sales, settings.wholesale_share)
    return PreparedCatalog(build_priced_catalog(encoded, costs), dictionary)


def refresh_prices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the catalog rows to upsert, keeping the existing price where the new one is null.

    ``action`` is ``updated`` for an existing product and ``inserted`` for a new one.
    """
    existing_prices = existing.select("product_id", struct(*PRICES).alias("listed"))
    return updates.join(existing_prices, "product_id", "left").select(
        "product_id",
        "categories",
        *[coalesce(name, f"listed.{name}").alias(name) for name in PRICES],
        when(col("listed").isNull(), "inserted").otherwise("updated").alias("action"),
    )


def with_category_names(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``category_names`` and an ``unknown_ids`` count for ``items``. Rows must be distinct."""
    exploded = df.withColumn("category_id", explode_outer("items"))
    has_category = col("category_id").isNotNull()
    entry = struct(
        "category_id", coalesce("category_name", lit(UNKNOWN_NAME)).alias("name")
    )
    names = sort_array(collect_list(when(has_category, entry)))["name"]
    unknown_count = count_if(has_category & col("category_name").isNull())
    return (
        lookup_join(exploded, dictionary, "category_id", "left")
        .groupBy(df.columns)
        .agg(
            array_join(names, NAME_SEPARATOR).alias("category_names"),
            unknown_count.cast("int").alias("unknown_ids"),
        )
    )
