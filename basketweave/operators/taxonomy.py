"""Taxonomy labels and the dictionary that maps them to IDs.

Labels are compared exactly: case, whitespace and Unicode form matter. Null and empty labels are
treated as missing. The class table describes the product hierarchy and doesn't grow with sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    lit,
    substring_index,
    when,
)

from basketweave.functions import money
from basketweave.functions.itemsets import union_agg
from basketweave.operators.joins import lookup_join
from basketweave.operators.ranking import number_rows
from basketweave.runtime.scratch import materialize
from basketweave.settings import TAXONOMY_LEVELS


def taxonomy_labels(
    classes: DataFrame, levels: Sequence[str] = TAXONOMY_LEVELS[:3]
) -> DataFrame:
    """Unpivot to one row per class and labelled level: product_class_id, level, category_name."""
    labels = classes.unpivot("product_class_id", list(levels), "level", "category_name")
    return labels.filter(col("category_name") != "")


def category_dictionary(labels: DataFrame, zero_index: bool = False) -> DataFrame:
    """Assign IDs to distinct names in code point order. A name used at two levels gets one ID."""
    names = number_rows(labels.select("category_name").distinct(), ["category_name"])
    category_id = col("position") + int(not zero_index)
    return names.select(category_id.alias("category_id"), "category_name")


def extend_dictionary(dictionary: DataFrame, labels: DataFrame) -> DataFrame:
    """Add missing labels to a dictionary and set each entry's ``status``: kept, retired or new.

    New names are numbered after the largest ID, so no ID is ever changed or reused.
    """
    current = labels.select("category_name", lit(True).alias("is_current")).distinct()
    names = dictionary.join(current, "category_name", "full")
    is_new = col("category_id").isNull()
    status = when(col("is_current"), "kept").otherwise("retired")
    existing = names.filter(~is_new).select(
        "category_id", "category_name", status.alias("status")
    )
    max_id = dictionary.agg(F.max("category_id")).first()[0] or 0
    new = number_rows(names.filter(is_new).select("category_name"), ["category_name"])
    return existing.union(
        new.select(col("position") + max_id + 1, "category_name", lit("new"))
    )


def classify_products(products: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the products that have a known class, with its labels at every level."""
    return lookup_join(products, classes, "product_class_id").select(
        "product_id", "product_class_id", *TAXONOMY_LEVELS
    )


def classify_sales(
    sales: DataFrame, products: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the sales rows whose product has a known class, with the columns of ``classes``.

    Labels are joined last, so that only class IDs pass through the large join.
    """
    with_class = lookup_join(
        sales, products.select("product_id", "product_class_id"), "product_id"
    )
    return lookup_join(with_class, classes, "product_class_id")


def subcategory_frequency(
    sales: DataFrame, products: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count the sales lines of each sold subcategory, in ascending order of frequency."""
    line_count = F.sum("line_count").alias("line_count")
    per_product = sales.groupBy("product_id").agg(count("*").alias("line_count"))
    per_class = (
        per_product.join(products, "product_id")
        .groupBy("product_class_id")
        .agg(line_count)
    )
    return (
        per_class.join(classes, "product_class_id")
        .filter(col("product_subcategory") != "")
        .groupBy("product_subcategory")
        .agg(line_count)
        .orderBy("line_count", "product_subcategory")
    )


def is_dominant_subcategory(threshold: int) -> Column:
    """Return a predicate for subcategories so frequent that they would appear in every bundle."""
    return col("line_count") >= threshold


def dominant_subcategories(frequency: DataFrame, threshold: int) -> DataFrame:
    """Return the subcategories with at least ``threshold`` lines, as ``category_name``."""
    return frequency.filter(is_dominant_subcategory(threshold)).select(
        col("product_subcategory").alias("category_name"), "line_count"
    )


def prune_labels(labels: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Remove blacklisted names from every taxonomy level."""
    return labels.join(blacklist, "category_name", "anti")


def label_reach(
    enriched_sales: DataFrame, products: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute exact line, basket and customer counts and total margin per level and label.

    To avoid exploding sales lines by label, sums are aggregated per class, and baskets and
    customers are counted from one set of label numbers per basket.
    """
    label_no = dense_rank().over(Window.orderBy("level", "category_name"))
    labels = materialize(
        taxonomy_labels(classes, TAXONOMY_LEVELS).withColumn("label_no", label_no),
        "labels",
    )
    class_labels = labels.groupBy("product_class_id").agg(
        collect_list("label_no").alias("labels")
    )
    classified_sales = classify_sales(enriched_sales, products, class_labels)
    label_totals = (
        classified_sales.groupBy("product_class_id")
        .agg(
            count("*").alias("lines"), money.total(money.list_margin()).alias("margin")
        )
        .join(labels, "product_class_id")
        .groupBy("label_no", "level", "category_name")
        .agg(F.sum("lines").alias("line_count"), money.total("margin").alias("margin"))
    )
    # A customer has at most one basket per day, so none is a hot key after the first aggregation.
    reach = (
        classified_sales.groupBy("time_id", "customer_id")
        .agg(union_agg("labels").alias("labels"))
        .repartition("customer_id")
        .select("customer_id", explode("labels").alias("label_no"))
        .groupBy("customer_id", "label_no")
        .count()
        .groupBy("label_no")
        .agg(F.sum("count").alias("basket_count"), count("*").alias("customer_count"))
    )
    return label_totals.join(reach, "label_no").select(
        substring_index("level", "_", -1).alias("level_name"),
        col("category_name").alias("label"),
        "line_count",
        "basket_count",
        "customer_count",
        "margin",
    )
