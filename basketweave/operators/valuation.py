"""Bundle valuation: allocate each basket's margin across the bundles it contains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count_if, when

from basketweave.functions import money
from basketweave.functions.itemsets import format_ids
from basketweave.operators.baskets import BASKET_KEY, segment_baskets
from basketweave.operators.bundles import match_bundles, pool_baskets, top_bundles
from basketweave.operators.catalog import with_category_names
from basketweave.runtime.scratch import materialize
from basketweave.settings import BundleSettings


def allocate_margin(
    baskets: DataFrame,
    bundles: DataFrame,
    by: str,
    scope: str = "all",
    key: Sequence[str] = tuple(BASKET_KEY),
) -> DataFrame:
    """Return the rows of ``match_bundles`` with each bundle's ``share`` and ``allocated_margin``.

    Within each segment, a basket's full margin is split among the bundles it contains, in
    proportion to their freq.

    Args:
        key: The columns that uniquely identify a row of ``baskets``.
    """
    total_freq = F.sum("freq").over(Window.partitionBy(*key, by))
    # Repartitioning before the match shuffles one row per basket instead of one per matched bundle.
    return (
        match_bundles(baskets.repartition(*key), bundles, by, scope)
        .withColumn("share", col("freq") / total_freq)
        .withColumn("allocated_margin", col("share") * col("margin"))
    )


def pooled_allocations(
    baskets: DataFrame,
    bundles: DataFrame,
    by: str,
    scope: str = "all",
    per: Sequence[str] = (),
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Run ``allocate_margin`` on pre-aggregated baskets to get the same totals from far fewer rows.

    Args:
        per: Additional basket columns to group the pools by, such as the month.
        amounts: Basket columns to sum besides the margin.
    """
    group_cols = [*per, by] if scope == "own" else per
    pools = pool_baskets(baskets, bundles, group_cols, ["margin", *amounts])
    key = ["pool", *per]
    return allocate_margin(
        pools.withColumn("pool", col("items")), bundles, by, scope, key
    )


def sum_allocated(amount_col: str) -> Column:
    """Sum a basket amount column, weighted by the bundle's allocation ``share``."""
    return F.sum(col("share") * col(amount_col))


def bundle_value(
    baskets: DataFrame,
    bundles: DataFrame,
    by: str,
    scope: str = "all",
    amounts: Sequence[str] = (),
) -> DataFrame:
    """Add each bundle's ``gross_margin`` and allocated ``amounts``, or 0 if no basket matches."""
    totals = (
        pooled_allocations(baskets, bundles, by, scope, amounts=amounts)
        .groupBy(by, "rank")
        .agg(
            sum_allocated("margin").alias("gross_margin"),
            *[sum_allocated(amount_col).alias(amount_col) for amount_col in amounts],
        )
    )
    return bundles.join(totals, [by, "rank"], "left").fillna(
        0.0, ["gross_margin", *amounts]
    )


def monthly_values(dated_baskets: DataFrame, bundles: DataFrame, by: str) -> DataFrame:
    """Compute each bundle's basket count and gross margin for each month in which it sold."""
    return (
        pooled_allocations(dated_baskets, bundles, by, per=["month_start"])
        .groupBy(by, "rank", "month_start", "items")
        .agg(
            F.sum("baskets").alias("basket_count"),
            sum_allocated("margin").alias("gross_margin"),
        )
    )


def bundle_report(
    bundle_values: DataFrame, dictionary: DataFrame, by: str
) -> DataFrame:
    """Return bundle values with category IDs and names as text, ordered by segment and rank."""
    columns = ["category_names", "freq", "all_confidence", "gross_margin"]
    with_names = with_category_names(bundle_values, dictionary)
    return with_names.select(by, "rank", format_ids("items"), *columns).orderBy(
        by, "rank"
    )


def validate_unique_customers(segments: DataFrame) -> None:
    """Raise ``ValueError`` on a duplicate customer, whose baskets would be double-counted."""
    counts = segments.dropna(subset="customer_id").groupBy("customer_id").count()
    if duplicate := counts.filter(col("count") > 1).first():
        raise ValueError(
            f"customer {duplicate.customer_id} has several rows in the segment table"
        )


def value_segments(
    baskets: DataFrame,
    segments: DataFrame,
    by: str,
    settings: BundleSettings = BundleSettings(),
) -> DataFrame:
    """Mine the top bundles of any segmentation and compute their value.

    Args:
        segments: At most one row per customer_id, with the segment, of any type, in column ``by``.
    """
    segmented = segment_baskets(baskets, segments, by).select(by, "items", "margin")
    segmented = materialize(segmented, "segment-baskets")
    bundles = top_bundles(segmented, by, settings)
    return bundle_value(segmented, bundles, by, settings.scope)


def promotion_split(baskets: DataFrame, bundles: DataFrame, by: str) -> DataFrame:
    """Split each bundle's own-segment basket count and POS margin by whether it was promoted.

    Args:
        baskets: Must have ``till_margin`` and ``promoted_items``, the categories of promoted lines.
    """
    is_promoted = arrays_overlap("promoted_items", "items")

    def sum_pos_margin(condition: Column) -> Column:
        return money.total(when(condition, col("till_margin")), money.POS_AMOUNT)

    return (
        match_bundles(baskets, bundles, by, scope="own")
        .groupBy(by, "rank", "items")
        .agg(
            count_if(is_promoted).alias("promoted_baskets"),
            count_if(~is_promoted).alias("plain_baskets"),
            sum_pos_margin(is_promoted).alias("promoted_margin"),
            sum_pos_margin(~is_promoted).alias("plain_margin"),
        )
    )
