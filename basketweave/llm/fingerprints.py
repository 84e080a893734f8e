"""Bottom-k sketches: a text's fingerprint is the k smallest hashes of its word shingles.

A sketch is an ``array<bigint>`` sorted in ascending order. Sketches are mergeable because the k
smallest hashes of a union all appear in the input sketches, and those hashes are a uniform sample
of the union (Broder, "On the resemblance and containment of documents", 1997). A sketch with fewer
than k hashes contains the entire set and gives exact estimates. All functions must use the same k.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    lit,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from basketweave.llm.frames import bind, select_texts
from basketweave.llm.kernels import words
from basketweave.operators.ranking import top_per_group

SKETCH_SIZE = 128
_MAX_HASH = 2**63 - 1


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = 5) -> Column:
    """Compute the bottom-k sketch of a text's ``width``-word shingles, lowercasing A-Z.

    Text with fewer than ``width`` words forms a single shingle. Text that is null or has no words
    produces an empty sketch.
    """
    if k < 2 or width < 1:
        raise ValueError("k must be at least 2 and width at least 1")
    return arrow_udf(words.make_sketcher(width, k), "array<bigint>")(text)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``sketch`` and estimated ``n_shingles`` for each row, without a shuffle.

    Null or empty text produces an empty sketch. Rows are sketched independently and never
    truncated, so duplicate rows and null ids need no special handling. Empty input returns no rows.
    """
    sketches = select_texts(docs).select(
        "doc_id", sketch(col("text"), k, width).alias("sketch")
    )
    return sketches.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )


def compare_texts(
    df: DataFrame, other_cols: list[str], k: int = SKETCH_SIZE, width: int = 5
) -> DataFrame:
    """Compare each row's ``text`` with other text columns, such as its revisions.

    Adds ``fingerprint`` as a hex string, plus ``<name>_fingerprint`` and the estimated Jaccard
    similarity ``near_<name>`` for each of ``other_cols``. Overwrites columns with the same names.
    """
    text_sketch = sketch(col("text"), k, width)
    sketch_cols = {"fingerprint": text_sketch} | {
        f"{name}_fingerprint": sketch(col(name), k, width) for name in other_cols
    }
    similarity_cols = {
        f"near_{name}": estimate_jaccard(
            col("fingerprint"), col(f"{name}_fingerprint"), k
        )
        for name in other_cols
    }
    hex_cols = {name: sketch_to_hex(col(name)) for name in sketch_cols}
    return (
        df.withColumns(sketch_cols).withColumns(similarity_cols).withColumns(hex_cols)
    )


def union_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    sketches: DataFrame, by: list[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` values in each group, such as a site's pages. Groups can be any size."""
    hashes = sketches.select(*by, explode_outer("sketch").alias("sketch")).distinct()
    bottom_k = top_per_group(hashes, by, [asc_nulls_last("sketch")], k, name="_place")
    return bottom_k.groupBy(by).agg(sort_array(collect_list("sketch")).alias("sketch"))


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a sketched set's cardinality. Unbiased, with relative error near 1 / sqrt(k)."""
    range_size = get(hashes, k - 1).cast("decimal(21)") + _MAX_HASH + 2
    range_fraction = range_size.cast("double") / 2.0**64
    return when(size(hashes) < k, size(hashes)).otherwise((k - 1) / range_fraction)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sketched sets. Returns 1 if both are empty."""
    total = _count_comparable_hashes(left, right, k) + _count_comparable_hashes(
        right, left, k
    )
    return bind(
        size(array_intersect(left, right)),
        lambda shared: coalesce(try_divide(shared, total - shared), lit(1.0)),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the ``query`` set that is contained in the ``reference`` set.

    Returns null if no hashes are comparable: the query is either empty or so much smaller than the
    reference that none of its hashes falls within the range of the reference sketch.
    """
    return try_divide(
        size(array_intersect(query, reference)),
        _count_comparable_hashes(query, reference, k),
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 hex digits per hash."""
    return concat_ws("", transform(hashes, lambda value: lpad(F.hex(value), 16, "0")))


def _count_comparable_hashes(hashes: Column, other: Column, k: int) -> Column:
    """Count the hashes that fall within the range fully covered by the other sketch."""
    threshold = coalesce(get(other, k - 1), lit(_MAX_HASH))
    return size(F.filter(hashes, lambda value: value <= threshold))
