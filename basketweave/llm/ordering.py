"""Pair each document with its successor, to compare texts that were collected consecutively."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    from_json,
    lead,
    lit,
    pmod,
    size,
    when,
)

from basketweave.llm.frames import select_texts
from basketweave.runtime.sizing import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``next`` text in id order, wrapping around at the end.

    Ids are range-partitioned by quantile. Each range's first document is replicated into the
    previous range, so one shuffle is enough and no task processes the whole table.

    Null text is treated as empty, and texts are never truncated. Rows with the same id are ordered
    by text. Rows with a null id are excluded from the ordering and get an empty next text. A single
    document is its own successor, and empty input gives an empty result.
    """
    texts = select_texts(docs)
    doc_id = col("doc_id")
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    quantiles = texts.approxQuantile(
        "doc_id", [i / num_ranges for i in range(num_ranges)], 0.1 / num_ranges
    )
    # Quantiles are doubles and can lose precision, so look up the exact first id of each range.
    approx_range = _range_index(from_json(lit(str(quantiles)), "array<double>"))
    texts_with_id = texts.filter(doc_id.isNotNull())
    start_ids = sorted(
        row[1]
        for row in texts_with_id.groupBy(approx_range).agg(F.min(doc_id)).collect()
    )
    bounds = from_json(lit(str(start_ids)), "array<bigint>")
    range_index = _range_index(bounds)
    is_range_start = array_contains(bounds, doc_id)
    is_replica = explode(
        when(is_range_start, lit([False, True])).otherwise(lit([False]))
    )
    block = pmod(range_index - col("lent").cast("int"), lit(max(len(start_ids), 1)))
    window = Window.partitionBy("block").orderBy("lent", doc_id, "text")
    return (
        texts_with_id.withColumn("lent", is_replica)
        .withColumn("block", block)
        .withColumn("next", lead("text").over(window))
        .filter(~col("lent"))
        .select(doc_id, "text", "next")
        .union(texts.filter(doc_id.isNull()).withColumn("next", lit("")))
    )


def _range_index(bounds: Column) -> Column:
    return size(F.filter(bounds, lambda bound: bound <= col("doc_id")))
