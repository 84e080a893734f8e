"""Test the butterfly exchange against a Merkle tree built level by level, using synthetic rows."""

import pytest
from pyspark.sql.functions import col, lit

from basketweave.llm import manifest, queries
from basketweave.runtime.sizing import create_local_df
from tests.llm import corpus, merkle


def table(spark, rows):
    conflicting_columns = [
        "leaf",
        "subset",
        "tree",
        "block",
        "position",
        "proof",
        "tag",
        *corpus.CONFLICTING_COLUMNS,
    ]
    base_df = create_local_df(spark, rows, merkle.SCHEMA).repartition(3)
    return base_df.select(*(lit(name).alias(name) for name in conflicting_columns), "*")


def plain(entries):
    return corpus.sort_rows((*row[:4], list(map(tuple, row[4]))) for row in entries)


@pytest.mark.parametrize(("fanout", "block_levels"), [(2, 1), (3, 0), (8, 1), (8, 3)])
def test_manifest_matches_reference_across_tree_shapes(
    spark, configure, fanout, block_levels
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1" if fanout == 3 else "10m")
    sizes = [1, 2, 3, 4, 7, 8, 9, 10, 26, 27, 28, 63, 64, 65, 73, 513]
    rows = [
        (7 * i % 1009, "s", f"l{size}", i, "t") for size in sizes for i in range(size)
    ]
    manifest_df = manifest.build_manifest(
        table(spark, rows), fanout=fanout, block_levels=block_levels
    )
    assert plain(manifest_df.collect()) == plain(merkle.entries(rows, fanout))


def test_manifest_matches_reference_on_edge_cases(spark):
    names = [None, "", "Z", "a", "￿", "😀"]
    rows = [
        (doc_id, names[i % 4], names[i % 6], len(text) if text else None, text)
        for i, (doc_id, text) in enumerate(corpus.make_edge_case_documents())
    ]
    rows += rows[:2] * 9
    manifest_df = manifest.build_manifest(
        table(spark, rows), block_levels=1, tag=col("n_chars")
    )
    assert plain(manifest_df.collect()) == plain(merkle.entries(rows))
    assert dict(manifest_df.select("leaf", "tag").collect()) == {
        merkle.leaf(row): row[3] for row in rows
    }


def test_single_row_and_empty_manifests(spark):
    row = (None,) * 5
    assert manifest.build_manifest(table(spark, [row])).collect() == merkle.entries(
        [row]
    )
    assert manifest.build_manifest(table(spark, [])).isEmpty()


def test_only_unchanged_rows_verify_even_against_a_forged_entry(spark):
    rows = [(i, "s", "ab"[i % 2], 4, "Text") for i in range(30)]
    manifest_df = manifest.build_manifest(table(spark, rows))
    tampered_rows = [
        (1, "s", "b", 4, "text"),
        (2, None, "a", 4, "Text"),
        (99, "s", "a", 4, "Text"),
    ]
    forged_df = manifest_df.filter("doc_id = 1").withColumn(
        "leaf", lit(merkle.leaf(tampered_rows[0]))
    )
    docs_df = table(spark, tampered_rows + rows[20:])
    root = manifest_df.first().root
    results = manifest.verify_documents(
        docs_df, manifest_df.union(forged_df), root
    ).collect()
    assert dict(results) == {1: False, 2: False, 99: False} | dict.fromkeys(
        range(20, 30), True
    )


def test_manifest_matches_reference_on_sample(spark, medium, sample):
    rows = [tuple(doc[name] for name in manifest.DOCUMENT_FIELDS) for doc in sample]
    assert plain(queries.corpus_manifest(spark, medium).collect()) == plain(
        merkle.entries(rows)
    )
