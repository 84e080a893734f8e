"""Test text queries against reference SQL, and check the plans of those that must be JVM-only."""

import os

import duckdb
import pytest

from basketweave.llm import queries, queries_sql
from tests.support import assert_rows


def run_duckdb_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def test_graph_search_has_high_recall(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    columns, expected = run_duckdb_query(data_dir, queries_sql.EXACT_NEAREST_VECTORS)
    result_df = queries.nearest_vectors(spark, data_dir)
    assert result_df.dtypes == list(zip(columns, ["bigint", "int", "bigint", "double"]))
    pairs = {row[::2] for row in result_df.collect()}
    assert len(pairs) == len(expected) and sum(
        row[::2] in pairs for row in expected
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.repeated_lines, queries.vector_clusters]
)
def test_query_matches_reference_sql(spark, medium, query):
    columns, expected = run_duckdb_query(
        medium, getattr(queries_sql, query.__name__.upper())
    )
    result_df = query(spark, medium)
    assert result_df.columns == columns
    assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.pseudonymized_texts]
)
def test_query_plan_has_no_python_udf_or_shuffle(spark, small, capsys, query):
    query(spark, small).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )
