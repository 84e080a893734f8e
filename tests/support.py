"""Helpers for comparing Spark results with expected rows or with DuckDB."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from basketweave.runtime.sizing import create_local_df
from basketweave.sources.schemas import TABLES


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return _sort_records(map(tuple, df.select(*columns or ["*"]).collect()))


def make_basket_df(
    spark: SparkSession, segments: dict[str, list[set[int]]]
) -> DataFrame:
    """Build a basket DataFrame from each segment's itemsets, with a unique customer per basket."""
    basket_rows = [
        (name, sorted(items)) for name, baskets in segments.items() for items in baskets
    ]
    schema = "time_id bigint, customer_id bigint, segment string, items array<bigint>"
    return create_local_df(
        spark,
        [(1, customer_id, *row) for customer_id, row in enumerate(basket_rows)],
        schema,
    )


def make_packed_vector_df(
    spark: SparkSession, vectors: dict[int, dict], key: str
) -> DataFrame:
    """Build a packed vector DataFrame from each key's category-to-weight mapping."""
    entries = [
        (vec_id, sorted(v), [float(v[item]) for item in sorted(v)])
        for vec_id, v in vectors.items()
    ]
    return create_local_df(
        spark, entries, f"{key} bigint, items array<bigint>, weights array<double>"
    )


def collect_dense_profiles(profiles_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return customer IDs in ascending order and a dense weight matrix with one row per ID."""
    sparse_rows = sorted(rows(profiles_df, "customer_id", "items", "weights"))
    weights_pdf = pd.DataFrame(
        [dict(zip(items, weights)) for _, items, weights in sparse_rows]
    )
    return np.array([row[0] for row in sparse_rows]), weights_pdf.fillna(0).to_numpy()


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> tuple:
        non_floats = [repr(value) for value in record if not isinstance(value, float)]
        return non_floats, [value for value in record if isinstance(value, float)]

    return sorted(records, key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected and type(found) is type(expected)


def assert_rows(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that a DataFrame has the expected rows in any order, with a 1e-9 float tolerance."""
    actual = rows(df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, _sort_records(expected)):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} instead of {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a warehouse directory and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame matches a DuckDB query's columns and rows. Return the row count."""
    columns, expected = run_sql(data_dir, sql)
    assert sorted(df.columns) == sorted(columns)
    assert_rows(df.select(columns), expected)
    return len(expected)


def run_cases_concurrently(
    request: pytest.FixtureRequest, check: Callable
) -> Iterator[dict[str, Future]]:
    """Submit a module's selected test cases to a thread pool, since tiny Spark jobs mostly wait.

    ``check`` receives the session and a case's parameters, with ``warehouse`` resolved to its path.
    """
    spark = request.getfixturevalue("spark")
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for case in request.session.items:
        if case.module is request.module and request.fixturename in case.fixturenames:
            parameters = dict(case.callspec.params)
            parameters["warehouse"] = request.getfixturevalue(parameters["warehouse"])
            futures[case.name] = pool.submit(check, spark, **parameters)
    yield futures
    pool.shutdown(cancel_futures=True)


@contextmanager
def stopping(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch a function to fail after ``after`` calls, and assert that the block raises its error."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield
