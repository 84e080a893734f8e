"""Tests for upserts, atomic commits and compaction."""

import pytest

from basketweave.runtime.sizing import create_local_df
from basketweave.sources.table_store import Table, TableStore
from tests.support import rows

STOCK = Table("stock", {"id": "bigint", "units": "bigint"}, key=("id",), bucket_by="id")
SHELVES = Table("shelves", STOCK.columns, key=("id",), partition_by="id")
LOG = Table("log", STOCK.columns)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path), compact_after=3)


@pytest.fixture
def stock(spark):
    return lambda *records: create_local_df(spark, records, "id bigint, units bigint")


def test_upsert_keeps_latest_row_per_key_and_appends_to_unkeyed_table(store, stock):
    assert rows(store.read(STOCK)) == []
    for updates_df in (stock((1, 5), (2, 6)), stock((2, 7), (3, 8))):
        with store.commit() as commit:
            commit.upsert(STOCK, updates_df)
            commit.upsert(LOG, updates_df)
    assert rows(store.read(STOCK)) == [(1, 5), (2, 7), (3, 8)]
    assert rows(store.read(LOG)) == [(1, 5), (2, 6), (2, 7), (3, 8)]
    assert rows(store.lookup(STOCK, stock((2, 0), (9, 0)).select("id"))) == [(2, 7)]


def test_aborted_commit_leaves_tables_unchanged(store, stock):
    with store.commit() as commit:
        commit.replace(STOCK, stock((1, 5)))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace(STOCK, stock((1, 0)))
        commit.upsert(LOG, stock((1, 0)))
        raise InterruptedError
    with store.commit() as commit:
        commit.upsert(STOCK, stock((2, 6)))
    assert rows(store.read(STOCK)) == [(1, 5), (2, 6)]
    assert not store.has(LOG)


def test_totals_accumulate_across_compactions(store, stock):
    for i in range(5):
        with store.commit() as commit:
            commit.accumulate(STOCK, stock((0, 10), (1 + i % 2, 1)))
        assert (
            max(map(len, store.snapshot().tables["stock"].values()))
            < store.compact_after
        )
    assert rows(store.read(STOCK)) == [(0, 50), (1, 3), (2, 2)]


def test_detects_concurrent_write_conflict(store, stock):
    with pytest.raises(
        RuntimeError, match="another writer"
    ), store.commit() as stale_commit:
        stale_commit.upsert(STOCK, stock((1, 1)))
        with store.commit() as concurrent_commit:
            concurrent_commit.upsert(STOCK, stock((1, 2)))
    assert rows(store.read(STOCK)) == [(1, 2)]


def test_compaction_skips_unmodified_partitions(store, stock):
    with store.commit() as commit:
        commit.replace(SHELVES, stock((1, 0), (2, 0), (None, 0)))
    files_before = set(store.read(SHELVES).inputFiles())
    for units in (1, 2):
        with store.commit() as commit:
            commit.upsert(SHELVES, stock((2, units)))
    files_after = set(store.read(SHELVES).inputFiles())
    assert len(files_after) == 3 and all(
        "/_part=2/" in path for path in files_after ^ files_before
    )
    assert rows(store.read(SHELVES)) == [(1, 0), (2, 2), (None, 0)]
