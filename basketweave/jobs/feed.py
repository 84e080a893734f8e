"""Exactly-once ingestion of sales feed files.

Each line is routed to one of three tables: ``sales`` (typed records), ``quarantine`` (rejected
lines) or ``skipped`` (non-data lines). Together they track which lines have been loaded, and
``files`` holds each file's control totals.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from basketweave.functions import money
from basketweave.jobs.basket_table import add_sales, read_merged_baskets
from basketweave.runtime.scratch import cached, materialize_or_inline
from basketweave.sources import schemas
from basketweave.sources.sales_feed import (
    POSITION_COLUMNS,
    is_accepted,
    is_rejected,
    is_skipped,
    parse_feed,
)
from basketweave.sources.table_store import Commit, Table, TableStore

_LINE = {"file_name": "string", "line_no": "bigint", "status": "string"}

SALES = Table("sales", {**_LINE, **schemas.SALES}, bucket_by="file_name")
QUARANTINE = Table(
    "quarantine", {**_LINE, "line_text": "string"}, bucket_by="file_name"
)
SKIPPED = Table("skipped", _LINE, bucket_by="file_name")
FILES = Table(
    "files",
    {
        "file_name": "string",
        "accepted_lines": "bigint",
        "skipped_lines": "bigint",
        "rejected_lines": "bigint",
        "revenue": money.POS_AMOUNT,
    },
    key=("file_name",),
    bucket_by="file_name",
)
_LINE_TABLES = (SALES, QUARANTINE, SKIPPED)


def filter_new_lines(store: TableStore, feed: DataFrame) -> DataFrame:
    """Drop already loaded lines by file position, reading only the buckets of known files."""
    known_files = store.lookup(FILES, feed.select("file_name").distinct()).select(
        "file_name"
    )
    known_files = materialize_or_inline(known_files, "known-files")
    if known_files.isEmpty():
        return feed
    loaded_positions = [
        store.lookup(table, known_files).select(POSITION_COLUMNS)
        for table in _LINE_TABLES
    ]
    return feed.dropDuplicates(POSITION_COLUMNS).join(
        reduce(DataFrame.union, loaded_positions), POSITION_COLUMNS, "anti"
    )


def add_feed(commit: Commit, feed: DataFrame) -> DataFrame:
    """Write feed lines that have not been loaded yet and return the newly accepted sales."""
    with cached(parse_feed(filter_new_lines(commit.store, feed))) as lines:
        control_totals = lines.groupBy("file_name").agg(
            count_if(is_accepted()).alias("accepted_lines"),
            count_if(is_skipped()).alias("skipped_lines"),
            count_if(is_rejected()).alias("rejected_lines"),
            money.total(money.pos_revenue(), money.POS_AMOUNT).alias("revenue"),
        )
        commit.accumulate(FILES, control_totals)
        for table, predicate in zip(
            _LINE_TABLES, (is_accepted(), is_rejected(), is_skipped())
        ):
            commit.upsert(table, lines.filter(predicate).select(*table.columns))
    return commit.written(SALES)


def load_feed(store: TableStore, feed: DataFrame) -> None:
    """Load feed lines in a single commit. Reloading a file is idempotent."""
    with store.commit() as commit:
        add_feed(commit, feed)


def read_loaded_lines(store: TableStore) -> DataFrame:
    """Return the position and status of every loaded line, with parsed values for valid sales."""
    excluded_lines = store.read(QUARANTINE).select(*_LINE).union(store.read(SKIPPED))
    return store.read(SALES).unionByName(excluded_lines, allowMissingColumns=True)


def merge_feed(store: TableStore, feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Load feed lines and merge them into the basket table.

    Both steps share one commit, so neither a rerun nor a restart can add a line twice.

    Returns:
        The output of ``read_merged_baskets``, which is independent of how the lines were batched.
    """
    with store.commit() as commit:
        add_sales(commit, add_feed(commit, feed), catalog)
    return read_merged_baskets(store)
