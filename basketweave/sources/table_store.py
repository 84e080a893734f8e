"""Partitioned Parquet tables with upserts and atomic multi-table commits.

A commit writes only its changed rows to new directories, then appends one journal entry listing
the active directories of every partition::

    <root>/<table>/<version>-<attempt>.changes/_part=<n>    inserted or updated rows
    <root>/<table>/<version>-<attempt>.full/_part=<n>       a full partition
    <root>/_commits/<version>.json

Readers take the latest row per key and ignore unlisted directories, so a writer can safely fail at
any point. Lookups and compaction read only the partitions affected by a batch. Data files are never
overwritten or deleted. A store supports only one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, row_number, xxhash64

from basketweave.runtime import files
from basketweave.runtime.scratch import cached, scratch_scope
from basketweave.runtime.sizing import get_shuffle_partitions
from basketweave.sources.schemas import Columns, to_ddl

# Maps each partition of a table to its data directories, oldest first.
Partitions = dict[str, list[str]]


@dataclass(frozen=True)
class Table:
    """A stored table's definition. Rows are upserted by ``key``, or appended if there is no key.

    Attributes:
        partition_by: A low-cardinality column, such as the day, with one partition per value.
        bucket_by: A column to hash-partition by otherwise. With neither, there is one partition.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None

    def partition(self, buckets: int) -> Column:
        """Return an expression for a row's partition name."""
        column_name = self.partition_by or self.bucket_by
        if column_name is None:
            return lit("0")
        value = col(column_name).cast(self.columns[column_name])
        partition_value = (
            value if self.partition_by else pmod(xxhash64(value), lit(buckets))
        )
        return coalesce(partition_value.cast("string"), lit("none"))


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a store's tables after a given number of commits."""

    spark: SparkSession
    root: str
    commits: int
    buckets: int
    tables: dict[str, Partitions]

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self.tables

    def read(self, table: Table) -> DataFrame:
        """Read the full table. Later commits don't affect the result."""
        return self.rows_in(table, self.tables.get(table.name, {}))

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching ``keys_df``, whose key columns must determine the partition."""
        stored = self.tables.get(table.name, {})
        names = (
            keys_df.select(table.partition(self.buckets)).distinct().collect()
            if stored
            else []
        )
        matching_partitions = {
            name: stored[name] for (name,) in names if name in stored
        }
        return self.rows_in(table, matching_partitions, keys_df)

    def rows_in(
        self, table: Table, partitions: Partitions, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the partitions' current rows. Single-directory partitions need no shuffle."""

        def scan(needs_merging: bool) -> DataFrame:
            paths = [
                f"{self.root}/{table.name}/{directory}/_part={name}"
                for name, dirs in partitions.items()
                if (bool(table.key) and len(dirs) > 1) == needs_merging
                for directory in dirs
            ]
            df = self.spark.read.schema(
                f"{to_ddl(table.columns)}, _version int"
            ).parquet(*paths)
            df = df.filter(lit(bool(paths)))
            return df if keys_df is None else df.join(keys_df, keys_df.columns, "semi")

        newest_first = Window.partitionBy(*table.key).orderBy(desc("_version"))
        merged = (
            scan(True)
            .withColumn("_age", row_number().over(newest_first))
            .filter("_age = 1")
        )
        return scan(False).select(*table.columns).union(merged.select(*table.columns))


class TableStore:
    """A set of versioned tables under one root directory.

    Args:
        compact_after: Compact a partition once it spans this many directories.
        buckets: Number of partitions in a bucketed table. Defaults to the shuffle partition count
            and is fixed by the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        compact_after: int = 16,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.compact_after = compact_after
        self._blank = {
            "commits": 0,
            "buckets": buckets or get_shuffle_partitions(spark),
        }

    def snapshot(self) -> Snapshot:
        """Return a snapshot as of the latest commit."""
        entries = files.read_journal_entries(self.spark, f"{self.root}/_commits")
        return Snapshot(
            self.spark, self.root, **next(entries, {**self._blank, "tables": {}})
        )

    def next_version(self) -> int:
        """Return the zero-based version of the next commit."""
        return self.snapshot().commits

    def is_new(self) -> bool:
        """Return whether the store has no commits yet."""
        return not self.next_version()

    def has(self, table: Table) -> bool:
        """Return whether the table exists as of the latest commit."""
        return self.snapshot().has(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def lookup(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Run ``Snapshot.lookup`` as of the latest commit."""
        return self.snapshot().lookup(table, keys_df)

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Open a transaction that commits atomically when the block exits without error.

        Scratch tables created in the block are cleaned up on exit.
        """
        commit = Commit(self)
        with scratch_scope(self.spark):
            yield commit
        state = commit.pending
        if self.next_version() != state.commits:
            raise RuntimeError(f"another writer has changed {self.root}")
        entry = {
            "commits": state.commits + 1,
            "buckets": state.buckets,
            "tables": state.tables,
        }
        files.append_entry(self.spark, f"{self.root}/_commits", entry)


class Commit:
    """Staged writes for one version, at most one per table, readable through ``pending``."""

    def __init__(self, store: TableStore) -> None:
        self.store = store
        self.pending = store.snapshot()
        self._attempt = f"{self.pending.commits:010d}-{uuid4().hex[:12]}"
        self._written: dict[str, tuple[DataFrame, str]] = {}

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert rows into a table, replacing existing rows with the same key."""
        partitions = self.pending.tables.setdefault(table.name, {})
        for name, new_dirs in self._write(table, df, "changes").items():
            partitions[name] = partitions.get(name, []) + new_dirs
        limit = self.store.compact_after
        if to_compact := {
            name: dirs for name, dirs in partitions.items() if len(dirs) >= limit
        }:
            partitions.update(
                self._write(table, self.pending.rows_in(table, to_compact), "full")
            )

    def accumulate(self, table: Table, deltas: DataFrame) -> None:
        """Add deltas, one row per key, to a table of running totals."""
        if not self.pending.has(table):
            return self.upsert(table, deltas)
        sums = [
            F.sum(name).alias(name) for name in table.columns if name not in table.key
        ]
        with cached(deltas):
            stored = self.pending.lookup(table, deltas.select(*table.key))
            return self.upsert(
                table, stored.unionByName(deltas).groupBy(*table.key).agg(*sums)
            )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.pending.tables[table.name] = self._write(table, df, "full")

    def written(self, table: Table) -> DataFrame:
        """Read the rows staged for a table, including extra columns such as previous values."""
        df, path = self._written[table.name]
        return self.store.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def _write(self, table: Table, df: DataFrame, suffix: str) -> Partitions:
        directory = f"{self._attempt}.{suffix}"
        path = f"{self.store.root}/{table.name}/{directory}"
        typed = df.withColumns(
            {name: col(name).cast(dtype) for name, dtype in table.columns.items()}
        )
        self._written.setdefault(table.name, (typed, path))
        metadata_columns = {
            "_version": lit(self.pending.commits),
            "_part": table.partition(self.pending.buckets),
        }
        # Rebalance to write one file per small partition and split large ones across tasks.
        rebalanced = typed.withColumns(metadata_columns).hint("rebalance", "_part")
        rebalanced.sortWithinPartitions("_part", *table.key).write.parquet(
            path, partitionBy="_part"
        )
        names = [
            name.partition("_part=")[2]
            for name in files.list_names(self.store.spark, path)
        ]
        return {name: [directory] for name in names if name}
