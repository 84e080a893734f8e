"""An LSM-style index of previously seen line hashes, stored as levels of sorted runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.joins import lookup_join
from basketweave.runtime import files
from basketweave.runtime.sizing import get_shuffle_partitions

_RUN_SCHEMA = "line_hash binary, doc_id bigint"


class LineIndex:
    """Incremental index that finds the lines in each batch that another document owns.

    A run is a Parquet table of ``line_hash`` and the owning ``doc_id``, bucketed and sorted by
    hash. All runs use the same bucketing, so a batch is shuffled once and sort-merge joined with
    each run without shuffling stored rows. When a level reaches ``fanout`` runs, they are compacted
    into one run on the next level, which keeps the run count logarithmic in the number of batches.

    A batch is committed by a single journal entry after all its files are written. An index opened
    on the same folder resumes from the last commit. Nothing is deleted; runs that the latest entry
    does not reference can safely be expired.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = folder
        self._fanout = fanout
        initial_state = {
            "buckets": get_shuffle_partitions(spark),
            "levels": [[]],
            "repeats": {},
        }
        self._state = next(
            files.read_journal_entries(spark, f"{folder}/journal"), initial_state
        )

    @property
    def levels(self) -> list[list[str]]:
        """The names of the active runs on each level, lowest level first."""
        return self._state["levels"]

    def add(self, lines: DataFrame, batch_name: str) -> DataFrame:
        """Index a batch's unseen lines and return the rows whose line another document owns.

        Within a batch, the largest ``doc_id`` becomes the owner of a new line. The call is
        idempotent: reusing a batch name leaves the index unchanged and returns the same rows.

        Args:
            lines: Rows with non-null ``line_hash`` and ``doc_id``, plus any other columns.
        """
        if batch_name not in self._state["repeats"]:
            run = self._write_run(self._unseen(lines))
            duplicates_dir = f"repeats-{uuid4().hex}"
            duplicates = lookup_join(
                lines, self._read_run(run), ["line_hash", "doc_id"], "anti"
            )
            duplicates.write.parquet(f"{self._folder}/{duplicates_dir}")
            state = self._state | {
                "levels": self._compacted([[*self.levels[0], run], *self.levels[1:]]),
                "repeats": self._state["repeats"] | {batch_name: duplicates_dir},
            }
            files.append_entry(self._spark, f"{self._folder}/journal", state)
            self._state = state
        path = f"{self._folder}/{self._state['repeats'][batch_name]}"
        return self._spark.read.schema(lines.schema).parquet(path)

    def _unseen(self, lines: DataFrame) -> DataFrame:
        owners = lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
        for level in self.levels:
            for run in level:
                owners = owners.join(
                    self._read_run(run).hint("merge"), "line_hash", "anti"
                )
        return owners

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        lowest_level, *higher_levels = levels
        if len(lowest_level) < self._fanout:
            return levels
        merged_run = self._write_run(
            reduce(DataFrame.union, map(self._read_run, lowest_level))
        )
        next_level, *remaining_levels = higher_levels or [[]]
        return [[], *self._compacted([[*next_level, merged_run], *remaining_levels])]

    def _write_run(self, owners: DataFrame) -> str:
        run = f"run-{uuid4().hex}"
        num_buckets = self._state["buckets"]
        writer = owners.repartition(num_buckets, "line_hash").write.format("parquet")
        with self._table_name() as name:
            writer.bucketBy(num_buckets, "line_hash").sortBy("line_hash").saveAsTable(
                name, path=f"{self._folder}/{run}"
            )
        return run

    def _read_run(self, run: str) -> DataFrame:
        location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. Dropping the external table keeps its files.
        """
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
