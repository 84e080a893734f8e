"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J round trips per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def append_entry(spark: SparkSession, journal: str, entry: dict) -> None:
    """Atomically append a small entry to a journal directory as the next numbered JSON file."""
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{journal}/.draft-{uuid4().hex}"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(entry).encode())
    finally:
        stream.close()
    names = _list_entry_names(spark, journal)
    next_index = int(names[-1].removesuffix(".json")) + 1 if names else 0
    if not file_system.rename(
        temp_path, _resolve_hadoop_path(spark, f"{journal}/{next_index:08d}.json")[1]
    ):
        raise OSError(f"couldn't add an entry to {journal}")


def read_journal_entries(spark: SparkSession, journal: str) -> Iterator[dict]:
    """Yield the entries written by ``append_entry``, newest first."""
    for name in reversed(_list_entry_names(spark, journal)):
        file_system, hadoop_path = _resolve_hadoop_path(spark, f"{journal}/{name}")
        stream = file_system.open(hadoop_path)
        try:
            content = stream.readAllBytes()
        finally:
            stream.close()
        yield json.loads(content)


def _list_entry_names(spark: SparkSession, journal: str) -> list[str]:
    return [name for name in list_names(spark, journal) if name.endswith(".json")]


def _create_new_dir(spark: SparkSession, path: str) -> tuple[Any, Any]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    file_system, hadoop_path = _create_new_dir(spark, path)
    file_system.deleteOnExit(hadoop_path)


@contextmanager
def temporary_folder(
    spark: SparkSession, path: str, keep_on_error: bool = False
) -> Iterator[None]:
    """Create a directory and delete it on context exit; ``keep_on_error`` retains it on failure."""
    file_system, hadoop_path = _create_new_dir(spark, path)
    skip_cleanup = keep_on_error
    try:
        yield
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            file_system.delete(hadoop_path, True)
