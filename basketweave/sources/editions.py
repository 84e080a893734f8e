"""Atomic publishing of related outputs across directories, such as a catalog and its dictionary.

File systems can't replace two directories atomically, so a new version (*edition*) is first written
in full to a staging directory, referenced by a journal next to each output. A single commit marker
is then written to the staging directory, and only after that are the outputs overwritten. Until that
completes, ``current_path`` resolves to the staged copies. If a job fails at any point, readers that
use it see either all old or all new outputs.
"""

import posixpath
from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketweave.runtime import files

Output = tuple[DataFrame, Callable[[DataFrame, str], None]]


def publish_outputs(spark: SparkSession, outputs: Mapping[str, Output]) -> None:
    """Overwrite each output path with its materialized DataFrame, using the paired writer.

    The first output is truncated before any other changes and is written last, so even a reader
    that bypasses ``current_path`` never sees its rows alongside outputs from another version. A
    staging directory left by a failed job can be deleted after the next successful run.
    """
    (first_path, (first_df, first_writer)), *_ = outputs.items()
    if not any(
        files.exists(spark, candidate)
        for path in outputs
        for candidate in (path, _journal(path))
    ):
        _write_all(outputs)
        return
    staging_dir = files.to_absolute_path(
        spark, _get_sibling_path(first_path, f"staged-{uuid4().hex}")
    )
    with files.temporary_folder(spark, staging_dir, keep_on_error=True):
        for index, (path, (df, writer)) in enumerate(outputs.items()):
            writer(df, f"{staging_dir}/{index}")
            files.append_entry(
                spark, _journal(path), {"staging": staging_dir, "number": index}
            )
        files.append_entry(spark, f"{staging_dir}/commit", {"outputs": list(outputs)})
        first_writer(first_df.limit(0), first_path)
        _write_all(outputs)
        for path in outputs:
            files.append_entry(spark, _journal(path), {"staging": None})


def current_path(spark: SparkSession, path: str) -> str:
    """Return the path of an output's latest committed version, usually ``path`` itself."""
    for entry in files.read_journal_entries(spark, _journal(path)):
        if entry["staging"] is None:
            break
        if any(files.read_journal_entries(spark, f"{entry['staging']}/commit")):
            return f"{entry['staging']}/{entry['number']}"
    return path


def _write_all(outputs: Mapping[str, Output]) -> None:
    for path, (df, writer) in reversed(outputs.items()):
        writer(df, path)


def _get_sibling_path(path: str, suffix: str) -> str:
    parent_dir, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent_dir, f"_{name}.{suffix}")


def _journal(path: str) -> str:
    return _get_sibling_path(path, "editions")
