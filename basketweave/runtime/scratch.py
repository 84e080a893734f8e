"""Intermediate tables, kept where the loss of an executor cannot take them away."""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from basketweave.runtime import files

_INLINE_ROWS = 2_000
# Within a scope, shuffle files go after each step, and wide rows reach Python in small batches.
_SCOPE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_open_scope_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}
_scopes_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_dir(spark: SparkSession) -> str:
    parent = get_checkpoint_dir(spark)
    owner = (spark.sparkContext.applicationId, parent)
    if owner not in _application_dirs:
        folder = f"{parent}/basketweave-{uuid4().hex}"
        files.create_temp_dir(spark, folder)
        _application_dirs[owner] = folder
    return _application_dirs[owner]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder. It lasts as long as its scope or the application."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{name}-{uuid4().hex}"


def new_application_path(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder that lasts as long as the application, even in a scope."""
    return f"{_get_application_dir(spark)}/{name}-{uuid4().hex}"


def materialize(
    table: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Compute a table once, into scratch Parquet files, and return a reader of those files.

    This cuts the lineage, lets every later pass read only the columns it needs, and gives the
    planner a measured size where it would otherwise have a guess. ``compression`` names a Parquet
    codec other than the session's.
    """
    return _stored(table, new_scratch_path(table.sparkSession, name), compression)


def materialize_or_inline(table: DataFrame, name: str) -> DataFrame:
    """Like ``materialize``, but a table of a few short rows is held in the plan, without files."""
    head = table.limit(_INLINE_ROWS + 1).toArrow()
    if len(head) > _INLINE_ROWS:
        return materialize(table, name)
    return table.sparkSession.createDataFrame(head, table.schema)


def _stored(table: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    table.write.parquet(path, compression=compression)
    return table.sparkSession.read.schema(table.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Release a block's scratch tables when it ends, and its shuffle files after each step."""
    folder = f"{_get_application_dir(spark)}/scope-{uuid4().hex}"
    with files.temporary_folder(spark, folder), _apply_scope_settings(spark):
        outer = _scope_dir.set(folder)
        try:
            yield
        finally:
            _scope_dir.reset(outer)


@contextmanager
def _apply_scope_settings(spark: SparkSession) -> Iterator[None]:
    """The settings are the whole session's, so the last scope to end restores them."""
    with _scopes_lock:
        _original_settings.setdefault(
            spark, {key: spark.conf.get(key) for key in _SCOPE_SETTINGS}
        )
        _open_scope_counts[spark] += 1
        for setting in _SCOPE_SETTINGS.items():
            spark.conf.set(*setting)
    try:
        yield
    finally:
        with _scopes_lock:
            _open_scope_counts[spark] -= 1
            if not _open_scope_counts[spark]:
                del _open_scope_counts[spark]
                for setting in _original_settings.pop(spark).items():
                    spark.conf.set(*setting)


def _reads_files(table: DataFrame) -> bool:
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return any(
        leaves.apply(at).nodeName() != "LocalRelation" for at in range(leaves.size())
    )


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job, which takes a table or a session first, in a scope that its result outlasts."""

    @wraps(job)
    def scoped(
        source: DataFrame | SparkSession, /, *args: object, **kwargs: object
    ) -> DataFrame:
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        path = new_scratch_path(spark, job.__name__.strip("_"))
        with scratch_scope(spark):
            result = job(source, *args, **kwargs)
            return _stored(result, path) if _reads_files(result) else result

    return scoped


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Keep a table on the executors during a block. Lost parts are recomputed from lineage."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()
