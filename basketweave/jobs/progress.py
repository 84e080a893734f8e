"""Stage-level checkpointing for resuming interrupted jobs."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from basketweave.runtime import files

logger = logging.getLogger(__name__)


def _fingerprint_files(spark: SparkSession, paths: list[str]) -> int | None:
    """Hash file metadata to detect added, removed or rewritten files without reading content."""
    listing = spark.read.format("binaryFile").load(paths)
    return listing.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[
        0
    ]


class StageRunner:
    """Runs a job's stages in order, skipping those completed by a previous run.

    A stage is journaled only after all its outputs are written. Before it reruns, its entry and
    those of all later stages are invalidated, so partial output is never reused.

    Args:
        output: The job's output directory.
        inputs: The job's input files. Any change to them invalidates all stages.
    """

    def __init__(self, spark: SparkSession, output: str, inputs: list[str]) -> None:
        self._spark = spark
        self._journal = f"{output}/_progress"
        self._inputs = str(_fingerprint_files(spark, inputs))
        latest_entry = next(files.read_journal_entries(spark, self._journal), {})
        self._reusable = (
            latest_entry["finished"]
            if latest_entry.get("inputs") == self._inputs
            else []
        )
        self._finished: list[str] = []

    def stage(
        self,
        name: str,
        output_paths: list[str],
        write_fn: Callable[..., object],
        settings: object = None,
    ) -> None:
        """Call ``write_fn`` with the output paths, unless already complete for these settings."""
        stage_key = f"{name}: {settings}"
        outputs_complete = (
            files.exists(self._spark, f"{path}/_SUCCESS") for path in output_paths
        )
        if stage_key in self._reusable and all(outputs_complete):
            logger.info("reusing stage %s", name)
            self._finished.append(stage_key)
            return
        logger.info("running stage %s", name)
        self._reusable = []
        self._record()
        write_fn(*output_paths)
        self._finished.append(stage_key)
        self._record()

    def _record(self) -> None:
        entry = {"inputs": self._inputs, "finished": self._finished}
        files.append_entry(self._spark, self._journal, entry)
