"""Segment model persistence: a directory with one small JSON checkpoint per training pass."""

from collections.abc import Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from basketweave.kernels.dense import Matrix
from basketweave.runtime import files
from basketweave.settings import SegmentSettings


@dataclass(frozen=True)
class SegmentModel:
    """Centroids and the metadata needed to validate them or resume fitting.

    Attributes:
        input_digest: Fingerprint of the baskets the model was fitted on.
        passes: Number of completed passes over the profiles.
        finished: Whether the fit is complete.
    """

    centroids: Matrix
    settings: SegmentSettings
    input_digest: str
    passes: int
    finished: bool


def save_model(spark: SparkSession, path: str, model: SegmentModel) -> None:
    """Append a model checkpoint. Weights are saved at full precision, so they round-trip exactly."""
    files.append_entry(
        spark, path, {**asdict(model), "centroids": model.centroids.entries()}
    )


def iter_saved_models(spark: SparkSession, path: str) -> Iterator[SegmentModel]:
    """Yield all saved models, including unfinished checkpoints, newest first."""
    for entry in files.read_journal_entries(spark, path):
        centroids = Matrix.from_entries(entry.pop("centroids"))
        yield SegmentModel(centroids, SegmentSettings(**entry.pop("settings")), **entry)


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load the latest finished model, ignoring checkpoints from a refit in progress."""
    for model in iter_saved_models(spark, path):
        if model.finished:
            return model
    raise FileNotFoundError(f"no finished segment model in {path}")
