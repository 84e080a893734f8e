"""Small vector tables. All vectors are made up for the tests."""

from collections.abc import Sequence
from math import inf, nan

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketweave.runtime.sizing import create_local_df

Row = tuple[int | None, list[float | None] | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "vector digest dimension shard block tile rank score cluster point odd.name".split()
)
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [nan, 0.0, 1.0],
    [0.0, inf, 1.0],
    [-inf, 0.0, 1.0],
]


def make_blobs(
    count: int, dimension: int, num_centres: int, std: float, seed: int = 0
) -> list[Row]:
    """Generate (ID, vector) rows in Gaussian clusters around random centres."""
    rng = np.random.default_rng(seed)
    means = rng.normal(size=(num_centres, dimension))[
        rng.integers(num_centres, size=count)
    ]
    return list(enumerate((means + std * rng.normal(size=means.shape)).tolist()))


def table(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Create a three-partition embedding DataFrame that also has the ``CONFLICTING_COLUMNS``."""
    df = create_local_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")
