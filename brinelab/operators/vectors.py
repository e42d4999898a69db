"""Correlations between features stored in an array column, such as embeddings or fingerprints.

Each task accumulates its rows into a Gram matrix in the JVM, and only those matrices are sent over the network.
Unlike ``correlation_matrix``, this avoids exploding to one row per feature pair, but requires complete rows.
"""

import numpy as np
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, forall, lit, posexplode, struct

from brinelab.cluster import Workspace
from brinelab.functions.numeric import finite
from brinelab.sources.tables import literal_table

# Each task and the driver hold the full matrix in memory, which takes 128 MB at this width.
MAX_WIDTH = 4096
# MLlib treats a variance below 1e-12 as zero. Scaling to this range keeps non-constant features well above that.
SCALED_RANGE = 2.0**20


def most_common_width(df: DataFrame, column: str) -> int:
    """Return the most common length of the non-null, non-empty arrays (the larger on a tie), or 0 if there are none."""
    width_counts_df = (
        df.select(array_size(column).alias("width"))
        .filter("width > 0")
        .groupBy("width")
        .count()
    )
    return width_counts_df.agg(F.max(struct("count", "width"))["width"]).first()[0] or 0


def filter_complete_vectors(df: DataFrame, column: str, width: int) -> DataFrame:
    """Return the rows whose array has exactly ``width`` elements, all of them finite."""
    return df.filter(
        (array_size(column) == width)
        & forall(column, lambda value: finite(value).isNotNull())
    )


def _pearson_matrix(arrays_df: DataFrame) -> np.ndarray:
    """Compute the Pearson correlation matrix from two or more complete rows, with NaN for constant features."""
    vectors_df = arrays_df.select(array_to_vector(arrays_df[0]).alias("vector"))
    scaler = MinMaxScaler(
        inputCol="vector", outputCol="stretched", min=1.0, max=SCALED_RANGE
    ).fit(vectors_df)
    matrix = (
        Correlation.corr(scaler.transform(vectors_df), "stretched").first()[0].toArray()
    )
    has_variance = scaler.originalMin.toArray() < scaler.originalMax.toArray()
    return np.where(
        np.outer(has_variance, has_variance), np.clip(matrix, -1, 1), np.nan
    )


def vector_correlations(
    df: DataFrame, column: str, width: int | None = None
) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of zero-based array indices (``position_a``, ``position_b``).

    Uses the ``n_rows`` rows that pass ``filter_complete_vectors``, including duplicates. ``width`` defaults to
    ``most_common_width``. ``r`` is null if there are fewer than two rows or either feature is constant.
    """
    width = most_common_width(df, column) if width is None else width
    if width > MAX_WIDTH:
        raise ValueError(
            f"{width} features are more than the {MAX_WIDTH} whose matrix one task can hold."
        )
    with Workspace(df.sparkSession) as workspace:
        arrays_df = workspace.store(
            filter_complete_vectors(df.select(column), column, width)
        )
        n_rows = arrays_df.count()
        matrix = (
            _pearson_matrix(arrays_df)
            if width and n_rows > 1
            else np.full((width, width), np.nan)
        )
    matrix_df = literal_table(
        df.sparkSession, enumerate(matrix), "position_a int, cells array<double>"
    )
    cells_df = matrix_df.select(
        "position_a", posexplode("cells").alias("position_b", "r")
    )
    return cells_df.select(
        "position_a",
        "position_b",
        lit(n_rows).cast("bigint").alias("n_rows"),
        finite("r"),
    )
