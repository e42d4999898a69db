"""Candidate split thresholds per feature: between distinct values, or at quantiles for high-cardinality features.

Thresholds depend only on the exact ranks of all rows, so shifting or scaling a feature transforms them the same way
and leaves bin assignments unchanged.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import Bucketizer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    spark_partition_id,
)

from brinelab.cluster import checkpoint
from brinelab.functions.numeric import finite_array
from brinelab.models.base import collect_per_group
from brinelab.operators.ranking import compute_bucket_offsets


def _compute_bin_bounds(
    df: DataFrame, features: Sequence[str], max_bins: int, group_cols: Sequence[str]
) -> DataFrame:
    """Return the minimum (``least``) and maximum (``most``) value per group, ``_feature`` index and bin."""
    feature_key = [*group_cols, "_feature"]
    bucket_key = [*group_cols, "_feature", "_bucket"]
    values = df.select(
        *group_cols, posexplode(finite_array(features)).alias("_feature", "value")
    ).dropna(subset="value")
    value_counts = (
        values.groupBy(*feature_key, "value").count().orderBy(*feature_key, "value")
    )
    # Range partition bounds are sampled, so checkpoint to pin them before computing per-partition counts.
    bucketed = checkpoint(value_counts.withColumn("_bucket", spark_partition_id()))
    cardinalities = bucketed.groupBy(feature_key).agg(count("*").alias("n_values"))
    bucket_offsets = compute_bucket_offsets(bucketed, feature_key, col("count")).join(
        cardinalities, feature_key
    )
    cumulative_counts = bucketed.withColumn(
        "reach", F.sum("count").over(Window.partitionBy(bucket_key).orderBy("value"))
    )
    # Bin each value by its midrank, so that a very frequent value gets its own bin.
    bin_id = expr(
        f"if(n_values <= {max_bins}, value, floor((_before + reach - count / 2) * {max_bins} / total))"
    )
    grouped_by_bin = cumulative_counts.join(
        bucket_offsets.hint("shuffle_hash"), bucket_key
    ).groupBy(*feature_key, bin_id)
    return grouped_by_bin.agg(
        F.min("value").alias("least"), F.max("value").alias("most")
    )


def compute_thresholds(
    df: DataFrame,
    features: Sequence[str],
    max_bins: int,
    group_cols: Sequence[str] = (),
) -> dict[tuple, list[np.ndarray]]:
    """Return fewer than ``max_bins`` ascending thresholds per group and feature. Non-finite values are ignored."""
    sorted_bounds = sort_array(collect_list(array("least", "most")))
    summary = (
        _compute_bin_bounds(df, features, max_bins, group_cols)
        .groupBy(*group_cols, "_feature")
        .agg(sorted_bounds)
    )
    thresholds = {}
    for *keys, feature, bins in collect_per_group(summary, len(features)):
        lower = np.array(bins)[:-1, 1]
        upper = np.array(bins)[1:, 0]
        group_thresholds = thresholds.setdefault(
            tuple(keys), [np.empty(0)] * len(features)
        )
        group_thresholds[feature] = np.clip(
            lower / 2 + upper / 2, lower, np.nextafter(upper, -math.inf)
        )
    return thresholds


def build_bucketizer(
    thresholds: Sequence[np.ndarray], features: Sequence[str], bin_cols: Sequence[str]
) -> Bucketizer:
    """Build a stage that bins the features into ``bin_cols``. A value equal to a threshold falls in the lower bin."""
    # Bucketizer requires two bins even for a constant feature, so add a separate bin for the largest double.
    edges = [
        [
            -math.inf,
            *np.nextafter(feature_thresholds, math.inf),
            np.finfo(float).max,
            math.inf,
        ]
        for feature_thresholds in thresholds
    ]
    return Bucketizer(
        splitsArray=edges,
        inputCols=list(features),
        outputCols=list(bin_cols),
        handleInvalid="keep",
    )


class RankBinner(Estimator, HasInputCols, HasOutputCols):
    """An estimator that bins each feature using ``compute_thresholds``.

    Fitting returns a plain ``Bucketizer``, so the fitted pipeline runs in the JVM and loads without this library.
    """

    maxBins = Param(
        Params._dummy(), "maxBins", "the most bins per feature", TypeConverters.toInt
    )

    def __init__(
        self, inputCols: Sequence[str], outputCols: Sequence[str], maxBins: int
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols), outputCols=list(outputCols), maxBins=maxBins
        )

    def _fit(self, dataset: DataFrame) -> Bucketizer:
        thresholds = compute_thresholds(
            dataset, self.getInputCols(), self.getOrDefault(self.maxBins)
        )[()]
        return build_bucketizer(thresholds, self.getInputCols(), self.getOutputCols())
