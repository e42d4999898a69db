"""Repeated holdout experiments that distinguish model differences from variance between splits."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_samp,
)

from brinelab.models.base import RegressorSpec
from brinelab.operators.experiments import cross_join_test_sets
from brinelab.operators.ranking import number_rows
from brinelab.operators.shaping import union_with_label
from brinelab.operators.splits import TRAIN_VALIDATION_TEST, repeated_split
from brinelab.study import KEY

RUN_KEY = ["model", "train_set", "test_set", "split_no"]


def repeated_predictions(
    df: DataFrame,
    specs: Mapping[str, RegressorSpec],
    seeds: Iterable[int],
    fractions: Mapping[str, float] = TRAIN_VALIDATION_TEST,
    key: str = KEY,
) -> DataFrame:
    """For each seed, fit each of ``specs`` on each ``dataset`` and predict the test rows of all datasets.

    Returns the ``RUN_KEY`` columns (``split_no`` is the seed), the key, the measured ``y_exp`` and the predicted
    ``y_pred``. All models share a seed's split; models that need no validation set also train on those rows. Each
    spec is fitted for all seeds and datasets in one call. Rows with a null ``dataset`` are excluded.
    """
    valid_df = (
        df.filter(col("dataset").isNotNull())
        .withColumn("train_set", col("dataset"))
        .drop("test_set")
    )
    split_df = repeated_split(valid_df, seeds, fractions, key, ["train_set"])
    test_df = cross_join_test_sets(split_df)

    def fit_and_predict(spec: RegressorSpec) -> DataFrame:
        model = spec.fit(split_df, ["train_set", "seed"])
        scored = model.predict(
            test_df, ["train_set", "test_set", "seed", key, spec.target]
        )
        return scored.withColumnsRenamed(
            {"seed": "split_no", spec.target: "y_exp", "prediction": "y_pred"}
        )

    return union_with_label(
        {name: fit_and_predict(spec) for name, spec in specs.items()}, "model"
    )


def to_prediction_log(
    predictions: DataFrame, logged_at: datetime, after_id: int = 0, key: str = KEY
) -> DataFrame:
    """Convert ``repeated_predictions`` output to log entries, with IDs from ``after_id + 1`` in run and key order."""
    numbered = number_rows(predictions, [*RUN_KEY, key])
    log_id = (col("place").cast("bigint") + after_id).alias("log_id")
    timestamp = lit(logged_at).alias("logged_at")
    return numbered.select(log_id, *RUN_KEY, key, "y_exp", "y_pred", timestamp)


def paired_differences(
    runs: DataFrame,
    baseline: str,
    by: Sequence[str],
    test_train_ratio: float,
    metric: str = "rmse",
) -> DataFrame:
    """Compare each model's error ``metric`` with the baseline's, per group, over the splits they share.

    ``runs`` has one row per group, model and ``split_no``. A negative ``mean_delta`` favours the model, and ties do
    not count as wins. Repeated splits share training rows, so their scores aren't independent: ``std_error`` is
    corrected using the ratio of test to training rows (Nadeau and Bengio 2003). ``t_value`` has ``n_splits - 1``
    degrees of freedom, and is null for a single split or when the differences have zero variance.
    """
    scored = runs.filter(col(metric).isNotNull())
    join_keys = [*by, "split_no"]
    baseline_df = scored.filter(col("model") == baseline).select(
        *join_keys, col(metric).alias("_standard")
    )
    paired = scored.filter(col("model") != baseline).join(baseline_df, join_keys)
    # Round so that floating-point noise from summation order can't turn a tie into a win.
    delta = F.round(col(metric) - col("_standard"), 12)
    summary = paired.groupBy("model", *by).agg(
        count("*").alias("n_splits"),
        count_if(delta < 0).alias("n_wins"),
        avg(delta).alias("mean_delta"),
        sqrt(var_samp(delta) * (1 / count("*") + test_train_ratio)).alias("std_error"),
    )
    return summary.withColumn("t_value", try_divide("mean_delta", "std_error"))
