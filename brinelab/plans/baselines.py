"""End-to-end studies of the cheap baseline models, which set a benchmark before training a forest or a network."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from brinelab.cluster import Workspace, checkpoint
from brinelab.models.linear import LinearSpec
from brinelab.models.pipelines import TreeSpec
from brinelab.operators.experiments import holdout_report_with_cv
from brinelab.operators.metrics import regression_metrics
from brinelab.operators.repetition import (
    RUN_KEY,
    to_prediction_log,
    paired_differences,
    repeated_predictions,
)
from brinelab.operators.selection import select_by_ablation
from brinelab.operators.shaping import union_with_label
from brinelab.operators.splits import assign_split, side
from brinelab.operators.statistics import group_summary
from brinelab.plans.diagnostics import DATASET_PAIR_KEY, TEST_TRAIN_RATIO
from brinelab.plans.inputs import read_complete_rows, read_split_rows
from brinelab.sources.files import Outputs
from brinelab.study import (
    ADDED_DESCRIPTORS,
    CORE_DESCRIPTORS,
    EXPANDED_DESCRIPTORS,
    KEY,
    REPEAT_SEEDS,
    TARGET,
)

SEED_STUDY_MODELS = {
    "Linear": LinearSpec(CORE_DESCRIPTORS),
    "Linear_ext": LinearSpec(EXPANDED_DESCRIPTORS),
}
FEATURE_SELECTION_MODELS = {
    "linear": LinearSpec(EXPANDED_DESCRIPTORS),
    "tree": TreeSpec(EXPANDED_DESCRIPTORS),
}


def baseline_seed_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the core and expanded linear models on each dataset with 25 seeds, and log every test prediction.

    Returns per-run metrics. Writes ``prediction_log.parquet`` (the input to the diagnostics jobs),
    ``baseline_stability`` (RMSE variation across seeds) and ``baseline_gain`` (the improvement from the added
    descriptors, paired by split).
    """
    outputs = Outputs(spark, out_dir)
    complete_df = read_complete_rows(spark, data_dir, spread=True)
    with Workspace(spark) as workspace:
        predictions_df = workspace.store(
            repeated_predictions(complete_df, SEED_STUDY_MODELS, REPEAT_SEEDS)
        )
        log_df = outputs.table(
            "prediction_log.parquet",
            to_prediction_log(predictions_df, datetime.now(UTC)),
        )
    metrics_df = checkpoint(
        regression_metrics(
            log_df.withColumn("residual", expr("y_exp - y_pred")), RUN_KEY, "y_exp"
        )
    )
    outputs.report(
        "baseline_stability",
        group_summary(metrics_df, ["model", *DATASET_PAIR_KEY], "rmse"),
        "model",
        *DATASET_PAIR_KEY,
    )
    outputs.report(
        "baseline_gain",
        paired_differences(metrics_df, "Linear", DATASET_PAIR_KEY, TEST_TRAIN_RATIO),
        *DATASET_PAIR_KEY,
    )
    return metrics_df


def baseline_selection_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select added descriptors by ablation for the linear and tree models, then cross-validate and test each model.

    Feature selection uses a 20% holdout of the training rows to avoid leakage into the test metrics. Writes
    ``baseline_ablation``, ``baseline_selection`` and each model's selected feature table as ``selected/<model>``.
    """
    outputs = Outputs(spark, out_dir)
    split_df = read_split_rows(spark, data_dir)
    inner_split_df = assign_split(side(split_df, "train"), purpose="holdback")
    ablations, reports = {}, {}
    for name, spec in FEATURE_SELECTION_MODELS.items():
        features, ablations[name], _ = select_by_ablation(
            inner_split_df, spec, CORE_DESCRIPTORS, ADDED_DESCRIPTORS
        )
        selected_df = outputs.table(
            f"selected/{name}", split_df.select(KEY, "split", TARGET, *features)
        )
        report_df = holdout_report_with_cv(
            selected_df, replace(spec, features=features)
        )
        reports[name] = report_df.select(lit(",".join(features)).alias("features"), "*")
    result_df = checkpoint(union_with_label(reports, "model"))
    outputs.report(
        "baseline_ablation",
        union_with_label(ablations, "model"),
        "model",
        desc("delta_rmse"),
        "feature",
    )
    outputs.report("baseline_selection", result_df, "model")
    return result_df
