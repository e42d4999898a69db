"""Comparison tables built from the result files of earlier studies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, desc_nulls_last

from brinelab.functions.text import recode
from brinelab.operators.ranking import max_row_per_group, number_rows
from brinelab.sources.files import Outputs
from brinelab.sources.reports import get_latest_importances, parse_report_lines
from brinelab.sources.tables import read_table

METRICS = (
    "test_rmse",
    "test_r2",
    "train_rmse",
    "train_r2",
    "max_depth",
    "n_estimators",
)
# Maps model names in result files to display names.
DISPLAY_NAMES = {
    "LinearRegression": "Linear Regression",
    "DecisionTreeRegressor": "Decision Tree",
    "RandomForestRegressor": "Random Forest (Base)",
    "Tuned_RF": "Random Forest (Tuned)",
}
# Column headers for the published tables.
DISPLAY_HEADERS = {
    "model": "Model",
    "test_rmse": "Test RMSE",
    "test_r2": "Test R²",
    "descriptor": "Descriptor",
    "gini_importance": "Importance",
    "delta_rmse": "ΔRMSE",
}


def _rank_within_study(rows: DataFrame, *order: Column | str) -> DataFrame:
    return number_rows(rows, order, ["study_id"]).withColumn(
        "place", col("place").cast("int")
    )


def model_comparison_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine all metrics files, whose schemas may differ, into one table. Writes the CSV ``all_metrics``."""
    metrics = parse_report_lines(
        read_table(spark, data_dir, "study_reports").filter("kind = 'metrics'"),
        "model",
        METRICS,
    )
    Outputs(spark, out_dir).csv("all_metrics", metrics)
    return metrics


def model_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each study's models by their latest test RMSE, using their display names.

    Writes the CSV tables ``leaderboard``, ``forest_impurity`` and ``forest_permutation``.
    """
    out = Outputs(spark, out_dir)
    reports = read_table(spark, data_dir, "study_reports")
    metrics = parse_report_lines(
        reports.filter("kind = 'metrics'"), "model", ["test_rmse", "test_r2"]
    )
    recoded = metrics.filter("model IS NOT NULL").withColumn(
        "model", recode(col("model"), DISPLAY_NAMES)
    )
    latest = max_row_per_group(
        recoded, ["study_id", "model"], ["file_id", "entry"]
    ).drop("file_id", "entry")
    ranked = _rank_within_study(latest, asc_nulls_last("test_rmse"), "model")

    out.csv(
        "leaderboard",
        ranked.orderBy("study_id", "place")
        .drop("place")
        .withColumnsRenamed(DISPLAY_HEADERS),
    )
    for kind, metric in {
        "forest_impurity": "gini_importance",
        "forest_permutation": "delta_rmse",
    }.items():
        importances = get_latest_importances(
            reports, kind, [metric]
        ).sortWithinPartitions("study_id", desc(metric))
        out.csv(kind, importances.withColumnsRenamed(DISPLAY_HEADERS))
    return ranked


def forest_importance_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each study's impurity and permutation importances. Writes the CSV ``forest_importances``."""
    reports = read_table(spark, data_dir, "study_reports")
    impurity = get_latest_importances(reports, "forest_impurity", ["gini_importance"])
    permutation = get_latest_importances(
        reports, "forest_permutation", ["delta_rmse", "delta_rmse_std"]
    )
    joined = impurity.join(permutation, ["study_id", "descriptor"])
    ranked = _rank_within_study(joined, desc_nulls_last("delta_rmse"), "descriptor")
    Outputs(spark, out_dir).csv("forest_importances", ranked)
    return ranked


def importance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the network's permutation importances with the forest's, filling missing values with 0."""
    reports = read_table(spark, data_dir, "study_reports")
    keys = ["study_id", "descriptor"]
    network = get_latest_importances(
        reports, "network_permutation", ["delta_rmse_mean"]
    ).toDF(*keys, "network_delta")
    forest = get_latest_importances(reports, "forest_permutation", ["delta_rmse"]).toDF(
        *keys, "forest_delta"
    )
    return network.join(forest, keys, "left").fillna(
        0.0, ["network_delta", "forest_delta"]
    )
