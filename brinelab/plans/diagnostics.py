"""Metrics and error diagnostics computed from the test prediction log.

All logged rows with a finite measurement and prediction are used, including reruns and duplicate deliveries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit

from brinelab.cluster import checkpoint
from brinelab.functions.aggregates import r2_or_exactness
from brinelab.functions.text import category_order, recode, format_mean_std
from brinelab.operators.distributions import (
    approximate_percentiles,
    ecdf,
    histogram,
    shared_histogram,
)
from brinelab.operators.joins import salted_join
from brinelab.operators.metrics import (
    error_distribution,
    compare_worst_cases,
    metrics_by_bins,
    regression_metrics,
    residuals_against,
)
from brinelab.operators.ranking import number_rows
from brinelab.operators.repetition import RUN_KEY, paired_differences
from brinelab.operators.shaping import pivot
from brinelab.operators.statistics import correlations_with, group_summary
from brinelab.plans.inputs import filter_valid_predictions
from brinelab.sources.files import Outputs
from brinelab.sources.tables import read_table
from brinelab.study import (
    COMPLEXITY_EDGES,
    EXPANDED_DESCRIPTORS,
    KEY,
    TOP_FEATURES,
    RESIDUAL_BINS,
    SIZE_EDGES,
    SOLUBILITY_EDGES,
)

DATASET_PAIR_KEY = ["train_set", "test_set"]
# Each run tests on 10% of a dataset's rows and trains on the rest.
TEST_TRAIN_RATIO = 1 / 9
# Display names of the study's final models, in display order.
MODEL_DISPLAY_NAMES = {
    "MLP_ext": "MLP (Expanded)",
    "MLP_base": "MLP (Base)",
    "RF": "Random Forest (Tuned)",
}
SHARED_BINS = 59


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_predictions(read_table(spark, data_dir, "prediction_log"))


def _read_log_with_descriptors(
    spark: SparkSession, data_dir: str, logged: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Left-join descriptors to the prediction log, salting the join because a control compound causes heavy skew."""
    log_df = _read_prediction_log(spark, data_dir).select(
        KEY, "model", "residual", *logged
    )
    return salted_join(
        log_df,
        read_table(spark, data_dir, "descriptors").select(KEY, *features),
        [KEY],
        "left",
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and r2 for every logged run."""
    return regression_metrics(
        _read_prediction_log(spark, data_dir), RUN_KEY, "y_exp", r2_or_exactness
    )


def error_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each model's pooled errors and its RMSE variation across runs. Writes ``error_summary``."""
    rmse_stats_df = group_summary(run_metrics(spark, data_dir), ["model"], "rmse").drop(
        "n_values"
    )
    summary_df = checkpoint(
        error_distribution(_read_prediction_log(spark, data_dir), ["model"]).join(
            rmse_stats_df, "model", "left"
        )
    )
    Outputs(spark, out_dir).report("error_summary", summary_df, "model")
    return summary_df


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of absolute error per model and dataset pair, in a single pass."""
    return approximate_percentiles(
        _read_prediction_log(spark, data_dir),
        "abs_error",
        [50, 90, 95, 99],
        ["model", *DATASET_PAIR_KEY],
    )


def model_stability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the models in display order, with the mean and standard deviation of their RMSE across runs."""
    rmse_stats_df = group_summary(run_metrics(spark, data_dir), ["model"], "rmse")
    return number_rows(
        rmse_stats_df,
        [category_order(col("model"), list(MODEL_DISPLAY_NAMES)), "model"],
    ).select(
        "model",
        col("place").cast("int"),
        recode(col("model"), MODEL_DISPLAY_NAMES).alias("display_name"),
        col("n_values").alias("n_runs"),
        "rmse_mean",
        "rmse_std",
        format_mean_std(col("rmse_mean"), col("rmse_std")).alias("label"),
    )


def paired_model_comparison(
    spark: SparkSession, data_dir: str, baseline: str = "RF"
) -> DataFrame:
    """Test whether each logged model's RMSE differs significantly from that of ``baseline``, pairing runs by split."""
    return paired_differences(
        checkpoint(run_metrics(spark, data_dir)),
        baseline,
        DATASET_PAIR_KEY,
        TEST_TRAIN_RATIO,
    )


def transfer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise RMSE across runs for each model and train/test dataset pair."""
    summary_df = group_summary(
        run_metrics(spark, data_dir), ["model", *DATASET_PAIR_KEY], "rmse"
    )
    return summary_df.withColumnRenamed("n_values", "n_runs")


def transfer_summary_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the expanded MLP and random forest RMSE statistics to one row per train/test dataset pair."""
    summary_df = transfer_summary(spark, data_dir)
    summary_df = summary_df.withColumnsRenamed(
        {"rmse_mean": "mean", "rmse_std": "std", "n_runs": "runs"}
    )
    wide_df = pivot(
        summary_df,
        DATASET_PAIR_KEY,
        "model",
        {"MLP_ext": "mlp", "RF": "rf"},
        ["mean", "std", "runs"],
    )
    numbered_df = number_rows(
        wide_df.fillna(0, ["mlp_runs", "rf_runs"]),
        [desc(name) for name in DATASET_PAIR_KEY],
    )
    label = concat("train_set", lit(" → "), "test_set").alias("label")
    return numbered_df.select(
        *DATASET_PAIR_KEY,
        label,
        col("place").cast("int"),
        *wide_df.drop(*DATASET_PAIR_KEY).columns
    )


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a residual histogram per model, with bins spanning that model's full range, including outliers."""
    return histogram(
        _read_prediction_log(spark, data_dir), "residual", RESIDUAL_BINS, ["model"]
    )


def shared_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a residual histogram per model, with shared bins that exclude the most extreme 1% of values."""
    return shared_histogram(
        _read_prediction_log(spark, data_dir), "residual", SHARED_BINS, ["model"]
    )


def abs_error_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full empirical CDF of each model's absolute errors."""
    return ecdf(_read_prediction_log(spark, data_dir), "abs_error", ["model"])


def residual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points for plotting residuals against the prediction, the measurement and the top descriptors."""
    log_df = _read_log_with_descriptors(
        spark, data_dir, ["log_id", "y_pred", "y_exp"], TOP_FEATURES
    )
    return residuals_against(
        log_df, ["y_pred", "y_exp", *TOP_FEATURES], ["log_id", "model"]
    )


def residual_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each model's residuals with every descriptor to identify systematic errors."""
    return correlations_with(
        _read_log_with_descriptors(spark, data_dir, ["log_id"], EXPANDED_DESCRIPTORS),
        "residual",
        EXPANDED_DESCRIPTORS,
        ["model"],
    )


def binned_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by bins of molecule size, complexity and measured solubility."""
    log_df = _read_log_with_descriptors(
        spark, data_dir, ["log_id", "y_exp"], ["heavy_atoms", "bertz_ct"]
    )
    bin_edges = {
        "heavy_atoms": SIZE_EDGES,
        "bertz_ct": COMPLEXITY_EDGES,
        "y_exp": SOLUBILITY_EDGES,
    }
    return metrics_by_bins(log_df, bin_edges, ["model"], "y_exp")


def worst_case_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expanded MLP with the random forest on the forest's highest-error compound in each split."""
    comparison_df = compare_worst_cases(
        _read_prediction_log(spark, data_dir),
        "RF",
        "MLP_ext",
        [*DATASET_PAIR_KEY, "split_no"],
        KEY,
        "log_id",
    )
    return comparison_df.withColumnsRenamed(
        {"error": "rf_error", "rival_error": "mlp_error"}
    )
