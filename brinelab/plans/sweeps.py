"""Analyse the loss curves and hyperparameter sweep trials logged during network training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brinelab.functions.numeric import finite
from brinelab.functions.text import format_layer_widths
from brinelab.operators.curves import (
    best_epochs,
    best_trials,
    curve_bands,
    curve_rows,
    pending_settings,
)
from brinelab.plans.networks import FULL_GRID
from brinelab.sources.files import Outputs
from brinelab.sources.tables import read_table

OPTIMISER_PARAMS = ("dropout", "lr", "weight_decay")


def learning_curve_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each network's learning curves across runs, with a band showing run-to-run variation."""
    return curve_bands(read_table(spark, data_dir, "loss_curves"), ["model"])


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run's best epoch and count how many times its validation loss improved."""
    return best_epochs(read_table(spark, data_dir, "loss_curves"), ["run_id", "model"])


def trial_curve_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode each trial's loss arrays into one row per epoch. Writes the CSV ``trial_history``."""
    history = curve_rows(read_table(spark, data_dir, "sweep_trials"), ["trial_id"])
    Outputs(spark, out_dir).csv("trial_history", history)
    return history


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sweep's best trial by validation loss, with its hyperparameters and test RMSE."""
    return best_trials(
        read_table(spark, data_dir, "sweep_trials"), ["sweep_id"]
    ).select(
        *("sweep_id", "n_trials", "trial_id", "n_features"),
        format_layer_widths(col("hidden")).alias("hidden_label"),
        *OPTIMISER_PARAMS,
        "best_val_mse",
        finite("test_rmse"),
    )


def best_trial_parameters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each sweep's best hyperparameters to ``sweep_parameters`` as JSON Lines and read them back."""
    best_per_sweep = best_trials(
        read_table(spark, data_dir, "sweep_trials"), ["sweep_id"]
    )
    best_params = best_per_sweep.select(
        "sweep_id", "n_features", "hidden", *OPTIMISER_PARAMS
    )
    return Outputs(spark, out_dir).table(
        "sweep_parameters", best_params, file_format="json"
    )


def sweep_pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hyperparameter combinations in the full grid that each interrupted sweep still has to run."""
    param_grid = {"n_features": [len(features) for features in FULL_GRID["features"]]}
    param_grid |= {name: FULL_GRID[name] for name in ("hidden", *OPTIMISER_PARAMS)}
    pending = pending_settings(
        read_table(spark, data_dir, "sweep_trials"),
        param_grid,
        ["sweep_id"],
        "test_rmse",
    )
    hidden_label = format_layer_widths(col("hidden")).alias("hidden_label")
    return pending.select(
        "sweep_id", "n_features", hidden_label, *OPTIMISER_PARAMS, "attempts"
    )
