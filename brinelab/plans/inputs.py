"""Prepared inputs and fixed model configurations shared across jobs."""

import json
from collections.abc import Mapping
from dataclasses import replace
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from brinelab.functions.numeric import all_finite
from brinelab.models.batched_forest import BatchedForestSpec
from brinelab.models.forest import Engine, ForestSpec
from brinelab.models.training import NetworkSpec
from brinelab.operators.metrics import with_residuals
from brinelab.operators.splits import TRAIN_TEST, assign_split
from brinelab.sources.files import Outputs, read_parameters, compute_fingerprint
from brinelab.sources.tables import read_table
from brinelab.study import (
    CORE_DESCRIPTORS,
    EXPANDED_DESCRIPTORS,
    FINAL_FEATURES,
    KEY,
    TARGET,
)

FROZEN_SPLIT = "frozen_split"

# The untuned baseline network, followed by the best hyperparameters from the sweep for each feature set.
BASELINE_NETWORK = NetworkSpec(
    FINAL_FEATURES,
    hidden=(64, 32),
    dropout=0.3,
    lr=0.001,
    weight_decay=0.0001,
    standardize=False,
)
BASE_NETWORK = NetworkSpec(
    FINAL_FEATURES, hidden=(64, 32, 16, 8), dropout=0.0, lr=0.002, weight_decay=0.001
)
EXPANDED_NETWORK = NetworkSpec(
    EXPANDED_DESCRIPTORS, hidden=(256, 128), dropout=0.1, lr=0.002, weight_decay=0.00001
)


def tuned_network_specs(workers: int) -> dict[str, NetworkSpec]:
    """Return both tuned network specs by name, each configured to train with at least ``workers`` tasks."""
    return {
        "MLP_base": replace(BASE_NETWORK, workers=workers),
        "MLP_ext": replace(EXPANDED_NETWORK, workers=workers),
    }


def load_tuned_forest_spec(
    spark: SparkSession,
    parameters_path: str | None = None,
    engine: Engine = BatchedForestSpec,
) -> ForestSpec:
    """Load a forest spec from a JSON parameter file written by a grid search, defaulting to the packaged file."""
    if parameters_path:
        return engine.from_parameters(
            FINAL_FEATURES, read_parameters(spark, parameters_path)
        )
    return engine.from_parameters(
        FINAL_FEATURES,
        json.loads((files(__package__) / "tuned_forest.json").read_text()),
    )


def read_complete_rows(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the modelling rows whose label and eleven descriptors are all finite."""
    return read_table(spark, data_dir, "descriptors", spread).filter(
        all_finite([TARGET, *EXPANDED_DESCRIPTORS])
    )


def read_split_rows(
    spark: SparkSession, data_dir: str, fractions: Mapping[str, float] = TRAIN_TEST
) -> DataFrame:
    """Read the complete rows and assign the study's standard split."""
    return assign_split(read_complete_rows(spark, data_dir), fractions)


def freeze_split(
    df: DataFrame, outputs: Outputs, name: str = FROZEN_SPLIT
) -> DataFrame:
    """Split rows 80/20 and write the core features partitioned by ``split``, reusing the output if already written."""
    df = df.select(KEY, TARGET, *CORE_DESCRIPTORS)
    return outputs.stage(
        name, compute_fingerprint(df), lambda: assign_split(df), ["split"]
    ).select(KEY, "split", TARGET, *CORE_DESCRIPTORS)


def get_or_create_frozen_split(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Read the frozen split from the output directory, creating it first if no earlier job has written it."""
    return (
        outputs.read(FROZEN_SPLIT)
        if outputs.finished(FROZEN_SPLIT)
        else freeze_split(read_complete_rows(spark, data_dir), outputs)
    )


def filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Keep the prediction log rows with a finite measurement and prediction, and add their residuals."""
    return with_residuals(
        log_df.filter(all_finite(["y_exp", "y_pred"])), "y_exp", "y_pred"
    )
