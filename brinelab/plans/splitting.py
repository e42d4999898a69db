"""Train/test splits, cross-validation folds, feature scaling and mini-batching for the modelling table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from brinelab.operators.joins import join_summary
from brinelab.operators.scaling import standardize
from brinelab.operators.splits import (
    TRAIN_VALIDATION_TEST,
    assign_folds,
    shuffled_batches,
    side,
    split_sizes,
)
from brinelab.plans.inputs import read_complete_rows, freeze_split, read_split_rows
from brinelab.sources.files import Outputs
from brinelab.study import EXPANDED_DESCRIPTORS, KEY, TARGET

EPOCHS = 100


def train_test_freeze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the 80/20 ``frozen_split`` so later jobs sharing the output directory use the same train and test rows."""
    return freeze_split(read_complete_rows(spark, data_dir), Outputs(spark, out_dir))


def three_way_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows 80/10/10 and annotate each row with the row and mini-batch counts of its split."""
    rows = read_split_rows(spark, data_dir, TRAIN_VALIDATION_TEST).select(KEY, "split")
    return join_summary(rows, split_sizes(rows), ["split"]).select(
        KEY, "split", "split_rows", "split_batches"
    )


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled, balanced and reproducible folds."""
    return assign_folds(side(read_split_rows(spark, data_dir), "train").select(KEY))


def standard_scaling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise all splits using training statistics. Writes ``scaled_descriptors`` with an added vector column."""
    rows = read_split_rows(spark, data_dir, TRAIN_VALIDATION_TEST).select(
        KEY, "split", TARGET, *EXPANDED_DESCRIPTORS
    )
    scaled = standardize(rows, EXPANDED_DESCRIPTORS, side(rows, "train")).withColumn(
        "features", array(*EXPANDED_DESCRIPTORS)
    )
    return Outputs(spark, out_dir).table("scaled_descriptors", scaled).drop("features")


def epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshuffle the training rows into mini-batches of 64 for every epoch."""
    return shuffled_batches(
        side(read_split_rows(spark, data_dir, TRAIN_VALIDATION_TEST), "train"), EPOCHS
    )
