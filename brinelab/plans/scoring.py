"""Batch inference and explainability for saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trim

from brinelab.cluster import checkpoint, repartition_evenly
from brinelab.functions.numeric import all_finite
from brinelab.models.forest import Forest, load_forest
from brinelab.models.network import Networks
from brinelab.molecules.featurize import featurize
from brinelab.operators.experiments import score
from brinelab.operators.explain import partial_dependence, permutation_importance
from brinelab.plans.inputs import read_complete_rows
from brinelab.sources.files import Outputs
from brinelab.sources.tables import read_table
from brinelab.study import FINAL_FEATURES, KEY, TOP_FEATURES, TARGET


def _load_saved_forest(spark: SparkSession, data_dir: str) -> Forest:
    return load_forest(read_table(spark, data_dir, "saved_trees"), FINAL_FEATURES)


def saved_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the modelling table with the saved forest, including residuals for labelled rows."""
    return score(
        _load_saved_forest(spark, data_dir),
        read_table(spark, data_dir, "descriptors", spread=True),
    ).drop(TARGET)


def saved_forest_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved forest's partial dependence on each top feature, over all rows with finite features."""
    rows = read_table(spark, data_dir, "descriptors", spread=True).filter(
        all_finite(FINAL_FEATURES)
    )
    return partial_dependence(_load_saved_forest(spark, data_dir), rows, TOP_FEATURES)


def structure_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict solubility for each distinct SMILES string that represents a valid organic structure.

    Writes the remaining distinct strings and their status to ``screening_rejects``.
    """
    out = Outputs(spark, out_dir)
    by_smiles = read_table(spark, data_dir, "wide_compounds").groupBy(
        trim("smiles").alias("smiles")
    )
    structures = by_smiles.agg(count("*").alias("n_rows"), F.min(KEY).alias(KEY))
    featurized = checkpoint(
        featurize(repartition_evenly(structures, KEY), FINAL_FEATURES).drop(KEY)
    )
    out.table(
        "screening_rejects",
        featurized.filter("status != 'ok'").select("smiles", "n_rows", "status"),
    )
    return _load_saved_forest(spark, data_dir).predict(
        featurized.filter("status = 'ok'"), ["smiles", "n_rows", *FINAL_FEATURES]
    )


def saved_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the modelling table with each saved network, using that network's scaler."""
    networks = Networks(read_table(spark, data_dir, "saved_networks"))
    rows = read_table(spark, data_dir, "descriptors", spread=True)
    return networks.predict(rows, [KEY]).select("model", KEY, "prediction")


def saved_network_permutation_importance(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute permutation importances for the saved expanded-descriptor network over all complete rows."""
    network = Networks(read_table(spark, data_dir, "saved_networks")).named("MLP_ext")
    return permutation_importance(network, read_complete_rows(spark, data_dir))
