"""Exploratory profiling of the modelling table before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, when

from brinelab.cluster import checkpoint
from brinelab.functions.numeric import all_finite
from brinelab.operators.distributions import histogram
from brinelab.operators.selection import audit_features, is_collinear, kept_features
from brinelab.operators.statistics import correlation_matrix, describe
from brinelab.operators.vectors import vector_correlations
from brinelab.sources.files import Outputs
from brinelab.sources.tables import read_table
from brinelab.study import EXPANDED_DESCRIPTORS, KEY, TARGET

CANDIDATE_FEATURES = (*EXPANDED_DESCRIPTORS, "isotope_share")
TARGET_BINS = 40


def descriptor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of each measurement column."""
    return describe(
        read_table(spark, data_dir, "descriptors").drop(KEY, "structure_id")
    )


def descriptor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the label and descriptors, flagging collinear descriptor pairs."""
    matrix = correlation_matrix(
        read_table(spark, data_dir, "descriptors"), [TARGET, *EXPANDED_DESCRIPTORS]
    )
    collinear = is_collinear() & (col("feature_a") != TARGET)
    return matrix.select(
        "feature_a", "feature_b", "n_rows", "r", collinear.alias("collinear")
    )


def feature_vector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the embedding dimensions (0-indexed), flagging collinear pairs."""
    matrix = vector_correlations(read_table(spark, data_dir, "embeddings"), "embedding")
    flagged = matrix.withColumn("collinear", is_collinear())
    return flagged.withColumnsRenamed(
        {"position_a": "feature_a", "position_b": "feature_b"}
    )


def descriptor_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag near-constant and redundant descriptors.

    Writes ``collinear_pairs`` and ``audited_descriptors``, which contains all rows but only the selected features.
    """
    out = Outputs(spark, out_dir)
    rows = read_table(spark, data_dir, "descriptors")
    matrix = checkpoint(correlation_matrix(rows, CANDIDATE_FEATURES))
    audit = checkpoint(audit_features(matrix))
    pairs = matrix.filter(is_collinear()).select("feature_a", "feature_b", "r")
    out.report("collinear_pairs", pairs, F.abs("r").desc())
    out.table(
        "audited_descriptors",
        rows.select(
            KEY, "structure_id", TARGET, *kept_features(audit, CANDIDATE_FEATURES)
        ),
    )
    return audit


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a solubility histogram for each dataset to compare their distributions."""
    return histogram(
        read_table(spark, data_dir, "descriptors"), TARGET, TARGET_BINS, ["dataset"]
    )


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List molecules present in both datasets (a leakage risk for transfer tests) and compare their labels.

    The largest cross-dataset difference is derived from each dataset's min and max, which avoids a pairwise join.
    """
    rows = read_table(spark, data_dir, "descriptors").filter(all_finite([TARGET]))
    narrow, wide = (
        when(col("dataset") == name, col(TARGET)) for name in ("narrow", "wide")
    )
    structure_stats = rows.groupBy("structure_id").agg(
        count(narrow).alias("n_narrow"),
        count(wide).alias("n_wide"),
        avg(narrow).alias("narrow_mean"),
        avg(wide).alias("wide_mean"),
        greatest(F.max(narrow) - F.min(wide), F.max(wide) - F.min(narrow)).alias(
            "max_gap"
        ),
    )
    return structure_stats.filter("n_narrow > 0 AND n_wide > 0")
