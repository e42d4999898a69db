"""Build molecular descriptor tables from raw SMILES strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from brinelab.cluster import checkpoint, repartition_evenly
from brinelab.functions.numeric import finite
from brinelab.molecules.featurize import (
    VALID_STATUSES,
    featurize_valid,
    featurize,
    summarize_atoms,
)
from brinelab.molecules.registry import register_molecules
from brinelab.molecules.tokens import prescreen_structures
from brinelab.operators.missing import missing_profile
from brinelab.operators.ranking import max_row_per_group
from brinelab.operators.shaping import union_with_label
from brinelab.operators.statistics import describe
from brinelab.sources.files import Outputs, compute_fingerprint
from brinelab.sources.tables import read_table
from brinelab.study import (
    ADDED_DESCRIPTORS,
    CORE_DESCRIPTORS,
    EARLY_FEATURES,
    EXPANDED_DESCRIPTORS,
    FINAL_FEATURES,
    KEY,
    TARGET,
)

CORE_FEATURES_TABLE = "core_features"


def _read_wide_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wide_compounds", spread=True).select(
        KEY, "smiles"
    )


def _compute_wide_descriptors(
    spark: SparkSession, data_dir: str, descriptors: Sequence[str]
) -> DataFrame:
    molecules = summarize_atoms(_read_wide_structures(spark, data_dir), descriptors)
    return molecules.filter(col("status").isin(*VALID_STATUSES)).drop("status")


def structure_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw SMILES for valid syntax and the presence of carbon, and count atoms and rings, in one JVM-only scan."""
    return prescreen_structures(_read_wide_structures(spark, data_dir)).select(
        KEY, "status", "heavy_atoms", "ring_count"
    )


def smiles_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each raw structure a validation status. Writes ``ok`` rows to ``accepted`` and the rest to ``rejects``."""
    out = Outputs(spark, out_dir)
    validated = checkpoint(featurize(_read_wide_structures(spark, data_dir)))
    out.table("accepted", validated.filter("status = 'ok'").drop("status"))
    out.table("rejects", validated.filter("status != 'ok'"))
    return validated.drop("smiles")


def atom_and_ring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid molecule's heavy atom count, ring count, aromatic proportion and sp3 carbon fraction."""
    return _compute_wide_descriptors(
        spark, data_dir, ["heavy_atoms", "ring_count", "aroprop", "fraction_csp3"]
    )


def molecular_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the molecular weight of each valid molecule, including hydrogens."""
    return _compute_wide_descriptors(spark, data_dir, ["molwt"])


def hydrogen_bond_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each valid molecule's hydrogen-bond donors and acceptors."""
    return _compute_wide_descriptors(spark, data_dir, ["hbd", "hba"])


def rotatable_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each valid molecule's rotatable bonds, excluding terminal, ring and amide-like bonds."""
    return _compute_wide_descriptors(spark, data_dir, ["rotb"])


def polar_surface_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid molecule's topological polar surface area (TPSA) from its nitrogen and oxygen atoms."""
    return _compute_wide_descriptors(spark, data_dir, ["tpsa"])


def logp_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each valid molecule's octanol/water logP, the strongest predictor of its solubility."""
    return _compute_wide_descriptors(spark, data_dir, ["logp"])


def bertz_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid molecule's Bertz complexity index from its bond symmetry and element diversity."""
    return _compute_wide_descriptors(spark, data_dir, ["bertz_ct"])


def kekule_aromaticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize valid molecules with aromaticity perception, so Kekule and aromatic SMILES get the same descriptors.

    ``kekule_atoms`` counts the aromatic atoms that were written in Kekule form (alternating double bonds).
    """
    return featurize_valid(
        _read_wide_structures(spark, data_dir),
        ["kekule_atoms", *EXPANDED_DESCRIPTORS],
        kekule=True,
    )


def catalog_deduplication(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each vendor catalogue row to its molecule and to the first row that lists that molecule.

    Writes the deduplicated molecules to ``catalog_molecules`` so that none is screened or ordered twice.
    """
    registry = register_molecules(read_table(spark, data_dir, "catalog_compounds"))
    Outputs(spark, out_dir).table("catalog_molecules", registry.molecules)
    return registry.members


def _read_narrow_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(
        spark, data_dir, "narrow_compounds", spread=True
    ).withColumnRenamed("measured_log_s", TARGET)
    return raw.select(
        KEY, "compound_name", "smiles", finite(TARGET), finite("baseline_log_s")
    )


def early_descriptor_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the narrow dataset's valid compounds with six descriptors as the CSV ``early_descriptors``."""
    out = Outputs(spark, out_dir)
    measurements = _read_narrow_measurements(spark, data_dir)
    featurized = featurize_valid(measurements, EARLY_FEATURES)
    featurized = checkpoint(
        featurized.select(
            *measurements.columns, "molwt", "logp", "hbd", "hba", "tpsa", "rotb"
        )
    )
    out.csv("early_descriptors", featurized)
    return featurized


def freeze_core_features(spark: SparkSession, data_dir: str, out: Outputs) -> DataFrame:
    """Get or create ``core_features``, the core descriptors and label of the narrow dataset's valid compounds."""
    raw = _read_narrow_measurements(spark, data_dir).select(KEY, "smiles", TARGET)
    return out.stage(
        CORE_FEATURES_TABLE,
        compute_fingerprint(raw),
        lambda: featurize_valid(raw, CORE_DESCRIPTORS).select(
            KEY, *CORE_DESCRIPTORS, TARGET
        ),
    )


def core_feature_freeze(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Freeze the core descriptors for training. Writes missing-value and summary stats to ``core_feature_checks``."""
    out = Outputs(spark, out_dir)
    frozen = freeze_core_features(spark, data_dir, out)
    values = frozen.drop(KEY)
    out.report(
        "core_feature_checks",
        missing_profile(values).join(describe(values), "column_name"),
        "column_name",
    )
    return frozen


def expand_features(frozen: DataFrame, structures: DataFrame) -> DataFrame:
    """Join SMILES and the six added descriptors to a feature table. The operation is idempotent."""
    added = featurize_valid(structures.select(KEY, "smiles"), ADDED_DESCRIPTORS)
    return (
        frozen.select(KEY, TARGET, *CORE_DESCRIPTORS)
        .join(added, KEY)
        .select(KEY, "smiles", TARGET, *EXPANDED_DESCRIPTORS)
    )


def expanded_descriptor_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ``expanded_features`` from the frozen core table, creating the core table first if it is missing."""
    out = Outputs(spark, out_dir)
    frozen = (
        out.read(CORE_FEATURES_TABLE)
        if out.finished(CORE_FEATURES_TABLE)
        else freeze_core_features(spark, data_dir, out)
    )
    return out.table(
        "expanded_features",
        expand_features(frozen, _read_narrow_measurements(spark, data_dir)),
    )


def _read_wide_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "wide_compounds", spread=True)
    return raw.select(KEY, "smiles", finite("solubility").alias(TARGET))


def wide_dataset_preparation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute descriptors for the wide dataset's organic compounds.

    Writes the forest's seven descriptors to ``wide_final``, all eleven to ``wide_expanded``, and the
    missing, invalid and inorganic structures to ``wide_rejects``.
    """
    out = Outputs(spark, out_dir)
    raw = _read_wide_measurements(spark, data_dir)
    featurized = checkpoint(featurize(raw, EXPANDED_DESCRIPTORS))
    organic = featurized.filter("status = 'ok'")
    out.table(
        "wide_rejects",
        featurized.filter("status != 'ok'").select(KEY, "smiles", "status"),
    )
    out.table("wide_final", organic.select(*raw.columns, *FINAL_FEATURES))
    return out.table(
        "wide_expanded", organic.select(*raw.columns, *EXPANDED_DESCRIPTORS)
    )


def modelling_table_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Featurize the organic compounds of both datasets into ``descriptors.parquet``, the input to the model jobs.

    The wide dataset is deduplicated to the latest revision per record, with ties going to the last arrival. Structures
    are standardised, so equivalent SMILES get the same descriptors and ``structure_id``. The output row ID is
    twice the source ID, plus 1 for the wide dataset. Writes rejected structures and their status to
    ``modelling_rejects``.
    """
    out = Outputs(spark, out_dir)
    descriptors = [*EXPANDED_DESCRIPTORS, "isotope_share"]
    revisions = read_table(spark, data_dir, "wide_compounds").drop(
        "lab", "compound_name"
    )
    latest = max_row_per_group(revisions, ["record_id"], ["revised_at", KEY])
    datasets = {
        "narrow": _read_narrow_measurements(spark, data_dir).drop("compound_name"),
        "wide": repartition_evenly(
            latest.select(KEY, "smiles", finite("solubility").alias(TARGET)), KEY
        ),
    }
    featurized = featurize(
        union_with_label(datasets, "dataset"),
        ["structure_id", *descriptors],
        standardize=True,
    )
    featurized = checkpoint(featurized)
    out.table(
        "modelling_rejects",
        featurized.filter("status != 'ok'").select("dataset", KEY, "smiles", "status"),
    )
    new_id = expr(f"shiftleft({KEY}, 1) + int(dataset = 'wide') AS {KEY}")
    columns = new_id, "dataset", "structure_id", TARGET, "baseline_log_s", *descriptors
    return out.table(
        "descriptors.parquet", featurized.filter("status = 'ok'").select(*columns)
    )
