"""Deduplicate molecules across rows, regardless of how their SMILES are written."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, nvl, trim

from brinelab.cluster import repartition_evenly, store
from brinelab.molecules.featurize import VALID_STATUSES, featurize
from brinelab.operators.joins import salted_join
from brinelab.study import KEY

SMILES_PER_TASK = 200_000


class MoleculeRegistry(NamedTuple):
    """The distinct molecules in a table and the mapping from rows to molecules.

    ``molecules`` has one row per ``structure_id``, with its ``first_row_id``, that row's ``smiles``, the row count
    (``n_rows``) and the distinct SMILES count (``n_spellings``). ``members`` has one row per ``row_id``, with its
    ``status`` and its molecule's IDs and counts, which are null unless the structure is valid.
    """

    molecules: DataFrame
    members: DataFrame


def register_molecules(
    df: DataFrame, smiles_column: str = "smiles"
) -> MoleculeRegistry:
    """Group rows by standardised structure. ``row_id`` must be unique.

    Matching ignores atom order, ring labels, aromatic and nitro notation, stereochemistry and surrounding spaces, but
    distinguishes isotopes, charges and counter-ions. Molecules are identified by a 64-bit colour refinement hash, which
    can collide for highly symmetric cages of equal size. Each distinct SMILES string is standardised only once.
    """
    trimmed_df = df.select(KEY, trim(nvl(smiles_column, lit(""))).alias("smiles"))
    smiles_counts_df = trimmed_df.groupBy("smiles").agg(
        F.min(KEY).alias(KEY), count("*").alias("n_rows")
    )
    featurized_df = store(
        featurize(
            repartition_evenly(smiles_counts_df, KEY, SMILES_PER_TASK),
            ["structure_id"],
            VALID_STATUSES,
            standardize=True,
        )
    )
    molecules_df = (
        featurized_df.dropna(subset="structure_id")
        .groupBy("structure_id")
        .agg(
            F.min(KEY).alias("first_row_id"),
            min_by("smiles", KEY).alias("smiles"),
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_spellings"),
        )
    )
    molecules_df = store(molecules_df)
    status_df = featurized_df.select("smiles", "status", "structure_id")
    lookup_df = salted_join(
        status_df, molecules_df.drop("smiles").hint("merge"), ["structure_id"], "left"
    )
    members_df = salted_join(trimmed_df, lookup_df.hint("merge"), ["smiles"])
    return MoleculeRegistry(
        molecules_df,
        members_df.select(KEY, "status", *molecules_df.drop("smiles").columns),
    )
