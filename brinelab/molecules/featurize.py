"""Validate a column of SMILES strings and append molecular descriptors.

Structures are exploded into the atom table and aggregated back per input row within the same task. Input rows have a
unique key, so even a very frequent structure causes no data skew.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, trim, when

from brinelab.functions.numeric import quoted
from brinelab.molecules import rules
from brinelab.molecules.atoms import build_atom_table
from brinelab.molecules.logp import LOGP_TERMS
from brinelab.study import KEY

ORGANIC_STATUSES = ("ok",)
VALID_STATUSES = ("ok", "inorganic")


def _sum_over_atoms(*terms: str) -> str:
    """Build SQL that sums ``terms`` over a molecule's atoms, or null if any is null. Rounding masks summation order."""
    sums = " + ".join(f"sum(coalesce({term}, double('nan')))" for term in terms)
    return f"nanvl(round({sums}, 6), NULL)"


STATUS = f"""CASE
    WHEN count(element) = 0 THEN 'syntax'
    WHEN any({rules.EXCEEDS_VALENCE}) THEN 'valence'
    WHEN any({rules.IS_ACYCLIC_AROMATIC}) THEN 'aromatic'
    WHEN NOT any({rules.IS_CARBON}) THEN 'inorganic'
    ELSE 'ok' END"""

DESCRIPTORS = {
    "molwt": _sum_over_atoms(rules.WEIGHT),
    "logp": _sum_over_atoms(*LOGP_TERMS),
    "tpsa": _sum_over_atoms(rules.POLAR_AREA),
    "rotb": "max(rotors)",
    "aroprop": f"zeroifnull(try_divide(count_if(aromatic), count_if({rules.IS_HEAVY})))",
    "hbd": f"int(count_if({rules.IS_DONOR}))",
    "hba": f"int(count_if({rules.IS_ACCEPTOR}))",
    "ring_count": "max(rings)",
    "fraction_csp3": f"zeroifnull(try_divide(count_if({rules.IS_SATURATED_CARBON}), count_if({rules.IS_CARBON})))",
    "heavy_atoms": f"int(count_if({rules.IS_HEAVY}))",
    "bertz_ct": "round(max(bertz), 9)",
    "isotope_share": f"zeroifnull(try_divide(count(mass_number), count_if({rules.IS_HEAVY})))",
    "kekule_atoms": "int(count_if(aromatic AND NOT lower_case))",
    "structure_id": "max(graph_hash)",
}


def summarize_atoms(
    df: DataFrame,
    descriptors: Sequence[str],
    key_columns: Sequence[Column | str] = (KEY,),
    smiles_column: str = "smiles",
    kekule: bool = False,
    standardize: bool = False,
) -> DataFrame:
    """Return ``key_columns``, which must be a unique key, with ``status`` and the descriptors of valid structures."""
    definitions = DESCRIPTORS | (
        {"tpsa": _sum_over_atoms(rules.POLAR_AREA_WITH_FALLBACK)} if standardize else {}
    )
    aggregates = {"status": STATUS, **{name: definitions[name] for name in descriptors}}
    atoms_df = build_atom_table(
        df,
        key_columns,
        smiles_column,
        re.findall(r"\w+", " ".join(aggregates.values())),
        kekule,
        standardize,
    )
    grouped = atoms_df.groupBy(*atoms_df.columns[: len(key_columns)])
    return grouped.agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))


def featurize(
    df: DataFrame,
    descriptors: Sequence[str] = (),
    accepted_statuses: Sequence[str] = ORGANIC_STATUSES,
    smiles_column: str = "smiles",
    kekule: bool = False,
    standardize: bool = False,
) -> DataFrame:
    """Add ``status`` and ``descriptors`` to distinct rows. Descriptors are null outside ``accepted_statuses``.

    The status is the first match among 'missing', 'syntax', 'valence' (an atom has too many bonds),
    'aromatic' (a lowercase atom is not in a ring), 'inorganic' (valid, but without carbon) and 'ok'.
    With ``kekule``, aromaticity comes from Hueckel's rule instead of the SMILES notation. ``standardize`` implies this,
    also accepts nitro and similar groups written without charges, and gives every structure a ``tpsa``.
    """
    passthrough_columns = df.drop("status", *descriptors).columns
    # Pass the other columns through as grouping keys, aliased to avoid name collisions with the atom table.
    key_columns = [
        col(quoted(name)).alias(f"_input_{i}")
        for i, name in enumerate(passthrough_columns)
    ]
    molecules_df = summarize_atoms(
        df, descriptors, key_columns, smiles_column, kekule, standardize
    )
    status = when(trim(smiles_column) != "", col("status")).otherwise("missing")
    descriptor_columns = {
        name: when(col("status").isin(*accepted_statuses), col(name))
        for name in descriptors
    }
    return molecules_df.toDF(*passthrough_columns, "status", *descriptors).withColumns(
        {"status": status, **descriptor_columns}
    )


def featurize_valid(
    df: DataFrame, descriptors: Sequence[str], kekule: bool = False
) -> DataFrame:
    """Return the rows with a valid structure, including inorganic ones, with their descriptors."""
    return (
        featurize(df, descriptors, VALID_STATUSES, kekule=kekule)
        .filter(col("status").isin(*VALID_STATUSES))
        .drop("status")
    )
