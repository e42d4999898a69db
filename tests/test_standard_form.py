"""Tests for molecule standardization and structure IDs against electron counting and brute-force graph isomorphism."""

import random
from collections import defaultdict
from itertools import combinations, product

import pandas as pd

from brinelab.molecules.featurize import VALID_STATUSES, featurize
from brinelab.molecules.registry import register_molecules
from brinelab.plans import structures
from brinelab.sources.tables import literal_table, read_table
from brinelab.study import EXPANDED_DESCRIPTORS
from tests import plain_chemistry
from tests.helpers import to_sorted_pandas, load, get_executed_plan

# Ring fragment -> (ring atom count, pi electron count). None marks a saturated carbon, which breaks conjugation.
RING_FRAGMENTS = {
    "C=C": (2, 2),
    "N=C": (2, 2),
    "O": (1, 2),
    "N(C)": (1, 2),
    "C(=O)": (1, 0),
    "[CH+]": (1, 0),
}
RING_FRAGMENTS |= {"[CH-]": (1, 2), "B": (1, 0), "C": (1, None)}
BOND_SYMBOLS = {"s": "-", "d": "=", "t": "#", "a": ":"}


def table(spark, smiles_list):
    return literal_table(spark, enumerate(smiles_list), "row_id bigint, smiles string")


def featurize_standardized(spark, smiles_list, descriptors) -> pd.DataFrame:
    return to_sorted_pandas(
        featurize(
            table(spark, smiles_list).repartition(8),
            descriptors,
            VALID_STATUSES,
            standardize=True,
        ),
        "row_id",
    )


def randomize_smiles(smiles: str, rng: random.Random) -> str:
    """Return an equivalent SMILES string with shuffled atoms and every bond written as a ring closure."""
    atoms = plain_chemistry.SmilesParser(smiles).atoms
    ring_labels = {}
    tokens = []
    for atom in rng.sample(atoms, len(atoms)):
        token = atom.element.lower() if atom.aromatic else atom.element
        if atom.written is not None:
            token = f"[{atom.mass or ''}{token}H{atom.written}{atom.charge:+}]"
        for neighbor, bond_type in atom.bonds.items():
            token += f"{BOND_SYMBOLS[bond_type]}%{ring_labels.setdefault(frozenset((atom, neighbor)), len(ring_labels)):02}"
        tokens.append(token)
    return ".".join(tokens)


def is_isomorphic(left_atoms, right_atoms, matched_pairs=()) -> bool:
    """Return whether a one-to-one atom mapping preserves elements, hydrogen counts and bonds."""
    if not left_atoms:
        return not right_atoms
    current = left_atoms[0]
    return any(
        (current.element, current.hydrogens) == (candidate.element, candidate.hydrogens)
        and all(
            current.bonds.get(left) == candidate.bonds.get(right)
            for left, right in matched_pairs
        )
        and is_isomorphic(
            left_atoms[1:],
            [atom for atom in right_atoms if atom is not candidate],
            (*matched_pairs, (current, candidate)),
        )
        for candidate in right_atoms
    )


def test_single_ring_aromaticity_follows_huckel_rule(spark):
    rings = [
        fragments
        for size in (1, 2, 3)
        for fragments in product(RING_FRAGMENTS, repeat=size)
    ]
    rings += [("C=C",) * size for size in range(4, 40)]
    result = featurize_standardized(
        spark, [f"C1=C{''.join(fragments)}1" for fragments in rings], ["kekule_atoms"]
    )
    for fragments, n_aromatic in zip(rings, result.kekule_atoms, strict=True):
        sizes, electrons = zip(
            *(RING_FRAGMENTS[fragment] for fragment in ("C=C", *fragments))
        )
        assert n_aromatic == (
            sum(sizes) if None not in electrons and sum(electrons) % 4 == 2 else 0
        ), fragments


def test_structure_id_and_descriptors_are_invariant_to_atom_order(spark, small):
    rng, smiles_list = random.Random(0), load(
        small, "catalog_compounds"
    ).smiles.dropna().str.strip(" ")
    smiles_list = [
        smiles
        for smiles in smiles_list
        if len(smiles) < 90
        and plain_chemistry.status(smiles) in (*VALID_STATUSES, "valence")
    ]
    smiles_list += [
        "CC1=CC=C(C)C=CC=C1",
        "c1cccc1",
        "c1ccc2c(c1)cc2",
        "O=N(=[18O])C",
        "[2H]C1=CC=CC=C1[H]",
    ]
    result = featurize_standardized(
        spark,
        [*smiles_list, *(randomize_smiles(smiles, rng) for smiles in smiles_list)],
        ["structure_id", *EXPANDED_DESCRIPTORS],
    )
    result = result.drop(columns=["row_id", "smiles"])
    assert result.structure_id.nunique() > 100
    pd.testing.assert_frame_equal(
        result[: len(smiles_list)], result[len(smiles_list) :].reset_index(drop=True)
    )


def test_structure_ids_match_iff_molecules_are_isomorphic(spark):
    rng = random.Random(2)
    tokens = "C C C C C N O (C) (O) (=O) (CC) 1 1 2 2 .".split()
    candidates = {
        "C" + "".join(rng.choices(tokens, k=rng.randint(2, 8))) for _ in range(6000)
    }
    candidates = sorted(
        smiles for smiles in candidates if plain_chemistry.status(smiles) == "ok"
    )
    result = to_sorted_pandas(featurize(table(spark, candidates), ["structure_id"]))
    isomers = defaultdict(list)
    for smiles, structure_id in zip(result.smiles, result.structure_id):
        atoms = plain_chemistry.SmilesParser(smiles).atoms
        isomers[tuple(sorted((atom.element, atom.hydrogens) for atom in atoms))].append(
            (atoms, structure_id)
        )
    pairs = [pair for group in isomers.values() for pair in combinations(group, 2)]
    assert {
        (is_isomorphic(left, right), left_id == right_id)
        for (left, left_id), (right, right_id) in pairs
    } == {(True, True), (False, False)}
    assert result.structure_id.nunique() == sum(
        len({isomer_id for _, isomer_id in group}) for group in isomers.values()
    )


def test_non_kekulizable_ring_is_unchanged(spark):
    result = featurize_standardized(
        spark,
        ["c1cccc1", "c1ccc1", "Cc1cccc1.C1=CC=CC=C1", "Cc"],
        ["aroprop", "kekule_atoms"],
    )
    assert list(result.status) == ["ok", "ok", "ok", "aromatic"]
    assert (list(result.aroprop[:3]), list(result.kekule_atoms[:3])) == (
        [1, 0, 11 / 12],
        [0, 0, 6],
    )


def test_standardization_adds_no_scan_exchange_or_join(spark, tiny):
    plan = get_executed_plan(
        featurize(
            read_table(spark, tiny, "catalog_compounds"),
            ["structure_id"],
            standardize=True,
        )
    )
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "Join", "search_rings(")
    ] == [1, 1, 0, 1]


def test_registry_preserves_all_rows_and_groups_only_valid_molecules(spark):
    smiles_list = [
        None,
        "",
        "C(",
        "C(",
        " C1=CC=CC=C1",
        "OCC",
        "CCO ",
        "[13CH3]CO",
        "O",
        *["c1ccccc1"] * 500,
    ]
    registry = register_molecules(
        table(spark, smiles_list).selectExpr("*", "7 AS n_rows", "'old' AS status")
    )
    members = (
        registry.members.orderBy("row_id")
        .select("status", "first_row_id", "n_rows", "n_spellings")
        .collect()
    )
    invalid_rows = [
        (status, None, None, None)
        for status in ("missing", "missing", "syntax", "syntax")
    ]
    benzene = ("ok", 4, 501, 2)
    ethanol = ("ok", 5, 2, 2)
    assert members == [
        *invalid_rows,
        benzene,
        ethanol,
        ethanol,
        ("ok", 7, 1, 1),
        ("inorganic", 8, 1, 1),
        *[benzene] * 500,
    ]
    assert list(to_sorted_pandas(registry.molecules, "first_row_id").smiles) == [
        "C1=CC=CC=C1",
        "OCC",
        "[13CH3]CO",
        "O",
    ]
    assert all(df.isEmpty() for df in register_molecules(table(spark, [])))


def test_catalog_deduplication_matches_per_row_standardization(spark, small, tmp_path):
    members_df = structures.catalog_deduplication(spark, small, tmp_path)
    standardized_df = featurize(
        read_table(spark, small, "catalog_compounds"),
        ["structure_id"],
        VALID_STATUSES,
        standardize=True,
    )
    rows = standardized_df.orderBy("row_id").collect()
    rows_by_structure = defaultdict(list)
    for row in rows:
        rows_by_structure[row.structure_id].append(row)
    del rows_by_structure[None]
    group_stats = {
        key: (group[0].row_id, len(group), len({r.smiles.strip() for r in group}))
        for key, group in rows_by_structure.items()
    }
    expected = [
        (
            row.row_id,
            row.status,
            row.structure_id,
            *group_stats.get(row.structure_id, [None] * 3),
        )
        for row in rows
    ]
    assert members_df.orderBy(
        "row_id"
    ).collect() == expected and "Broadcast" not in get_executed_plan(members_df)
    assert (
        len(pd.read_parquet(tmp_path / "catalog_molecules"))
        == len(group_stats)
        < len(rows) / 2
    )
