"""Test SMILES validation and descriptors against known compounds and a per-molecule reference implementation."""

import random
import re
from functools import cache

import pandas as pd
import pytest

from brinelab.molecules import atoms
from brinelab.molecules.featurize import VALID_STATUSES, featurize
from brinelab.plans import structures
from brinelab.sources.files import Outputs
from brinelab.sources.tables import literal_table, read_table
from brinelab.study import CORE_DESCRIPTORS, EXPANDED_DESCRIPTORS, FINAL_FEATURES
from tests import plain_chemistry
from tests.helpers import to_sorted_pandas, load, get_executed_plan, read_report

plain_status = cache(plain_chemistry.status)
plain_descriptors = cache(plain_chemistry.describe)

# Molecular weight, logP, TPSA and rotatable bond count, as reported by established cheminformatics toolkits.
KNOWN_DESCRIPTORS = {
    "CCCCC(C)O": (102.177, 1.5574, 20.23, 3),
    "c1ccc2ccccc2c1": (128.174, 2.8398, 0, 0),
    "Nc1ccccc1": (93.129, 1.2688, 26.02, 0),
    "O=C1c2ccccc2C(=O)c3ccccc13": (208.216, 2.462, 34.14, 0),
    "COc1ccc(cc1)C(c2ccc(OC)cc2)C(Cl)(Cl)Cl": (345.653, 5.2059, 18.46, 4),
    "Oc1ccc(cc1)[N+](=O)[O-]": (139.11, 1.3004, 63.37, 1),
    "Nc1ccc(cc1)S(N)(=O)=O": (172.209, -0.0838, 86.18, 1),
    "CI": (141.939, 1.0512, 0, 0),
    "Cc1ccccc1Br": (171.037, 2.75752, 0, 0),
    "FC(F)(F)c1ccccc1": (146.111, 2.7054, 0, 0),
    "O=c1cc[nH]c(=O)[nH]1": (112.088, -0.9368, 65.72, 0),
    "Cn1c(=O)c2[nH]cnc2n(C)c1=O": (180.167, -1.0397, 72.68, 0),
    "c1ccsc1": (84.143, 1.7481, 0, 0),
    "c1ccoc1": (68.075, 1.2796, 13.14, 0),
    "C#C": (26.038, 0.2494, 0, 0),
    "CC(N)=O": (59.068, -0.5084, 43.09, 0),
    "COC(=O)c1ccccc1": (136.15, 1.4732, 26.3, 1),
    "CCSSCC": (122.258, 2.4076, 0, 3),
    "CCC1(CCC(C)C)C(=O)NC(=O)NC1=O": (226.276, 1.185, 75.27, 4),
    "CN(C)C(=O)Nc1ccc(Cl)c(Cl)c1": (233.098, 3.0869, 32.34, 1),
    "CCOP(=S)(OCC)SCSC(C)(C)C": (288.44, 4.5063, 18.46, 7),
    "ClC(Cl)=C(c1ccc(Cl)cc1)c1ccc(Cl)cc1": (318.03, 6.1879, 0, 2),
    "Nc1ccc(cc1)c1ccc(N)cc1": (184.242, 2.518, 52.04, 1),
    "NNC(=O)c1ccncc1": (137.142, -0.3149, 68.01, 1),
}
AROMATIC_SMILES_BY_KEKULE = {
    "C1=CC=CC=C1": "c1ccccc1",
    "OC1=NC=CC=C1": "Oc1ncccc1",
    "C1=CC=C2C=CC=CC2=C1": "c1ccc2ccccc2c1",
    "c1ccc2C=CC=Cc2c1": "c1ccc2ccccc2c1",
    "C1=CC=C2NC=CC2=C1": "c1ccc2[nH]ccc2c1",
    "C1=CN2C=CN=C2C=C1": "c1cn2ccnc2cc1",
    "C1=CC2=CC=CC=CC2=C1": "c1cc2cccccc2c1",
    "O=C1C=CNC(=O)N1": "O=c1cc[nH]c(=O)[nH]1",
    "C[N+]1=CC=CC=C1": "C[n+]1ccccc1",
    "C1=CSC=C1C1=COC=C1": "c1cscc1c1cocc1",
    "C1C2=CC=CC=C2C2=CC=CC=C12": "C1c2ccccc2-c2ccccc12",
    "C1=CC=CC=CC=CC=CC=CC=CC=CC=C1": "c1ccccccccccccccccc1",
    "C1=CC2=CC=C3C=CC=C4C=CC(=C1)C2=C34": "c1cc2ccc3cccc4ccc(c1)c2c34",
    "C1=CC2=CC3=CC=C(N3)C=C4C=CC(=N4)C=C5C=CC(N5)=CC1=N2": "c1cc2cc3ccc([nH]3)cc4ccc(n4)cc5ccc([nH]5)cc1n2",
}
EQUIVALENT_SMILES = [
    ["CCO", "OCC", "[CH3][CH2]O[H]"],
    ["COC", "O(C)C"],
    ["c1ccccc1", "C1=CC=CC=C1"],
    ["O=N(=O)c1ccccc1", "C1=CC=CC=C1[N+]([O-])=O"],
    ["CCO.O", "O.OCC"],
    ["CCN=[N+]=[N-]", "N#N=NCC"],
    ["[Cl-].c1cc[nH+]cc1", "C1=CC=[NH+]C=C1.[Cl-]"],
    ["O=n1ccccc1", "[O-][N+]1=CC=CC=C1"],
    ["O=C1C=CC(=O)C=C1", "O=c1ccc(=O)cc1"],
    ["CC1=C(Cl)C=CC=CC=C1", "CC1=CC=CC=CC=C1Cl", "c1cccc(Cl)c(C)cc1"],
    ["C1CCC2CCCCC2C1", "C12CCCCC1CCCC2"],
    ["C1CCCC1C1CCCC1", "C1(CCCC1)C2CCCC2"],
]
# Synthetic SMILES that are deliberately unusual or malformed.
EDGE_CASE_SMILES = [
    *(
        "C1.C1",
        "C12.C1C2",
        "c1cc2.c1cc2",
        "C1.C2.C12",
        "C13.C12.C23",
        "C12.C12",
        "C11",
        "C1C1",
        "C12CC12",
        "C%05CC5",
    ),
    *(
        "C=1CC1",
        "C=1CC-1",
        "C/1CC-1",
        "C(C)1CC1",
        "C(C1)1",
        "C(C.C)",
        "C()",
        "C)(C",
        "C((C))",
        "(C)",
    ),
    *(".C", "C..C", "C="),
    *(
        "[HH]",
        "[2H]c1ccccc1",
        "[2H]C([2H])([2H])O[H]",
        "CC[H]CC",
        "[0C]",
        "[se]1cccc1",
        "[Cn]",
        "[C++]",
        "[C@@@H]",
    ),
    *(
        "C:C",
        "c1ccccc1c1ccccc1",
        "C1NC1",
        "N1N=C1",
        "CS(=O)C",
        "CC(=S)SCC",
        "CC(=O)SC",
        "[Fe](C)(C)(C)(C)(C)(C)(C)C",
    ),
    *(
        "C\tC",
        "C\n",
        " C",
        "С",
        "C١CC١",
        "Cl1CC1",
        "Sc",
        "Clc",
        "C%1CC%1",
        "[]",
        "[C",
        None,
        "",
        "   ",
    ),
]


def featurize_smiles(spark, texts, extra_column="kekule_atoms", **options):
    df = literal_table(spark, enumerate(texts), "row_id bigint, smiles string")
    return (
        featurize(df, [extra_column, *EXPANDED_DESCRIPTORS], VALID_STATUSES, **options)
        .toArrow()
        .sort_by("row_id")
        .to_pylist()
    )


def assert_descriptors_match_reference(row, smiles):
    expected = {
        name: value for name, value in plain_descriptors(smiles).items() if name in row
    }
    assert {name: row[name] for name in expected} == pytest.approx(
        expected, abs=1e-6
    ), smiles


def test_known_compounds(spark):
    rows = {row["smiles"]: row for row in featurize_smiles(spark, KNOWN_DESCRIPTORS)}
    for smiles, expected in KNOWN_DESCRIPTORS.items():
        assert [
            rows[smiles][name] for name in ("molwt", "logp", "tpsa", "rotb")
        ] == pytest.approx(expected), smiles
    assert rows["c1ccc2ccccc2c1"]["bertz_ct"] == pytest.approx(271.0152, abs=1e-4)
    assert rows["O=C1c2ccccc2C(=O)c3ccccc13"]["bertz_ct"] == pytest.approx(506.137336)


def test_edge_case_and_random_smiles_match_reference(spark):
    rng = random.Random(1)
    tokens = (
        "C C C C C c c N n O o S F Cl P ( ) (C) (=O) (F) 1 1 2 %01 = # : / .".split()
    )
    tokens += ["[2H]", "[N+]", "[O-]", "[nH]", "[Si]", "c3ccccc3"]
    texts = EDGE_CASE_SMILES + [
        "".join(rng.choices(tokens, k=rng.randint(1, 11))) for _ in range(40_000)
    ]
    rows = featurize_smiles(spark, texts)
    assert {row["status"] for row in rows} == {
        "missing",
        "syntax",
        "valence",
        "aromatic",
        "inorganic",
        "ok",
    }
    for smiles, row in zip(texts, rows, strict=True):
        assert row["status"] == plain_status(smiles), smiles
        assert (row["logp"] is not None) == (row["status"] in VALID_STATUSES), smiles
        if row["status"] in VALID_STATUSES:
            assert_descriptors_match_reference(row, smiles)


@pytest.mark.parametrize("texts", [[None], ["C(C"], ["[H+]"], ["C"]])
@pytest.mark.parametrize("kekule", [False, True])
def test_batches_without_atoms_or_bonds(spark, texts, kekule):
    assert [
        row["status"] for row in featurize_smiles(spark, texts, kekule=kekule)
    ] == list(map(plain_status, texts))


def test_batch_chunking_does_not_change_results(spark, monkeypatch):
    expected = featurize_smiles(spark, [*KNOWN_DESCRIPTORS, *EDGE_CASE_SMILES])
    monkeypatch.setattr(atoms, "CHARACTERS_AT_ONCE", 12)
    assert featurize_smiles(spark, [*KNOWN_DESCRIPTORS, *EDGE_CASE_SMILES]) == expected


def test_very_long_smiles_are_not_truncated(spark):
    polymer = "C(=O)Nc1ccc(cc1)" * 115
    texts = [
        polymer,
        "C" * 20_000,
        "C(" * 3_000 + "C" + ")" * 3_000,
        "C" * 500_000 + "!",
        "C(" * 200_000 + "C",
    ]
    rows = featurize_smiles(spark, texts)
    assert [row["status"] for row in rows] == ["ok", "ok", "ok", "syntax", "syntax"]
    assert [row["rotb"] for row in rows[1:3]] == [19_997, 2_998]
    assert_descriptors_match_reference(rows[0], polymer)


def test_kekule_and_aromatic_forms_have_same_descriptors(spark):
    for kekule_row, aromatic_row in zip(
        featurize_smiles(spark, AROMATIC_SMILES_BY_KEKULE, kekule=True),
        featurize_smiles(spark, AROMATIC_SMILES_BY_KEKULE.values()),
    ):
        assert kekule_row["kekule_atoms"] > 0
        assert [kekule_row[name] for name in EXPANDED_DESCRIPTORS] == pytest.approx(
            [aromatic_row[name] for name in EXPANDED_DESCRIPTORS]
        ), kekule_row


def test_bond_between_aromatic_rings_can_be_implicit(spark):
    explicit, implicit = featurize_smiles(
        spark, ["C1c2ccccc2-c2ccccc12", "C1c2ccccc2c2ccccc12"], kekule=True
    )
    assert [explicit[name] for name in EXPANDED_DESCRIPTORS] == [
        implicit[name] for name in EXPANDED_DESCRIPTORS
    ]


def test_non_aromatic_rings_are_not_aromatized(spark):
    texts = [
        "O=C1C=CC(=O)C=C1",
        "C1=CC=C1",
        "C1=CC=CC=CC=C1",
        "C1=CCC=C1",
        "O=C1C=CC(=O)N1",
        "C1=Cc2ccccc2C1",
    ]
    assert [
        row["kekule_atoms"] for row in featurize_smiles(spark, texts, kekule=True)
    ] == [0] * len(texts)


def test_equivalent_smiles_standardize_to_same_id_and_finite_descriptors(spark):
    rows = {
        row["smiles"]: row
        for row in featurize_smiles(
            spark, sum(EQUIVALENT_SMILES, []), "structure_id", standardize=True
        )
    }
    for variants in EQUIVALENT_SMILES:
        (values,) = {
            tuple(
                rows[smiles][name] for name in ("structure_id", *EXPANDED_DESCRIPTORS)
            )
            for smiles in variants
        }
        assert None not in values
    assert len({row["structure_id"] for row in rows.values()}) == len(EQUIVALENT_SMILES)
    expected_tpsa = {
        "O=N(=O)c1ccccc1": 43.14,
        "CCO.O": 51.73,
        "CCN=[N+]=[N-]": 48.76,
        "[Cl-].c1cc[nH+]cc1": 14.14,
    }
    assert {smiles: rows[smiles]["tpsa"] for smiles in expected_tpsa} == pytest.approx(
        expected_tpsa
    )


def test_modelling_table_keeps_latest_revisions_and_records_rejects(
    spark, small, tmp_path
):
    result = to_sorted_pandas(
        structures.modelling_table_build(spark, small, tmp_path)
    ).query("dataset == 'wide'")
    rejects = pd.read_parquet(tmp_path / "modelling_rejects").query("dataset == 'wide'")
    revisions = load(small, "wide_compounds").sort_values(
        ["revised_at", "row_id"], na_position="first"
    )
    latest = revisions.drop_duplicates("record_id", keep="last")
    assert (
        sorted([*result.row_id // 2, *rejects.row_id])
        == sorted(latest.row_id)
        != sorted(revisions.row_id)
    )
    assert (
        list(rejects.status) == list(rejects.smiles.map(plain_status))
        and result.tpsa.notna().all()
    )


def test_featurize_plan_has_one_scan_one_exchange_and_no_join(spark, tiny):
    plan = get_executed_plan(
        featurize(read_table(spark, tiny, "wide_compounds"), EXPANDED_DESCRIPTORS)
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_structures_are_parsed_once(spark, tiny):
    assert (
        get_executed_plan(structures.bertz_complexity(spark, tiny)).count(
            "ArrowEvalPython"
        )
        == 1
    )
    udf_names = re.findall(
        r"ArrowEvalPython \[(\w+)",
        get_executed_plan(structures.kekule_aromaticity(spark, tiny)),
    )
    assert udf_names == ["tally_surroundings", "search_rings", "read_molecules"]


@pytest.mark.parametrize(
    "job",
    [
        structures.atom_and_ring_counts,
        structures.molecular_weight,
        structures.hydrogen_bond_counts,
        structures.rotatable_bonds,
        structures.polar_surface_area,
        structures.logp_estimate,
        structures.bertz_complexity,
    ],
)
def test_descriptor_jobs_cover_every_valid_row(spark, small, job):
    texts = load(small, "wide_compounds").set_index("row_id").smiles
    rows = job(spark, small).toArrow().to_pylist()
    assert sorted(row["row_id"] for row in rows) == sorted(
        texts.index[texts.map(plain_status).isin(VALID_STATUSES)]
    )
    for row in rows:
        assert_descriptors_match_reference(row, texts[row["row_id"]])


def test_validation_separates_accepted_and_rejected_rows(spark, awkward, tmp_path):
    raw = load(awkward, "wide_compounds")
    result = to_sorted_pandas(
        structures.smiles_validation(spark, awkward, tmp_path), "row_id"
    )
    assert list(result.status) == list(raw.smiles.map(plain_status))
    assert set(pd.read_parquet(tmp_path / "accepted").row_id) == set(
        raw.row_id[result.status == "ok"]
    )
    rejects = pd.read_parquet(tmp_path / "rejects").sort_values("row_id")
    assert list(rejects.smiles) == list(raw.smiles[result.status != "ok"])


@pytest.mark.parametrize(
    ("job", "table", "label", "statuses"),
    [
        (
            structures.early_descriptor_export,
            "narrow_compounds",
            "measured_log_s",
            VALID_STATUSES,
        ),
        (
            structures.core_feature_freeze,
            "narrow_compounds",
            "measured_log_s",
            VALID_STATUSES,
        ),
        (
            structures.expanded_descriptor_export,
            "narrow_compounds",
            "measured_log_s",
            VALID_STATUSES,
        ),
        (structures.wide_dataset_preparation, "wide_compounds", "solubility", ["ok"]),
    ],
)
def test_exports_keep_labels_aligned_with_compounds(
    spark, awkward, job, table, label, statuses
):
    raw = load(awkward, table).set_index("row_id")
    rows = job(spark, awkward).toArrow().to_pylist()
    assert sorted(row["row_id"] for row in rows) == sorted(
        raw.index[raw.smiles.map(plain_status).isin(statuses)]
    )
    for row in rows:
        smiles = raw.smiles[row["row_id"]]
        measured = raw[label][row["row_id"]]
        assert row.get("smiles", smiles) == smiles
        assert row["log_s"] == (measured if abs(measured) < float("inf") else None)
        assert_descriptors_match_reference(row, smiles)


def test_feature_expansion_reuses_frozen_table_and_is_idempotent(spark, tiny, tmp_path):
    structures.core_feature_freeze(spark, tiny, tmp_path)
    frozen_files = sorted((tmp_path / "core_features").iterdir())
    expanded_df = structures.expanded_descriptor_export(spark, tiny, tmp_path)
    reexpanded_df = structures.expand_features(
        expanded_df, read_table(spark, tiny, "narrow_compounds")
    )

    assert sorted((tmp_path / "core_features").iterdir()) == frozen_files
    assert set(read_report(tmp_path, "core_feature_checks").column_name) == {
        *CORE_DESCRIPTORS,
        "log_s",
    }
    pd.testing.assert_frame_equal(
        to_sorted_pandas(reexpanded_df, "row_id"),
        to_sorted_pandas(expanded_df, "row_id"),
    )


def test_rerun_overwrites_wide_tables(spark, tiny, awkward, tmp_path):
    structures.wide_dataset_preparation(spark, tiny, tmp_path)
    n_valid = structures.wide_dataset_preparation(spark, awkward, tmp_path).count()
    final, rejects = (
        pd.read_parquet(Outputs(spark, tmp_path).path(name))
        for name in ("wide_final", "wide_rejects")
    )
    assert (len(final), list(final.columns)) == (
        n_valid,
        ["row_id", "smiles", "log_s", *FINAL_FEATURES],
    )
    assert n_valid + len(rejects) == len(load(awkward, "wide_compounds"))
