"""Tests for native Spark SMILES parsing expressions against the pure-Python reference parser."""

import random

from pyspark.sql.functions import col

from brinelab.molecules.tokens import has_good_syntax, prescreen_structures
from brinelab.plans.structures import structure_prescreen
from brinelab.sources.tables import literal_table
from tests import plain_chemistry
from tests.helpers import load, get_executed_plan
from tests.test_molecules import KNOWN_DESCRIPTORS, EDGE_CASE_SMILES


def plain_prescreen(text):
    if not (text or "").strip(" "):
        return "missing", None, None
    try:
        atoms = plain_chemistry.SmilesParser(text.strip(" ")).atoms
    except plain_chemistry.SmilesSyntaxError:
        return "syntax", None, None
    elements = [atom.element for atom in atoms]
    components = {frozenset(plain_chemistry.reachable(a)) for a in atoms}
    ring_count = (
        sum(len(atom.bonds) for atom in atoms) // 2 - len(atoms) + len(components)
    )
    return (
        "organic" if "C" in elements else "inorganic",
        len(atoms) - elements.count("H"),
        ring_count,
    )


def collect_prescreen_results(screened_df):
    return [
        row[1:]
        for row in sorted(
            screened_df.select(
                "row_id", "status", "heavy_atoms", "ring_count"
            ).collect()
        )
    ]


def make_structures_df(spark, smiles_list):
    return (
        literal_table(spark, enumerate(smiles_list), "row_id bigint, smiles string")
        .repartition(4)
        .checkpoint()
    )


def test_prescreen_matches_reference_on_edge_case_and_random_smiles(spark):
    rng = random.Random(2)
    tokens = "C C C C CC c N Cl ( ) (C) (=O) 1 1 2 2 %01 =1 /2 -2 = : . .C .C [2H] [He] [Sc+3] [13CH3] [O-]".split()
    smiles_list = [
        *KNOWN_DESCRIPTORS,
        *EDGE_CASE_SMILES,
        *(
            "C" + "".join(rng.choices(tokens, k=rng.randint(0, 12)))
            for _ in range(40_000)
        ),
    ]
    expected = list(map(plain_prescreen, smiles_list))
    assert (
        collect_prescreen_results(
            prescreen_structures(make_structures_df(spark, smiles_list))
        )
        == expected
    )
    assert {ring_count for *_, ring_count in expected} >= {None, 0, 1, 2}


def test_very_long_smiles_are_parsed_without_truncation(spark):
    smiles_list = [
        "C(=O)Nc1ccc(cc1)" * 500,
        "C" * 500_000,
        "C(" * 3_000 + "C" + ")" * 3_000,
        "C(" * 200_000 + "C",
    ]
    expected = [
        ("organic", 4500, 500),
        ("organic", 500_000, 0),
        ("organic", 3001, 0),
        ("syntax", None, None),
    ]
    assert (
        collect_prescreen_results(
            prescreen_structures(make_structures_df(spark, smiles_list))
        )
        == expected
    )
    assert (
        make_structures_df(spark, [*smiles_list, None, ""])
        .filter(has_good_syntax(col("smiles")))
        .count()
        == 3
    )


def test_wide_compounds_prescreen_uses_no_python_udfs(spark, small):
    screened_df = structure_prescreen(spark, small)
    assert not any(
        node in get_executed_plan(screened_df)
        for node in ("Python", "Arrow", "Join", "HashAggregate")
    )
    assert collect_prescreen_results(screened_df) == list(
        load(small, "wide_compounds").sort_values("row_id").smiles.map(plain_prescreen)
    )
