"""Test featurization optimizations that skip work without affecting the result."""

import pyarrow as pa
from pyspark.sql.functions import array_join

from brinelab.molecules import rings, tokens
from brinelab.sources.tables import literal_table


def test_branches_without_ring_labels_are_skipped(spark):
    df = literal_table(
        spark, [("C1(Cl)(CC)C(=O)C1",), ("C1(C)C1",), ("C1(CC1)C",)], "smiles string"
    )
    result = df.select(
        array_join(tokens._outline_tokens(df.smiles), ""), tokens.ring_count(df.smiles)
    )
    assert [tuple(row) for row in result.collect()] == [
        ("A1AA1", 1),
        ("A1A1", None),
        ("A1(AA1)A", 1),
    ]


def test_adjacency_list_conversion_handles_sliced_array_with_nulls():
    molecules = pa.array([[[9]], [[1], [0], []], None, [], [[]]])
    assert rings._to_nested_tuples(molecules[1:]) == (((1,), (0,), ()), (), (), ((),))
