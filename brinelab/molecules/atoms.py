"""The atom table: one row per atom of every structure, with its local environment as plain columns.

The descriptors are SQL aggregates over this table, so they run in generated code, and each task reduces
a molecule's atoms to one row before the shuffle.
"""

import re
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode_outer,
    expr,
    inline_outer,
    isnotnull,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from brinelab.molecules.bonds import BERTZ_INDEX, ROTATABLE_BONDS
from brinelab.molecules.distances import distance_classes
from brinelab.molecules.elements import SYMBOLS
from brinelab.molecules.graph import Graph, build_graph, in_triangle, unpack_graph
from brinelab.molecules.identity import STRUCTURE_HASH
from brinelab.molecules.notation import (
    AROMATIC,
    DOUBLE,
    SINGLE,
    TRIPLE,
    parse_structures,
)
from brinelab.molecules.standard_form import (
    ATOM_FIELDS,
    perceive_aromaticity,
    separate_charges,
)
from brinelab.molecules.tokens import ring_count

CHARACTERS_AT_ONCE = 1 << 19
BOND_TYPE = pa.struct({"there": pa.int32(), "kind": pa.int32(), "in_ring": pa.bool_()})

# Neighbour sets are bitmasks over these labels. Lower case is aromatic, and X is any other element.
LABELS = "H C N O P S F Cl Br I X b c n o p s".split()
LABEL_BITS = {label: 1 << position for position, label in enumerate(LABELS)}
ANY_AROMATIC = "b c n o p s"


def has(column: str, labels: str) -> str:
    """Return a SQL predicate testing whether a neighbour bitmask contains any of the space-separated labels."""
    return f"({column} & {sum(LABEL_BITS[label] for label in labels.split())} != 0)"


class AtomEnvironments:
    """Per-atom bond aggregates for a batch of molecules, used to build the atom table's columns."""

    def __init__(self, graph: Graph, n_molecules: int):
        self.graph = graph
        self.first_atoms = np.searchsorted(graph.molecule, np.arange(n_molecules + 1))
        self.to_heavy = ~self.graph.is_element("H")[self.graph.there]

    @cached_property
    def label(self) -> np.ndarray:
        """Each atom's label as a single-bit mask."""
        bits = [
            [LABEL_BITS.get(name, LABEL_BITS["X"]) for name in (symbol, symbol.lower())]
            for symbol in SYMBOLS
        ]
        return np.array(bits)[
            self.graph.element - 1, self.graph.aromatic.astype(np.intp)
        ]

    def union(
        self, bitmasks: np.ndarray, bonds: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return, for each atom, the bitwise OR of its neighbours' ``bitmasks`` over the selected ``bonds``."""
        merged = np.zeros_like(bitmasks)
        np.bitwise_or.at(
            merged, self.graph.here[bonds], bitmasks[self.graph.there[bonds]]
        )
        return merged

    def bonded(self, kind: int, acyclic_only: bool = False) -> np.ndarray:
        """Return each atom's bitmask of neighbour labels over bonds of the given kind."""
        return self.union(
            self.label, (self.graph.kind == kind) & ~(self.graph.in_ring & acyclic_only)
        )

    def neighbours(self) -> np.ndarray:
        """Return each atom's bitmask of all neighbour labels, including implicit hydrogens."""
        return self.union(self.label) | np.where(
            self.graph.hydrogens > 0, LABEL_BITS["H"], 0
        )

    def heavy_bonds(self, kind: int) -> np.ndarray:
        """Count each atom's bonds of the given kind to heavy atoms."""
        return self.graph.count((self.graph.kind == kind) & self.to_heavy)

    def bonds(self) -> pa.ListArray:
        """Return each atom's bonds as ``BOND_TYPE`` structs, with neighbour indices relative to the molecule."""
        graph = self.graph
        neighbour_idx = graph.there - self.first_atoms[graph.molecule[graph.there]]
        fields = [
            pa.array(values, field.type)
            for values, field in zip(
                (neighbour_idx, graph.kind, graph.in_ring), BOND_TYPE
            )
        ]
        offsets = np.searchsorted(graph.here, np.arange(len(graph.element) + 1))
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, type=BOND_TYPE)
        )


ColumnSpec = tuple[pa.DataType, Callable[[AtomEnvironments], np.ndarray | pa.Array]]

ATOM_COLUMNS: dict[str, ColumnSpec] = {
    "element": (
        pa.string(),
        lambda batch: pa.array(SYMBOLS).take(batch.graph.element - 1),
    ),
    "aromatic": (pa.bool_(), lambda batch: batch.graph.aromatic),
    "lower_case": (pa.bool_(), lambda batch: batch.graph.lower_case),
    "bracketed": (pa.bool_(), lambda batch: batch.graph.bracketed),
    "charge": (pa.int32(), lambda batch: batch.graph.charge),
    "mass_number": (pa.float64(), lambda batch: batch.graph.mass_number),
    # The sum of the bond orders (aromatic bonds count as 1), and the number of heavy neighbours.
    "valence": (pa.int32(), lambda batch: batch.graph.valence),
    "degree": (pa.int32(), lambda batch: batch.graph.degree),
    # The total hydrogen count, and the number of explicit hydrogens stored as separate rows, such as [2H].
    "hydrogens": (pa.int32(), lambda batch: batch.graph.hydrogens),
    "hydrogen_rows": (
        pa.int32(),
        lambda batch: batch.graph.count(slice(None)) - batch.graph.degree,
    ),
    "on_ring": (pa.bool_(), lambda batch: batch.graph.count(batch.graph.in_ring) > 0),
    "in_triangle": (pa.bool_(), lambda batch: in_triangle(batch.graph)),
    "distance_class": (pa.int32(), lambda batch: distance_classes(batch.graph)),
    "bonds": (pa.list_(BOND_TYPE), AtomEnvironments.bonds),
    # Counts of bonds to heavy atoms, by kind.
    "n_single": (pa.int32(), lambda batch: batch.heavy_bonds(SINGLE)),
    "n_double": (pa.int32(), lambda batch: batch.heavy_bonds(DOUBLE)),
    "n_triple": (pa.int32(), lambda batch: batch.heavy_bonds(TRIPLE)),
    "n_aromatic": (pa.int32(), lambda batch: batch.heavy_bonds(AROMATIC)),
    # Label bitmasks of direct neighbours.
    "near": (pa.int32(), AtomEnvironments.neighbours),
    "near_single": (pa.int32(), lambda batch: batch.bonded(SINGLE)),
    "near_double": (pa.int32(), lambda batch: batch.bonded(DOUBLE)),
    # Label bitmasks of the neighbours' neighbours: all, double-bonded only, and those reached by a single bond
    # followed by an acyclic double bond.
    "far": (pa.int32(), lambda batch: batch.union(batch.neighbours())),
    "far_double": (
        pa.int32(),
        lambda batch: batch.union(batch.bonded(DOUBLE), batch.to_heavy),
    ),
    "conjugated": (
        pa.int32(),
        lambda batch: batch.union(
            batch.bonded(DOUBLE, True), batch.graph.kind == SINGLE
        ),
    ),
}
BOND_EXPRESSIONS = {
    "rotors": ROTATABLE_BONDS,
    "bertz": BERTZ_INDEX,
    "graph_hash": STRUCTURE_HASH,
}


def build_atom_table(
    df: DataFrame,
    keep: Sequence[Column | str],
    structure_col: str,
    requested_cols: Sequence[str],
    kekule: bool,
    standardize: bool,
) -> DataFrame:
    """Explode ``structure_col`` into one row per atom, with the ``keep`` columns, ``element`` and ``requested_cols``.

    A null or syntactically invalid structure produces one row of nulls. Leading and trailing spaces are ignored.
    """
    bond_exprs = {
        name: sql for name, sql in BOND_EXPRESSIONS.items() if name in requested_cols
    }
    required_fields = {
        "element",
        *requested_cols,
        *re.findall(r"\w+", " ".join(bond_exprs.values())),
    }
    # Exploding a single value stops the optimizer from inlining it into the UDF argument, where its lambdas can't run.
    rings = explode_outer(array(ring_count(trim(structure_col)))).alias("rings")
    validated = df.select(*keep, trim(structure_col).alias("text"), rings)
    text = when(isnotnull("rings"), col("text"))
    if kekule or standardize:
        parsed = validated.withColumn(
            "atoms", _parse_atoms(text, _atom_type(ATOM_FIELDS))
        )
        normalized = perceive_aromaticity(
            separate_charges(parsed) if standardize else parsed
        )
        molecules = normalized.withColumn(
            "atoms", _recompute_environments("atoms", _atom_type(required_fields))
        )
    else:
        molecules = validated.withColumn(
            "atoms", _parse_atoms(text, _atom_type(required_fields))
        )
    with_descriptors = molecules.withColumns(
        {name: expr(sql) for name, sql in bond_exprs.items()}
    )
    return with_descriptors.select("*", inline_outer("atoms")).drop("text", "atoms")


def _atom_type(field_names: Collection[str]) -> pa.StructType:
    return pa.struct(
        {
            name: data_type
            for name, (data_type, _) in ATOM_COLUMNS.items()
            if name in field_names
        }
    )


def _build_atom_arrays(
    graph: Graph, n_molecules: int, atom_type: pa.StructType
) -> pa.ListArray:
    batch = AtomEnvironments(graph, n_molecules)
    fields = [
        pa.array(ATOM_COLUMNS[field.name][1](batch), field.type, from_pandas=True)
        for field in atom_type
    ]
    return pa.ListArray.from_arrays(
        batch.first_atoms, pa.StructArray.from_arrays(fields, type=atom_type)
    )


def _parse_atoms(text: Column, atom_type: pa.StructType) -> Column:
    """Parse a syntactically valid structure string into an array of atoms."""

    def parse_distinct(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        graph = build_graph(parse_structures(encoded.dictionary))
        return _build_atom_arrays(graph, len(encoded.dictionary), atom_type).take(
            encoded.indices
        )

    @arrow_udf(from_arrow_type(pa.list_(atom_type)))
    def read_molecules(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                parse_distinct(chunk)
                for chunk in _chunk_by_size(texts, pc.binary_length(texts))
            ]
        )

    return read_molecules(text)


def _recompute_environments(atoms_col: str, atom_type: pa.StructType) -> Column:
    """Recompute the bond-derived fields of an atom array after Spark has rewritten its bonds."""

    @arrow_udf(from_arrow_type(pa.list_(atom_type)))
    def compute_environments(molecules: pa.Array) -> pa.Array:
        chunks = _chunk_by_size(molecules, pc.list_value_length(molecules))
        return pa.concat_arrays(
            [
                _build_atom_arrays(unpack_graph(chunk), len(chunk), atom_type)
                for chunk in chunks
            ]
        )

    return compute_environments(atoms_col)


def _chunk_by_size(molecules: pa.Array, sizes: pa.Array) -> list[pa.Array]:
    """Split a batch into chunks with a total size of about ``CHARACTERS_AT_ONCE``, so polymers can't exhaust memory."""
    chunk_ids = np.cumsum(sizes.fill_null(0)) // CHARACTERS_AT_ONCE
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(molecules)]
    return [molecules[start:stop] for start, stop in pairwise(boundaries)]
