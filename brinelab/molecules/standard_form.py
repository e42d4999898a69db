"""Standardise equivalent SMILES to one bond graph, using SQL that rewrites a column of ``atoms`` with their bonds.

Each molecule is one row, and its atoms reference each other by array index. There are no joins or shuffles, so even
a very frequent structure causes no data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, expr

from brinelab.molecules.identity import atom_colours, let
from brinelab.molecules.notation import AROMATIC, DOUBLE, SINGLE, TRIPLE
from brinelab.molecules.rings import smallest_rings

ATOM_FIELDS = "element aromatic lower_case bracketed charge mass_number valence degree hydrogens bonds".split()
BOND_FIELDS = ("there", "kind", "in_ring")


def _update_struct(name: str, fields: Sequence[str], **updates: str) -> str:
    """Build SQL that copies the struct ``name``, replacing the fields given in ``updates``."""
    field_exprs = (
        f"{updates.get(field, f'{name}.{field}')} AS {field}" for field in fields
    )
    return f"struct({', '.join(field_exprs)})"


def _transform_atoms(atoms: str, affected: str, kind: str, **updates: str) -> str:
    """Build SQL that applies ``updates`` and a new bond ``kind`` to the atoms matching ``affected``.

    Expressions can reference ``atom`` and its index ``here``; ``kind`` can also use ``bond`` and its index ``nth``.
    Other atoms pass through unchanged, which is much cheaper than rebuilding them.
    """
    updated_bonds = f"transform(atom.bonds, (bond, nth) -> {_update_struct('bond', BOND_FIELDS, kind=kind)})"
    updated_atom = _update_struct("atom", ATOM_FIELDS, bonds=updated_bonds, **updates)
    return f"transform({atoms}, (atom, here) -> if({affected}, {updated_atom}, atom))"


def _rewrite_atoms_column(
    molecules_df: DataFrame, steps: dict[str, str | Column], atoms_sql: str
) -> DataFrame:
    """Replace the ``atoms`` column with an expression over named ``steps``, each of which may use the earlier ones."""
    passthrough_columns = molecules_df.drop("atoms").columns
    for name, step in {**steps, "rewritten": atoms_sql}.items():
        # Explode a one-element array so the optimizer can't inline the step into a lambda and re-evaluate it per atom.
        step_column = explode_outer(
            array(expr(step) if isinstance(step, str) else step)
        )
        molecules_df = molecules_df.withColumn(name, step_column)
    return molecules_df.select(*passthrough_columns, col("rewritten").alias("atoms"))


def separate_charges(molecules_df: DataFrame) -> DataFrame:
    """Charge-separate pentavalent nitrogen in nitro groups, oxides and azides, e.g. ``N(=O)=O`` to ``[N+](=O)[O-]``."""
    neighbour = "atoms[bond.there]"
    terminal_bonds = f"""filter(atom.bonds, bond -> bond.kind IN ({DOUBLE}, {TRIPLE})
        AND {neighbour}.element IN ('N', 'O') AND {neighbour}.degree = 1 AND {neighbour}.charge = 0)"""
    # If several neighbours could take the negative charge, prefer a triple-bonded atom, then an oxygen.
    charge_acceptors = f"""transform(atoms, atom -> CASE
        WHEN atom.element = 'N' AND atom.valence + int(atom.aromatic) = 5 AND atom.charge = 0
        THEN array_max(transform({terminal_bonds}, bond ->
            struct(bond.kind, {neighbour}.element, {neighbour}.mass_number, bond.there AS there))).there END)"""
    charge_delta = "(int(takers[here] IS NOT NULL) - int(exists(atom.bonds, link -> takers[link.there] <=> here)))"
    charged_atoms = _transform_atoms(
        "atoms",
        affected="takers[here] IS NOT NULL OR array_contains(takers, here)",
        kind="bond.kind - int(takers[here] <=> bond.there OR takers[bond.there] <=> here)",
        charge=f"atom.charge + {charge_delta}",
        bracketed=f"atom.bracketed OR {charge_delta} != 0",
        valence=f"atom.valence - abs({charge_delta})",
    )
    return _rewrite_atoms_column(
        molecules_df,
        {"takers": charge_acceptors},
        f"if(array_max(takers) IS NULL, atoms, {charged_atoms})",
    )


def _has_double_bond(condition: str = "true") -> str:
    return f"exists(atom.bonds, bond -> bond.kind = {DOUBLE} AND {condition})"


_CONNECTIONS = "(atom.degree + atom.hydrogens)"
# Number of pi electrons each atom contributes to its ring; negative if the atom breaks conjugation.
_ELECTRONS = f"""transform(atoms, atom -> CASE
    WHEN {_CONNECTIONS} > 3 OR NOT exists(atom.bonds, bond -> bond.in_ring) THEN -1
    WHEN exists(atom.bonds, bond -> bond.kind IN ({DOUBLE}, {TRIPLE})) THEN CASE
        WHEN array_contains(atom.bonds.kind, {TRIPLE}) THEN -1
        WHEN size(filter(atom.bonds, bond -> bond.kind = {DOUBLE})) > 1 THEN -1
        WHEN {_has_double_bond("bond.in_ring")} THEN 1
        WHEN atom.element = 'C' AND {_has_double_bond("atoms[bond.there].element IN ('N', 'O', 'S')")} THEN 0
        ELSE -1 END
    WHEN atom.element = 'C' AND (atom.aromatic OR atom.charge != 0) THEN 1 - atom.charge
    WHEN atom.element = 'B' THEN 3 - {_CONNECTIONS} - atom.charge
    WHEN atom.element IN ('N', 'P', 'As') THEN {_CONNECTIONS} - 1 - atom.charge
    WHEN atom.element IN ('O', 'S', 'Se', 'Te') AND {_CONNECTIONS} = 2 THEN 2 - atom.charge
    ELSE -1 END)"""
_IS_CONJUGATED = (
    "(bond.in_ring AND electrons[here] >= 0 AND electrons[bond.there] >= 0)"
)

_FUSED_PAIRS = """flatten(transform(cycles, (ring, nth) -> transform(
    filter(slice(cycles, 1, nth), other -> arrays_overlap(ring, other)), other -> array_union(ring, other))))"""
_FUSED_SYSTEMS = """aggregate(cycles, CAST(array() AS array<array<int>>), (systems, ring) -> concat(
    filter(systems, other -> NOT arrays_overlap(ring, other)),
    array(array_union(ring, flatten(filter(systems, other -> arrays_overlap(ring, other)))))))"""
# Normalised bond type: aromatic within aromatic circuits, and single in other conjugated rings until kekulisation.
_KEKULE_BOND_KIND = f"""CASE
    WHEN array_contains(linked[here], bond.there) THEN if(array_contains(mates[here], bond.there), {AROMATIC}, {SINGLE})
    WHEN bond.kind = {AROMATIC} AND bond.in_ring THEN {SINGLE}
    ELSE bond.kind END"""
_NEEDS_BOND_REWRITE = f"""if(
    electrons[here] < 0,
    atom.aromatic OR array_contains(atom.bonds.kind, {AROMATIC}),
    atom.aromatic != (size(mates[here]) > 0) OR exists(atom.bonds, bond -> bond.kind != {_KEKULE_BOND_KIND}))"""
_HUECKEL_STEPS = {
    # Aromatic circuits: rings, fused ring pairs and whole fused systems with 4n + 2 pi electrons.
    "circuits": f"""filter(concat(cycles, {_FUSED_PAIRS}, {_FUSED_SYSTEMS}),
        ring -> aggregate(ring, 0, (total, member) -> total + electrons[member]) % 4 = 2)""",
    # For each atom, all atoms that share an aromatic circuit with it.
    "mates": """transform(electrons, (own, here) -> if(
        own < 0, array(), flatten(filter(circuits, ring -> array_contains(ring, here)))))""",
    "plain": _transform_atoms(
        "atoms",
        _NEEDS_BOND_REWRITE,
        _KEKULE_BOND_KIND,
        aromatic="size(mates[here]) > 0",
    ),
}


def _match_conjugated_atoms(atom_indices: str) -> str:
    """Build SQL that greedily matches conjugated atoms into disjoint pairs, by fewest candidates and then by colour.

    Colours are independent of atom order, so equivalent SMILES get the same matching, up to symmetry.
    """
    rank = "xxhash64(least(colours[here], colours[there]), greatest(colours[here], colours[there]))"
    candidates = f"""transform({atom_indices}, here -> struct(here AS here, sort_array(transform(
        filter(linked[here], there -> array_contains({atom_indices}, there)
            AND NOT (plain[here].aromatic AND plain[there].aromatic)),
        there -> struct({rank} AS rank, there AS there))) AS options))"""
    next_pair = """array_min(transform(filter(state.waiting, one -> size(one.options) > 0), one -> struct(
        size(one.options), one.options[0].rank, sort_array(array(one.here, one.options[0].there)) AS ends))).ends"""
    next_state = """if(pair IS NULL, struct(slice(state.waiting, 1, 0) AS waiting, state.pairs AS pairs), struct(
        transform(filter(state.waiting, one -> NOT array_contains(pair, one.here)), one -> struct(
            one.here AS here, filter(one.options, option -> NOT array_contains(pair, option.there)) AS options))
            AS waiting,
        concat(state.pairs, array(pair)) AS pairs))"""
    return f"""aggregate(
        {atom_indices},
        struct({candidates} AS waiting, CAST(array() AS array<array<int>>) AS pairs),
        (state, turn) -> {let("pair", next_pair, next_state)},
        state -> state.pairs)"""


def _positions_where(condition: str) -> str:
    """Build SQL for the indices of atoms matching ``condition``, which can use ``atom`` and its index ``here``."""
    return f"filter(transform(atoms, (atom, here) -> if({condition}, here, -1)), place -> place >= 0)"


def _ring_systems_of(atom_indices: str) -> str:
    """Build SQL for ``atom_indices`` plus all atoms reachable from them through ring bonds."""
    neighbours = "flatten(transform(state.front, here -> filter(atoms[here].bonds, bond -> bond.in_ring).there))"
    visited = "concat(state.behind, state.front)"
    ring_systems = f"""aggregate(
        atoms,
        struct(members AS front, CAST(array() AS array<int>) AS behind),
        (state, turn) -> if(
            size(state.front) = 0, state, struct(array_except({neighbours}, {visited}) AS front, {visited} AS behind)),
        state -> state.behind)"""
    return let(
        "members", atom_indices, f"if(size(members) = 0, members, {ring_systems})"
    )


_ACYCLIC_AROMATIC_POSITIONS = _positions_where(
    "electrons[here] < 0 AND atom.aromatic AND NOT array_contains(atom.bonds.in_ring, true)"
)
_UNSATURATED = "electrons[here] = 1 AND {} AND NOT " + _has_double_bond(
    f"NOT {_IS_CONJUGATED}"
)
_ALTERNATION_STEPS = {
    # Each unsaturated atom outside the aromatic circuits needs a double bond. Colours are only needed to break ties.
    "needy": _positions_where(_UNSATURATED.format("size(mates[here]) = 0")),
    "unsaturated": f"if(size(needy) = 0, needy, {_positions_where(_UNSATURATED.format('true'))})",
    "colours": f"""CASE WHEN exists(needy, here -> size(array_intersect(linked[here], unsaturated)) > 1)
        THEN {atom_colours("plain")} END""",
    "pairs": _match_conjugated_atoms("needy"),
    # An unmatched atom keeps a double bond to an aromatic neighbour.
    "unpaired": "if(size(needy) = 2 * size(pairs), array(), array_except(unsaturated, flatten(pairs)))",
    "doubles": f"concat(pairs, {_match_conjugated_atoms('unpaired')})",
    "as_written": _ring_systems_of(
        f"concat(array_except(needy, flatten(doubles)), {_ACYCLIC_AROMATIC_POSITIONS})"
    ),
}


def perceive_aromaticity(molecules_df: DataFrame) -> DataFrame:
    """Mark rings as aromatic if and only if they satisfy Hueckel's rule, regardless of size or input notation.

    Other conjugated rings get alternating bonds. A lowercase ring that can't be kekulised is left as written.
    """
    conjugation_steps = {
        "electrons": _ELECTRONS,
        "linked": f"transform(atoms, (atom, here) -> filter(atom.bonds, bond -> {_IS_CONJUGATED}).there)",
        "cycles": smallest_rings("linked"),
    }
    kekulized_atoms = _transform_atoms(
        "plain",
        affected="array_contains(as_written, here) OR exists(doubles, pair -> array_contains(pair, here))",
        aromatic="if(array_contains(as_written, here), atoms[here].aromatic, atom.aromatic)",
        kind=f"""CASE
            WHEN NOT bond.in_ring THEN bond.kind
            WHEN array_contains(as_written, here) THEN atoms[here].bonds[nth].kind
            WHEN array_contains(doubles, sort_array(array(here, bond.there))) THEN {DOUBLE}
            ELSE bond.kind END""",
    )
    steps = conjugation_steps | _HUECKEL_STEPS | _ALTERNATION_STEPS
    return _rewrite_atoms_column(
        molecules_df,
        steps,
        f"if(size(doubles) + size(as_written) = 0, plain, {kekulized_atoms})",
    )
