"""Bond-based descriptors, written as SQL expressions over a molecule's ``atoms`` array.

Each atom has a ``bonds`` list holding the neighbour's index (``there``), the bond's ``kind`` and an ``in_ring``
flag. Traversing a bond is a lookup within the same row, so these expressions need neither a join nor a shuffle.
"""

from brinelab.molecules.identity import let
from brinelab.molecules.notation import AROMATIC, DOUBLE, SINGLE, TRIPLE


def _is_acyclic_single_bond(bond: str) -> str:
    return f"{bond}.kind = {SINGLE} AND NOT {bond}.in_ring"


def _is_rotatable_end(atom: str) -> str:
    """Return a SQL predicate testing whether rotating a bond changes the conformation at this atom.

    The atom must not be terminal, linear, or a carbon with three identical methyl or halogen (F, Cl, Br) substituents.
    """
    neighbour = "atoms[tip.there]"
    terminal_groups = f"""filter({atom}.bonds, tip -> if({neighbour}.element = 'C',
        {neighbour}.hydrogens = 3 AND NOT {neighbour}.aromatic, {neighbour}.element IN ('F', 'Cl', 'Br')))"""
    n_identical = (
        f"size(filter(tips, tip -> {neighbour}.element = atoms[one.there].element))"
    )
    has_three_identical = let(
        "tips",
        terminal_groups,
        f"size(tips) > 2 AND exists(tips, one -> {n_identical} > 2)",
    )
    return f"""{atom}.degree > 1 AND NOT array_contains({atom}.bonds.kind, {TRIPLE})
        AND NOT ({atom}.element = 'C' AND {atom}.degree > 2 AND {has_three_identical})"""


def _is_amide_bond(carbon: str, heteroatom: str) -> str:
    has_polar_double_bond = f"exists({carbon}.bonds, pi -> pi.kind = {DOUBLE} AND atoms[pi.there].element IN ('N', 'O', 'S'))"
    return f"""({heteroatom}.element IN ('N', 'O') OR {heteroatom}.element = 'S' AND {heteroatom}.degree > 1)
        AND {carbon}.element = 'C' AND NOT {carbon}.aromatic AND {carbon}.degree = 3 AND {has_polar_double_bond}"""


def _is_amide_like(atom: str) -> str:
    either_direction = f"{_is_amide_bond(atom, 'atoms[link.there]')} OR {_is_amide_bond('atoms[link.there]', atom)}"
    return f"exists({atom}.bonds, link -> {_is_acyclic_single_bond('link')} AND ({either_direction}))"


ROTATABLE_BONDS = f"""size(flatten(transform(atoms, (atom, here) -> filter(atom.bonds, bond ->
    here < bond.there AND {_is_acyclic_single_bond("bond")} AND {_is_rotatable_end("atom")} AND {_is_rotatable_end("atoms[bond.there]")}
    AND NOT ({_is_amide_like("atom")} AND {_is_amide_like("atoms[bond.there]")})))))"""

# For fast sorting, each item is a non-null long: its kind's hash in the high bits, its weight in sixteenths in the low.
_WEIGHT_MASK = 511


def _pack_kind_and_weight(kind: str, weight: str) -> str:
    return f"xxhash64({kind}) & ~{_WEIGHT_MASK}L | nvl({weight}, 0)"


# Each atom's bonds to heavy atoms, with the bond order in quarters and the neighbour's distance class.
_NEIGHBOUR_BONDS = f"""transform(atoms, (atom, here) -> if(classes[here] IS NULL, array(), filter(
    transform(atom.bonds, bond -> struct(
        classes[bond.there] AS outer_end, if(bond.kind = {AROMATIC}, 6, 4 * bond.kind) AS quarters)),
    arm -> arm.outer_end IS NOT NULL)))"""
_SORTED_ENDS = "least(one.outer_end, {0}), greatest(one.outer_end, {0})".format
# Two adjacent bonds connect their outer atoms. A multiple bond connects its own atoms, and is counted from both ends.
_CONNECTIONS = let(
    "classes",
    "transform(atoms, atom -> if(atom.element = 'H', NULL, atom.distance_class))",
    f"""flatten(zip_with({_NEIGHBOUR_BONDS}, classes, (arms, centre) -> flatten(transform(arms, (one, number) ->
        transform(slice(arms, 1, if(one.quarters = 4, number, number + 1)), (other, nth) -> if(
            nth = number,
            {_pack_kind_and_weight(f"-1, {_SORTED_ENDS('centre')}", "one.quarters * (one.quarters - 4) DIV 4")},
            {_pack_kind_and_weight(f"centre, {_SORTED_ENDS('other.outer_end')}", "one.quarters * other.quarters")}))))))""",
)
_ELEMENTS = "array_remove(atoms.element, 'H')"
_X_LOG2_X = "if({0} = 0, 0D, {0} * log2({0}))".format

# 2 * T * log2(T) - sum(w * log2(w)), where T is the total weight and w is the weight of each connection kind.
_CONNECTION_INFORMATION = f"""aggregate(
    sort_array({_CONNECTIONS}),
    struct(0L AS kind, 0D AS run, 0D AS total, 0D AS closed),
    (sums, item) -> if(
        item | {_WEIGHT_MASK} = sums.kind,
        struct(sums.kind AS kind, sums.run + (item & {_WEIGHT_MASK}) / 16 AS run, sums.total AS total,
            sums.closed AS closed),
        struct(item | {_WEIGHT_MASK} AS kind, (item & {_WEIGHT_MASK}) / 16 AS run, sums.total + sums.run AS total,
            sums.closed + {_X_LOG2_X("sums.run")} AS closed)),
    sums -> 2 * {_X_LOG2_X("(sums.total + sums.run)")} - sums.closed - {_X_LOG2_X("sums.run")})"""
# The number of heavy atoms times the entropy of their element distribution.
_ELEMENT_INFORMATION = let(
    "symbols",
    _ELEMENTS,
    f"""aggregate(
        sort_array(transform(array_distinct(symbols), symbol -> struct(xxhash64(symbol), symbol AS symbol))).symbol,
        struct(0D AS run, 0D AS closed),
        (sums, symbol) -> struct(
            double(size(symbols) - size(array_remove(symbols, symbol))) AS run,
            sums.closed + {_X_LOG2_X("sums.run")} AS closed),
        sums -> {_X_LOG2_X("size(symbols)")} - sums.closed - {_X_LOG2_X("sums.run")})""",
)

# Molecular complexity (Bertz 1981): increases with diverse adjacent bond pairs and elements, decreases with symmetry.
BERTZ_INDEX = f"{_CONNECTION_INFORMATION} + {_ELEMENT_INFORMATION}"
