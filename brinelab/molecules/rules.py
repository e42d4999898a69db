"""Per-atom validation rules and descriptor contributions, as SQL over the atom table."""

from brinelab.molecules.atoms import has
from brinelab.molecules.elements import ATOMIC_WEIGHTS, VALENCES

# Polar surface area in square angstroms (Ertl, Rohde and Selzer 2000), keyed by (element, hydrogens, charge), then by
# single, double, triple and aromatic bonds to heavy atoms. A second value applies in a three-membered ring.
POLAR_SURFACE = {
    ("N", 0, 0): {
        "sss": (3.24, 3.01),
        "sd": 12.36,
        "t": 23.79,
        "aa": 12.89,
        "aaa": 4.41,
        "saa": 4.93,
    },
    ("N", 1, 0): {"ss": (12.03, 21.94), "d": 23.85, "aa": 15.79},
    ("N", 2, 0): {"s": 26.02},
    ("N", 0, 1): {"ssss": 0.0, "ssd": 3.01, "saa": 3.88},
    ("N", 1, 1): {"sss": 4.44},
    ("N", 2, 1): {"ss": 16.61},
    ("N", 3, 1): {"s": 27.64},
    ("O", 0, 0): {"ss": (9.23, 12.53), "d": 17.07, "aa": 13.14},
    ("O", 1, 0): {"s": 20.23},
    ("O", 0, -1): {"s": 23.06},
}
# Fallbacks: the paper's rarer atom environments, then an estimate from degree and hydrogen count (e.g. for water).
RARE_POLAR_SURFACE = {
    ("N", 0, 1): {"st": 4.36, "aaa": 4.10},
    ("N", 1, 1): {"sd": 13.97, "aa": 14.14},
    ("N", 2, 1): {"d": 25.59},
}
ESTIMATED_AREA = "greatest(if(element = 'N', 30.5D - 8.2D * degree, 28.5D - 8.6D * degree) + 1.5D * hydrogens, 0D)"


def lookup_by_element(values: dict[str, float]) -> str:
    """Build SQL that looks up the atom's element in ``values``, returning null if it is missing."""
    entries = ", ".join(f"'{element}', {value}D" for element, value in values.items())
    return f"try_element_at(map({entries}), element)"


def _polar_surface(area_table: dict) -> str:
    """Build SQL for an atom's polar surface area. An unmatched N or O gives null, making the molecule's area null."""
    atom_cases = []
    for (element, hydrogens, charge), areas in area_table.items():
        bond_cases = []
        for bonds, area in areas.items():
            bond_conditions = (
                f"n_{kind} = {bonds.count(kind[0])}"
                for kind in ("single", "double", "triple", "aromatic")
            )
            area_sql = (
                f"if(in_triangle, {area[1]}D, {area[0]}D)"
                if isinstance(area, tuple)
                else f"{area}D"
            )
            bond_cases.append(f"WHEN {' AND '.join(bond_conditions)} THEN {area_sql}")
        atom_condition = (
            f"element = '{element}' AND hydrogens = {hydrogens} AND charge = {charge}"
        )
        atom_cases.append(f"WHEN {atom_condition} THEN CASE {' '.join(bond_cases)} END")
    return f"CASE WHEN element NOT IN ('N', 'O') THEN 0D {' '.join(atom_cases)} END"


EXCEEDS_VALENCE = f"NOT bracketed AND valence > {lookup_by_element({element: max(valences) for element, valences in VALENCES.items()})}"
IS_ACYCLIC_AROMATIC = "aromatic AND NOT on_ring"
IS_HEAVY = "element != 'H'"
IS_CARBON = "element = 'C'"
IS_SATURATED_CARBON = "element = 'C' AND degree + hydrogens = 4"

WEIGHT = f"coalesce(mass_number, {lookup_by_element(ATOMIC_WEIGHTS)}) + {ATOMIC_WEIGHTS['H']}D * (hydrogens - hydrogen_rows)"
POLAR_AREA = _polar_surface(POLAR_SURFACE)
POLAR_AREA_WITH_FALLBACK = (
    f"coalesce({POLAR_AREA}, {_polar_surface(RARE_POLAR_SURFACE)}, {ESTIMATED_AREA})"
)

IS_DONOR = """hydrogens > 0 AND CASE
    WHEN element = 'N' THEN charge = 0 OR charge = 1 AND NOT aromatic
    WHEN element IN ('O', 'S') THEN hydrogens = 1 AND charge = 0 AND NOT aromatic END"""

_TOTAL_BOND_ORDER = "hydrogens + n_single + n_aromatic + 2 * n_double + 3 * n_triple"
_POLAR_LABELS = "N O P S n o p s"
# Acid hydroxyls and amide nitrogens aren't acceptors: their lone pair is delocalised into a neighbour's double bond.
IS_ACCEPTOR = f"""element IN ('N', 'O', 'S') AND CASE
    WHEN aromatic THEN charge = 0 AND (element != 'N' OR hydrogens = 0)
    WHEN element != 'N' AND charge = -1 THEN true
    WHEN {_TOTAL_BOND_ORDER} != if(element = 'N', 3, 2) THEN false
    WHEN element = 'N' THEN NOT {has("conjugated", _POLAR_LABELS)}
    ELSE hydrogens = 0 OR hydrogens = 1 AND NOT {has("far_double", _POLAR_LABELS)} END"""
