"""Slow reference implementation of SMILES parsing and descriptors, one molecule at a time, used to verify the jobs."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import combinations
from math import inf, log2

from brinelab.molecules.elements import ATOMIC_WEIGHTS, SYMBOLS, VALENCES
from brinelab.molecules.rules import POLAR_SURFACE

BOND_TYPES = {"-": "s", "/": "s", "\\": "s", "=": "d", "#": "t", ":": "a"}
BOND_ORDERS = {"s": 1, "d": 2, "t": 3, "a": 1}
BRACKET_ATOM_PATTERN = (
    r"\[(\d*)([A-Z][a-z]?|[bcnops])@{0,2}(?:(H)(\d?))?(?:([+-])(\d?))?\]"
)
ATOM_PATTERN = re.compile(f"(Cl|Br|[BCNOPSFIbcnops])|{BRACKET_ATOM_PATTERN}", re.ASCII)
RING_LABEL_PATTERN = re.compile(r"([-/\\=#:]?)(\d|%\d\d)", re.ASCII)


class SmilesSyntaxError(Exception):
    pass


@dataclass(eq=False)
class Atom:
    element: str
    aromatic: bool
    mass: int | None
    written: int | None
    charge: int
    bonds: dict = field(default_factory=dict)

    @property
    def valence(self):
        return sum(BOND_ORDERS[bond_type] for bond_type in self.bonds.values())

    @property
    def heavy(self):
        return {
            nbr: bond_type
            for nbr, bond_type in self.bonds.items()
            if nbr.element != "H"
        }

    @property
    def own_hydrogens(self):
        if self.written is not None:
            return self.written
        if self.aromatic:
            return int(self.element == "C" and len(self.bonds) == 2)
        return (
            min(
                allowed for allowed in VALENCES[self.element] if allowed >= self.valence
            )
            - self.valence
        )

    @property
    def hydrogens(self):
        return self.own_hydrogens + len(self.bonds) - len(self.heavy)

    def partners(self, bond_type, elements):
        return [
            nbr
            for nbr, bond in self.bonds.items()
            if bond == bond_type and nbr.element in elements.split()
        ]


class SmilesParser:
    def __init__(self, text):
        self.text = text
        self.at = 0
        self.atoms = []
        self.open = {}
        self.chain(None)
        while self.take("."):
            self.chain(None)
        if self.at < len(text) or self.open:
            raise SmilesSyntaxError
        for atom in self.atoms:
            for nbr, bond_type in atom.bonds.items():
                atom.bonds[nbr] = bond_type or (
                    "a"
                    if atom.aromatic and nbr.aromatic and is_ring_bond(atom, nbr)
                    else "s"
                )

    def take(self, choices):
        char = self.text[self.at : self.at + 1]
        if char and char in choices:
            self.at += 1
            return char
        return None

    def chain(self, prev_atom):
        while True:
            bond_type = BOND_TYPES.get(self.take(BOND_TYPES)) if prev_atom else None
            atom = self.atom()
            if prev_atom:
                self.bond(prev_atom, atom, bond_type)
            while self.label(atom) or self.branch(atom):
                pass
            if self.text[self.at : self.at + 1] in ("", ".", ")"):
                return
            prev_atom = atom

    def atom(self):
        if not (match := ATOM_PATTERN.match(self.text, self.at)):
            raise SmilesSyntaxError
        self.at = match.end()
        organic_symbol, mass, symbol, h, h_count, sign, magnitude = match.groups()
        symbol = organic_symbol or symbol
        if symbol.capitalize() not in SYMBOLS:
            raise SmilesSyntaxError
        explicit_hs = None if organic_symbol else int(h_count or 1) if h else 0
        charge = int(sign + (magnitude or "1")) if sign else 0
        self.atoms.append(
            Atom(
                symbol.capitalize(),
                symbol.islower(),
                int(mass) if mass else None,
                explicit_hs,
                charge,
            )
        )
        return self.atoms[-1]

    def label(self, atom):
        if match := RING_LABEL_PATTERN.match(self.text, self.at):
            self.at, bond_type, ring_number = (
                match.end(),
                BOND_TYPES.get(match[1]),
                int(match[2].strip("%")),
            )
            if ring_number in self.open:
                opening_atom, opening_bond_type = self.open.pop(ring_number)
                if bond_type and opening_bond_type and bond_type != opening_bond_type:
                    raise SmilesSyntaxError
                self.bond(opening_atom, atom, bond_type or opening_bond_type)
            else:
                self.open[ring_number] = atom, bond_type
        return match

    def branch(self, atom):
        if open_paren := self.take("("):
            self.chain(atom)
            if not self.take(")"):
                raise SmilesSyntaxError
        return open_paren

    def bond(self, atom_a, atom_b, bond_type):
        if atom_a is atom_b or atom_b in atom_a.bonds:
            raise SmilesSyntaxError
        atom_a.bonds[atom_b] = atom_b.bonds[atom_a] = bond_type


def reachable(start, excluded_bond=()):
    visited, stack = {start}, [start]
    while stack:
        atom = stack.pop()
        unvisited = {
            nbr for nbr in atom.bonds if {atom, nbr} != set(excluded_bond)
        } - visited
        visited |= unvisited
        stack += unvisited
    return visited


def is_ring_bond(atom_a, atom_b):
    return atom_b in reachable(atom_a, (atom_a, atom_b))


def status(text):
    if text is None or not text.strip(" "):
        return "missing"
    try:
        atoms = SmilesParser(text.strip(" ")).atoms
    except SmilesSyntaxError:
        return "syntax"
    if any(
        atom.written is None and atom.valence > max(VALENCES[atom.element])
        for atom in atoms
    ):
        return "valence"
    if any(
        atom.aromatic and not any(is_ring_bond(atom, nbr) for nbr in atom.bonds)
        for atom in atoms
    ):
        return "aromatic"
    return "ok" if any(atom.element == "C" for atom in atoms) else "inorganic"


def donates(atom):
    if atom.element == "N":
        return atom.hydrogens > 0 and (
            atom.charge == 0 or (atom.charge == 1 and not atom.aromatic)
        )
    return (
        atom.element in ("O", "S")
        and atom.hydrogens == 1
        and atom.charge == 0
        and not atom.aromatic
    )


def accepts(atom):
    valence = atom.hydrogens + sum(
        BOND_ORDERS[bond_type] for bond_type in atom.heavy.values()
    )
    if atom.aromatic:
        return atom.charge == 0 and (
            atom.element in ("O", "S") or (atom.element == "N" and not atom.hydrogens)
        )
    if atom.element in ("O", "S"):
        is_acid = any(nbr.partners("d", "N O P S") for nbr in atom.heavy)
        return atom.charge == -1 or (
            valence == 2
            and (atom.hydrogens == 0 or (atom.hydrogens == 1 and not is_acid))
        )
    single_bonded = [nbr for nbr, bond_type in atom.bonds.items() if bond_type == "s"]
    is_amide = any(
        not is_ring_bond(nbr, hetero)
        for nbr in single_bonded
        for hetero in nbr.partners("d", "N O P S")
    )
    return atom.element == "N" and valence == 3 and not is_amide


def count_rotatable_bonds(atoms):
    def can_rotate(atom):
        methyls = [
            nbr
            for nbr in atom.bonds
            if (nbr.element, nbr.aromatic, nbr.hydrogens) == ("C", False, 3)
        ]
        terminal_counts = [
            len(methyls),
            *(
                sum(nbr.element == halogen for nbr in atom.bonds)
                for halogen in ("F", "Cl", "Br")
            ),
        ]
        return (
            len(atom.heavy) > 1
            and "t" not in atom.bonds.values()
            and not (atom.element == "C" and max(terminal_counts) > 2)
        )

    amide_like_atoms = set()
    for atom in atoms:
        if (
            atom.element == "C"
            and not atom.aromatic
            and len(atom.heavy) == 3
            and atom.partners("d", "N O S")
        ):
            for nbr in atom.partners("s", "N O S"):
                if not is_ring_bond(atom, nbr) and (
                    nbr.element != "S" or len(nbr.heavy) > 1
                ):
                    amide_like_atoms |= {atom, nbr}
    single_bonds = [
        (atom, nbr)
        for atom in atoms
        for nbr, bond_type in atom.bonds.items()
        if bond_type == "s"
    ]
    return (
        sum(
            all(map(can_rotate, bond))
            and not amide_like_atoms >= set(bond)
            and not is_ring_bond(*bond)
            for bond in single_bonds
        )
        // 2
    )


def polar_area(atom):
    bond_types = "".join(sorted(atom.heavy.values(), key="sdta".index))
    area = POLAR_SURFACE.get((atom.element, atom.hydrogens, atom.charge), {}).get(
        bond_types
    )
    in_three_membered_ring = any(
        nbr_a in nbr_b.bonds for nbr_a, nbr_b in combinations(atom.bonds, 2)
    )
    return area[in_three_membered_ring] if isinstance(area, tuple) else area


def entropy(weights):
    return -sum(
        weight / sum(weights) * log2(weight / sum(weights)) for weight in weights
    )


def bertz(atoms):
    orders = BOND_ORDERS | {"a": 1.5}

    def get_sorted_distances(start):
        distances = dict.fromkeys(atoms, inf) | {start: 0}
        queue = [start]
        for atom in queue:
            for nbr, bond_type in atom.heavy.items():
                if distances[atom] + 1 / orders[bond_type] < distances[nbr] - 1e-9:
                    distances[nbr] = distances[atom] + 1 / orders[bond_type]
                    queue.append(nbr)
        return tuple(
            round(distance, 4) for distance in sorted(distances.values())[:100]
        )

    classes = {atom: get_sorted_distances(atom) for atom in atoms}
    connections = defaultdict(float)
    for atom in atoms:
        for (nbr_a, bond_a), (nbr_b, bond_b) in combinations(atom.heavy.items(), 2):
            connections[classes[atom], frozenset([classes[nbr_a], classes[nbr_b]])] += (
                orders[bond_a] * orders[bond_b]
            )
        for nbr, bond_type in atom.heavy.items():
            if bond_type != "s":
                connections[frozenset([classes[atom], classes[nbr]])] += (
                    orders[bond_type] * (orders[bond_type] - 1) / 4
                )
    total = sum(connections.values()) or 1
    element_entropy = entropy(Counter(atom.element for atom in atoms).values())
    return (
        total * (entropy(connections.values()) + log2(total))
        + len(atoms) * element_entropy
    )


def _sum_or_none(values):
    return None if None in values else sum(values)


def describe(text):
    """Compute all descriptors except logP for a valid SMILES string."""
    atoms = SmilesParser(text.strip(" ")).atoms
    heavy_atoms = [a for a in atoms if a.element != "H"]
    carbons = [a for a in atoms if a.element == "C"]
    weights = [
        ATOMIC_WEIGHTS.get(atom.element) if atom.mass is None else atom.mass
        for atom in atoms
    ]
    components = {frozenset(reachable(atom)) for atom in atoms}
    return {
        "molwt": _sum_or_none(
            [*weights, 1.008 * sum(atom.own_hydrogens for atom in atoms)]
        ),
        "tpsa": _sum_or_none(
            [polar_area(atom) for atom in atoms if atom.element in ("N", "O")]
        ),
        "rotb": count_rotatable_bonds(atoms),
        "aroprop": sum(atom.aromatic for atom in atoms) / max(len(heavy_atoms), 1),
        "hbd": sum(map(donates, atoms)),
        "hba": sum(map(accepts, atoms)),
        "ring_count": sum(len(atom.bonds) for atom in atoms) // 2
        - len(atoms)
        + len(components),
        "fraction_csp3": sum(len(atom.heavy) + atom.hydrogens == 4 for atom in carbons)
        / max(len(carbons), 1),
        "heavy_atoms": len(heavy_atoms),
        "bertz_ct": bertz(heavy_atoms),
    }
