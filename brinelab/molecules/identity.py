"""Atom equivalence classes and structure hashing, as SQL over an array of atoms with their bonds."""


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def atom_colours(atoms: str) -> str:
    """Build SQL that iteratively hashes each atom with its neighbours until the number of classes stops growing.

    This is colour refinement (Morgan 1965). Plain hydrogen atoms get null, as their neighbours count them already.
    """
    initial_colours = f"""transform({atoms}, atom -> CASE
        WHEN atom.element != 'H' OR atom.mass_number IS NOT NULL OR atom.degree = 0
        THEN xxhash64(atom.element, atom.aromatic, atom.charge, atom.hydrogens, atom.mass_number) END)"""
    # Reading a stored bond is slow, so copy each one once and reuse it across iterations.
    bonds = f"""transform({atoms}, atom -> filter(
        transform(atom.bonds, bond -> struct(bond.there AS there, bond.kind AS kind, bond.in_ring AS in_ring)),
        link -> alone[link.there] IS NOT NULL))"""
    neighbour_hashes = "sort_array(transform(links[here], link -> xxhash64(known.colours[link.there], link.kind, link.in_ring)))"
    next_colours = f"transform(known.colours, (own, here) -> if(own IS NULL, NULL, xxhash64(own, {neighbour_hashes})))"
    next_state = "struct(wider AS colours, variety AS variety, variety <= known.variety AS settled)"
    refined_colours = f"""aggregate(
        alone,
        struct(alone AS colours, 0 AS variety, false AS settled),
        (known, turn) -> if(
            known.settled, known, {let("wider", next_colours, let("variety", "size(array_distinct(wider))", next_state))}),
        known -> known.colours)"""
    return let("alone", initial_colours, let("links", bonds, refined_colours))


# The hash is independent of atom order and ignores stereochemistry.
STRUCTURE_HASH = f"xxhash64(sort_array({atom_colours('atoms')}), rings)"
