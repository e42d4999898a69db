"""What can be read off a structure string without its bond graph, as expressions that need no Python worker.

They take strings without outer spaces. What they say of atoms holds only where the syntax is good.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    col,
    concat,
    exists,
    expr,
    forall,
    get,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from brinelab.molecules.notation import BOND, TOKEN_SEQUENCE

ATOM_TOKEN = r"\[[^\]]*+\]|Cl|Br|[A-Za-z]"
# In an outline, every atom is written A, and the marks of a single bond are all written alike.
OUTLINE_TOKEN = r"\)|[(.]?A|[-=#:]?(?:[0-9]|%[0-9][0-9])"
POSITION_SCHEMA = "struct<atom: int, parent: int, chain: int>"
PARSER_STATE_SCHEMA = f"""struct<n_atoms: int, place: {POSITION_SCHEMA}, branches: array<{POSITION_SCHEMA}>,
    labels: array<struct<label: int, turn: int, mark: string, place: {POSITION_SCHEMA}>>, sound: boolean>"""


def atom_tokens(smiles: Column) -> Column:
    """The atoms as they are written, in order."""
    return regexp_extract_all(smiles, lit(ATOM_TOKEN), 0)


def _is_element(token: Column, symbols: str) -> Column:
    return token.rlike(rf"\A(?:\[[0-9]*+)?(?:{symbols})(?![a-z])")


def heavy_atom_count(smiles: Column) -> Column:
    """The number of atoms other than hydrogen of any isotope."""
    return array_size(
        F.filter(atom_tokens(smiles), lambda token: ~_is_element(token, "H"))
    )


def has_carbon(smiles: Column) -> Column:
    """Whether the structure is organic. ``Cl`` and ``[Ca+2]`` aren't carbon; ``c`` and ``[13CH3]`` are."""
    return exists(atom_tokens(smiles), lambda token: _is_element(token, "C|c"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it."""
    return transform(array(value), use)[0]


def _outline_tokens(smiles: Column) -> Column:
    """The tokens that decide which atoms ring labels join.

    Of a run of atoms only the last two matter, and a branch of nothing but atoms doesn't matter at all.
    """
    anonymous = translate(
        regexp_replace(smiles, f"{BOND}?(?:{ATOM_TOKEN})", "A"), "/\\", "--"
    )
    pruned = regexp_replace(anonymous, r"\(A++\)", "")
    return regexp_extract_all(
        regexp_replace(pruned, "A{3,}+", "AA"), lit(OUTLINE_TOKEN), 0
    )


def _consume_token(walk: Column, token: Column) -> Column:
    """Move a ``WALK`` over one token. ``place`` is the atom that the next one is bonded to."""
    place = walk["place"]
    branches = walk["branches"]
    sound = walk["sound"]
    in_branch = size(branches) > 0
    after_dot = token == ".A"

    def changed(**fields: Column) -> Column:
        names = "n_atoms", "place", "branches", "labels", "sound"
        return struct(*(fields.get(name, walk[name]).alias(name) for name in names))

    closed = changed(
        place=get(branches, 0),
        branches=F.slice(branches, 2, size(branches)),
        sound=sound & in_branch,
    )
    parent = when(~after_dot, place["atom"])
    chain = place["chain"] + after_dot.cast("int")
    advanced = changed(
        n_atoms=walk["n_atoms"] + 1,
        place=struct(
            walk["n_atoms"].alias("atom"), parent.alias("parent"), chain.alias("chain")
        ),
        branches=when(token == "(A", concat(array(place), branches)).otherwise(
            branches
        ),
        sound=sound & ~(after_dot & in_branch),
    )
    label = struct(
        regexp_extract(token, "[0-9]+", 0).cast("int").alias("label"),
        size(walk["labels"]).alias("turn"),
        regexp_extract(token, BOND, 0).alias("mark"),
        place.alias("place"),
    )
    labelled = changed(labels=concat(walk["labels"], array(label)))
    return (
        when(token == ")", closed)
        .when(token.endswith("A"), advanced)
        .otherwise(labelled)
    )


def _pair_ring_closures(walk: Column) -> Column:
    """The ring labels of a finished walk, paired up in turn: whether each pair is ``sound``, and what it joins."""

    def closure(opening: Column, closing: Column) -> Column:
        one, other = opening["place"], closing["place"]
        agree = (
            (opening["mark"] == closing["mark"])
            | (opening["mark"] == "")
            | (closing["mark"] == "")
        )
        adjacent = one["atom"].eqNullSafe(other["parent"]) | other["atom"].eqNullSafe(
            one["parent"]
        )
        sound = (
            opening["label"].eqNullSafe(closing["label"])
            & agree
            & ~adjacent
            & (one["atom"] != other["atom"])
        )
        atoms, chains = (
            sort_array(array(one[part], other[part])) for part in ("atom", "chain")
        )
        return struct(
            sound.alias("sound"), atoms.alias("atoms"), chains.alias("chains")
        )

    def paired(labels: Column) -> Column:
        openings = F.filter(labels, lambda _, at: at % 2 == 0)
        closings = F.filter(labels, lambda _, at: at % 2 == 1)
        return zip_with(openings, closings, closure)

    return _evaluate_once(sort_array(walk["labels"]), paired)


def _count_cycles(closures: Column, n_chains: Column) -> Column:
    """Each closure makes a ring, except one that is the first to connect two chains across a dot."""

    def merge(components: Column, chains: Column) -> Column:
        kept, lost = (get(components, chains[end]) for end in (0, 1))
        return transform(components, lambda own: when(own == lost, kept).otherwise(own))

    across = F.filter(closures["chains"], lambda chains: chains[0] != chains[1])
    components = aggregate(across, sequence(lit(1), n_chains).cast("array<int>"), merge)
    return size(closures) - n_chains + size(array_distinct(components))


def ring_count(smiles: Column) -> Column:
    """Bonds minus atoms plus connected components; null if the syntax is bad.

    Good syntax is a lawful sequence of tokens in which parentheses balance, no dot lies in a branch, and ring labels
    pair up with agreeing bond marks to join two atoms that aren't bonded otherwise.
    """

    def finish(walk: Column) -> Column:
        def counted(closures: Column) -> Column:
            distinct = size(array_distinct(closures["atoms"])) == size(closures)
            sound = (
                walk["sound"]
                & distinct
                & forall(closures, lambda closure: closure["sound"])
            )
            return when(sound, _count_cycles(closures, walk["place"]["chain"] + 1))

        return _evaluate_once(_pair_ring_closures(walk), counted)

    start = expr(
        f"CAST(struct(0, struct(NULL, NULL, 0), array(), array(), true) AS {PARSER_STATE_SCHEMA})"
    )
    is_balanced = regexp_count(smiles, lit(r"\(")) == regexp_count(smiles, lit(r"\)"))
    return when(
        smiles.rlike(TOKEN_SEQUENCE) & is_balanced,
        aggregate(_outline_tokens(smiles), start, _consume_token, finish),
    )


def has_good_syntax(smiles: Column) -> Column:
    """Whether a text follows the grammar that ``ring_count`` describes. Null and empty text don't."""
    return ring_count(smiles).isNotNull()


def prescreen_structures(df: DataFrame, column: str = "smiles") -> DataFrame:
    """Add ``status``, and ``heavy_atoms`` and ``ring_count`` where the syntax is good. Outer spaces are ignored.

    The status is the first that applies of 'missing', 'syntax', 'inorganic' and 'organic'. Valences and aromatic atoms
    off rings are left to ``featurize``. Rows are neither shuffled nor sent to Python, so this also works on a stream.
    """
    smiles = trim(column)
    is_readable = col("ring_count").isNotNull()
    status = (
        when(~is_readable, "syntax")
        .when(has_carbon(smiles), "organic")
        .otherwise("inorganic")
    )
    added = {
        "status": when(smiles != "", status).otherwise("missing"),
        "heavy_atoms": when(is_readable, heavy_atom_count(smiles)),
    }
    return df.withColumn("ring_count", ring_count(smiles)).withColumns(added)
