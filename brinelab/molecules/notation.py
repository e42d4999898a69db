"""Vectorised SMILES (Weininger 1988) parser that processes one Arrow batch at a time.

Syntax is validated in Spark beforehand. This module converts the strings to atoms and bonds using array operations
over all characters in the batch.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from brinelab.molecules.elements import SYMBOLS

BRACKET_ATOM = rf"\[([0-9]*)({'|'.join(SYMBOLS)}|[bcnops])@?@?(H[0-9]?)?([+-][0-9]?)?\]"
ATOM = f"(?:Cl|Br|[BCNOPSFIbcnops]|{BRACKET_ATOM})"
BOND = r"[-/\\=#:]"
TOKEN_SEQUENCE = (
    rf"\A{ATOM}(?:\(?{BOND}?{ATOM}|{BOND}?(?:[0-9]|%[0-9][0-9])|\)|\.{ATOM})*+\z"
)

UNMARKED, SINGLE, DOUBLE, TRIPLE, AROMATIC = range(5)
BOND_SYMBOLS = {
    "-": SINGLE,
    "/": SINGLE,
    "\\": SINGLE,
    "=": DOUBLE,
    "#": TRIPLE,
    ":": AROMATIC,
}


class ParsedAtom(NamedTuple):
    """A parsed atom token. Only bracket atoms have an explicit hydrogen count."""

    symbol: str
    hydrogens: int | None = None
    charge: int = 0
    mass_number: float = np.nan


class ParsedStructures(NamedTuple):
    """A batch of structures parsed as written, with atoms indexed across the whole batch.

    Per atom, ``word`` is its index into ``vocabulary`` and ``molecule`` is its molecule index. Per bond, ``ends`` holds
    the two atom indices in ascending order and ``mark`` is the bond type as written.
    """

    n_molecules: int
    vocabulary: list[ParsedAtom]
    word: np.ndarray
    molecule: np.ndarray
    ends: np.ndarray
    mark: np.ndarray


def parse_structures(smiles: pa.Array) -> ParsedStructures:
    """Parse a batch of syntactically valid SMILES strings."""
    vocabulary, token_ids, molecule_ids = _tokenize(smiles)

    def map_tokens(func, dtype) -> np.ndarray:
        return np.array([func(token) for token in vocabulary], dtype)[token_ids]

    is_atom = map_tokens(lambda token: token[0].isalpha() or token[0] == "[", bool)
    is_dot = map_tokens(lambda token: token == ".", bool)
    depth_delta = map_tokens(lambda token: {"(": 1, ")": -1}.get(token, 0), np.int8)
    ring_labels = map_tokens(
        lambda token: int(token[-2:]) if token[-1].isdigit() else -1, np.int8
    )
    preceding_bond = np.roll(
        map_tokens(lambda token: BOND_SYMBOLS.get(token, UNMARKED), np.int8), 1
    )

    atom_ids = is_atom.cumsum() - 1
    prev_atom_ids = atom_ids[
        _last_atom_before(is_atom, depth_delta.cumsum() - (depth_delta > 0))
    ]

    # Each atom bonds to the previous atom in its chain. A branch's first atom bonds to the atom before the parenthesis.
    child_idx = (
        np.flatnonzero(
            is_atom[1:] & ~is_dot[:-1] & (molecule_ids[1:] == molecule_ids[:-1])
        )
        + 1
    )
    prev_idx = child_idx - 1 - (preceding_bond[child_idx] != UNMARKED)
    parent_ids = prev_atom_ids[np.where(depth_delta[prev_idx] > 0, prev_idx, child_idx)]

    # Pair consecutive occurrences of the same ring label.
    label_idx = np.flatnonzero(ring_labels >= 0)
    open_idx, close_idx = (
        label_idx[np.argsort(ring_labels[label_idx], kind="stable")].reshape(-1, 2).T
    )

    endpoints = np.hstack(
        [
            [parent_ids, atom_ids[child_idx]],
            np.sort([prev_atom_ids[open_idx], prev_atom_ids[close_idx]], axis=0),
        ]
    )
    bond_types = np.append(
        preceding_bond[child_idx],
        np.maximum(preceding_bond[open_idx], preceding_bond[close_idx]),
    )
    return ParsedStructures(
        len(smiles),
        list(map(_parse_atom, vocabulary)),
        token_ids[is_atom],
        molecule_ids[is_atom],
        endpoints,
        bond_types,
    )


def _tokenize(smiles: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the vocabulary of distinct tokens, plus each token's vocabulary index and molecule index."""
    smiles = smiles.to_pylist()
    data = "".join(smiles).encode()
    chars = np.frombuffer(data, np.uint8)
    in_brackets = np.logical_xor.accumulate((chars == ord("[")) | (chars == ord("]")))
    is_percent = chars == ord("%")
    is_continuation = (
        np.roll(in_brackets | is_percent, 1)
        | np.roll(is_percent, 2)
        | (chars == ord("l"))
        | (chars == ord("r"))
    )
    starts = np.flatnonzero(~is_continuation)
    offsets = pa.py_buffer(np.append(starts, len(chars)))
    tokens = pa.LargeStringArray.from_buffers(
        len(starts), offsets, pa.py_buffer(data)
    ).dictionary_encode()
    molecule_ids = np.repeat(np.arange(len(smiles)), list(map(len, smiles)))[starts]
    return (
        tokens.dictionary.to_pylist(),
        tokens.indices.to_numpy().astype(np.intp),
        molecule_ids,
    )


def _last_atom_before(is_atom: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Return, per token, the index of the previous atom token at the same depth. Parentheses have the outer depth."""
    depth_order = np.argsort(depth, kind="stable")
    last_atom_idx = np.maximum.accumulate(
        np.where(is_atom[depth_order], np.arange(len(depth)), 0)
    )
    prev_atom_idx = np.empty_like(depth_order)
    prev_atom_idx[depth_order] = depth_order[np.roll(last_atom_idx, 1)]
    return prev_atom_idx


def _parse_atom(token: str) -> ParsedAtom:
    if not token.startswith("["):
        return ParsedAtom(token)
    mass, symbol, hydrogens, charge = re.fullmatch(BRACKET_ATOM, token).groups()
    return ParsedAtom(
        symbol,
        int(hydrogens[1:] or 1) if hydrogens else 0,
        int(charge.ljust(2, "1")) if charge else 0,
        float(mass or "nan"),
    )
