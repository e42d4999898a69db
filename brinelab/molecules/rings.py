"""Find the smallest rings in a subset of a molecule's bonds. Like distances, this requires a shortest-path search."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

AdjacencyList = tuple[tuple[int, ...], ...]


def _smallest_ring(adjacent: AdjacencyList, start: int, end: int) -> frozenset[int]:
    """Return the atoms on the shortest cycles through a bond, or an empty set if the bond is acyclic."""
    layers = [{start}, set(adjacent[start]) - {end}]
    visited = {start}
    while layers[-1] and end not in layers[-1]:
        visited |= layers[-1]
        layers.append(
            {neighbour for atom in layers[-1] for neighbour in adjacent[atom]} - visited
        )
    ring = frontier = layers.pop() & {end}
    for layer in reversed(layers):
        frontier = {
            neighbour for atom in frontier for neighbour in adjacent[atom]
        } & layer
        ring |= frontier
    return frozenset(ring)


def _find_rings(adjacent: AdjacencyList) -> list[list[int]]:
    rings = set()
    for atom, neighbours in enumerate(adjacent):
        for neighbour in neighbours:
            # Bonds along an unbranched path belong to the same ring.
            is_unbranched = len(neighbours) == len(adjacent[neighbour]) == 2
            if atom < neighbour and not (
                is_unbranched and any(atom in ring for ring in rings)
            ):
                rings.add(_smallest_ring(adjacent, atom, neighbour))
    return sorted(sorted(ring) for ring in rings if ring)


def _to_nested_tuples(list_array: pa.ListArray) -> tuple:
    """Convert nested numeric Arrow lists to tuples without creating per-item Arrow scalars. Null lists become empty."""
    items = list_array.flatten()
    items = (
        _to_nested_tuples(items)
        if pa.types.is_nested(items.type)
        else tuple(items.to_numpy().tolist())
    )
    end_offsets = list_array.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
    return tuple(items[start:stop] for start, stop in pairwise([0, *end_offsets]))


def smallest_rings(adjacency_column: str) -> Column:
    """Return the atoms of the smallest ring through each bond, given a column of adjacency lists."""

    @arrow_udf("array<array<int>>")
    def search_rings(adjacency_lists: pa.Array) -> pa.Array:
        find_rings_cached = cache(_find_rings)
        rings = [
            find_rings_cached(adjacency)
            for adjacency in _to_nested_tuples(adjacency_lists)
        ]
        return pa.array(rings, pa.list_(pa.list_(pa.int32())))

    return search_rings(adjacency_column)
