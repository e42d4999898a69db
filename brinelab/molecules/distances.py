"""Distance-based atom symmetry classes. These require shortest paths, which can't be expressed in SQL."""

import heapq

import numpy as np
import pyarrow as pa

from brinelab.molecules.graph import Graph, expand_ranges
from brinelab.molecules.notation import AROMATIC

N_NEAREST = 100
MAX_MATRIX_ATOMS = 300
MAX_MATRIX_CELLS = 1 << 17
# A bond's length is 1 / order. Scaling by 6 makes it an integer, so distances compare exactly.
DISTANCE_SCALE = 6
UNREACHABLE = 16_000


def distance_classes(graph: Graph) -> np.ndarray:
    """Return a class ID for each atom.

    Heavy atoms in the same molecule share an ID if and only if their ``N_NEAREST`` smallest distances match.
    """
    is_heavy = ~graph.is_element("H")
    classes = np.zeros(len(graph.element), np.intp)
    is_heavy_bond = is_heavy[graph.here] & is_heavy[graph.there]
    src, dst = (is_heavy.cumsum() - 1)[
        np.stack([graph.here, graph.there])[:, is_heavy_bond]
    ]
    bond_order = np.where(graph.kind == AROMATIC, 1.5, graph.kind)[is_heavy_bond]
    classes[is_heavy] = _classify_by_distances(
        graph.molecule[is_heavy], src, dst, (DISTANCE_SCALE / bond_order).astype(int)
    )
    return classes


def _classify_by_distances(
    molecule_ids: np.ndarray, src: np.ndarray, dst: np.ndarray, length: np.ndarray
) -> np.ndarray:
    molecule_sizes = np.bincount(molecule_ids)[molecule_ids]
    bond_offsets = np.append(0, np.bincount(src, minlength=len(molecule_ids)).cumsum())
    classes = np.zeros(len(molecule_ids), np.intp)
    for n in np.unique(molecule_sizes):
        atom_indices = np.flatnonzero(molecule_sizes == n)
        batch_size = n * max(1, MAX_MATRIX_CELLS // n**2)
        compute_distances = (
            _floyd_warshall_distances if n <= MAX_MATRIX_ATOMS else _dijkstra_distances
        )
        for atoms in np.split(
            atom_indices, range(batch_size, len(atom_indices), batch_size)
        ):
            atom, bond = expand_ranges(bond_offsets[atoms], bond_offsets[atoms + 1])
            profiles = compute_distances(
                len(atoms), n, atom, atom + dst[bond] - src[bond], length[bond]
            )
            buffers = [None, pa.py_buffer(profiles.tobytes())]
            profile_keys = pa.Array.from_buffers(
                pa.binary(profiles[0].nbytes), len(atoms), buffers
            )
            classes[atoms] = profile_keys.dictionary_encode().indices
    return classes


def _floyd_warshall_distances(
    atoms: int, n: int, atom: np.ndarray, other: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Run Floyd-Warshall on a batch of molecules with ``n`` atoms each, keeping the longest axis contiguous."""
    distance = np.full(
        (n, n, atoms // n), UNREACHABLE, np.int16, order="C" if atoms >= n * n else "F"
    )
    distance[atom % n, other % n, atom // n] = length
    distance[range(n), range(n)] = 0
    candidate = np.empty_like(distance)
    for via in range(n):
        np.minimum(
            distance,
            np.add(distance[:, via, None], distance[None, via], out=candidate),
            out=distance,
        )
    return np.sort(distance.transpose(2, 0, 1).reshape(atoms, n).astype(np.int32))[
        :, :N_NEAREST
    ]


def _dijkstra_distances(
    atoms: int, n: int, atom: np.ndarray, other: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Run Dijkstra from every atom until ``N_NEAREST`` atoms are settled, so the cost stays linear for long polymers."""
    bonds_per_atom = np.split(
        np.column_stack([length, other]), np.searchsorted(atom, range(1, atoms))
    )
    adjacency = [bonds.tolist() for bonds in bonds_per_atom]
    profiles = np.full((atoms, min(n, N_NEAREST)), UNREACHABLE, np.int32)
    for source in range(atoms):
        settled, frontier = {}, [(0, source)]
        while frontier and len(settled) < N_NEAREST:
            distance, current = heapq.heappop(frontier)
            if current not in settled:
                settled[current] = distance
                for weight, neighbour in adjacency[current]:
                    if neighbour not in settled:
                        heapq.heappush(frontier, (distance + weight, neighbour))
        profiles[source, : len(settled)] = list(settled.values())
    return profiles
