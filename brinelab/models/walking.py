"""Vectorized traversal of stored trees for a batch of rows within a single task."""

from collections.abc import Iterator, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1
# Batch sizes chosen so that the working arrays fit in a core's cache.
ROUTED_ROWS = 1 << 13
SWEPT_CELLS = 1 << 21
UNPACKED_BYTES = 1 << 21
# Partial dependence sweeps process rows in blocks, each represented as a bitset of four 64-bit words.
SWEEP_BLOCK_ROWS = 256


class TreeArrays(NamedTuple):
    """Multiple trees flattened into node arrays. Both child pointers of a leaf refer to the leaf itself."""

    numbers: np.ndarray
    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    estimate: np.ndarray
    size: np.ndarray


def pack_nodes(nodes: pa.Table) -> bytes:
    """Serialize and compress one tree's nodes. They must be in heap order, which makes child pointers unnecessary."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, nodes.schema, options=options) as writer:
        writer.write_table(nodes)
    return sink.getvalue().to_pybytes()


def unpack_nodes(packed: pa.Scalar) -> pa.RecordBatch:
    """Deserialize the output of ``pack_nodes`` and add the ``low`` and ``high`` child indices."""
    nodes = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    # In heap order, children appear in the same order as their parents.
    is_internal = nodes["feature"].is_valid()
    high = 2 * is_internal.to_numpy(zero_copy_only=False).cumsum(dtype=np.int32)
    for name, children in {"low": high - 1, "high": high}.items():
        buffers = [is_internal.buffers()[1], pa.py_buffer(children)]
        nodes = nodes.append_column(
            name, pa.Array.from_buffers(pa.int32(), len(nodes), buffers)
        )
    return nodes


def unpack_trees(features: Sequence[str], tree_table: pa.Table) -> Iterator[TreeArrays]:
    """Convert rows of ``tree_id`` and ``nodes`` (root first, children referenced by index) to ``TreeArrays``.

    Packed trees are yielded in small batches, so that the rest stay compressed.
    """
    tree_ids = tree_table["tree_id"].to_numpy()
    if pa.types.is_nested(tree_table["nodes"].type):
        node_lists = tree_table.sort_by("tree_id")["nodes"].combine_chunks()
        nodes = pa.Table.from_struct_array(node_lists.flatten())
        node_counts = node_lists.value_lengths().to_numpy()
        yield _build_tree_arrays(features, np.sort(tree_ids), nodes, node_counts)
        return
    order = np.argsort(tree_ids)
    batch_ids = (
        pc.binary_length(tree_table["nodes"]).to_numpy()[order].cumsum()
        // UNPACKED_BYTES
    )
    for indices in (order[batch_ids == batch_id] for batch_id in np.unique(batch_ids)):
        trees = [
            pa.table(unpack_nodes(tree_table["nodes"][i])) for i in indices.tolist()
        ]
        nodes = pa.concat_tables(trees, promote_options="permissive")
        yield _build_tree_arrays(
            features, tree_ids[indices], nodes, np.array([len(tree) for tree in trees])
        )


def _build_tree_arrays(
    features: Sequence[str],
    tree_ids: np.ndarray,
    nodes: pa.Table,
    node_counts: np.ndarray,
) -> TreeArrays:
    roots = node_counts.cumsum() - node_counts
    is_leaf = nodes["feature"].is_null().to_numpy()
    feature = (
        pc.index_in(nodes["feature"], pa.array(features))
        .fill_null(LEAF)
        .to_numpy()
        .astype(int)
    )
    if ((feature == LEAF) != is_leaf).any():
        raise ValueError(
            f"A stored tree splits on a feature other than {', '.join(features)}."
        )
    children = np.arange(len(nodes)).repeat(2).reshape(-1, 2)
    internal_nodes = np.flatnonzero(~is_leaf)
    root_offsets = np.repeat(roots, node_counts).take(internal_nodes)
    for child_indices, name in zip(children.T, ["low", "high"]):
        child_indices[internal_nodes] = (
            root_offsets + nodes[name].take(internal_nodes).to_numpy()
        )
    size = (
        nodes["size"].to_numpy()
        if "size" in nodes.column_names
        else np.zeros(len(nodes))
    )
    values = (
        nodes["threshold"].cast(pa.float64()).to_numpy(),
        nodes["estimate"].to_numpy(),
    )
    return TreeArrays(tree_ids, roots, children, feature, *values, size)


def iter_internal_levels(trees: TreeArrays) -> Iterator[np.ndarray]:
    """Yield the internal nodes level by level, starting at the roots."""
    nodes = trees.roots
    while len(nodes := nodes[trees.feature[nodes] != LEAF]):
        yield nodes
        nodes = trees.children[nodes].ravel()


def pruned_estimates(
    trees: TreeArrays, pruning_params: Sequence[tuple[float, int]]
) -> np.ndarray:
    """Return each node's prediction as if the trees had been trained with each stricter (max_depth, min_split)."""
    if list(pruning_params) == [(np.inf, 0)]:
        return trees.estimate[:, None]
    (max_depths, min_splits), terminals_by_limits = zip(*pruning_params), {}
    levels = [(nodes, trees.size.take(nodes)) for nodes in iter_internal_levels(trees)]
    for limits in {(depth, 0) for depth in max_depths} | {
        (np.inf, size) for size in min_splits
    }:
        # For each node, pack the depth and index of its terminal node after pruning, so the minimum is the shallowest.
        terminals = terminals_by_limits[limits] = (
            np.arange(len(trees.estimate)) | len(levels) << 32
        )
        for depth, (nodes, size) in enumerate(levels):
            pruned = nodes if depth >= limits[0] else nodes.compress(size < limits[1])
            shallowest = np.minimum(terminals.take(pruned), pruned | depth << 32)
            terminals[trees.children.take(pruned, axis=0).ravel()] = shallowest.repeat(
                2
            )
    terminal_indices = (
        np.minimum(terminals_by_limits[depth, 0], terminals_by_limits[np.inf, size])
        & 0xFFFFFFFF
        for depth, size in pruning_params
    )
    return np.array(
        [trees.estimate.take(indices) for indices in terminal_indices]
    ).T.copy()


def sum_over_trees(
    trees: TreeArrays,
    x: np.ndarray,
    values: np.ndarray,
    totals: np.ndarray | None = None,
) -> np.ndarray:
    """Sum ``values`` over the leaves that each row of ``x`` reaches, accumulating into ``totals`` if given."""
    totals = np.zeros((len(x), values.shape[1])) if totals is None else totals
    trees_per_batch = max(1, ROUTED_ROWS // max(len(x), 1))
    for roots in np.split(
        trees.roots, range(trees_per_batch, len(trees.roots), trees_per_batch)
    ):
        for start in range(0, len(x), ROUTED_ROWS):
            for leaves in _find_leaves(trees, roots, x[start : start + ROUTED_ROWS]):
                totals[start : start + ROUTED_ROWS] += values.take(leaves, axis=0)
    return totals


def _next_nodes(
    trees: TreeArrays, x: np.ndarray, row_offsets: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the next node for each row. ``row_offsets`` holds each row's start index in the flattened ``x``."""
    is_high = x.take(
        row_offsets + trees.feature.take(node), mode="clip"
    ) > trees.threshold.take(node)
    return trees.children.take(node + node + is_high)


def order_by_decision_path(trees: TreeArrays, x: np.ndarray) -> np.ndarray:
    """Return row indices sorted by decision path through the top levels of the first tree.

    A block of rows in this order also visits few nodes in the other trees.
    """
    node = trees.roots[:1].repeat(len(x))
    row_offsets = np.arange(0, x.size, x.shape[1])
    for _ in range((len(x) // SWEEP_BLOCK_ROWS).bit_length()):
        node = _next_nodes(trees, x, row_offsets, node)
    return node.argsort()


def _find_leaves(trees: TreeArrays, roots: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Return the leaf reached for each root and row. Finished rows are dropped from the active set every few levels."""
    leaves = np.repeat(roots, len(x))
    active = np.arange(len(leaves))
    node = leaves
    row_offsets = np.tile(np.arange(0, x.size, x.shape[1]), len(roots))
    while len(active):
        for _ in range(4):
            node = _next_nodes(trees, x, row_offsets, node)
        leaves[active] = node
        unfinished = np.flatnonzero(trees.feature.take(node) != LEAF)
        active = active.take(unfinished)
        node = node.take(unfinished)
        row_offsets = row_offsets.take(unfinished)
    return leaves.reshape(len(roots), len(x))


def order_by_feature_locality(x: np.ndarray, target_feature: int) -> np.ndarray:
    """Reorder rows by bisecting on each feature in turn, except ``target_feature``, so a block's rows take similar paths."""
    other_features = np.delete(x, target_feature, axis=1).T
    order = np.arange(len(x))
    for level, values in zip(
        range(((len(x) - 1) // SWEEP_BLOCK_ROWS).bit_length(), 0, -1),
        cycle(other_features),
    ):
        order = order[
            np.lexsort(
                [values[order], np.arange(len(x)) // (SWEEP_BLOCK_ROWS << level)]
            )
        ]
    return x[order]


def partial_dependence_sums(
    trees: TreeArrays, x: np.ndarray, target_feature: int, grid: np.ndarray
) -> np.ndarray:
    """Sum the predictions over all trees and rows, with ``target_feature`` set to each value of an ascending grid.

    Rows are not rescored per grid point. Instead, each node propagates a bitset of the rows and the grid interval
    that reach it: a split on ``target_feature`` partitions the interval, and any other split partitions the rows.
    A block's cost depends only on the nodes it visits, which are few after ``order_by_feature_locality``.
    """
    grid_start = np.zeros(len(trees.feature), int)
    grid_stop = np.full(len(trees.feature), len(grid))
    for nodes in iter_internal_levels(trees):
        (low, high), is_target_split = (
            trees.children[nodes].T,
            trees.feature[nodes] == target_feature,
        )
        split_idx = np.clip(
            np.searchsorted(grid, trees.threshold[nodes], "right"),
            grid_start[nodes],
            grid_stop[nodes],
        )
        grid_start[low], grid_stop[low] = grid_start[nodes], np.where(
            is_target_split, split_idx, grid_stop[nodes]
        )
        grid_start[high], grid_stop[high] = (
            np.where(is_target_split, split_idx, grid_start[nodes]),
            grid_stop[nodes],
        )
    counts = _leaf_counts(trees, x, target_feature, grid_start < grid_stop)
    leaves = np.flatnonzero(counts)
    contributions = counts[leaves] * trees.estimate[leaves]
    n_steps = len(grid) + 1
    return (
        np.bincount(grid_start[leaves], contributions, n_steps)
        - np.bincount(grid_stop[leaves], contributions, n_steps)
    ).cumsum()[:-1]


def _leaf_counts(
    trees: TreeArrays, x: np.ndarray, target_feature: int, on_grid: np.ndarray
) -> np.ndarray:
    """Count the rows reaching each ``on_grid`` leaf, following both branches at every split on ``target_feature``."""
    edges = []
    edge_idx = np.zeros(len(trees.feature), int)
    n_edges = 0
    for feature in range(x.shape[1]):
        nodes = np.flatnonzero((trees.feature == feature) & (feature != target_feature))
        thresholds, inverse = np.unique(trees.threshold[nodes], return_inverse=True)
        edges.append(thresholds)
        edge_idx[nodes], n_edges = n_edges + inverse, n_edges + len(thresholds) + 1

    counts = np.zeros(len(edge_idx), int)
    batch_size = SWEEP_BLOCK_ROWS * max(1, SWEPT_CELLS // (len(edge_idx) + n_edges))
    for start in range(0, len(x), batch_size):
        bitsets = np.concatenate(
            [
                _cumulative_bitsets(*args)
                for args in zip(x[start : start + batch_size].T, edges)
            ]
        )
        n_blocks = bitsets.shape[1]
        nodes = np.repeat(trees.roots, n_blocks)
        block = np.tile(np.arange(n_blocks), len(trees.roots))
        row_masks = bitsets[-1, block]
        bitsets = bitsets.reshape(n_edges * n_blocks, -1)
        while len(nodes):
            feature = trees.feature.take(nodes)
            leaf_idx = np.flatnonzero(feature == LEAF)
            internal_idx = np.flatnonzero(feature != LEAF)
            np.add.at(
                counts,
                nodes.take(leaf_idx),
                sum(np.bitwise_count(row_masks.take(leaf_idx, axis=0)).T.astype(int)),
            )
            nodes = nodes.take(internal_idx)
            block = block.take(internal_idx)
            row_masks = row_masks.take(internal_idx, axis=0)

            low = row_masks & bitsets.take(
                edge_idx.take(nodes) * n_blocks + block, axis=0
            )
            high = row_masks ^ low
            target_splits = np.flatnonzero(feature.take(internal_idx) == target_feature)
            low[target_splits] = high[target_splits] = row_masks.take(
                target_splits, axis=0
            )
            nodes = trees.children.take(nodes, axis=0).T.ravel()
            row_masks = np.concatenate([low, high])
            active = np.flatnonzero(
                ((row_masks != 0).view(np.uint32).ravel() != 0) & on_grid.take(nodes)
            )
            nodes = nodes.take(active)
            block = np.tile(block, 2).take(active)
            row_masks = row_masks.take(active, axis=0)
    return counts


def _cumulative_bitsets(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return bitsets where [k, block] marks the block's rows at or below edge k. A final entry marks all its rows."""
    row_idx = np.arange(len(values))
    n_blocks = -(-len(values) // SWEEP_BLOCK_ROWS)
    bitsets = np.zeros((len(edges) + 1, n_blocks, SWEEP_BLOCK_ROWS // 64), np.uint64)
    bits = np.uint64(1) << (row_idx & 63).astype(np.uint64)
    np.add.at(
        bitsets.ravel(),
        np.searchsorted(edges, values) * bitsets[0].size + (row_idx >> 6),
        bits,
    )
    return bitsets.cumsum(axis=0, out=bitsets)
