"""Task-local tree training: build histograms and grow the subtrees of nodes of bounded size.

A *sample* (or draw) is a training row in one tree's bootstrap set. Nodes use binary heap numbering: the root is 1, and
the children of n are 2n and 2n + 1. All sums are integers, so every search strategy finds the same best split.

*Variants* of a tree use the same samples but have different split constraints. They share a node as long as they all
allow the best split available to any of them; variants that reject it continue with a copy of the node.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

# Row indices of the node matrix, which has one column per node. SIZE is the distinct row count, WEIGHT the total
# bootstrap weight and TOTAL the label sum. Rows with bin <= BIN go to the left child, described by the LOW_* fields.
# GAIN holds the bit pattern of a float64 and is 0 for leaves. VARIANTS is a bitmask of the variants sharing the node.
N_FIELDS = 11
(
    NUMBER,
    SIZE,
    WEIGHT,
    TOTAL,
    LOW_SIZE,
    LOW_WEIGHT,
    LOW_TOTAL,
    FEATURE,
    BIN,
    GAIN,
    VARIANTS,
) = range(N_FIELDS)
SUMS = slice(SIZE, TOTAL + 1)
LOW_SUMS = slice(LOW_SIZE, LOW_TOTAL + 1)
# Fields stored for a node once its split is final.
STORED_NODE_DTYPE = np.dtype(
    {
        "names": "size mean gain number feature bin variants".split(),
        "formats": "i8 f8 f8 i4 i2 i2 i8".split(),
    }
)
MAX_VARIANTS = 10
# Sentinel minimum leaf size that disables a feature for a variant.
NEVER = 1 << 60
# Nodes up to this size leave most bins empty, so sorting their samples is cheaper than building a histogram.
SORTED_ROWS = 64
# Number of samples processed at a time, chosen so that the arrays fit in a core's cache.
SAMPLES_PER_BATCH = 1 << 17
SORT_SAMPLE_THRESHOLD = 1 << 13
# Columns up to this length sort faster with a vectorized odd-even transposition sort.
SWAPPED_ROWS = 20


@dataclass(frozen=True)
class SplitRules:
    """Split constraints and tie-breaking rules. ``min_split`` and ``min_leaf`` count distinct sampled rows.

    Ties in gain are broken by rotating through the features, and the threshold is the midpoint of the bins it
    separates. With ``first_cut``, the first feature and the lowest threshold are used instead. Each entry of
    ``variants`` overrides ``min_leaf`` with a minimum leaf size per feature.
    """

    max_depth: int
    min_split: int
    min_leaf: int
    n_features: int
    bin_bits: int
    first_cut: bool = False
    variants: Sequence[Sequence[int]] = ()

    @property
    def n_variants(self) -> int:
        """Number of trees grown from each bootstrap set."""
        return max(len(self.variants), 1)

    @cached_property
    def leaf_sizes(self) -> np.ndarray:
        """Smallest leaf size allowed by any variant in a set, indexed by feature and variant bitmask."""
        sizes = np.full((self.n_features, 1), NEVER)
        for variant_sizes in self.variants or [[self.min_leaf]]:
            sizes = np.hstack(
                [sizes, np.minimum(sizes, np.array(variant_sizes)[:, None])]
            )
        return sizes

    def name(self, number: int, variants: int) -> int:
        """Return an ID unique among a node's copies: its number, with a mask of excluded variants in the high bits."""
        return number | ((1 << self.n_variants) - 1 ^ variants) << 32

    def new_node(self, name: int, sums: Sequence[int]) -> np.ndarray:
        """Create an unsplit node with the ID ``name``."""
        node = np.zeros((N_FIELDS, 1), np.int64)
        node[NUMBER], node[SUMS, 0], node[VARIANTS] = (
            name & 0xFFFFFFFF,
            sums,
            (1 << self.n_variants) - 1 ^ name >> 32,
        )
        return node

    @property
    def draw_type(self) -> np.dtype:
        """Structured dtype of a sample (label ``total``, ``bins``, ``weight``), padded for fast NumPy copies."""
        bins = np.dtype(
            (np.uint8 if self.bin_bits <= 8 else np.uint16, (self.n_features,))
        )
        layout = {
            "names": ["total", "bins", "weight"],
            "formats": [np.int64, bins, np.uint8],
        }
        return np.dtype(layout | {"itemsize": -(-(9 + bins.itemsize) // 16) * 16})

    @property
    def n_cells(self) -> int:
        """Number of cells in one node's histogram."""
        return self.n_features << self.bin_bits

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose depth and size allow a split."""
        min_rows = np.maximum(self.min_split, 2 * self.leaf_sizes.min(axis=0)).take(
            nodes[VARIANTS]
        )
        return (nodes[NUMBER] < 1 << self.max_depth) & (nodes[SIZE] >= min_rows)


def _choose(
    nodes: np.ndarray, candidates: tuple[np.ndarray, ...], tree: int, rules: SplitRules
) -> None:
    """Assign each node its highest-gain candidate split, in place.

    ``candidates`` holds parallel arrays: node index, feature, the bins on either side and the left child's sums.
    """
    node_idx, *_, left_weight, left_total = candidates
    right_weight = nodes[WEIGHT].take(node_idx) - left_weight
    right_total = nodes[TOTAL].take(node_idx) - left_total
    mean_diff = left_total / left_weight - right_total / right_weight
    gains = mean_diff * mean_diff / (1 / left_weight + 1 / right_weight)
    best_gain = np.zeros(nodes.shape[1])
    np.maximum.at(best_gain, node_idx, gains)

    tied = np.flatnonzero(gains == best_gain.take(node_idx))
    node_idx = node_idx.take(tied)
    feature = candidates[1].take(tied)
    # Candidates for the same node and feature are ordered by bin.
    priority = (
        feature
        if rules.first_cut
        else (tree + nodes[NUMBER].take(node_idx) + feature) % rules.n_features
    )
    rank = -(priority << 32 | tied) if rules.first_cut else priority << 32 | tied
    best_rank = np.full(len(best_gain), -(1 << 62))
    split_node_idx = np.flatnonzero(best_gain > 0)
    np.maximum.at(best_rank, node_idx, rank)
    best_idx = np.abs(best_rank.take(split_node_idx)) & 0xFFFFFFFF
    feature, left_bin, right_bin, *left_sums = (
        values.take(best_idx) for values in candidates[1:]
    )
    split_bin = left_bin if rules.first_cut else (left_bin + right_bin - 1) >> 1
    for field, values in zip(nodes[LOW_SIZE:GAIN], (*left_sums, feature, split_bin)):
        field[split_node_idx] = values
    nodes[GAIN] = best_gain.view(np.int64)


def _fork_variants(
    nodes: np.ndarray, rules: SplitRules
) -> tuple[np.ndarray, np.ndarray]:
    """Move variants that reject their node's split to an unsplit copy. Return the copies and a mask of forked nodes."""
    smaller_size = np.minimum(nodes[LOW_SIZE], nodes[SIZE] - nodes[LOW_SIZE])
    rejecting = np.zeros_like(nodes[VARIANTS])
    for variant, leaf_sizes in enumerate(rules.variants):
        rejecting |= (smaller_size < np.take(leaf_sizes, nodes[FEATURE])) << variant
    rejecting &= nodes[VARIANTS] * (smaller_size > 0)
    nodes[VARIANTS] ^= rejecting
    forked = rejecting > 0
    copies = np.zeros((N_FIELDS, forked.sum()), np.int64)
    copies[:LOW_SIZE], copies[VARIANTS] = nodes[:LOW_SIZE].compress(
        forked, axis=1
    ), rejecting.compress(forked)
    return copies, forked


def histogram(
    samples: np.ndarray,
    sizes: np.ndarray,
    rules: SplitRules,
    cell: np.ndarray | None = None,
) -> np.ndarray:
    """Build a sparse histogram with one (cell, size, weight, total) column per ``cell`` (default: non-empty cells).

    Cells are flat indices over (node, feature, bin). Samples must be contiguous by node, with counts in ``sizes``.
    """
    node_offsets = np.repeat(np.arange(len(sizes)) * rules.n_cells, sizes)
    sums = np.zeros((2, len(sizes) * rules.n_cells), np.int64)
    packed_counts = samples["weight"].astype(np.int64) + (1 << 32)
    totals = samples["total"].copy()
    for feature, bins in enumerate(samples["bins"].T):
        indices = node_offsets + bins
        np.add.at(sums[0, feature << rules.bin_bits :], indices, packed_counts)
        np.add.at(sums[1, feature << rules.bin_bits :], indices, totals)
    cell = np.flatnonzero(sums[0] > 0) if cell is None else cell
    packed_counts, totals = sums.take(cell, axis=1)
    return np.stack([cell, packed_counts >> 32, packed_counts & 0xFFFFFFFF, totals])


def _find_splits_by_histogram(
    nodes: np.ndarray, hist: np.ndarray, tree: int, rules: SplitRules
) -> None:
    """Find each node's best split from its ``histogram``, pruning candidates with a cheaper approximate gain."""
    (size, weight, total), cell, left_sums = nodes[SUMS], hist[0], hist[1:].copy()
    starts = cell.searchsorted(
        np.arange(len(size) * rules.n_features + 1) << rules.bin_bits
    )
    left_sums[:, starts[1:-1]] -= nodes[SUMS].repeat(rules.n_features, axis=1)[:, :-1]
    left_sums.cumsum(axis=1, out=left_sums)
    node_starts = starts[: -1 : rules.n_features]
    lengths = np.diff(starts[:: rules.n_features])
    mean = total / weight
    min_leaf = rules.leaf_sizes.T.take(nodes[VARIANTS], axis=0).repeat(np.diff(starts))
    allowed = np.minimum(left_sums[0], size.repeat(lengths) - left_sums[0]) >= min_leaf

    left_weight = left_sums[1].astype(float)
    approx_gain = np.square(left_sums[2] - left_weight * mean.repeat(lengths))
    approx_gain /= left_weight * np.maximum(
        weight.astype(float).repeat(lengths) - left_weight, 1
    )
    approx_gain *= allowed
    error_bound = np.sqrt(weight) * np.abs(mean) * 2.0**-46
    min_gain = (
        np.maximum(
            np.sqrt(np.maximum.reduceat(approx_gain, node_starts)) * (1 - 1e-9)
            - error_bound,
            0,
        )
        ** 2
    )
    candidate_idx = np.flatnonzero((approx_gain >= min_gain.repeat(lengths)) & allowed)
    node_idx, feature = np.divmod(
        cell.take(candidate_idx) >> rules.bin_bits, rules.n_features
    )
    left_bin, right_bin = (
        cell[step:].take(candidate_idx) & (1 << rules.bin_bits) - 1 for step in (0, 1)
    )
    _choose(
        nodes,
        (
            node_idx,
            feature,
            left_bin,
            right_bin,
            *left_sums.take(candidate_idx, axis=1),
        ),
        tree,
        rules,
    )


def split_node(
    histograms: list[np.ndarray], tree: int, name: int, rules: SplitRules
) -> np.ndarray:
    """Merge the partial histograms of a node of any size, and return it and its copies with their best splits."""
    sums = np.zeros((3, rules.n_cells), np.int64)
    results = []
    for hist in histograms:
        sums[:, hist[0]] += hist[1:]
    node = rules.new_node(name, sums[:, : 1 << rules.bin_bits].sum(axis=1))
    cell = np.flatnonzero(sums[0])
    while node.size:
        if rules.may_split(node)[0]:
            _find_splits_by_histogram(
                node, np.vstack([cell, sums[:, cell]]), tree, rules
            )
        results.append(node)
        node, _ = _fork_variants(node, rules)
    return np.hstack(results)


def _sort_columns(keys: np.ndarray) -> np.ndarray:
    if len(keys) > SWAPPED_ROWS:
        return np.sort(keys, axis=0)
    keys = keys.copy()
    for phase in range(len(keys)):
        upper = keys[phase % 2 : -1 : 2]
        lower = keys[phase % 2 + 1 :: 2]
        upper[:], lower[:] = np.minimum(upper, lower), np.maximum(upper, lower)
    return keys


def _close_cuts(
    sums: np.ndarray, block: np.ndarray, variants: np.ndarray, rules: SplitRules
) -> tuple[np.ndarray, ...]:
    """Return the candidate splits within float32 error of their node's best gain, with exact sums.

    Each column of ``block`` holds one node's samples, padded with arbitrary other samples.
    """
    (size, weight, total), rows, mean = (
        sums,
        np.arange(len(block))[:, None],
        sums[2] / sums[1],
    )
    in_node = rows < size
    weight_bits = int(block["weight"].max()).bit_length()
    residual = (block["total"] - block["weight"] * mean) * in_node
    residual *= 2.0**30 / (np.abs(residual).max(axis=0) + np.abs(mean) * 2.0**-20 + 1)
    # Sort key layout, high to low bits: bin, leading bits of the residual from the node mean, sample weight.
    truncated_bits = rules.bin_bits + weight_bits
    shift = 32 - rules.bin_bits
    payload = (
        residual.astype(np.int32).view(np.uint32) >> truncated_bits << weight_bits
        | block["weight"]
    )
    unsorted = block["bins"].mT.astype(np.uint32, order="C")
    unsorted <<= shift
    unsorted |= (payload | in_node - np.uint32(1))[:, None]
    keys = _sort_columns(unsorted)

    left_sums = np.empty((len(block) - 1, 2, *keys.shape[1:]), np.float32)
    left_sums[:, 0], left_sums[:, 1] = (keys[:-1] << rules.bin_bits).view(
        np.int32
    ), keys[:-1] & (1 << weight_bits) - 1
    for previous, current in pairwise(left_sums):
        current += previous
    smaller_size = np.minimum(rows[1:], size - rows[1:]).astype(np.int16)
    min_leaf = (
        np.minimum(rules.leaf_sizes, len(block)).astype(np.int16).take(variants, axis=1)
    )
    allowed = ((keys[:-1] ^ keys[1:]) >= 1 << shift) & (
        smaller_size[:, None] >= min_leaf
    )
    approx_gain = (
        np.where(in_node[1:], weight.astype(np.float32), np.inf)[:, None]
        - left_sums[:, 1]
    )
    approx_gain *= left_sums[:, 1]
    np.divide(np.square(left_sums[:, 0]), approx_gain, out=approx_gain)
    approx_gain *= allowed
    error_bound = len(block) * ((4 << truncated_bits) + 128 * len(block))
    min_gain = (
        np.maximum(
            np.sqrt(approx_gain.max(axis=0).max(axis=0)) * (1 - 1e-5) - error_bound, 0
        )
        ** 2
    )

    candidate_idx = np.flatnonzero((approx_gain >= min_gain) & allowed)
    row = candidate_idx // keys[0].size
    column = candidate_idx - row * keys[0].size
    feature = column // len(size)
    left_key = keys.take(candidate_idx)
    right_key = keys[1:].take(candidate_idx)
    node_idx = column - feature * len(size)
    is_left = unsorted.reshape(len(block), -1).take(column, axis=1) <= left_key
    left_total = (block["total"].take(node_idx, axis=1) * is_left).sum(axis=0)
    left_weight = left_sums.take(candidate_idx + (row + 1) * keys[0].size).astype(
        np.int64
    )
    return (
        node_idx,
        feature,
        left_key >> shift,
        right_key >> shift,
        row + 1,
        left_weight,
        left_total,
    )


def _find_splits_by_sorting(
    nodes: np.ndarray, samples: np.ndarray, tree: int, rules: SplitRules
) -> None:
    """Find the best splits of small nodes by sorting their samples, batching nodes of similar size."""
    order = nodes[SIZE].astype(np.uint16).argsort(kind="stable")
    sums = nodes[SUMS].take(order, axis=1)
    offsets = (nodes[SIZE].cumsum() - nodes[SIZE]).take(order)
    end, candidates = len(order), []
    while end:
        n_rows = sums[0, end - 1]
        start = max(
            0,
            end - 1 - SORT_SAMPLE_THRESHOLD // n_rows,
            sums[0].searchsorted(n_rows * 0.7) - 1024 // n_rows,
        )
        block = samples.take(
            offsets[start:end] + np.arange(n_rows)[:, None], mode="clip"
        )
        node_idx, *split_fields = _close_cuts(
            sums[:, start:end], block, nodes[VARIANTS].take(order[start:end]), rules
        )
        candidates.append((order[start:end].take(node_idx), *split_fields))
        end = start
    _choose(nodes, tuple(map(np.concatenate, zip(*candidates))), tree, rules)


def _iter_node_batches(
    nodes: np.ndarray, node_overhead: int = 0
) -> Iterator[tuple[slice, slice]]:
    """Iterate over (node slice, sample slice) pairs for batches of whole nodes.

    Each batch has about ``SAMPLES_PER_BATCH`` samples, counting ``node_overhead`` extra samples per node.
    """
    offsets = np.append(0, nodes[SIZE].cumsum())
    cumulative_cost = offsets + node_overhead * np.arange(len(offsets))
    n_batches = cumulative_cost[-1] // SAMPLES_PER_BATCH + 1
    bounds = sorted(
        set(
            cumulative_cost.searchsorted(
                np.arange(n_batches + 1) * cumulative_cost[-1] // n_batches
            )
        )
    )
    return (
        (slice(start, end), slice(offsets[start], offsets[end]))
        for start, end in pairwise(bounds)
    )


def _filter_nodes(
    nodes: np.ndarray, samples: np.ndarray, node_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if node_mask.all():
        return nodes, samples
    return nodes.compress(node_mask, axis=1), samples.compress(
        node_mask.repeat(nodes[SIZE])
    )


def _filter_histogram_cells(
    hist: np.ndarray, node_mask: np.ndarray, rules: SplitRules
) -> np.ndarray:
    """Return the non-empty cells of the selected nodes, reindexed so that those nodes are consecutive."""
    lengths = np.diff(
        hist[0].searchsorted(np.arange(len(node_mask) + 1) * rules.n_cells)
    )
    indices = np.flatnonzero((hist[1] > 0) & node_mask.repeat(lengths))
    hist = hist.take(indices, axis=1)
    hist[0] -= ((~node_mask).cumsum() * rules.n_cells).repeat(lengths).take(indices)
    return hist


def _build_children(
    nodes: np.ndarray, samples: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all smaller children followed by all larger children, with their samples in the same order."""
    bin_dtype, offset = samples.dtype.fields["bins"]
    indices = np.arange(
        *(
            n_bytes // bin_dtype.base.itemsize
            for n_bytes in (offset, samples.nbytes, samples.itemsize)
        )
    )
    indices += nodes[FEATURE].repeat(nodes[SIZE])
    is_right = samples.view(bin_dtype.base).take(indices) > nodes[BIN].astype(
        bin_dtype.base
    ).repeat(nodes[SIZE])
    swapped = 2 * nodes[LOW_SIZE] > nodes[SIZE]
    children = np.zeros((N_FIELDS, 2, nodes.shape[1]), np.int64)
    children[NUMBER], children[VARIANTS] = (
        2 * nodes[NUMBER] + [swapped, ~swapped],
        nodes[VARIANTS],
    )
    children[SUMS, 0] = nodes[LOW_SUMS] + swapped * (nodes[SUMS] - 2 * nodes[LOW_SUMS])
    children[SUMS, 1] = nodes[SUMS] - children[SUMS, 0]
    in_larger = is_right ^ swapped.repeat(nodes[SIZE])
    return children.reshape(N_FIELDS, -1), samples.take(
        np.flatnonzero([~in_larger, in_larger]), mode="wrap"
    )


def _grow_large_nodes(
    nodes: np.ndarray, samples: np.ndarray, tree: int, rules: SplitRules, small: list
) -> Iterator[np.ndarray]:
    """Yield the nodes and their descendants, split by histogram. Defer small nodes and their samples to ``small``.

    Uses histogram subtraction: only the smaller child is aggregated, and the larger one is derived from the parent.
    """
    pending = [(nodes, samples, histogram(samples, nodes[SIZE], rules))]
    while pending:
        nodes, samples, hist = pending.pop()
        splittable = rules.may_split(nodes)
        is_large = splittable & (nodes[SIZE] > SORTED_ROWS)
        yield nodes.compress(~splittable, axis=1)
        if (splittable & ~is_large).any():
            small.append(_filter_nodes(nodes, samples, splittable & ~is_large))
        (nodes, samples), hist = _filter_nodes(
            nodes, samples, is_large
        ), _filter_histogram_cells(hist, is_large, rules)
        for batch, sample_slice in _iter_node_batches(nodes, rules.n_cells // 4):
            cells = hist[
                :,
                slice(
                    *hist[0].searchsorted(
                        [batch.start * rules.n_cells, batch.stop * rules.n_cells]
                    )
                ),
            ].copy()
            cells[0] -= batch.start * rules.n_cells
            _find_splits_by_histogram(nodes[:, batch], cells, tree, rules)
            pending.append(
                _build_next_level(nodes[:, batch], samples[sample_slice], cells, rules)
            )
        yield nodes


def _build_next_level(
    nodes: np.ndarray, samples: np.ndarray, hist: np.ndarray, rules: SplitRules
) -> tuple[np.ndarray, ...]:
    """Return the split nodes' children (see ``_build_children``), then their copies, with samples and histograms."""
    (next_nodes, samples, forked), split = (
        _build_children_and_copies(nodes, samples, rules),
        nodes[GAIN] > 0,
    )
    copied = (
        _filter_histogram_cells(hist, forked, rules) if forked.any() else hist[:, :0]
    )
    larger = hist if split.all() else _filter_histogram_cells(hist, split, rules)
    sizes = next_nodes[SIZE, : split.sum()]
    smaller = histogram(samples[: sizes.sum()], sizes, rules, larger[0])
    larger[1:] -= smaller[1:]
    larger[0] += len(sizes) * rules.n_cells
    copied[0] += 2 * len(sizes) * rules.n_cells
    return next_nodes, samples, np.hstack([smaller, larger, copied])


def _build_children_and_copies(
    nodes: np.ndarray, samples: np.ndarray, rules: SplitRules
) -> tuple[np.ndarray, ...]:
    """Return the children and variant copies, their samples, and a mask of the input nodes that were forked."""
    copies, forked = _fork_variants(nodes, rules)
    next_level = _build_children(*_filter_nodes(nodes, samples, nodes[GAIN] > 0))
    if forked.any():
        next_level = _concat_parts(
            [next_level, (copies, samples.compress(forked.repeat(nodes[SIZE])))]
        )
    return *next_level, forked


def _grow_small_nodes(
    nodes: np.ndarray, samples: np.ndarray, tree: int, rules: SplitRules
) -> Iterator[np.ndarray]:
    """Yield the nodes and their descendants, split by sorting. All input nodes must be splittable."""
    while nodes.size:
        for batch, sample_slice in _iter_node_batches(nodes):
            _find_splits_by_sorting(nodes[:, batch], samples[sample_slice], tree, rules)
        next_nodes, samples, _ = _build_children_and_copies(nodes, samples, rules)
        splittable = rules.may_split(next_nodes)
        yield from (nodes, next_nodes.compress(~splittable, axis=1))
        nodes, samples = _filter_nodes(next_nodes, samples, splittable)


def _concat_parts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    nodes, samples = zip(*parts)
    return np.hstack(nodes), np.concatenate(
        [chunk.view(np.uint8) for chunk in samples]
    ).view(samples[0].dtype)


def kept_nodes(nodes: np.ndarray) -> np.ndarray:
    """Convert a node matrix to ``STORED_NODE_DTYPE`` records."""
    records = np.empty(nodes.shape[1], STORED_NODE_DTYPE)
    mean = nodes[TOTAL] / nodes[WEIGHT]
    fields = (
        nodes[SIZE],
        mean,
        nodes[GAIN].view(float),
        nodes[NUMBER],
        nodes[FEATURE],
        nodes[BIN],
        nodes[VARIANTS],
    )
    for name, values in zip(STORED_NODE_DTYPE.names, fields):
        records[name] = values
    return records


def merge_and_sort_nodes(parts: Iterable[bytes | np.ndarray]) -> np.ndarray:
    """Concatenate buffers of ``STORED_NODE_DTYPE`` records and sort them by node number."""
    nodes = np.frombuffer(b"".join(parts), STORED_NODE_DTYPE)
    return nodes.take(
        np.sort(nodes["number"].astype(np.int64) << 32 | np.arange(len(nodes)))
        & 0xFFFFFFFF
    )


def grow_subtree(
    samples: np.ndarray, tree: int, name: int, rules: SplitRules
) -> np.ndarray:
    """Grow a node's subtree for all its variants, returning ``STORED_NODE_DTYPE`` records sorted by node number."""
    root = rules.new_node(
        name,
        [len(samples), samples["weight"].sum(dtype=np.int64), samples["total"].sum()],
    )
    small = []
    parts = list(map(kept_nodes, _grow_large_nodes(root, samples, tree, rules, small)))
    if small:
        parts += map(kept_nodes, _grow_small_nodes(*_concat_parts(small), tree, rules))
    return merge_and_sort_nodes(parts)


def group_nodes_by_variant(
    kept: np.ndarray, rules: SplitRules
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (variant index, nodes) for each variant present in the ``STORED_NODE_DTYPE`` records ``kept``."""
    variants = kept["variants"].astype(np.uint16)
    for variant in range(rules.n_variants):
        if (in_variant := variants & 1 << variant > 0).any():
            yield variant, kept if in_variant.all() else kept.compress(in_variant)
