"""Distributed level-wise training of many regression trees, using aggregations keyed on group, tree and node.

Each task holds a slice of the rows, draws every tree's sample from it, and emits only histograms. As in PLANET (Panda
et al. 2009), small nodes don't justify further distributed passes: their samples are shuffled to a single task, which
builds the remaining subtree locally with the same split rules. The switchover point does not affect the trees.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from brinelab.cluster import Workspace, checkpoint, cores, store, task_count
from brinelab.models import cuts
from brinelab.models.cuts import SplitRules
from brinelab.operators.joins import GroupSummaryTable
from brinelab.operators.shaping import union_tables

TREE_KEY = ["_group", "tree", "_variant"]
NODE_KEY = ["_group", "tree", "node"]
# ``content`` holds one slice's histogram or samples for a node, or the serialized node with its per-variant copies.
PART_SCHEMA = pa.schema(
    {
        "_group": pa.int32(),
        "tree": pa.int32(),
        "node": pa.int64(),
        "content": pa.binary(),
    }
)
SPLIT_SCHEMA = PART_SCHEMA.append(pa.field("largest_child", pa.int64()))
# A subset of the finished nodes of one tree variant.
BRANCH_SCHEMA = PART_SCHEMA.set(2, pa.field("_variant", pa.int32()))
# The Poisson(1) CDF scaled to 32 bits. A row's bootstrap count is the number of thresholds its uniform hash reaches.
POISSON_CDF_THRESHOLDS = [
    int(cdf * 2**32)
    for cdf in accumulate(1 / math.e / math.factorial(k) for k in range(12))
]
XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)
# Target rows per slice when a group is too large for one task.
SLICE_ROWS = 1 << 18
# Target sizes, in rows times trees, of a tree-building task, a histogram task and one shuffle wave of samples.
BUILD_TASK_ROWS = 1 << 22
HISTOGRAM_TASK_ROWS = 1 << 25
WAVE_ROWS = 1 << 27


def bootstrap_counts(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return each row's bootstrap count, derived from the upper 32 bits of the XXH64 hash of its 64-bit key."""

    def rotate_and_multiply(value: np.ndarray, bits: int) -> np.ndarray:
        return (value << bits | value >> 64 - bits) * XXH64_PRIMES[0]

    state = (
        rotate_and_multiply(
            rotate_and_multiply(keys.view(np.uint64) * XXH64_PRIMES[1], 31)
            ^ (seed + XXH64_PRIMES[4] + 8) % 2**64,
            27,
        )
        + XXH64_PRIMES[3]
    )
    state = (state ^ state >> 33) * XXH64_PRIMES[1]
    hashes = ((state ^ state >> 29) * XXH64_PRIMES[2] >> 32).astype(np.uint32)
    return sum(
        (hashes >= threshold).view(np.uint8) for threshold in POISSON_CDF_THRESHOLDS
    )


def _decode_matrix(content: bytes, n_fields: int = cuts.N_FIELDS) -> np.ndarray:
    return np.frombuffer(content, np.int64).reshape(n_fields, -1)


def _flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterator[tuple]], schema: pa.Schema
) -> DataFrame:
    """Flat-map ``func`` over each row. Intended for DataFrames with a few large rows."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            yield from (
                pa.record_batch([[value] for value in output_row], schema)
                for output_row in func(row)
            )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _flat_map_groups(
    parts: DataFrame,
    keys: Sequence[str],
    n_tasks: int,
    func: Callable,
    schema: pa.Schema,
) -> DataFrame:
    """Flat-map ``func`` over each group, passing its key values and the list of its ``content`` values."""

    def map_group(group: pa.Table) -> pa.Table:
        output_rows = func(
            *(group[name][0].as_py() for name in keys), group["content"].to_pylist()
        )
        return pa.Table.from_batches(
            [
                pa.record_batch([[value] for value in row], schema)
                for row in output_rows
            ],
            schema,
        )

    return (
        parts.repartition(n_tasks, *keys)
        .groupBy(*keys)
        .applyInArrow(map_group, from_arrow_schema(schema))
    )


@dataclass(frozen=True)
class DistributedTreeBuilder:
    """Trains ``trees`` trees per group. Nodes with more than ``task_rows`` rows are split by distributed aggregation.

    ``link`` builds a row matching ``schema`` from the group, tree and variant IDs and that variant's sorted nodes.
    """

    rules: SplitRules
    trees: int
    seed: int
    bootstrap: bool
    task_rows: int
    link: Callable[[int, int, int, np.ndarray], tuple]
    schema: pa.Schema

    def grow(
        self, binned_df: DataFrame, group_sizes: Sequence[int], save: Callable = store
    ) -> DataFrame:
        """Train all trees and return them as persisted by ``save``.

        ``binned_df`` follows ``BINNED_ROWS_SCHEMA``, and ``group_sizes`` holds the row count of each group.
        """
        spark = binned_df.sparkSession
        max_group_size = max(group_sizes, default=0)
        n_samples = self.trees * self.rules.n_variants * sum(group_sizes)
        if max_group_size <= self.task_rows:
            lanes = self._lanes(
                binned_df,
                len(group_sizes),
                1,
                task_count(spark, n_samples, BUILD_TASK_ROWS),
            )
            return save(_flat_map_rows(lanes, self._whole_trees, self.schema))

        n_slices = math.ceil(max_group_size / SLICE_ROWS)
        n_waves = min(math.ceil(n_samples / WAVE_ROWS), self.trees)
        lanes = checkpoint(
            self._lanes(
                binned_df,
                len(group_sizes),
                n_slices,
                task_count(spark, n_samples, HISTOGRAM_TASK_ROWS),
            )
        )
        n_tasks = task_count(spark, n_samples // n_waves)
        wave_results = []
        with Workspace(spark) as workspace:
            upper_nodes, lanes = self._upper_levels(lanes, workspace)
            # Each wave frees the disk space used by its shuffled samples before the next one starts.
            for wave in range(n_waves):
                samples = _flat_map_rows(
                    lanes,
                    partial(self._small_nodes, range(wave, self.trees, n_waves)),
                    PART_SCHEMA,
                )
                subtrees = _flat_map_groups(
                    samples, NODE_KEY, n_tasks, self._finish, BRANCH_SCHEMA
                )
                parts = subtrees.union(
                    _flat_map_rows(
                        upper_nodes.where(col("tree") % n_waves == wave),
                        self._settled,
                        BRANCH_SCHEMA,
                    )
                )
                wave_results.append(
                    save(
                        _flat_map_groups(
                            parts, TREE_KEY, n_tasks, self._join_parts, self.schema
                        )
                    )
                )
        return union_tables(wave_results)

    def _lanes(
        self, binned_df: DataFrame, n_groups: int, n_slices: int, n_tasks: int
    ) -> DataFrame:
        """Replicate each slice of a group's rows per ``lane`` (a subset of ``trees``), adding the sampling ``seeds``."""
        n_units = max(n_groups, 1) * n_slices
        n_lanes = min(self.trees, math.ceil(n_tasks / n_units))
        unit = expr(f"int(_group * {n_slices} + pmod(key, {n_slices}))")
        grouped = (
            binned_df.withColumn("unit", unit)
            .repartitionById(min(n_units, n_tasks), "unit")
            .groupBy("unit")
        )
        slices = grouped.applyInArrow(
            lambda table: self._pack(table),
            "_group int, unit int, keys binary, rows binary",
        )
        lanes = slices.selectExpr("*", f"explode(sequence(0, {n_lanes - 1})) AS lane")
        partitioned = lanes.repartitionById(
            n_units * n_lanes, expr(f"unit * {n_lanes} + lane")
        )
        with_trees = partitioned.selectExpr(
            "*", f"sequence(lane, {self.trees - 1}, {n_lanes}) AS trees"
        )
        return with_trees.selectExpr(
            "*", f"transform(trees, tree -> xxhash64({self.seed}, tree)) AS seeds"
        )

    def _upper_levels(
        self, lanes: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Split all roots and large nodes, one level at a time.

        Return those nodes as ``PART_SCHEMA`` rows, and the lanes with their trees' nodes attached as ``splits``.
        """
        lanes_with_splits = lanes.withColumn("splits", lit(None).cast("array<int>"))
        levels = []
        lane_key = ["_group", "lane"]
        tree_to_lane = checkpoint(
            lanes.selectExpr("lane", "explode(trees) AS tree").distinct()
        )
        while True:
            histograms = _flat_map_rows(
                lanes_with_splits, self._histograms, PART_SCHEMA
            )
            levels.append(
                workspace.store(
                    _flat_map_groups(
                        histograms,
                        NODE_KEY,
                        cores(workspace.spark),
                        self._split,
                        SPLIT_SCHEMA,
                    )
                )
            )
            upper_nodes = union_tables(levels).select(PART_SCHEMA.names)
            splits = collect_list(struct("tree", "node", "content")).alias("splits")
            splits_by_lane = (
                upper_nodes.join(broadcast(tree_to_lane), "tree")
                .groupBy(lane_key)
                .agg(splits)
            )
            lanes_with_splits = GroupSummaryTable(splits_by_lane, lane_key).join_to(
                lanes
            )
            if levels[-1].where(col("largest_child") > self.task_rows).isEmpty():
                return upper_nodes, lanes_with_splits

    def _pack(self, binned_rows: pa.Table) -> pa.Table:
        """Serialize a slice of binned rows into a single row, giving each a sample weight of 1."""
        rows = np.zeros(len(binned_rows), self.rules.draw_type)
        rows["total"], rows["weight"] = binned_rows["label"].to_numpy(), 1
        rows["bins"] = (
            binned_rows["bins"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        packed = {
            "keys": [binned_rows["key"].to_numpy().tobytes()],
            "rows": [rows.view(np.uint8).tobytes()],
        }
        return pa.table(
            {
                "_group": binned_rows["_group"][:1],
                "unit": binned_rows["unit"][:1],
                **packed,
            }
        )

    def _samples(self, lane: dict, tree_ids: range) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (tree, samples) for each of the lane's trees in ``tree_ids`` that has samples in this slice."""
        keys = np.frombuffer(lane["keys"], np.int64)
        rows = np.frombuffer(lane["rows"], self.rules.draw_type)
        for tree, seed in zip(lane["trees"], lane["seeds"]):
            if tree not in tree_ids:
                continue
            weight = bootstrap_counts(keys, seed) if self.bootstrap else rows["weight"]
            if len(sampled_indices := np.flatnonzero(weight > 0)):
                samples = rows.take(sampled_indices)
                samples["weight"] = weight.take(sampled_indices)
                samples["total"] *= samples["weight"]
                yield tree, samples

    def _open_nodes(
        self, lane: dict, tree_ids: range
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (tree, node name, size across slices, local samples) for each frontier node below the lane's ``splits``."""
        splits_by_node = {
            (entry["tree"], entry["node"]): _decode_matrix(entry["content"]).T.tolist()
            for entry in lane["splits"] or ()
        }
        for tree, samples in self._samples(lane, tree_ids):
            stack = [(1, math.inf, samples)]
            while stack:
                name, size, samples = stack.pop()
                if not len(samples):
                    continue
                if (tree, name) not in splits_by_node:
                    yield tree, name, size, samples
                for split in (
                    node
                    for node in splits_by_node.get((tree, name), ())
                    if node[cuts.GAIN]
                ):
                    is_high = samples["bins"][:, split[cuts.FEATURE]] > split[cuts.BIN]
                    low_child = self.rules.name(
                        2 * split[cuts.NUMBER], split[cuts.VARIANTS]
                    )
                    stack.append(
                        (low_child, split[cuts.LOW_SIZE], samples.compress(~is_high))
                    )
                    stack.append(
                        (
                            low_child + 1,
                            split[cuts.SIZE] - split[cuts.LOW_SIZE],
                            samples.compress(is_high),
                        )
                    )

    def _histograms(self, lane: dict) -> Iterator[tuple]:
        for tree, name, size, samples in self._open_nodes(lane, range(self.trees)):
            if size > self.task_rows:
                yield lane["_group"], tree, name, cuts.histogram(
                    samples, np.array([len(samples)]), self.rules
                ).tobytes()

    def _split(
        self, group: int, tree: int, name: int, histograms: list[bytes]
    ) -> Iterator[tuple]:
        nodes = cuts.split_node(
            [_decode_matrix(histogram, 4) for histogram in histograms],
            tree,
            name,
            self.rules,
        )
        larger_child_sizes = np.maximum(
            nodes[cuts.LOW_SIZE], nodes[cuts.SIZE] - nodes[cuts.LOW_SIZE]
        ) * (nodes[cuts.GAIN] > 0)
        yield group, tree, name, nodes.tobytes(), larger_child_sizes.max()

    def _small_nodes(self, tree_ids: range, lane: dict) -> Iterator[tuple]:
        for tree, name, _, samples in self._open_nodes(lane, tree_ids):
            yield lane["_group"], tree, name, samples.view(np.uint8).tobytes()

    def _branches(self, group: int, tree: int, nodes: np.ndarray) -> Iterator[tuple]:
        return (
            (group, tree, variant, variant_nodes.tobytes())
            for variant, variant_nodes in cuts.group_nodes_by_variant(nodes, self.rules)
        )

    def _finish(
        self, group: int, tree: int, name: int, sample_chunks: list[bytes]
    ) -> Iterator[tuple]:
        samples = np.frombuffer(b"".join(sample_chunks), self.rules.draw_type)
        return self._branches(
            group, tree, cuts.grow_subtree(samples, tree, name, self.rules)
        )

    def _settled(self, split: dict) -> Iterator[tuple]:
        return self._branches(
            split["_group"],
            split["tree"],
            cuts.kept_nodes(_decode_matrix(split["content"])),
        )

    def _join_parts(
        self, group: int, tree: int, variant: int, parts: list[bytes]
    ) -> Iterator[tuple]:
        yield self.link(group, tree, variant, cuts.merge_and_sort_nodes(parts))

    def _whole_trees(self, lane: dict) -> Iterator[tuple]:
        for tree, samples in self._samples(lane, range(self.trees)):
            for variant, nodes in cuts.group_nodes_by_variant(
                cuts.grow_subtree(samples, tree, 1, self.rules), self.rules
            ):
                yield self.link(lane["_group"], tree, variant, nodes)
