"""Bootstrap regression forests (Breiman 2001), fitted once into a table with one row per tree and scored from it."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    arrays_zip,
    avg,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from brinelab.cluster import MAX_TASKS, cores, store
from brinelab.functions.text import name_at
from brinelab.models.base import RegressorSpec, collect_per_group, to_matrix
from brinelab.models.walking import (
    ROUTED_ROWS,
    TreeArrays,
    order_by_feature_locality,
    order_by_decision_path,
    pruned_estimates,
    sum_over_trees,
    partial_dependence_sums,
    unpack_nodes,
    unpack_trees,
)
from brinelab.operators.shaping import repeat_rows
from brinelab.study import SEED

MAX_TREE_DEPTH = 30
# The saved-tree schema, plus each node's row count and the reduction in squared error from its split.
FITTED_NODES_SCHEMA = """array<struct<feature: string, threshold: double, low: int, high: int, estimate: double,
    size: bigint, gain: double>>"""
# A tree as one binary value, which Spark moves without per-node conversion, plus its node count and estimate range.
PACKED_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "_size": pa.int64(),
        "_low": pa.float64(),
        "_high": pa.float64(),
        "nodes": pa.binary(),
    }
)
# Size limits: tree nodes per broadcast or scoring task, and input plus output values per scoring task.
BUNDLE_NODES = 1 << 20
PROBE_VALUES = 1 << 25
# Number of packed nodes that fit in the memory of one unpacked node.
PACKING = 6
# Estimates quantised to this precision sum exactly in any order, so predictions don't depend on how trees are bundled.
ESTIMATE_BITS = 40

# Maps parameter file keys to ForestSpec fields.
PARAMETER_NAMES = {
    "max_depth": "max_depth",
    "min_samples_leaf": "min_leaf",
    "min_samples_split": "min_split",
    "n_estimators": "trees",
}
# A function that a task applies to a bundle of trees, streamed in chunks, and a slice of the rows.
Visitor = Callable[[Iterable[TreeArrays], pa.Table], pa.Table]


@dataclass(frozen=True)
class Forest:
    """One fitted forest per group. ``table`` has the ``by`` columns and one row of ``nodes`` per ``tree_id``.

    A small ungrouped forest is broadcast. Otherwise bundles of trees are cogrouped with slices of the rows, so no
    process holds more than one bundle. If ``packed`` is given, trees are broadcast or shuffled in that format.
    """

    table: DataFrame
    features: Sequence[str]
    by: Sequence[str] = ()
    packed: DataFrame | None = None

    @classmethod
    def from_packed(
        cls, packed: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> "Forest":
        """Build the forests from a DataFrame with the ``by`` columns and the ``PACKED_TREE_SCHEMA`` columns."""
        schema = packed.select(
            "tree_id", lit(None).cast(FITTED_NODES_SCHEMA).alias("nodes"), *by
        ).schema
        node_schema = pa.schema(to_arrow_type(schema["nodes"].dataType.elementType))

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                nodes = (
                    unpack_nodes(tree["nodes"][0])
                    .select(node_schema.names)
                    .cast(node_schema)
                    .to_struct_array()
                )
                yield tree.set_column(
                    1, "nodes", pa.ListArray.from_arrays([0, len(nodes)], nodes)
                )

        return cls(
            packed.select(schema.names).mapInArrow(unpack_batches, schema),
            features,
            by,
            packed,
        )

    def saved_trees(self) -> DataFrame:
        """Return the trees in the saved-tree schema, without training statistics."""
        nodes = transform("nodes", lambda node: node.dropFields("size", "gain"))
        return self.table.select(*self.by, "tree_id", nodes.alias("nodes"))

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, which must form a unique key, and the mean tree estimate as ``prediction``."""
        scored = self.predict_reduced(rows, keep, [math.inf], [(math.inf, 0)])
        return scored.select(*keep, col("predictions")[0].alias("prediction"))

    def predict_reduced(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        tree_counts: Sequence[float],
        prunings: Sequence[tuple[float, int]],
    ) -> DataFrame:
        """Return a ``predictions`` array, ordered by tree count (must be ascending), then by (max_depth, min_split).

        No refit is needed: a smaller forest uses the first trees of the fitted one, and tighter limits only prune them.
        """
        lowest = self._size.lowest or 0.0
        highest = self._size.highest or 0.0
        grid = 2.0 ** (math.frexp(max(-lowest, highest))[1] - ESTIMATE_BITS)
        count_cols = [f"_trees_{i}" for i in range(len(tree_counts))]
        total_cols = {
            f"{count}_total_{pruning}": count
            for count in count_cols
            for pruning in range(len(prunings))
        }
        sums = [*count_cols, *total_cols]
        schema = rows.select(
            *keep, *(lit(None).cast("double").alias(name) for name in sums)
        ).schema
        visitor = partial(
            _sum_predictions, self.features, keep, sums, tree_counts, prunings, grid
        )
        scored = self._visit(
            rows.select(*dict.fromkeys([*keep, *self.by, *self.features])),
            visitor,
            schema,
        )
        if self._n_bundles() > 1:
            scored = scored.groupBy(*keep).agg(
                *(F.sum(name).alias(name) for name in sums)
            )
        mean = "if({count} > 0, least(greatest({total} / {count}, {lowest!r}D), {highest!r}D), NULL)".format
        means = (
            mean(total=total, count=count, lowest=lowest, highest=highest)
            for total, count in total_cols.items()
        )
        return scored.select(*keep, expr(f"array({', '.join(means)}) AS predictions"))

    def swept_means(
        self, rows: DataFrame, grids: Mapping[str, Sequence[float]]
    ) -> DataFrame:
        """Compute partial dependence: the ``mean_prediction`` per ``feature`` and ``step`` of its ascending grid."""
        indexed_grids = {
            self.features.index(name): np.array(grid, float)
            for name, grid in grids.items()
        }
        schema = StructType.fromDDL("swept int, step int, total double, terms bigint")
        totals = self._visit(
            rows.select(*self.by, *self.features),
            partial(_sum_partial_dependence, self.features, indexed_grids),
            schema,
        )
        points = totals.groupBy(
            name_at(self.features, "swept").alias("feature"), "step"
        )
        return points.agg(
            try_divide(F.sum("total"), F.sum("terms")).alias("mean_prediction")
        )

    def importances(self) -> DataFrame:
        """Compute importance per group and ``feature``: its mean share of each tree's reduction in squared error."""
        keys = [*self.by, "tree_id"]
        nodes = self.table.select(
            *keys,
            inline(arrays_zip("nodes.feature", "nodes.gain")).alias("feature", "gain"),
        )
        zero_gains = self._stored.select(
            *keys, explode(lit(list(self.features))).alias("feature"), lit(0.0)
        )
        gains = (
            nodes.where("gain > 0")
            .union(zero_gains)
            .groupBy(*keys, "feature")
            .agg(F.sum("gain").alias("gain"))
        )
        shares = gains.withColumn(
            "share", try_divide("gain", F.sum("gain").over(Window.partitionBy(*keys)))
        )
        importance = coalesce(F.round(avg("share"), 14), lit(1 / len(self.features)))
        return shares.groupBy(*self.by, "feature").agg(importance.alias("importance"))

    @property
    def _stored(self) -> DataFrame:
        return self.table if self.packed is None else self.packed

    @cached_property
    def _size(self) -> Row:
        """The number of forests, the maximum tree and node counts per forest, and the range of all estimates."""
        size, low, high = "_size", "_low", "_high"
        if self.packed is None:
            size, low, high = (
                func("nodes.estimate") for func in (F.size, array_min, array_max)
            )
        aggregates = F.count("*"), F.sum(size), F.min(low), F.max(high)
        forest_stats = (
            self._stored.groupBy(*self.by)
            .agg(*aggregates)
            .toDF(*self.by, "trees", "nodes", "low", "high")
        )
        size_exprs = (
            "count(*) AS forests",
            "nvl(max(trees), 1) AS trees",
            "nvl(max(nodes), 0) AS nodes",
        )
        return forest_stats.selectExpr(
            *size_exprs, "min(low) AS lowest", "max(high) AS highest"
        ).first()

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        if self.by or self._size.nodes > BUNDLE_NODES:
            return None
        return self.table.sparkSession.sparkContext.broadcast(
            self._stored.select("tree_id", "nodes").toArrow()
        )

    def _n_bundles(self, n_slices: int = 1) -> int:
        """Return the bundles needed per forest to bound their size and use all cores, given ``n_slices`` row slices."""
        capacity = BUNDLE_NODES * (1 if self.packed is None else PACKING)
        needed = max(
            self._size.nodes / capacity,
            cores(self.table.sparkSession) / max(self._size.forests, 1) / n_slices,
        )
        return 1 if self._broadcast else min(math.ceil(needed), self._size.trees)

    def _visit(
        self, rows: DataFrame, visitor: Visitor, schema: StructType
    ) -> DataFrame:
        """Apply ``visitor`` so that each row is processed exactly once with each bundle of its group's trees."""
        features = self.features
        broadcast_trees = self._broadcast

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            trees = list(unpack_trees(features, broadcast_trees.value))
            for batch in batches:
                yield from visitor(trees, pa.table(batch)).to_batches()

        if broadcast_trees:
            return rows.mapInArrow(process_partition, schema)

        group_hash = xxhash64(*self.by, lit(0))
        sizes = dict(collect_per_group(rows.groupBy(group_hash).count()))
        # Partition by group index: hashing a few groups into as few partitions causes skew and leaves some empty.
        group_index = array_position(
            lit(sorted(sizes)).cast("array<bigint>"), group_hash
        )
        n_slices = max(
            1,
            math.ceil(
                max(sizes.values(), default=0)
                * (len(rows.columns) + len(schema))
                / PROBE_VALUES
            ),
        )
        total_slices = max(self._size.forests, 1) * n_slices
        n_bundles = self._n_bundles(n_slices)

        def partition_and_group(df: DataFrame) -> GroupedData:
            task_offset = (
                pmod(group_index * n_slices + col("_slice"), total_slices) * n_bundles
            )
            keyed = df.withColumn(
                "_task", pmod(task_offset + col("_bundle"), MAX_TASKS).cast("int")
            )
            # toDF assigns new column IDs, without which two DataFrames from the same source can't be cogrouped.
            partitioned = keyed.toDF(*keyed.columns).repartitionById(
                min(total_slices * n_bundles, MAX_TASKS), "_task"
            )
            return partitioned.groupBy("_task", *self.by, "_slice", "_bundle")

        bundles = self._stored.withColumn(
            "_bundle", pmod("tree_id", n_bundles).cast("int")
        )
        bundles = bundles.withColumn(
            "_slice", explode(sequence(lit(0), lit(n_slices - 1)))
        )
        slices = rows.withColumn(
            "_slice", pmod(F.hash("*", spark_partition_id()), n_slices)
        )
        cogrouped = partition_and_group(bundles).cogroup(
            partition_and_group(repeat_rows(slices, "_bundle", range(n_bundles)))
        )
        return cogrouped.applyInArrow(
            lambda bundle, batch: visitor(unpack_trees(features, bundle), batch), schema
        )


def _sum_predictions(
    features: Sequence[str],
    keep: Sequence[str],
    sums: Sequence[str],
    tree_counts: Sequence[float],
    prunings: Sequence[tuple[float, int]],
    grid: float,
    bundle: Iterable[TreeArrays],
    rows: pa.Table,
) -> pa.Table:
    """For each row and tree count, return the number of contributing trees and their summed estimates per pruning."""
    x = to_matrix(rows, features)
    counts = np.zeros(len(tree_counts))
    totals = np.zeros((len(tree_counts), len(x), len(prunings)))
    for trees in bundle:
        if len(x) > ROUTED_ROWS and len(trees.roots) and not counts.any():
            order = order_by_decision_path(trees, x)
            rows, x = rows.take(order), x.take(order, axis=0)
        estimates = pruned_estimates(
            trees._replace(estimate=np.rint(trees.estimate / grid) * grid), prunings
        )
        for step, roots in enumerate(
            np.split(trees.roots, np.searchsorted(trees.numbers, tree_counts))[:-1]
        ):
            if len(roots):
                counts[step] += len(roots)
                sum_over_trees(trees._replace(roots=roots), x, estimates, totals[step])
    counts = counts.cumsum()[:, None] * np.isfinite(x).all(axis=1)
    totals = totals.cumsum(axis=0).mT
    return pa.table(
        [*rows.select(keep).columns, *counts, *np.concatenate(totals)],
        names=[*keep, *sums],
    )


def _sum_partial_dependence(
    features: Sequence[str],
    grids: Mapping[int, np.ndarray],
    bundle: Iterable[TreeArrays],
    rows: pa.Table,
) -> pa.Table:
    """Return the sum and count of tree estimates over the rows for each feature and grid step."""
    x = to_matrix(rows, features)
    ordered = {column: order_by_feature_locality(x, column) for column in grids}
    points = [
        {
            "swept": column,
            "step": step,
            "total": total,
            "terms": len(x) * len(trees.roots),
        }
        for trees in bundle
        for column, grid in grids.items()
        for step, total in enumerate(
            (
                partial_dependence_sums(trees, ordered[column], column, grid)
                if len(x)
                else ()
            ),
            1,
        )
    ]
    column_types = {
        "swept": pa.int32(),
        "step": pa.int32(),
        "total": pa.float64(),
        "terms": pa.int64(),
    }
    return pa.Table.from_pylist(points, pa.schema(column_types))


@dataclass(frozen=True)
class ForestSpec(RegressorSpec):
    """Configuration for a forest that considers every feature, at up to ``max_bins`` thresholds, for each split.

    Each tree is fitted on its own Poisson bootstrap sample, to a depth of at most ``MAX_TREE_DEPTH``. Subclasses
    implement the training.
    """

    trees: int = 200
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    bootstrap: bool = True
    max_bins: int = 256
    seed: int = SEED

    @classmethod
    def from_parameters(
        cls, features: Sequence[str], parameters: Mapping
    ) -> "ForestSpec":
        """Build a spec from the contents of a parameter file."""
        return cls(
            features,
            **{PARAMETER_NAMES[name]: value for name, value in parameters.items()},
        )

    def parameters(self) -> dict:
        """Return the hyperparameters, keyed by their parameter file names."""
        return {name: getattr(self, field) for name, field in PARAMETER_NAMES.items()}

    def fit_leaf_sizes(
        self,
        rows: DataFrame,
        leaf_sizes: Sequence[int],
        by: Sequence[str] = (),
        save: Callable = store,
    ) -> dict[int, Forest]:
        """Fit a forest per ``min_leaf`` value. Engines that fit them together use ``save`` to persist the trees."""
        return {size: replace(self, min_leaf=size).fit(rows, by) for size in leaf_sizes}

    @property
    def depth(self) -> int:
        """The effective maximum tree depth."""
        return (
            MAX_TREE_DEPTH
            if self.max_depth is None
            else min(self.max_depth, MAX_TREE_DEPTH)
        )


# The ForestSpec implementation that a job uses to train its forests.
Engine = type[ForestSpec]


def load_forest(trees: DataFrame, features: Sequence[str]) -> Forest:
    """Load a forest saved as one row of ``nodes`` per ``tree_id``."""
    return Forest(trees.select("tree_id", "nodes"), tuple(features))
