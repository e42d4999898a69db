"""Forests trained with MLlib's ``RandomForestRegressor``, which stores each row once and shuffles only histograms.

MLlib builds its trees on the driver, so a forest is trained as small subforests, each saved and released once fitted.
The saved nodes are then read into the forest's table without passing through the driver again.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from brinelab.cluster import Workspace, checkpoint, store
from brinelab.functions.text import name_at
from brinelab.models.base import in_group, exclude_test_split
from brinelab.models.forest import FITTED_NODES_SCHEMA, Forest, ForestSpec
from brinelab.models.pipelines import MOST_BINS, fixed_layout
from brinelab.models.thresholds import build_bucketizer, compute_thresholds
from brinelab.operators.shaping import union_tables

# A fit on a small dataset has few tasks, so subforests are trained concurrently to keep the cores busy.
MAX_PARALLEL_SUBFORESTS = 8
SUBFOREST_TREES = 25
# A tree has about as many nodes as training rows, so this bounds a subforest's driver memory usage.
SUBFOREST_ROWS = 1 << 18


@dataclass(frozen=True)
class MllibForestSpec(ForestSpec):
    """An MLlib-trained forest. ``min_leaf`` and ``min_split`` count duplicate rows in a tree's bootstrap sample.

    Training cost scales with ``max_bins`` times the number of nodes. Groups are fitted sequentially.
    """

    max_bins: int = 48

    def fit(self, rows: DataFrame, by: Sequence[str] = ()) -> Forest:
        train = checkpoint(
            exclude_test_split(rows).select(*by, self.key, *self.features, self.target)
        )
        forests = [
            train.limit(0).selectExpr(
                *by, "0L AS tree_id", f"CAST(NULL AS {FITTED_NODES_SCHEMA}) AS nodes"
            )
        ]
        with Workspace(rows.sparkSession) as workspace:
            for keys, thresholds in compute_thresholds(
                train, self.features, self.max_bins, by
            ).items():
                nodes = self._grow(
                    train.filter(in_group(by, keys)),
                    thresholds,
                    f"{workspace.folder}/{len(forests)}",
                )
                forests.append(
                    self._as_trees(nodes, thresholds).withColumns(
                        dict(zip(by, map(lit, keys)))
                    )
                )
            return Forest(store(union_tables(forests)), tuple(self.features), by)

    def _grow(
        self, rows: DataFrame, thresholds: Sequence[np.ndarray], output_dir: str
    ) -> DataFrame:
        """Train all trees and return their nodes in MLlib's saved format, with each subforest's ``first_tree``."""
        spark = rows.sparkSession
        bin_cols = [f"_bin_{i}" for i in range(len(self.features))]
        vector = array_to_vector(array(*bin_cols)).alias("features")
        label = col(self.target).alias("label")
        binned = (
            build_bucketizer(thresholds, self.features, bin_cols)
            .transform(rows)
            .select(self.key, vector, label)
        )
        train = fixed_layout(binned, self.key)
        subforest_size = min(SUBFOREST_TREES, max(1, SUBFOREST_ROWS // train.count()))

        def fit_subforest(first_tree: int) -> None:
            regressor = RandomForestRegressor(
                numTrees=min(subforest_size, self.trees - first_tree),
                maxDepth=self.depth,
                minInstancesPerNode=max(self.min_leaf, 1),
                featureSubsetStrategy="all",
                bootstrap=self.bootstrap,
                maxBins=MOST_BINS,
                # MLlib adds the partition index to the seed, so subforest seeds must be far apart.
                seed=int(
                    np.random.default_rng([self.seed, first_tree]).integers(1 << 62)
                ),
                cacheNodeIds=True,
                maxMemoryInMB=64,
            )
            regressor.fit(train).save(f"{output_dir}/first_tree={first_tree}")

        with ThreadPoolExecutor(MAX_PARALLEL_SUBFORESTS) as pool:
            list(
                pool.map(
                    inheritable_thread_target(spark)(fit_subforest),
                    range(0, self.trees, subforest_size),
                )
            )
        return spark.read.option("basePath", output_dir).parquet(f"{output_dir}/*/data")

    def _as_trees(
        self, saved_nodes: DataFrame, thresholds: Sequence[np.ndarray]
    ) -> DataFrame:
        """Build a ``FITTED_NODES_SCHEMA`` array per ``tree_id``, pruning by ``min_split`` since MLlib lacks it."""
        nodes = saved_nodes.selectExpr(
            "bigint(first_tree + treeID) AS tree_id", "nodeData.*"
        )
        is_split = (col("leftChild") >= 0) & (col("rawCount") >= self.min_split)
        bin_edges = array(
            *(
                lit(feature_thresholds).cast("array<double>")
                for feature_thresholds in thresholds
            )
        )
        split_fields = {
            "feature": name_at(self.features, "split.featureIndex"),
            "threshold": bin_edges[col("split.featureIndex")][
                expr("int(split.leftCategoriesOrThreshold[0])")
            ],
            "low": col("leftChild"),
            "high": col("rightChild"),
        }
        node = struct(
            *(
                when(is_split, value).alias(name)
                for name, value in split_fields.items()
            ),
            col("prediction").alias("estimate"),
            col("rawCount").alias("size"),
            when(is_split, col("gain") * col("rawCount")).otherwise(0.0).alias("gain"),
        )
        sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))
        return nodes.groupBy("tree_id").agg(sorted_nodes["node"].alias("nodes"))
