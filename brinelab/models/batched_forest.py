"""Batched training of forests of any depth, for studies that need one forest per seed, fold or feature set.

MLlib has a fixed per-node overhead, which deep trees on large datasets would incur tens of millions of times. Here the
trees of all groups are trained in shared passes over their bootstrap samples, without collecting nodes to the driver.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, get, lit

from brinelab.cluster import store
from brinelab.models import cuts
from brinelab.models.base import exclude_test_split
from brinelab.models.binning import BinEncoding, encode_rows, fit_bin_encodings
from brinelab.models.forest import PACKED_TREE_SCHEMA, Forest, ForestSpec
from brinelab.models.splitting import DistributedTreeBuilder
from brinelab.models.walking import pack_nodes
from brinelab.operators.shaping import union_tables
from brinelab.sources.tables import literal_table

FITTED_TREE_SCHEMA = pa.schema(
    [("_group", pa.int32()), ("_variant", pa.int32()), *PACKED_TREE_SCHEMA]
)


class ForestVariant(NamedTuple):
    """Hyperparameters that may differ between forests trained in the same batch."""

    features: Sequence[str]
    min_leaf: int


def _pack_tree(
    features: Sequence[str],
    codings: Sequence[BinEncoding],
    group: int,
    tree: int,
    variant: int,
    nodes: np.ndarray,
) -> tuple:
    """Serialize a tree as a ``FITTED_TREE_SCHEMA`` row, decoded to the original feature and target units."""
    encoding = codings[group]
    leaf = nodes["gain"] == 0
    feature = nodes["feature"].copy()
    bins = nodes["bin"]
    size = nodes["size"]
    edge_idx = pa.array(
        np.cumsum([0, *map(len, encoding.thresholds)], dtype=np.int32).take(feature)
        + bins,
        mask=leaf,
    )
    estimate = np.clip(nodes["mean"] * encoding.unit, *encoding.target_range)
    fields = {
        "feature": pa.DictionaryArray.from_arrays(
            pa.array(feature, mask=leaf), list(features), safe=False
        ),
        "threshold": pa.DictionaryArray.from_arrays(
            edge_idx, np.concatenate(encoding.thresholds), safe=False
        ),
        "estimate": estimate,
        "size": size.astype(np.min_scalar_type(size[0])),
        "gain": nodes["gain"] * encoding.unit**2,
    }
    return (
        group,
        variant,
        tree,
        len(leaf),
        estimate.min(),
        estimate.max(),
        pack_nodes(pa.table(fields)),
    )


@dataclass(frozen=True)
class BatchedForestSpec(ForestSpec):
    """Configuration for a forest that samples rows by hashing the seed, tree index and row key.

    ``min_leaf`` and ``min_split`` count distinct rows. ``task_rows`` only sets the node size at which a subtree is
    finished in a single task, and doesn't affect the fitted trees. With ``first_cut``, ties between splits go to the
    first feature and the lowest threshold, as in MLlib.
    """

    task_rows: int = 1 << 19
    first_cut: bool = False

    def __post_init__(self):
        if self.max_bins >= 1 << 15 or self.task_rows >= 1 << 20:
            raise ValueError("max_bins must be below 2**15 and task_rows below 2**20.")

    def fit(self, df: DataFrame, by: Sequence[str] = ()) -> Forest:
        trees = self._grow(df, by, [ForestVariant(self.features, self.min_leaf)], store)
        return Forest.from_packed(trees.drop("_variant"), tuple(self.features), by)

    def fit_variants(
        self,
        df: DataFrame,
        variant_col: str,
        variants: Mapping[str | int, ForestVariant],
        by: Sequence[str] = (),
        save: Callable = store,
    ) -> Forest:
        """Fit one forest per group and variant, with the variant's label in ``variant_col``.

        Shared nodes are split only once. Each result matches a standalone fit of this spec in which the features
        excluded by the variant are constant.
        """
        trees = []
        for labels in batched(variants, cuts.MAX_VARIANTS):
            batch_df = self._grow(df, by, [variants[label] for label in labels], save)
            trees.append(
                batch_df.withColumn(
                    variant_col, get(lit(list(labels)), "_variant")
                ).drop("_variant")
            )
        return Forest.from_packed(
            union_tables(trees), tuple(self.features), [*by, variant_col]
        )

    def fit_leaf_sizes(
        self,
        df: DataFrame,
        sizes: Sequence[int],
        by: Sequence[str] = (),
        save: Callable = store,
    ) -> dict[int, Forest]:
        forest = self.fit_variants(
            df,
            "_leaf",
            {size: ForestVariant(self.features, size) for size in sizes},
            by,
            save,
        )
        trees_by_size = {
            size: forest.packed.filter(col("_leaf") == size).drop("_leaf")
            for size in sizes
        }
        return {
            size: Forest.from_packed(trees, forest.features, by)
            for size, trees in trees_by_size.items()
        }

    def _grow(
        self,
        df: DataFrame,
        by: Sequence[str],
        variants: Sequence[ForestVariant],
        save: Callable,
    ) -> DataFrame:
        """Train the trees and return one ``PACKED_TREE_SCHEMA`` row per tree, group and ``_variant`` index."""
        features = tuple(self.features)
        train_df = exclude_test_split(df)
        limits = self.depth, self.min_split, max(self.min_leaf, 1)
        sizes = [
            [max(size, 1) if name in subset else cuts.NEVER for name in features]
            for subset, size in variants
        ]
        rules = cuts.SplitRules(
            *limits,
            len(features),
            (self.max_bins - 1).bit_length(),
            self.first_cut,
            sizes
        )
        encodings = fit_bin_encodings(train_df, self, by, self.max_bins)
        pack = partial(_pack_tree, features, encodings)
        builder = DistributedTreeBuilder(
            rules,
            self.trees,
            self.seed,
            self.bootstrap,
            self.task_rows,
            pack,
            FITTED_TREE_SCHEMA,
        )
        trees = builder.grow(
            encode_rows(train_df, self, by, encodings),
            [enc.n_rows for enc in encodings],
            save,
        )
        indexed_keys = [(*enc.keys, index) for index, enc in enumerate(encodings)]
        groups_df = literal_table(
            df.sparkSession,
            indexed_keys,
            df.select(*by).schema.add("_group", "integer"),
        )
        return trees.join(broadcast(groups_df), "_group").drop("_group")
