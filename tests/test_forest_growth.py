"""Test that the optimizations for large-scale forest training and inference bound the work without changing results."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from brinelab.cluster import glob, get_checkpoint_dir
from brinelab.models import cuts, forest, splitting, walking
from brinelab.models.batched_forest import BatchedForestSpec, ForestVariant
from brinelab.operators import experiments
from tests.helpers import to_sorted_pandas

DEEP_FOREST = BatchedForestSpec(["a", "b", "noise"], trees=4)


@pytest.fixture(scope="module")
def rows(spark):
    columns = (
        "sin(id) AS a",
        "int(id % 7) AS b",
        "cos(id * id) AS noise",
        "round(3 * a * a + b + noise, 1) AS log_s",
    )
    return spark.range(3000, numPartitions=3).selectExpr("id AS row_id", *columns)


@pytest.fixture(scope="module")
def fitted(rows):
    return DEEP_FOREST.fit(rows)


def test_bootstrap_counts_match_spark_xxhash64(spark):
    columns = (
        "xxhash64(id) AS key",
        "xxhash64(42, 7) AS seed",
        "shiftrightunsigned(xxhash64(42, 7, key), 32) AS chance",
    )
    hashes = to_sorted_pandas(spark.range(5000).selectExpr(*columns))
    expected = np.searchsorted(splitting.POISSON_CDF_THRESHOLDS, hashes.chance, "right")
    assert list(
        splitting.bootstrap_counts(hashes.key.to_numpy(), int(hashes.seed[0]))
    ) == list(expected)


@pytest.mark.parametrize(("bin_bits", "min_leaf"), [(3, 1), (8, 2), (11, 1)])
def test_sort_based_splits_match_histogram_splits_with_ties(
    monkeypatch, bin_bits, min_leaf
):
    rng = np.random.default_rng(0)
    rules = cuts.SplitRules(30, 2, min_leaf, 3, bin_bits)
    trees = []
    samples = np.zeros(1500, rules.draw_type)
    samples["bins"], samples["weight"] = rng.integers(
        0, 1 << bin_bits, (1500, 3)
    ), rng.integers(1, 4, 1500)
    samples["total"] = samples["weight"] * rng.choice(
        [-(2**49) + 1, 2**49 - 3, 2**49 - 1], 1500
    )
    for sort_threshold in (0, 64, 1500):
        monkeypatch.setattr(cuts, "SORTED_ROWS", sort_threshold)
        trees.append(sorted(cuts.grow_subtree(samples, 5, 1, rules).T.tolist()))
    assert trees[0] == trees[1] == trees[2]


def test_chunked_training_in_batches_produces_identical_trees(
    rows, fitted, monkeypatch
):
    monkeypatch.setattr(splitting, "SLICE_ROWS", 1000)
    monkeypatch.setattr(splitting, "WAVE_ROWS", 6000)
    refitted = replace(DEEP_FOREST, task_rows=700).fit(rows)
    assert (
        refitted.table.orderBy("tree_id").collect()
        == fitted.table.orderBy("tree_id").collect()
    )


def test_blockwise_partial_dependence_matches_per_row_traversal(
    rows, fitted, monkeypatch
):
    monkeypatch.setattr(walking, "SWEPT_CELLS", 20_000)
    monkeypatch.setattr(walking, "UNPACKED_BYTES", 1)
    x = to_sorted_pandas(rows)[list(fitted.features)].to_numpy(float)
    grid = np.array([-0.9, 0.5, 0.7, 4])
    batches = list(walking.unpack_trees(fitted.features, fitted.packed.toArrow()))
    assert [list(trees.numbers) for trees in batches] == [[0], [1], [2], [3]]
    for trees, (column, mask) in zip(batches, enumerate(np.eye(3, dtype=bool))):
        expected = [
            walking.sum_over_trees(
                trees, np.where(mask, value, x), trees.estimate[:, None]
            )
            for value in grid
        ]
        totals = walking.partial_dependence_sums(
            trees, walking.order_by_feature_locality(x, column), column, grid
        )
        np.testing.assert_allclose(totals, np.sum(expected, axis=(1, 2)))


def make_noisy_samples(rules, size):
    rng = np.random.default_rng(size)
    samples = np.zeros(size, rules.draw_type)
    samples["bins"], samples["weight"] = rng.integers(
        0, 256, (size, rules.n_features)
    ), rng.integers(1, 4, size)
    samples["total"] = samples["weight"] * (
        samples["bins"].sum(axis=1, dtype=int) + rng.integers(-99, 99, size) << 30
    )
    return samples


def spy(monkeypatch, module, name, measure):
    """Patch a function to record ``measure(*args)`` on each call, and return the list of recorded values."""
    recorded, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: recorded.append(measure(*args)) or original(*args)
    )
    return recorded


def test_builds_histograms_only_for_root_and_smaller_children(monkeypatch):
    rules = cuts.SplitRules(5, 2, 1, 3, 8)
    sample_counts = spy(
        monkeypatch, cuts, "histogram", lambda samples, *_: len(samples)
    )
    nodes = cuts.grow_subtree(make_noisy_samples(rules, 20_000), 0, 1, rules)
    smaller_child_sizes = nodes["size"][1:].reshape(-1, 2).min(axis=1)
    assert len(nodes) == 63 and sum(sample_counts) == 20_000 + smaller_child_sizes.sum()


def test_small_nodes_are_sorted_in_batches_with_bounded_padding(monkeypatch):
    rules = cuts.SplitRules(30, 2, 1, 3, 8)
    blocks = spy(
        monkeypatch,
        cuts,
        "_close_cuts",
        lambda sums, block, *_: (sums[0].sum(), block.size),
    )
    nodes = cuts.grow_subtree(make_noisy_samples(rules, 20_000), 0, 1, rules)
    n_samples, n_padded = np.sum(blocks, axis=0)
    assert n_padded < 1.3 * n_samples and len(blocks) < len(nodes) / 200
    monkeypatch.setattr(cuts, "SORTED_ROWS", 0)
    assert sorted(
        cuts.grow_subtree(make_noisy_samples(rules, 20_000), 0, 1, rules).T.tolist()
    ) == sorted(nodes.T.tolist())


def test_subtree_nodes_are_ordered_and_omit_intermediate_sums():
    rules = cuts.SplitRules(20, 2, 2, 3, 8)
    samples = make_noisy_samples(rules, 2000)
    nodes = cuts.grow_subtree(samples, 0, 5, rules)
    assert (
        nodes["number"][0] == 5
        and (np.diff(nodes["number"]) > 0).all()
        and nodes.nbytes <= 40 * len(nodes)
    )
    assert nodes["mean"][0] == samples["total"].sum() / samples["weight"].sum()
    assert nodes["size"][nodes["gain"] == 0].sum() == 2000


def test_decision_path_ordering_improves_locality_and_preserves_predictions(
    rows, fitted, monkeypatch
):
    (trees,) = walking.unpack_trees(fitted.features, fitted.packed.toArrow())
    x = to_sorted_pandas(rows)[list(fitted.features)].to_numpy(float)
    leaves = walking._find_leaves(trees, trees.roots[1:], x)
    assert len(
        np.unique(leaves[:, walking.order_by_decision_path(trees, x)[:1000]])
    ) < 0.7 * len(np.unique(leaves[:, :1000]))

    expected = to_sorted_pandas(fitted.predict(rows, ["row_id"]), "row_id")
    monkeypatch.setattr(forest, "ROUTED_ROWS", 100)
    assert to_sorted_pandas(fitted.predict(rows, ["row_id"]), "row_id").equals(expected)


def test_each_group_is_scored_in_a_separate_partition(rows):
    folds_df = rows.withColumn("fold", expr("int(row_id % 10)"))
    forests = DEEP_FOREST.fit(folds_df, ["fold"])
    schema = folds_df.select("fold").schema
    result_df = forests._visit(
        folds_df, lambda trees, batch: batch.select(["fold"])[:1], schema
    )
    tasks = to_sorted_pandas(
        result_df.select("fold", spark_partition_id().alias("task"))
    )
    assert tasks.fold.nunique() == 10 and tasks.task.is_unique


def test_variants_split_shared_nodes_once_and_match_independent_trees(monkeypatch):
    variants = [
        [1, 1, 1],
        [2, 2, 2],
        [4, 4, 4],
        [1, cuts.NEVER, 1],
        [cuts.NEVER, 90, 90],
        [cuts.NEVER] * 3,
    ]
    rules = cuts.SplitRules(30, 2, 1, 3, 8, variants=variants)
    samples = make_noisy_samples(rules, 5000)
    sample_counts = spy(
        monkeypatch, cuts, "_choose", lambda nodes, *_: nodes[cuts.SIZE].sum()
    )
    trees = dict(
        cuts.group_nodes_by_variant(cuts.grow_subtree(samples, 2, 1, rules), rules)
    )
    joint_count = sum(sample_counts)
    sample_counts.clear()
    for variant, min_leaf_sizes in enumerate(variants):
        masked = samples.copy()
        fields = ["number", "size", "mean", "gain", "feature", "bin"]
        masked["bins"] *= np.less(min_leaf_sizes, cuts.NEVER)
        expected = cuts.grow_subtree(
            masked, 2, 1, cuts.SplitRules(30, 2, min(min_leaf_sizes), 3, 8)
        )
        assert np.array_equal(trees[variant][fields], expected[fields])
    assert joint_count < 0.75 * sum(sample_counts)


@pytest.mark.parametrize("task_rows", [1200, 5000])
def test_variant_matches_forest_with_excluded_features_held_constant(
    rows, fitted, task_rows
):
    variants = {
        "all": ForestVariant(DEEP_FOREST.features, 1),
        "fewer": ForestVariant(["a", "noise"], 3),
    }
    variant_trees_df = (
        replace(DEEP_FOREST, task_rows=task_rows)
        .fit_variants(rows, "label", variants)
        .table
    )
    references = {
        "all": fitted,
        "fewer": replace(DEEP_FOREST, min_leaf=3).fit(rows.withColumn("b", lit(0))),
    }
    expected = {
        (label, tree.tree_id): tree.nodes
        for label, model in references.items()
        for tree in model.table.collect()
    }
    assert {
        (tree.label, tree.tree_id): tree.nodes for tree in variant_trees_df.collect()
    } == expected


def test_batched_grid_search_matches_cross_validation_and_cleans_up_trees(
    spark, rows, monkeypatch
):
    grid = {"trees": [3], "max_depth": [5, 40], "min_split": [2, 9], "min_leaf": [1, 4]}
    table_glob = f"{get_checkpoint_dir(spark)}/[tw]*-*"
    paths_before = glob(spark, table_glob)
    monkeypatch.setattr(experiments, "TURN_ROWS", 1)
    results_df = experiments.search_forest_grid(rows, DEEP_FOREST, grid, folds=2)
    new_table_columns = [
        spark.read.parquet(path).columns
        for path in glob(spark, table_glob)
        if path not in paths_before
    ]
    assert len(new_table_columns) == 2 and not any(
        "nodes" in columns for columns in new_table_columns
    )

    expected_df = experiments.cross_validate(
        rows, replace(DEEP_FOREST, trees=3, min_split=9, min_leaf=4), folds=2
    )
    actual_df = results_df.where("max_depth = 40 AND min_split = 9 AND min_leaf = 4")
    np.testing.assert_allclose(
        actual_df.select(expected_df.columns).first(), expected_df.first(), atol=1e-9
    )
