"""Test trees and forests for exact splits, consistent training at any data size, and holdout accuracy."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, expr, lit

from brinelab.models import forest as forest_module
from brinelab.models.batched_forest import BatchedForestSpec
from brinelab.models.mllib_forest import MllibForestSpec
from brinelab.operators import joins
from brinelab.operators.experiments import cross_validate, score, search_forest_grid
from brinelab.plans import scoring
from brinelab.sources.tables import literal_table
from brinelab.study import FINAL_FEATURES
from tests.helpers import to_sorted_pandas, load, r2, rmse, predict_with_forest

SMALL_FOREST = BatchedForestSpec(["a", "b", "noise"], trees=6, max_depth=6, min_leaf=2)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a noisy regression dataset in which a third of the rows have identical features."""
    return spark.range(6000, numPartitions=3).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, 0.5D, sin(id)) AS a",
        "if(id % 3 = 0, 2, int(id % 7)) AS b",
        "if(id % 3 = 0, 0D, cos(id * id)) AS noise",
        "3 * a * a + int(b > 3) + 0.1 * sin(id * id * 3) AS log_s",
        "if(id % 5 = 0, 'test', 'train') AS split",
    )


@pytest.fixture(scope="module")
def fitted(rows):
    return SMALL_FOREST.fit(rows)


def reference_tree_predictions(x, y, weight, depth, min_split, min_leaf):
    """Return each row's leaf mean from a tree built by exhaustive split search."""

    def squared_error(mask):
        return np.sum(
            weight[mask] * (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2
        )

    splits = [column <= value for column in x.T for value in np.unique(column)]
    splits = [
        left_mask
        for left_mask in splits
        if min(left_mask.sum(), (~left_mask).sum()) >= min_leaf
    ]
    predictions = np.full(len(y), np.average(y, weights=weight))
    if depth and splits and len(y) >= min_split:
        left_mask = min(
            splits,
            key=lambda left_mask: squared_error(left_mask) + squared_error(~left_mask),
        )
        for mask in (left_mask, ~left_mask):
            predictions[mask] = reference_tree_predictions(
                x[mask], y[mask], weight[mask], depth - 1, min_split, min_leaf
            )
    return predictions


@pytest.mark.parametrize(
    "limits", [(30, 2, 1), (3, 2, 1), (20, 9, 2), (20, 2, 4), (0, 2, 1)]
)
def test_trees_choose_best_split_at_every_node(spark, limits):
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.normal(size=90), rng.integers(0, 4, 90), np.ones(90)])
    x[60:] = x[:30]
    y = x[:, 0] ** 2 + x[:, 1] + rng.normal(size=90)
    df = spark.createDataFrame(
        pd.DataFrame(x, columns=["a", "b", "c"]).assign(row_id=range(90), log_s=y)
    )
    trees = to_sorted_pandas(
        BatchedForestSpec(["a", "b", "c"], 1, *limits, bootstrap=False)
        .fit(df)
        .saved_trees()
    )
    np.testing.assert_allclose(
        predict_with_forest(trees, to_sorted_pandas(df, "row_id")),
        reference_tree_predictions(x, y, np.ones(90), *limits),
    )


def test_exported_mllib_trees_choose_best_splits_in_every_group(spark):
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [rng.normal(size=90) + 1e6, rng.integers(0, 4, 90), np.ones(90)]
    )
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(
        row_id=range(90), part=np.arange(90) % 2
    )
    pdf["log_s"] = (x[:, 0] - 1e6) ** 2 + x[:, 1] * pdf.part + rng.normal(size=90)
    spec = MllibForestSpec(
        ["a", "b", "c"], trees=1, max_depth=5, min_split=9, min_leaf=2, bootstrap=False
    )
    trees = to_sorted_pandas(
        spec.fit(spark.createDataFrame(pdf), ["part"]).saved_trees()
    )
    for part, group in pdf.groupby("part"):
        expected = reference_tree_predictions(
            x[group.index], group.log_s.to_numpy(), np.ones(45), 5, 9, 2
        )
        np.testing.assert_allclose(
            predict_with_forest(trees[trees.part == part], group), expected
        )


def test_mllib_bootstrap_is_per_tree_and_independent_of_partitioning_and_test_labels(
    rows,
):
    spec = MllibForestSpec(["a", "b", "noise"], trees=30, max_depth=3)
    relabelled_df = rows.withColumn(
        "log_s", expr("if(split = 'test', 99, log_s)")
    ).repartition(7)
    trees, refitted_trees = (
        spec.fit(df).table.orderBy("tree_id").collect() for df in (rows, relabelled_df)
    )
    assert trees == refitted_trees and [tree.tree_id for tree in trees] == list(
        range(30)
    )
    assert len({tree.nodes[0].estimate for tree in trees}) == 30


def test_leaf_sizes_count_rows_with_duplicate_features(spark):
    df = literal_table(
        spark,
        [(43, 0, 0), (599, 0, 0), (1, 1, 10), (2, 1, 10)],
        "row_id bigint, a int, log_s int",
    )
    (tree,) = (
        BatchedForestSpec(["a"], trees=1, min_leaf=2, bootstrap=False)
        .fit(df)
        .table.collect()
    )
    nodes = [(node.threshold, node.estimate, node.size) for node in tree.nodes]
    assert nodes == [(0.5, 5, 4), (None, 0, 2), (None, 10, 2)]


def test_each_tree_uses_a_distinct_bootstrap_sample(fitted):
    trees = fitted.table.collect()
    assert (
        len({tree.nodes[0].estimate for tree in trees})
        == len({tree.nodes[0].gain for tree in trees})
        == 6
    )
    for tree in trees:
        leaf_sizes = [node.size for node in tree.nodes if node.feature is None]
        assert min(leaf_sizes) >= 2
        assert (
            sum(leaf_sizes)
            == tree.nodes[0].size
            == pytest.approx(4800 * (1 - np.exp(-1)), rel=0.05)
        )


@pytest.mark.parametrize(("task_rows", "broadcast_bytes"), [(0, 1 << 25), (1500, 0)])
def test_trees_are_independent_of_partitioning_test_labels_and_execution_strategy(
    rows, fitted, monkeypatch, task_rows, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    relabelled_df = rows.withColumn(
        "log_s", expr("if(split = 'test', 99, log_s)")
    ).repartition(7)
    refitted = replace(SMALL_FOREST, task_rows=task_rows).fit(relabelled_df)
    assert (
        refitted.table.orderBy("tree_id").collect()
        == fitted.table.orderBy("tree_id").collect()
    )


def test_predictions_are_accurate_and_independent_of_tree_distribution_strategy(
    rows, fitted, monkeypatch
):
    scored = to_sorted_pandas(score(fitted, rows, ["split"]), "row_id")
    test = scored[scored.split == "test"]
    assert r2(test.log_s, test.prediction) > 0.98
    assert scored.prediction[::3].nunique() == 1

    monkeypatch.setattr(forest_module, "BUNDLE_NODES", 100)
    monkeypatch.setattr(forest_module, "PROBE_VALUES", 20_000)
    assert list(
        to_sorted_pandas(score(replace(fitted), rows), "row_id").prediction
    ) == list(scored.prediction)


@pytest.mark.parametrize("engine", [MllibForestSpec, BatchedForestSpec])
def test_importances_equal_normalized_squared_error_reduction(spark, engine):
    df = spark.range(40).selectExpr(
        "id AS row_id", "id % 2 AS a", "id DIV 20 AS b", "1 AS c", "3 * a + b AS log_s"
    )
    importances = to_sorted_pandas(
        engine(["a", "b", "c"], trees=2, bootstrap=False).fit(df).importances(),
        "feature",
    )
    np.testing.assert_allclose(importances.importance, [0.9, 0.1, 0])


def test_grid_search_scores_match_independent_cross_validation(rows):
    spec = BatchedForestSpec(["a", "b", "noise"])
    grid = {
        "trees": [2, 5],
        "max_depth": [4, 40],
        "min_split": [2, 200],
        "min_leaf": [3],
    }
    results_df = search_forest_grid(rows, spec, grid, folds=2)
    for params in (
        {"trees": 2, "max_depth": 4, "min_split": 2},
        {"trees": 5, "max_depth": 40, "min_split": 200},
    ):
        expected_df = cross_validate(rows, replace(spec, min_leaf=3, **params), folds=2)
        actual_df = results_df.where(
            " AND ".join(f"{name} = {value}" for name, value in params.items())
        )
        np.testing.assert_allclose(
            actual_df.select(expected_df.columns).first(),
            expected_df.first(),
            atol=1e-9,
        )


def test_grouped_fit_matches_independent_fit(rows, fitted):
    grouped_df = rows.withColumn("scale", explode(lit([1, 1000]))).withColumns(
        {"a": expr("a * scale")}
    )
    forests_by_scale = SMALL_FOREST.fit(
        grouped_df.withColumn("log_s", expr("log_s * scale")), ["scale"]
    ).table
    unscaled_trees_df = forests_by_scale.where("scale = 1").drop("scale")
    assert (
        unscaled_trees_df.orderBy("tree_id").collect()
        == fitted.table.orderBy("tree_id").collect()
    )


@pytest.mark.parametrize(
    ("tables", "broadcast_nodes"),
    [("tiny", 1 << 20), ("awkward", 1 << 20), ("awkward", 8)],
)
def test_saved_forest_matches_reference_traversal(
    spark, request, monkeypatch, tables, broadcast_nodes
):
    monkeypatch.setattr(forest_module, "BUNDLE_NODES", broadcast_nodes)
    data_dir = request.getfixturevalue(tables)
    trees = load(data_dir, "saved_trees")
    descriptors = load(data_dir, "descriptors").sort_values("row_id")[
        list(FINAL_FEATURES)
    ]
    valid_rows = descriptors[np.isfinite(descriptors).all(axis=1)]
    scored = to_sorted_pandas(scoring.saved_forest_scoring(spark, data_dir), "row_id")
    np.testing.assert_allclose(
        scored.prediction.dropna(), predict_with_forest(trees, valid_rows), atol=1e-11
    )

    for feature, curve in to_sorted_pandas(
        scoring.saved_forest_partial_dependence(spark, data_dir), "step"
    ).groupby("feature"):
        distinct_values = np.unique(valid_rows[feature])
        uniform_grid = np.linspace(*valid_rows[feature].quantile([0.05, 0.95]), 100)
        np.testing.assert_allclose(
            curve.x, distinct_values if len(distinct_values) < 100 else uniform_grid
        )
        for point in curve.iloc[[0, 1, len(curve) // 2, -1]].itertuples():
            assert point.mean_prediction == pytest.approx(
                predict_with_forest(
                    trees, valid_rows.assign(**{feature: point.x})
                ).mean()
            )


def test_screening_scores_each_distinct_structure(spark, awkward, tmp_path):
    result = to_sorted_pandas(scoring.structure_screening(spark, awkward, tmp_path))
    smiles = load(awkward, "wide_compounds").smiles.str.strip(" ")
    assert list(result.n_rows) == list(smiles.value_counts()[result.smiles])
    assert result.n_rows.sum() + pd.read_parquet(
        tmp_path / "screening_rejects"
    ).n_rows.sum() == len(smiles)
    has_null_features = result[list(FINAL_FEATURES)].isna().any(axis=1)
    expected = np.where(
        has_null_features,
        np.nan,
        predict_with_forest(load(awkward, "saved_trees"), result),
    )
    assert np.isnan(expected).any()
    np.testing.assert_allclose(result.prediction, expected, atol=1e-11)
