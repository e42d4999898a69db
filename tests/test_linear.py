"""Test the linear regression jobs against a row-level NumPy least-squares reference."""

import math

import numpy as np
import pytest

from brinelab.models.linear import LinearSpec
from brinelab.plans import linear
from brinelab.plans.splitting import train_test_freeze
from brinelab.study import (
    ADDED_DESCRIPTORS,
    CORE_DESCRIPTORS,
    EARLY_FEATURES,
    EXPANDED_DESCRIPTORS,
    FEATURE_SETS,
    FINAL_FEATURES,
)
from tests.helpers import (
    read_complete_rows,
    to_sorted_pandas,
    rank_by_hash,
    fit_least_squares,
    r2,
    read_report,
    rmse,
    with_split,
)


@pytest.fixture(params=["small", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_train_test_split(data_dir):
    rows = with_split(read_complete_rows(data_dir))
    return rows[rows.split == "train"], rows[rows.split == "test"]


def test_coefficient_ranking(spark, data_dir, tmp_path):
    train, test = read_train_test_split(data_dir)
    coefficients, predict = fit_least_squares(train, EARLY_FEATURES)
    result = to_sorted_pandas(
        linear.linear_coefficient_ranking(spark, data_dir, tmp_path)
    ).set_index("term")
    np.testing.assert_allclose(result.coefficient[list(EARLY_FEATURES)], coefficients)
    assert result.coefficient["intercept"] == pytest.approx(
        predict(train[list(EARLY_FEATURES)] * 0)[0]
    )
    assert list(result.place[list(EARLY_FEATURES)]) == list(
        np.argsort(np.argsort(-abs(coefficients))) + 1
    )
    assert read_report(tmp_path, "early_scores").rmse[0] == pytest.approx(
        rmse(test.log_s, predict(test))
    )
    assert len(read_report(tmp_path, "early_correlations")) == 49


def test_comparison_with_supplied_baseline(spark, data_dir):
    train, test = read_train_test_split(data_dir)
    test = test[np.isfinite(test.baseline_log_s)]
    result = to_sorted_pandas(linear.linear_vs_baseline(spark, data_dir)).set_index(
        "model"
    )
    for model, predictions in {
        "linear": fit_least_squares(train, EARLY_FEATURES)[1](test),
        "baseline": test.baseline_log_s,
    }.items():
        all_values = [*predictions, *test.log_s]
        expected = (
            len(test),
            rmse(test.log_s, predictions),
            r2(test.log_s, predictions),
            min(all_values),
            max(all_values),
        )
        np.testing.assert_allclose(result.loc[model], expected)


def test_exported_residual_is_predicted_minus_actual(spark, data_dir, tmp_path):
    train, test = read_train_test_split(data_dir)
    result = to_sorted_pandas(
        linear.linear_test_export(spark, data_dir, tmp_path), "row_id"
    )
    np.testing.assert_allclose(
        result.residual,
        fit_least_squares(train, EARLY_FEATURES)[1](test) - test.log_s,
        atol=1e-9,
    )
    exported = read_report(tmp_path, "linear_test_predictions")
    assert list(exported.columns) == [
        *test.columns.drop("split"),
        "prediction",
        "residual",
    ]


def test_holdout_report_uses_previously_frozen_split(spark, small, tiny, tmp_path):
    train_test_freeze(spark, tiny, tmp_path)
    train_test_freeze(spark, small, tmp_path)
    result = to_sorted_pandas(
        linear.linear_holdout_report(spark, tiny, tmp_path)
    ).set_index("split")
    train, test = read_train_test_split(small)
    predict = fit_least_squares(train, CORE_DESCRIPTORS)[1]
    for name, rows in {"train": train, "test": test}.items():
        error = rmse(rows.log_s, predict(rows))
        np.testing.assert_allclose(
            result.loc[name],
            [len(rows), error**2, error, r2(rows.log_s, predict(rows))],
        )
    assert read_report(tmp_path, "linear_results").test_rmse[0] == pytest.approx(
        result.rmse["test"]
    )


def test_adam_trace_matches_full_batch_reference(spark, data_dir, tmp_path):
    rows = read_complete_rows(data_dir)
    x = rows[list(CORE_DESCRIPTORS)].to_numpy(float)
    x = np.column_stack([(x - x.mean(0)) / x.std(0), np.ones(len(x))])
    weights = np.zeros(6)
    first_moment = 0
    second_moment = 0
    expected = []
    for step in range(1, 202):
        errors = x @ weights - rows.log_s.to_numpy()
        expected.append((np.mean(errors**2), weights[-1]))
        gradient = 2 * x.T @ errors / len(x)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        weights = weights - 0.1 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
    result = to_sorted_pandas(
        linear.linear_adam_trace(spark, data_dir, tmp_path), "step"
    )
    np.testing.assert_allclose(result[["mse", "bias"]], expected, atol=1e-9)
    assert list(read_report(tmp_path, "adam_parameters").term) == [
        *CORE_DESCRIPTORS,
        "bias",
    ]


def test_feature_set_comparison(spark, data_dir):
    train, test = read_train_test_split(data_dir)
    scores = {
        row.feature_set: row.rmse
        for row in linear.linear_feature_set_comparison(spark, data_dir).collect()
    }
    expected = {
        name: rmse(test.log_s, fit_least_squares(train, features)[1](test))
        for name, features in FEATURE_SETS.items()
    }
    assert scores == pytest.approx(expected)


def test_ablation(spark, data_dir):
    train, test = read_train_test_split(data_dir)
    full_predictions = fit_least_squares(train, EXPANDED_DESCRIPTORS)[1](test)
    result = to_sorted_pandas(linear.linear_ablation(spark, data_dir)).set_index(
        "feature"
    )
    for feature in ADDED_DESCRIPTORS:
        ablated_predictions = fit_least_squares(
            train, [name for name in EXPANDED_DESCRIPTORS if name != feature]
        )[1](test)
        delta_rmse = rmse(test.log_s, ablated_predictions) - rmse(
            test.log_s, full_predictions
        )
        assert result.delta_rmse[feature] == pytest.approx(delta_rmse, abs=1e-9)
        assert result.r2_without[feature] == pytest.approx(
            r2(test.log_s, ablated_predictions)
        )
        assert result.kept[feature] == (delta_rmse > 0.005)


def test_cross_validation(spark, data_dir):
    train, test = read_train_test_split(data_dir)
    fold = (rank_by_hash(train, purpose="fold") - 1) % 5
    result = to_sorted_pandas(
        linear.linear_cross_validation(spark, data_dir), "place"
    ).set_index("feature_set")
    assert result.mean_val_rmse.is_monotonic_increasing and list(result.place) == [
        1,
        2,
        3,
        4,
    ]
    for name, features in FEATURE_SETS.items():
        fits = [
            (
                fit_least_squares(train[fold != k], features)[1],
                train[fold == k],
                train[fold != k],
            )
            for k in range(5)
        ]
        val_rmse, train_rmse = np.array(
            [
                [rmse(rows.log_s, predict(rows)) for rows in subsets]
                for predict, *subsets in fits
            ]
        ).T
        test_rmse = rmse(test.log_s, fit_least_squares(train, features)[1](test))
        expected = (
            val_rmse.mean(),
            val_rmse.std(),
            train_rmse.mean(),
            train_rmse.std(),
            test_rmse,
        )
        np.testing.assert_allclose(result.loc[name].drop("place"), expected, atol=1e-9)


def test_transfer_matrix(spark, data_dir):
    rows, splits = read_complete_rows(data_dir), {}
    for seed in range(25):
        for name, subset in rows.groupby("dataset"):
            test = rank_by_hash(subset, seed) <= math.ceil(len(subset) / 10)
            splits[name, seed] = subset[~test], subset[test]
    result = linear.linear_transfer_matrix(spark, data_dir).collect()
    assert len(result) == 25 * rows.dataset.nunique() ** 2
    for row in result:
        train = splits[row.train_set, row.seed][0]
        test = splits[row.test_set, row.seed][1]
        unseen = test[~test.structure_id.isin(train.structure_id)]
        assert (row.n_fit, row.n_test, row.n_unseen) == (
            len(train),
            len(test),
            len(unseen),
        )
        for actual, subset in ((row.rmse, test), (row.rmse_unseen, unseen)):
            is_defined = len(train) > len(FINAL_FEATURES) and len(subset)
            assert actual == (
                pytest.approx(
                    rmse(
                        subset.log_s,
                        fit_least_squares(train, FINAL_FEATURES)[1](subset),
                    )
                )
                if is_defined
                else None
            )


def test_collinear_features_get_minimum_norm_coefficients(spark):
    columns = (
        "sin(id) AS a",
        "30 * a AS b",
        "0.1D AS c",
        "cos(id) AS d",
        "a + d AS log_s",
    )
    df = spark.range(500).selectExpr("id AS row_id", *columns)
    fit = LinearSpec("abcd").fit(df).fits[()]
    np.testing.assert_allclose(
        fit.coefficients, fit_least_squares(to_sorted_pandas(df), "abcd")[0], atol=1e-9
    )
    assert not fit.unique
    assert (
        LinearSpec("abcd", unique_only=True)
        .fit(df)
        .predict(df, ["row_id"])
        .first()
        .prediction
        is None
    )
