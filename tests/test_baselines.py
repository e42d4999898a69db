"""Test baseline seed and selection studies against NumPy least squares, and paired comparisons against known values."""

import math
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from brinelab.models.linear import LinearSpec
from brinelab.operators.repetition import (
    RUN_KEY,
    to_prediction_log,
    paired_differences,
    repeated_predictions,
)
from brinelab.plans import baselines, diagnostics
from brinelab.sources.tables import SCHEMAS, literal_table
from brinelab.study import ADDED_DESCRIPTORS, CORE_DESCRIPTORS, EXPANDED_DESCRIPTORS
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


def reference_rmse(train, test, features):
    return rmse(test.log_s, fit_least_squares(train, features)[1](test))


def test_seed_study_logs_all_test_predictions_for_diagnostics(spark, tiny, tmp_path):
    runs = to_sorted_pandas(
        baselines.baseline_seed_study(spark, tiny, tmp_path), *RUN_KEY
    )
    log_df = spark.read.parquet(str(tmp_path / "prediction_log.parquet"))
    log = to_sorted_pandas(log_df, *RUN_KEY, "row_id")
    datasets = dict(list(read_complete_rows(tiny).groupby("dataset")))
    assert log_df.schema == StructType.fromDDL(SCHEMAS["prediction_log"])
    assert list(log.log_id) == list(range(1, len(log) + 1)) and len(runs) == 2 * 4 * 25

    for run, (_, run_log) in zip(runs.itertuples(), log.groupby(RUN_KEY), strict=True):
        train = with_split(datasets[run.train_set], True, run.split_no).query(
            "split != 'test'"
        )
        test = with_split(datasets[run.test_set], True, run.split_no).query(
            "split == 'test'"
        )
        expected = fit_least_squares(
            train, baselines.SEED_STUDY_MODELS[run.model].features
        )[1](test)
        assert list(run_log.row_id) == list(test.row_id)
        np.testing.assert_allclose(run_log.y_pred, expected, atol=1e-6)
        assert run.rmse == pytest.approx(rmse(test.log_s, expected))

    np.testing.assert_allclose(
        to_sorted_pandas(diagnostics.run_metrics(spark, str(tmp_path)), *RUN_KEY).rmse,
        runs.rmse,
    )
    rmse_stats = runs.groupby(RUN_KEY[:3]).rmse.agg(["mean", "std"])
    np.testing.assert_allclose(
        read_report(tmp_path, "baseline_stability")[["rmse_mean", "rmse_std"]],
        rmse_stats,
    )
    mean_delta = rmse_stats["mean"]["Linear_ext"] - rmse_stats["mean"]["Linear"]
    np.testing.assert_allclose(
        read_report(tmp_path, "baseline_gain").mean_delta, mean_delta
    )


def test_prediction_log_excludes_null_datasets_and_supports_id_offset(spark):
    df = spark.range(30).selectExpr(
        "id", "if(id < 20, 'own', NULL) AS dataset", "sin(id) AS a", "2 * a + 1 AS y"
    )
    specs = {"line": LinearSpec(["a"], target="y", key="id")}
    timestamp = datetime(2024, 1, 1, tzinfo=UTC)
    log = to_sorted_pandas(
        to_prediction_log(
            repeated_predictions(df, specs, [3, 8], key="id"), timestamp, 100, "id"
        ),
        "log_id",
    )
    assert (
        list(log.log_id) == [101, 102, 103, 104]
        and list(log.split_no) == [3, 3, 8, 8]
        and log.id.max() < 20
    )
    np.testing.assert_allclose(log.y_pred, log.y_exp)
    assert to_prediction_log(
        repeated_predictions(df.where("id < 0"), specs, [3], key="id"),
        timestamp,
        key="id",
    ).isEmpty()


def test_feature_selection_excludes_test_rows_and_reports_results(
    spark, tiny, tmp_path
):
    reports = to_sorted_pandas(
        baselines.baseline_selection_report(spark, tiny, tmp_path)
    ).set_index("model")
    ablations = read_report(tmp_path, "baseline_ablation")
    rows = with_split(read_complete_rows(tiny))
    for model, group in ablations.groupby("model"):
        features = [
            *CORE_DESCRIPTORS,
            *(
                name
                for name in ADDED_DESCRIPTORS
                if name in set(group.feature[group.delta_rmse > 0.005])
            ),
        ]
        assert reports.features[model] == ",".join(features)
        assert (
            list(pd.read_parquet(tmp_path / "selected" / model).columns[3:]) == features
        )
    assert reports.train_rmse["tree"] < reports.cv_rmse_mean["tree"] < rows.log_s.std()

    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    is_holdout = rank_by_hash(train, purpose="holdback") <= math.ceil(len(train) / 5)
    for ablation in ablations.query("model == 'linear'").itertuples():
        remaining = [name for name in EXPANDED_DESCRIPTORS if name != ablation.feature]
        errors = [
            reference_rmse(train[~is_holdout], train[is_holdout], features)
            for features in (EXPANDED_DESCRIPTORS, remaining)
        ]
        assert [ablation.rmse_all, ablation.rmse_without] == pytest.approx(errors)

    report = reports.loc["linear"]
    fold_ids = rank_by_hash(train, purpose="fold") % 5
    features = report.features.split(",")
    errors = [
        reference_rmse(train[fold_ids != fold], train[fold_ids == fold], features)
        for fold in range(5)
    ]
    assert [report.cv_rmse_mean, report.cv_rmse_std] == pytest.approx(
        [np.mean(errors), np.std(errors)]
    )
    assert report.test_r2 == pytest.approx(
        r2(test.log_s, fit_least_squares(train, features)[1](test))
    )
    assert (report.n_train, report.n_test) == (len(train), len(test))


def test_paired_differences_use_only_shared_splits(spark):
    rmse_by_model = {
        "base": [1, 2, 3, None],
        "better": [0, 0, 3, 9],
        "same": [1, 2, 3],
        "once": [2],
    }
    rmse_by_model["never"] = [None, None, None, 1]
    runs = [
        (model, split, error)
        for model, errors in rmse_by_model.items()
        for split, error in enumerate(errors)
    ]
    runs_df = literal_table(spark, runs, "model string, split_no int, rmse double")
    actual = {
        row.model: row[1:]
        for row in paired_differences(runs_df, "base", [], 2 / 3).collect()
    }
    assert actual == {
        "better": (3, 2, -1, 1, -1),
        "same": (3, 0, 0, 0, None),
        "once": (1, 0, 1, None, None),
    }
