"""Test jobs on small synthetic inputs with hand-computed results, and verify the reports they write."""

from datetime import UTC, datetime
from math import nan

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinelab.plans import diagnostics, profiling, reports, stores, sweeps
from brinelab.sources.tables import SCHEMAS
from tests.helpers import to_sorted_pandas, read_report

TRIAL_COLUMNS = (
    "trial_id sweep_id n_features hidden dropout lr weight_decay val_curve test_rmse"
)
TRIALS = [
    (1, 1, 7, [64, 32], 0.1, 0.001, 0.0, [3.0, 0.5, nan], nan),
    (2, 1, 7, [64, 32], 0.1, 0.001, 0.0, [0.5], None),
    (3, 1, 11, [32, 16], 0.0, 0.002, 0.001, [0.7, 0.6], 0.1),
    (4, 1, 11, [16, 32], 0.0, 0.002, 0.0, [], 0.1),
    (5, 2, 7, [48], 0.2, 0.001, 0.0, [None, 2.0], 1.5),
]
REPORT_COLUMNS = "file_id study_id kind csv_text"
LOG_COLUMNS = "log_id model split_no row_id y_exp y_pred"
TRAIN_TEST_PAIR = {"train_set": "narrow", "test_set": "wide"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on one table and returns its sorted rows. Omitted input columns are null."""

    def run_job(job, table, columns, rows, **constants):
        records = [
            constants | dict(zip(columns.split(), row, strict=True)) for row in rows
        ]
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
        )
        return sorted(
            tuple(row.values())
            for row in job(spark, str(tmp_path)).toArrow().to_pylist()
        )

    return run_job


def test_best_trial_is_first_with_lowest_validation_loss(run):
    assert run(sweeps.best_trial, "sweep_trials", TRIAL_COLUMNS, TRIALS) == [
        (1, 3, 1, 7, "(64, 32)", 0.1, 0.001, 0.0, 0.5, None),
        (2, 1, 5, 7, "(48,)", 0.2, 0.001, 0.0, 2.0, 1.5),
    ]


def test_pending_trials_exclude_only_completed_grid_trials(run):
    pending = run(sweeps.sweep_pending_trials, "sweep_trials", TRIAL_COLUMNS, TRIALS)
    assert (
        len(pending) == 575 + 576
        and (1, 11, "(32, 16)", 0.0, 0.002, 0.001, 0) not in pending
    )
    assert [row for row in pending if row[-1]] == [
        (1, 7, "(64, 32)", 0.1, 0.001, 0.0, 2)
    ]


def test_overlap_compares_measurements_of_shared_structures(run):
    rows = [
        (1, "narrow", -1.0),
        (1, "narrow", -3.0),
        (1, "wide", 0.5),
        (1, "wide", nan),
        (1, "Wide", 9.0),
    ]
    rows += [(2, "narrow", 1.0), (2, "wide", None), (3, "wide", 1.0)]
    overlap = run(
        profiling.dataset_overlap, "descriptors", "structure_id dataset log_s", rows
    )
    assert overlap == [(1, 2, 1, -2, 0.5, 3.5)]


def test_target_histogram_uses_per_dataset_range(run):
    rows = [
        ("narrow", -10.0),
        ("narrow", -9.5),
        ("narrow", -9.25),
        ("narrow", 10.0),
        ("narrow", nan),
        ("wide", 2.0),
    ]
    bins = run(profiling.target_histogram, "descriptors", "dataset log_s", rows)
    assert len(bins) == 80 and [row for row in bins if row[-1]] == [
        ("narrow", 0, -10, -9.5, 1),
        ("narrow", 1, -9.5, -9, 2),
        ("narrow", 39, 9.5, 10, 1),
        ("wide", 20, 2, pytest.approx(2.025), 1),
    ]


def test_shared_bins_end_at_pooled_99th_percentile(run):
    # The 99th percentile of these 101 absolute residuals is the second largest, which gives a bin width of 1.
    rows = [("RF", 0.25)] * 98 + [("RF", 29.5), ("MLP_ext", -3.0), ("MLP_ext", -80.0)]
    bins = run(
        diagnostics.shared_residual_histogram,
        "prediction_log",
        "model y_exp",
        rows,
        y_pred=0.0,
    )
    assert len(bins) == 118 and [row for row in bins if row[-1]] == [
        ("MLP_ext", 26, -3.5, -2.5, 1),
        ("RF", 29, -0.5, 0.5, 98),
        ("RF", 58, 28.5, 29.5, 1),
    ]


def test_metrics_files_are_unioned_by_header_name(run):
    files = [
        (1, 7, "metrics", " Test_R2 ,MODEL,max_depth\r\n0.5,tree,5\r\n\r\nhigh,tree"),
        (2, 7, "metrics", "model"),
    ]
    assert run(
        reports.model_comparison_table,
        "study_reports",
        REPORT_COLUMNS,
        [*files, (3, 7, "other", "model\nx")],
    ) == [
        (1, 1, 7, "tree", None, 0.5, None, None, 5, None),
        (1, 2, 7, "tree", None, None, None, None, None, None),
    ]


def test_importance_comparison_uses_latest_files_per_study(run):
    files = [
        (1, 7, "forest_permutation", "descriptor,delta_rmse\nHBD,9"),
        (
            2,
            7,
            "forest_permutation",
            "descriptor,delta_rmse\nLogP,1\nLogP,2\nhbd,3\nTPSA,4",
        ),
        (
            3,
            7,
            "network_permutation",
            "descriptor,delta_rmse_mean\nLogP,-0.5\nHBD,\n,8",
        ),
    ]
    comparison = run(
        reports.importance_comparison, "study_reports", REPORT_COLUMNS, files
    )
    assert comparison == [(7, "HBD", 0, 0), (7, "LogP", -0.5, 2)]


def test_worst_forest_prediction_is_compared_with_latest_network_prediction(run):
    log = [
        (1, "RF", 0, 10, 1.0, 4.0),
        (2, "RF", 0, 11, 1.0, -2.0),
        (3, "MLP_ext", 0, 10, 1.0, 9.0),
    ]
    log += [
        (4, "MLP_ext", 0, 10, 1.0, 0.5),
        (5, "MLP_ext", 0, 10, 1.0, nan),
        (6, "RF", 1, 10, 1.0, 2.0),
    ]
    assert run(
        diagnostics.worst_case_head_to_head,
        "prediction_log",
        LOG_COLUMNS,
        log,
        **TRAIN_TEST_PAIR,
    ) == [
        ("narrow", "wide", 0, 10, 3, 0.5, "MLP_ext", 2.5),
        ("narrow", "wide", 1, 10, 1, None, None, None),
    ]


def test_upsert_applies_reruns_and_ignores_late_arriving_rows(run):
    earlier, later = (datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2))
    log = [
        (1, "RF", 0, 10, 1.0, 2.0, earlier),
        (2, "RF", 0, 11, 1.0, 3.0, later),
        (5, "RF", 0, 10, 1.0, nan, earlier),
    ]
    log += [(9, "RF", 0, 11, 1.0, 4.0, earlier), log[1]]
    assert run(
        stores.prediction_log_upsert,
        "prediction_log",
        f"{LOG_COLUMNS} logged_at",
        log,
        **TRAIN_TEST_PAIR,
    ) == [
        ("RF", "narrow", "wide", 0, 10, 5, earlier, 1, None),
        ("RF", "narrow", "wide", 0, 11, 2, later, 1, 3),
    ]


@pytest.mark.parametrize(
    ("job", "output", "order"),
    [
        (diagnostics.error_summary, "error_summary", ["model"]),
        (reports.model_comparison_table, "all_metrics", ["file_id", "entry"]),
        (reports.forest_importance_table, "forest_importances", ["study_id", "place"]),
    ],
)
def test_written_report_matches_returned_dataframe(
    spark, tiny, tmp_path, job, output, order
):
    returned = to_sorted_pandas(job(spark, tiny, tmp_path), *order)
    written = read_report(tmp_path, output).sort_values(order, ignore_index=True)
    pd.testing.assert_frame_equal(
        written, returned.where(returned.notna()), check_dtype=False
    )
