"""Test file I/O, the shared checkpoint directory and the command-line interface."""

import csv
from types import SimpleNamespace

import pandas as pd
import pytest

from brinelab import __main__ as command_line
from brinelab.catalog import JOBS
from brinelab.cluster import get_checkpoint_dir
from brinelab.plans import cleaning, ingest, profiling, reports, structures
from brinelab.sources.files import Outputs, read_csv, read_parameters
from brinelab.sources.tables import read_table
from tests.helpers import to_sorted_pandas, load, get_executed_plan, read_report

# Synthetic upload with padded headers, CRLF line endings, a quoted name and text in a numeric column.
UPLOAD_CSV = 'Name, SMILES ,measured log(solubility:mol/L)\r\n"a, ""b""\r\nc",CCO,1.1\r\nd,C1=CC=CC=C1,high\r\n'


def test_exported_csv_is_readable_by_other_tools(spark, awkward, tmp_path):
    ingest.csv_round_trip(spark, awkward, tmp_path)
    (csv_path,) = (tmp_path / "wide_compounds_csv").glob("*.csv")
    with open(csv_path, newline="", encoding="utf-8") as file:
        records = list(csv.DictReader(file, strict=True))
    assert ingest.SOLUBILITY_EXPORT_HEADER in records[0]
    assert [record["lab"] for record in records] == list(
        load(awkward, "wide_compounds").lab.fillna("")
    )


def test_builds_modelling_table_from_uploaded_csv(spark, tmp_path):
    (tmp_path / "upload.csv").write_bytes(UPLOAD_CSV.encode())
    for table, label_col in {
        "narrow_compounds": "measured_log_s",
        "wide_compounds": "solubility",
    }.items():
        column_mapping = {
            "name": "compound_name",
            ingest.SOLUBILITY_EXPORT_HEADER: label_col,
        }
        ingest.import_table(
            spark, str(tmp_path / "upload.csv"), str(tmp_path), table, column_mapping
        )
    result_df = structures.modelling_table_build(spark, str(tmp_path), tmp_path)
    stored_df = read_table(spark, str(tmp_path), "descriptors")
    rows = to_sorted_pandas(stored_df, "row_id")
    assert result_df.dtypes == stored_df.dtypes
    assert rows.row_id.is_unique and rows.structure_id.nunique() == 2
    assert list(rows.aroprop) == [0, 0, 1, 1] and list(rows.log_s.fillna(0)) == [
        1.1,
        1.1,
        0,
        0,
    ]


def test_types_are_inferred_only_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x\n1,\n2,0.5\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [("n", "int"), ("x", "double")]
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), "x double, n double").collect()


def test_rerun_supersedes_outputs_without_deleting_files(
    spark, tiny, awkward, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    ingest.compound_csv_ingest(spark, tiny, tmp_path)
    paths_before = set(tmp_path.rglob("*"))
    outputs = Outputs(spark, tmp_path)
    is_valid = (
        to_sorted_pandas(ingest.compound_csv_ingest(spark, awkward, tmp_path)).status
        == "ok"
    )
    assert len(pd.read_parquet(outputs.path("measurements"))) == is_valid.sum()
    assert (
        pd.read_parquet(outputs.path("quarantine")).line_text.count()
        == (~is_valid).sum()
    )
    assert (tmp_path / "notes.txt").read_text() == "kept" and paths_before < set(
        tmp_path.rglob("*")
    )


def test_readers_use_latest_committed_version(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    ids_df = spark.range(3, numPartitions=1).toDF("player_id")
    outputs.table("players.parquet", ids_df.limit(1))
    with pytest.raises(Exception, match="made-up failure"):
        outputs.table(
            "players.parquet",
            ids_df.selectExpr("bigint(raise_error('made-up failure')) AS player_id"),
        )
    assert read_table(spark, str(tmp_path), "players").count() == 1
    (tmp_path / "players.parquet.v9").mkdir()
    outputs.table("players.parquet", ids_df)
    assert (
        outputs.path("players.parquet").endswith(".v10")
        and read_table(spark, str(tmp_path), "players").count() == 3
    )
    for depth in (1, 2):
        outputs.parameters("settings", {"depth": depth})
    assert read_parameters(spark, str(tmp_path / "settings")) == {"depth": 2}


def test_reports_counts_before_and_after_cleaning(spark, tiny, tmp_path):
    clean = to_sorted_pandas(cleaning.passenger_cleaning(spark, tiny, tmp_path))
    raw = load(tiny, "passengers")
    age_counts = [(raw.age.abs() < float("inf")).sum(), clean.age.count()]
    assert list(read_report(tmp_path, "age_summary").n_values) == age_counts
    assert (
        list(
            len(raw)
            - read_report(tmp_path, "missing_values")
            .query("column_name == 'age'")
            .n_missing
        )
        == age_counts
    )


def test_audit_writes_all_rows_with_retained_features(spark, awkward, tmp_path):
    audit = to_sorted_pandas(profiling.descriptor_audit(spark, awkward, tmp_path))
    table = pd.read_parquet(tmp_path / "audited_descriptors")
    assert len(table) == len(load(awkward, "descriptors"))
    assert set(table.columns) == {
        "row_id",
        "structure_id",
        "log_s",
        *audit.feature[audit.kept],
    }
    assert read_report(tmp_path, "collinear_pairs").values[:, :2].tolist() == [
        ["molwt", "heavy_atoms"]
    ]


def test_leaderboard_is_published_in_rank_order_with_display_headers(
    spark, tiny, tmp_path
):
    ranked = to_sorted_pandas(
        reports.model_leaderboard(spark, tiny, tmp_path), "study_id", "place"
    )
    published = read_report(tmp_path, "leaderboard")
    assert list(published.columns) == ["study_id", "Model", "Test RMSE", "Test R²"]
    assert list(published.Model) == list(ranked.model)
    assert list(read_report(tmp_path, "forest_impurity").columns) == [
        "study_id",
        "Descriptor",
        "Importance",
    ]
    assert list(read_report(tmp_path, "forest_permutation").columns) == [
        "study_id",
        "Descriptor",
        "ΔRMSE",
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny):
    scan = next(
        line
        for line in get_executed_plan(
            JOBS["top_scoring_teams"](spark, tiny)
        ).splitlines()
        if "FileScan" in line
    )
    assert (
        "GreaterThan(base_pts" in scan and "struct<team:string,base_pts:double>" in scan
    )


def test_outputs_default_to_checkpoint_dir(spark):
    assert Outputs(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_command_line_lists_and_runs_jobs(spark, tiny, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main([])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)
    command_line.main(["trial_curve_rows", tiny, str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "results/trial_curve_rows")) == len(
        read_report(tmp_path, "trial_history")
    )
