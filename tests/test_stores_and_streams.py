"""Tests for keyed store upserts and streaming jobs under out-of-order data, replays and failures."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from brinelab.molecules.featurize import featurize
from brinelab.operators.splits import TRAIN_VALIDATION_TEST, assign_stable_split, side
from brinelab.plans import stores
from brinelab.sources.files import Outputs
from brinelab.sources.store import KeyedStore
from brinelab.sources.tables import literal_table, read_table
from brinelab.streaming import jobs
from brinelab.study import CORE_DESCRIPTORS
from tests import plain_chemistry
from tests.helpers import (
    assert_same_rows,
    to_sorted_pandas,
    load,
    get_executed_plan,
    predict_with_network,
)

SCHEMA = "k int, version int, value string"


def test_store_stays_consistent_after_replays_failures_and_compaction(spark, tmp_path):
    store = KeyedStore(
        spark, str(tmp_path), SCHEMA, ["k"], ["version"], max_parts=2, n_buckets=1
    )
    assert store.read().isEmpty()
    initial_df = literal_table(
        spark, [(1, 5, "a"), (1, 5, "a"), (2, None, "b")], SCHEMA
    )
    store.merge(initial_df)
    with pytest.raises(Exception, match="stopped"):
        failing_df = literal_table(spark, [(3, 1, "never")], SCHEMA)
        store.merge(
            failing_df,
            lambda df: df.withColumn(
                "value", expr("if(k = 3, raise_error('stopped'), value)")
            ),
        )
    assert sorted(store.read().collect()) == [(1, 5, "a"), (2, None, "b")]

    store.merge(
        literal_table(spark, [(1, 4, "late"), (2, 0, "revised"), (3, 1, "new")], SCHEMA)
    )
    store.merge(initial_df)
    store.merge(initial_df)
    assert sorted(store.read().collect()) == [
        (1, 5, "a"),
        (2, 0, "revised"),
        (3, 1, "new"),
    ]
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_small_upsert_avoids_store_shuffle_and_full_rewrite(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path), SCHEMA, ["k"], ["version"], max_parts=2)
    store.merge(
        spark.range(8000).selectExpr("int(id) AS k", "1 AS version", "'old' AS value")
    )
    batch_df = literal_table(spark, [(7, 2, "new")], SCHEMA)
    assert (
        len({file.rsplit("/", 1)[0] for file in store.changes(batch_df).inputFiles()})
        == 1
    )
    plan_above_scan = get_executed_plan(store.changes(batch_df)).split("FileScan")[0]
    assert (
        "Exchange"
        not in plan_above_scan[plan_above_scan.index("LeftSemi, BuildRight") :]
    )

    store.merge(batch_df)
    (snapshot,) = tmp_path.glob("*-snapshot")
    assert (
        len(pd.read_parquet(tmp_path / "000000002-changes")) == 1
        and len(pd.read_parquet(snapshot)) < 1200
    )
    assert dict(store.read().groupBy("value").count().collect()) == {
        "old": 7999,
        "new": 1,
    }


def test_descriptor_store_returns_latest_revision_per_record_if_valid(
    spark, awkward, tmp_path
):
    raw = load(awkward, "wide_compounds").sort_values(
        ["revised_at", "row_id"], na_position="first"
    )
    latest = raw.drop_duplicates("record_id", keep="last").sort_values("record_id")
    valid = latest[latest.smiles.map(plain_chemistry.status) == "ok"]
    result = to_sorted_pandas(
        stores.descriptor_store_upsert(spark, awkward), "record_id"
    )
    assert len(valid) < len(latest) and list(result.row_id) == list(valid.row_id)
    assert list(result.rotb) == [
        plain_chemistry.describe(smiles)["rotb"] for smiles in valid.smiles
    ]

    reverse_order_store = stores.descriptor_store(spark, str(tmp_path))
    for batch_df in reversed(
        list(
            stores.iter_arrival_batches(
                read_table(spark, awkward, "wide_compounds"), "row_id", 2
            )
        )
    ):
        stores.upsert_measurements(reverse_order_store, batch_df)
    pd.testing.assert_frame_equal(
        to_sorted_pandas(
            stores.read_current_descriptors(reverse_order_store), "record_id"
        ),
        result,
    )


def run_with_restarts(spark, job, data_dir, table_name, tmp_path):
    """Stream the table as three files, newest first, deleting the last commit before each restart to force a replay."""
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    (input_dir / f"{table_name}.parquet").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{data_dir}/saved_networks.parquet"),
        input_dir / "saved_networks.parquet",
    )
    assert job(spark, str(input_dir), output_dir).isEmpty()
    source_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    for batch_id, row_indices in enumerate(
        reversed(np.array_split(np.arange(len(source_table)), 3))
    ):
        for file in output_dir.glob(f"progress/*/commits/*{batch_id - 1}*"):
            file.unlink()
        pq.write_table(
            source_table.take(row_indices),
            input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )
        result_df = job(spark, str(input_dir), output_dir)
    return result_df


def test_stream_featurization(spark, awkward, tmp_path):
    result_df = run_with_restarts(
        spark, jobs.stream_featurization, awkward, "wide_compounds", tmp_path
    )
    expected_df = featurize(
        read_table(spark, awkward, "wide_compounds"), CORE_DESCRIPTORS
    ).select("row_id", "status", *CORE_DESCRIPTORS)
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())


def test_stream_scoring(spark, awkward, tmp_path):
    result = to_sorted_pandas(
        run_with_restarts(
            spark, jobs.stream_network_scoring, awkward, "descriptors", tmp_path
        ),
        "row_id",
    )
    descriptors = load(awkward, "descriptors")
    descriptors["prediction"] = predict_with_network(
        load(awkward, "saved_networks").set_index("model").loc["MLP_base"], descriptors
    )
    descriptors = descriptors.dropna(subset="prediction").replace(
        [np.inf, -np.inf], np.nan
    )
    expected = descriptors[["row_id", "prediction"]].assign(
        residual=descriptors.log_s - descriptors.prediction
    )
    np.testing.assert_allclose(result, expected)


def test_streamed_splits_are_stable_across_restarts_and_load_independently(
    spark, awkward, tmp_path
):
    result_df = run_with_restarts(
        spark, jobs.stream_split_assignment, awkward, "descriptors", tmp_path
    )
    expected_df = jobs.stream_split_assignment(spark, awkward)
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())
    for file in (tmp_path / "out/stream_split/split=train").iterdir():
        file.unlink()
    test_df = side(jobs.read_streamed_split(Outputs(spark, tmp_path / "out")), "test")
    assert (
        len(to_sorted_pandas(test_df).dropna(subset="bertz_ct"))
        == side(expected_df, "test").count()
        > 0
    )


def test_stable_split_preserves_assignments_as_table_grows(spark):
    before, after = (
        to_sorted_pandas(
            assign_stable_split(spark.range(n), TRAIN_VALIDATION_TEST, "id"), "id"
        )
        for n in (99, 9999)
    )
    assert list(before.split) == list(after.split[:99])
    fractions = after.split.value_counts(normalize=True).to_dict()
    assert fractions == pytest.approx(
        {"train": 0.8, "validation": 0.1, "test": 0.1}, abs=0.01
    )


def test_daily_errors_are_invariant_to_arrival_order_and_restarts(
    spark, awkward, tmp_path
):
    result_df = run_with_restarts(
        spark, jobs.stream_daily_errors, awkward, "prediction_log", tmp_path
    )
    assert_same_rows(
        result_df.toArrow(), jobs.stream_daily_errors(spark, awkward).toArrow()
    )
