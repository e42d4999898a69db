"""Test DataFrame operators in isolation: ties, skewed keys, empty input and independence from partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from brinelab.functions.numeric import bin_index
from brinelab.functions.text import format_metric
from brinelab.operators import distributions, joins, splits
from brinelab.operators.metrics import metrics_by_bins
from brinelab.operators.missing import missing_profile
from brinelab.operators.ranking import number_rows
from brinelab.operators.rows import head_and_tail
from brinelab.operators.shaping import (
    columns_by_type,
    normalize_headers,
    pivot,
    union_tables,
)
from brinelab.operators.statistics import describe
from brinelab.plans.diagnostics import approx_error_quantiles
from brinelab.plans.splitting import epoch_batches
from brinelab.sources.tables import literal_table
from tests.helpers import (
    read_complete_rows,
    to_sorted_pandas,
    load,
    get_executed_plan,
    with_split,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows share the same key and value."""
    return spark.range(30_000, numPartitions=5).selectExpr(
        "id AS row_id",
        "if(id % 3 = 0, -1, id % 1000) AS k",
        "if(id % 3 = 0, 1e9, 1e9 + sin(id)) AS x",
        "int(k > 0) AS g",
    )


@pytest.fixture
def without_broadcast(spark, monkeypatch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_non_broadcast_join_spreads_hot_key_across_partitions(
    skewed, without_broadcast
):
    joined_df = joins.join_summary(
        skewed,
        skewed.where("k != 7").groupBy("k").agg(count("*").alias("n")),
        ["k"],
        "left",
    )
    pdf = to_sorted_pandas(joined_df)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert max_partition_rows(joined_df) < 30_000 / 5
    assert len(pdf) == 30_000
    assert (
        pdf.n.fillna(0) == pdf.groupby("k").k.transform("size") * (pdf.k != 7)
    ).all()


def test_quantiles_are_exact_without_broadcast(skewed, without_broadcast):
    probabilities = {"a": 0.0, "b": 0.05, "c": 0.5, "d": 0.999, "e": 1.0}
    result = to_sorted_pandas(
        distributions.quantiles(skewed, "x", probabilities, ["k"]), "k"
    )
    expected = (
        to_sorted_pandas(skewed)
        .groupby("k")
        .x.quantile(list(probabilities.values()))
        .unstack()
    )
    np.testing.assert_allclose(result[list(probabilities)], expected, rtol=0, atol=1e-6)


def test_ecdf_splits_large_tie_groups_across_partitions(skewed, monkeypatch):
    monkeypatch.setattr(distributions, "TIED_ROWS_PER_TASK", 97)
    result = distributions.ecdf(skewed, "x")
    pdf = to_sorted_pandas(result, "place")
    assert list(pdf.place) == list(range(1, 30_001))
    assert list(pdf.x) == sorted(to_sorted_pandas(skewed).x)
    assert max_partition_rows(result) < 30_000 / 5


def test_row_numbers_continue_across_partitions(skewed, without_broadcast):
    pdf = to_sorted_pandas(number_rows(skewed, [desc("x"), "row_id"], ["g"]))
    pdf = pdf.sort_values(["x", "row_id"], ascending=[False, True])
    assert list(pdf.place) == list(pdf.groupby("g").cumcount() + 1)


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(1144, [915, 114, 115]), (30, [24, 3, 3]), (1, [0, 0, 1]), (0, [0, 0, 0])],
)
def test_split_sizes_are_exact(spark, n, sizes):
    split_labels = to_sorted_pandas(
        splits.assign_split(spark.range(n).toDF("row_id"), splits.TRAIN_VALIDATION_TEST)
    ).split
    assert [
        (split_labels == name).sum() for name in ("train", "validation", "test")
    ] == sizes


def test_multi_pass_split_is_independent_of_partitioning(skewed, monkeypatch):
    monkeypatch.setattr(splits, "DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splits, "SORTED_ROWS", 20)
    result = to_sorted_pandas(
        splits.assign_split(skewed.repartition(7), splits.TRAIN_VALIDATION_TEST),
        "row_id",
    )
    assert list(result.split) == list(with_split(result, three_way=True).split)


def test_repeated_splits_are_independent_per_seed_and_group(skewed):
    result = to_sorted_pandas(
        splits.repeated_split(skewed, [0, 1], splits.TRAIN_VALIDATION_TEST, by=["g"])
    )
    assert len(result) == 60_000
    for (seed, _), rows in result.groupby(["seed", "g"]):
        assert list(rows.split) == list(with_split(rows, True, seed).split)


def test_every_epoch_batches_every_training_row_once(spark, tiny):
    train = with_split(read_complete_rows(tiny), three_way=True).query(
        "split == 'train'"
    )
    batches = to_sorted_pandas(epoch_batches(spark, tiny), "epoch", "batch")
    row_ids_by_epoch = {
        epoch: tuple(np.concatenate(list(rows.row_ids)))
        for epoch, rows in batches.groupby("epoch")
    }
    assert (
        list(row_ids_by_epoch) == list(range(1, 101))
        and len(set(row_ids_by_epoch.values())) == 100
    )
    assert all(
        sorted(row_ids) == list(train.row_id) for row_ids in row_ids_by_epoch.values()
    )
    assert list(batches.n_rows) == list(np.minimum(64, len(train) - 64 * batches.batch))
    assert list(batches.n_rows) == list(batches.row_ids.map(len))


def test_batches_are_independent_of_partitioning(spark):
    df = spark.range(300).toDF("row_id")
    single_partition, multi_partition = (
        splits.shuffled_batches(df.repartition(n), epochs=2).collect() for n in (1, 7)
    )
    assert sorted(single_partition) == sorted(multi_partition)


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_approximate_quantiles_stay_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log = load(data_dir, "prediction_log").eval("error = abs(y_exp - y_pred)")
    groups = (
        log[np.isfinite(log.error)].groupby(["model", "train_set", "test_set"]).error
    )
    result = approx_error_quantiles(spark, data_dir).collect()
    assert len(result) == 4 * groups.ngroups
    for *group_key, percentile, n_rows, estimate in result:
        errors = np.sort(groups.get_group(tuple(group_key)))
        rank_bounds = np.floor((percentile / 100 - 0.001) * n_rows), np.ceil(
            (percentile / 100 + 0.001) * n_rows
        )
        lower, upper = errors[np.clip(rank_bounds, 1, n_rows).astype(int) - 1]
        assert n_rows == len(errors) and lower <= estimate <= upper


def test_bins_are_right_closed_and_require_twenty_rows(spark):
    df = literal_table(
        spark, [(v,) for v in (-1, 0, 1, 1.5, 2, 3, float("nan"), None)], "x double"
    )
    bin_indices = [
        row[0] for row in df.select(bin_index(col("x"), [0, 1, 2])).collect()
    ]
    assert bin_indices == [None, 0, 0, 1, 1, None, None, None]
    scored_df = spark.range(39).selectExpr(
        "if(id < 19, 1D, 2D) AS log_s", "0D AS residual"
    )
    assert [
        (row.bin, row.r2)
        for row in metrics_by_bins(scored_df, {"log_s": [0, 1, 2]}).collect()
    ] == [(1, 1.0)]


def test_head_and_tail_overlap_for_short_table(spark):
    preview = sorted(head_and_tail(spark.range(2), "id").collect())
    assert preview == [("head", 0, 1), ("head", 1, 2), ("tail", 0, 1), ("tail", 1, 2)]


def test_headers_with_dots_spaces_and_symbols(spark):
    df = literal_table(
        spark, [(1.0, "a"), (float("nan"), None)], "a double, b string"
    ).toDF(" Test R² (m.`x`)", "Δ ")
    assert (columns_by_type(df, numeric=True), columns_by_type(df, numeric=False)) == (
        [" Test R² (m.`x`)"],
        ["Δ "],
    )
    assert [row.n_missing for row in missing_profile(df).collect()] == [1, 1]
    assert describe(df).first() == (
        " Test R² (m.`x`)",
        1,
        1.0,
        None,
        1.0,
        1.0,
        1.0,
        1.0,
        1.0,
    )
    assert normalize_headers(df, keep=["δ", "absent"]).columns == ["δ"]


def test_union_fills_missing_columns_and_pivot_rejects_duplicate_keys(spark):
    df = union_tables(
        [
            spark.sql("SELECT 'm' AS model, 1 AS a"),
            spark.sql("SELECT 2 AS b, 'm' AS model"),
        ]
    )
    assert df.collect() == [("m", 1, None), ("m", None, 2)]
    with pytest.raises(Exception, match="More than one row"):
        pivot(df, [], "model", {"m": "m"}, ["a"]).collect()


def test_metric_labels(spark):
    df = literal_table(spark, [(0.0625,), (-1234.5,), (None,)], "x double")
    labels = [
        row[0] for row in df.select(format_metric(col("x"), signed=True)).collect()
    ]
    assert labels == ["+0.062", "-1234.500", None]
