"""Test publishing releases under stable table names and adding column groups to bucketed tables."""

import duckdb
import pytest
from pyspark.sql.functions import assert_true, col, lit

from brinelab.plans import publishing
from brinelab.sources.column_groups import ColumnGroups
from brinelab.sources.publication import Dataset, Publication
from tests.helpers import to_sorted_pandas, load, get_executed_plan

EDGE_CASE_TEXT = ' "a",\nb\\ '


def make_release_datasets(spark, ids, fails=False):
    df = spark.range(ids.start, ids.stop, numPartitions=3).withColumn(
        "text", lit(EDGE_CASE_TEXT)
    )
    train_df = df.where(
        assert_true(
            col("id") < ids.stop - fails, "a failure made up for the test"
        ).isNull()
    )
    return [Dataset("export", df, "csv"), Dataset("train", train_df)]


def read_published_ids(reader, database):
    """Read each published output by table name and return its sorted IDs."""
    tables = [
        reader.table(f"{database}.{output}").collect() for output in ("export", "train")
    ]
    assert all(row.text == EDGE_CASE_TEXT for rows in tables for row in rows)
    return [sorted(row.id for row in rows) for rows in tables]


def test_readers_see_only_complete_releases_and_old_files_are_retained(spark, tmp_path):
    publication = Publication(spark, tmp_path / "it's here", "refreshed")
    reader = spark.newSession()
    publication.publish(make_release_datasets(spark, range(0, 3)))
    first_release_files = set(tmp_path.rglob("part-*"))
    first_release_df = reader.table("refreshed.train")

    def yield_datasets_and_check_isolation():
        for dataset in make_release_datasets(spark, range(3, 5)):
            yield dataset
            assert read_published_ids(reader, "refreshed") == [[0, 1, 2]] * 2

    assert publication.publish(yield_datasets_and_check_isolation()) == 2
    assert (
        read_published_ids(reader, "refreshed") == [[3, 4]] * 2
        and first_release_df.count() == 3
    )

    with pytest.raises(Exception, match="made up"):
        publication.publish(make_release_datasets(spark, range(5, 50), fails=True))
    assert read_published_ids(reader, "refreshed") == [[3, 4]] * 2

    assert publication.publish(make_release_datasets(spark, range(0))) == 4
    assert read_published_ids(reader, "refreshed") == [
        [],
        [],
    ] and first_release_files < set(tmp_path.rglob("part-*"))
    history = to_sorted_pandas(
        publication.manifest().where("output = 'train'"), "release"
    )
    assert history[["release", "n_rows"]].values.tolist() == [[1, 3], [2, 2], [4, 0]]


def test_current_release_is_recoverable_from_files(spark, tmp_path):
    publication = Publication(spark, tmp_path, "restored")
    publication.publish(make_release_datasets(spark, range(2)))
    for incompatible_datasets in (
        make_release_datasets(spark, range(9))[:1],
        [Dataset(name, spark.range(9)) for name in ("export", "train")],
    ):
        with pytest.raises(ValueError, match="may not change"):
            publication.publish(incompatible_datasets)
    with pytest.raises(ValueError, match="belongs to"):
        Publication(spark, tmp_path / "elsewhere", "restored").publish(
            make_release_datasets(spark, range(9))
        )

    current_release_query = (
        f"SELECT max(release) FROM '{tmp_path}/manifest/*/*.parquet'"
    )
    assert duckdb.sql(current_release_query).fetchall() == [(1,)]
    Publication(spark, tmp_path, "another_catalog").register()
    assert read_published_ids(spark.newSession(), "another_catalog") == [[0, 1]] * 2


def test_column_groups_join_without_shuffle_in_new_catalog(spark, tmp_path):
    groups = ColumnGroups(spark, tmp_path, "id", buckets=5)
    groups.write("base", spark.range(100).selectExpr("id", "id * 2 AS a"))
    groups.write("more", spark.range(9).selectExpr("id", "0L AS b"))
    groups.write("more", spark.range(50, 200).selectExpr("id", "-id AS b"))
    groups.write("none", spark.range(0).selectExpr("id", "id AS c"))
    for table in spark.sql("SHOW TABLES LIKE 'column_group_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")

    wide_df = ColumnGroups(spark, tmp_path, "id").wide("base", "more", "none")
    assert (
        "Exchange" not in get_executed_plan(wide_df)
        and get_executed_plan(wide_df).count("SortMergeJoin") == 2
    )
    assert sorted(map(tuple, wide_df.collect())) == [
        (n, 2 * n, -n if n >= 50 else None, None) for n in range(100)
    ]
    assert "SelectedBucketsCount: 1 out of 5" in get_executed_plan(
        wide_df.where("id = 60")
    )
    with pytest.raises(ValueError, match="5 buckets"):
        ColumnGroups(spark, tmp_path, "id", buckets=6)
    with pytest.raises(ValueError, match="share a column"):
        groups.wide("base", "base")


def test_widening_does_not_rewrite_frozen_column_group(spark, tiny, awkward, tmp_path):
    publishing.feature_table_widening(spark, tiny, tmp_path)
    frozen_files = sorted(tmp_path.glob("feature_groups/core*/*"))
    widened_df = publishing.feature_table_widening(spark, awkward, tmp_path)
    assert "Exchange" not in get_executed_plan(
        widened_df
    ) and "Sort [" not in get_executed_plan(widened_df)
    assert sorted(tmp_path.glob("feature_groups/core*/*")) == frozen_files
    assert sorted(to_sorted_pandas(widened_df).row_id) == sorted(
        load(tiny, "descriptors").row_id
    )
