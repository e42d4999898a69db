"""Publish modelling data for downstream teams and jobs, as stable views or as an extensible feature table."""

from pyspark.sql import DataFrame, SparkSession

from brinelab.cluster import checkpoint
from brinelab.functions.numeric import finite
from brinelab.operators.splits import assign_split, side
from brinelab.plans.inputs import read_complete_rows
from brinelab.sources.column_groups import ColumnGroups
from brinelab.sources.files import Outputs
from brinelab.sources.publication import Dataset, Publication
from brinelab.sources.tables import read_table
from brinelab.study import ADDED_DESCRIPTORS, CORE_DESCRIPTORS, KEY, TARGET


def build_feature_release(rows: DataFrame) -> list[Dataset]:
    """Build a full CSV ``export`` and 80/20 train/test tables from the label and core descriptors of complete rows."""
    # Checkpoint so all three outputs share one snapshot, even if the source changes between writes.
    features = checkpoint(rows.select(KEY, TARGET, *CORE_DESCRIPTORS))
    split_rows = assign_split(features)
    split_datasets = (
        Dataset(name, side(split_rows, name).drop("split"))
        for name in ("train", "test")
    )
    return [Dataset("export", features, "csv"), *split_datasets]


def dataset_publication(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the complete rows as a new release of ``export``, ``train`` and ``test``, and list all releases.

    Files are written to ``published``. Consumers query the corresponding views in ``database`` and see the new release
    only after all three outputs are complete.
    """
    publication = Publication(
        spark, Outputs(spark, out_dir).path("published"), database
    )
    publication.publish(build_feature_release(read_complete_rows(spark, data_dir)))
    return publication.manifest().select("release", "output", "format", "n_rows")


def feature_table_widening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the six added descriptors and split assignments to the frozen core table without shuffling that table.

    Stores the column groups ``core``, ``added`` and ``split`` in ``feature_groups``. An existing ``core`` is left
    unchanged and determines the output rows. Missing values are null, as is the split of an incomplete row.
    """
    groups = ColumnGroups(spark, Outputs(spark, out_dir).path("feature_groups"))
    rows = read_table(spark, data_dir, "descriptors")
    if not groups.has("core"):
        groups.write(
            "core", rows.select(KEY, *map(finite, (TARGET, *CORE_DESCRIPTORS)))
        )
    groups.write("added", rows.select(KEY, *map(finite, ADDED_DESCRIPTORS)))
    groups.write("split", assign_split(read_complete_rows(spark, data_dir).select(KEY)))
    return groups.wide("core", "added", "split")
