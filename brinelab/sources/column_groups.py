"""A wide table stored as column groups that are written independently and joined without a shuffle.

All groups are bucketed and sorted by the same key, so they can be joined bucket by bucket. Adding features to a
frozen table shuffles the new columns once, without reading or rewriting the existing ones.
"""

from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from brinelab.cluster import qualify_path, create_marker, glob, get_shuffle_partitions
from brinelab.functions.numeric import quoted
from brinelab.functions.text import sql_string_literal
from brinelab.sources.files import Outputs
from brinelab.sources.versions import current_version, next_version
from brinelab.study import KEY

BUCKETS_MARKER = "_BUCKETS-"


class ColumnGroups:
    """The column groups stored in a directory, each with at most one row per ``key``.

    The first write fixes the number of ``buckets``, which defaults to the shuffle partition count. It caps join
    parallelism, so choose it for the table's expected final size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str = KEY,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.folder = qualify_path(spark, str(folder))
        self.key = key
        stored_counts = [
            int(path.rpartition("-")[2])
            for path in glob(spark, f"{self.folder}/{BUCKETS_MARKER}*")
        ]
        if stored_counts and buckets not in (None, *stored_counts):
            raise ValueError(
                f"{self.folder} has {stored_counts[0]} buckets, not {buckets}."
            )
        self.buckets = (
            stored_counts[0]
            if stored_counts
            else buckets or get_shuffle_partitions(spark)
        )
        self._layouts = Outputs(spark, f"{self.folder}/_layouts")

    def has(self, name: str) -> bool:
        """Return whether the group's current version has a ``_SUCCESS`` marker."""
        return bool(
            glob(
                self.spark,
                f"{current_version(self.spark, f'{self.folder}/{name}')}/_SUCCESS",
            )
        )

    def write(self, name: str, rows: DataFrame) -> None:
        """Create a group or replace it with a new version, writing one sorted file per bucket."""
        create_marker(self.spark, f"{self.folder}/{BUCKETS_MARKER}{self.buckets}")
        path = next_version(self.spark, f"{self.folder}/{name}")
        # Save the schema separately: an empty bucketed write leaves no files for a later session to infer it from.
        self._layouts.table(_layout_name(path), rows.limit(0))
        writer = (
            rows.repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(_table_name(path), "parquet", path=path)

    def read(self, name: str) -> DataFrame:
        """Read a group, registering its table if needed because Spark gets bucketing metadata only from the catalog."""
        if not self.has(name):
            raise ValueError(f"{self.folder} has no finished group {name}.")
        path = current_version(self.spark, f"{self.folder}/{name}")
        key = quoted(self.key)
        if not self.spark.catalog.tableExists(_table_name(path)):
            schema_ddl = self._layouts.read(_layout_name(path)).schema.toDDL()
            self.spark.sql(f"""CREATE TABLE {_table_name(path)} ({schema_ddl})
                USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS
                LOCATION {sql_string_literal(path)}""")
        return self.spark.table(_table_name(path))

    def wide(self, base: str, *others: str) -> DataFrame:
        """Left join the ``base`` group with the other groups on the key. Unmatched rows get nulls."""
        groups = [self.read(name) for name in (base, *others)]
        column_names = [
            name.lower() for group in groups for name in group.drop(self.key).columns
        ]
        if len(set(column_names)) < len(column_names):
            raise ValueError(
                f"The groups {base}, {', '.join(others)} share a column besides {self.key}."
            )
        return reduce(
            lambda left, right: left.join(right.hint("merge"), self.key, "left"), groups
        )


def _layout_name(path: str) -> str:
    return f"{path.rpartition('/')[2]}/columns"


def _table_name(path: str) -> str:
    return f"column_group_{sha256(path.encode()).hexdigest()[:16]}"
