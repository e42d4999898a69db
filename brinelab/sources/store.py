"""A Parquet table with one current row per key, maintained by batch upserts."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from brinelab.cluster import glob
from brinelab.operators.joins import GroupSummaryTable
from brinelab.operators.ranking import max_row_per_group
from brinelab.sources.tables import literal_table


@dataclass(frozen=True)
class KeyedStore:
    """A merge-on-read table. Among rows with the same ``keys``, the one with the highest ``version`` is current.

    Keys are hashed into ``n_buckets`` partitions, a number that must not change once the store exists. A merge reads
    only the buckets its keys fall in, and writes only new or updated rows to a new numbered folder. Readers ignore a
    folder until it has a ``_SUCCESS`` marker, so an interrupted merge leaves the store unchanged. A bucket that
    reaches ``max_parts`` parts is compacted into a snapshot. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]
    max_parts: int = 16
    n_buckets: int = 8

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self._parts().values())

    def merge(
        self,
        batch_df: DataFrame,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Upsert a batch. Stale rows and replayed batches have no effect.

        ``enrich`` adds columns that are expensive to compute, and is applied only to the rows that will be written.
        """
        self._write(enrich(self.changes(batch_df)), "changes")
        if buckets_to_compact := [
            parts for parts in self._parts().values() if len(parts) >= self.max_parts
        ]:
            # Superseded parts are kept for in-flight readers, but new reads skip them.
            self._write(self._current(buckets_to_compact), "snapshot")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows a merge would upsert. For a small batch, only stored rows with matching keys are shuffled."""
        if not (parts_by_bucket := self._parts()):
            return self._newest(batch_df)
        latest = GroupSummaryTable(self._newest(batch_df), self.keys)
        affected_buckets = latest.df.select(collect_set(self._bucket())).first()[0]
        stored_df = self._load(
            [
                part
                for bucket in affected_buckets
                for part in parts_by_bucket.get(bucket, ())
            ]
        )
        stored_df = (
            latest.join_to(stored_df, "left_semi") if latest.is_small else stored_df
        )
        versions_df = stored_df.select(
            *self.keys, struct(*self.version).alias("_stored")
        ).alias("old")
        key_conditions = [col(f"new.{key}") == col(f"old.{key}") for key in self.keys]
        is_stale = struct(*self.version) <= col("_stored")
        return latest.df.alias("new").join(
            versions_df, [*key_conditions, is_stale], "left_anti"
        )

    def _bucket(self) -> Column:
        # Cast keys to string so the hash doesn't depend on which integer type a batch uses.
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), self.n_buckets
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return max_row_per_group(df, self.keys, self.version).select(*df.columns)

    def _current(self, buckets: Collection[list[str]]) -> DataFrame:
        """Apply each bucket's deltas to its base part.

        Deltas hold only newer rows, so the base needs no sort, just an anti join on their keys.
        """
        base_df = self._load([parts[0] for parts in buckets])
        if not (delta_parts := [part for parts in buckets for part in parts[1:]]):
            return base_df
        deltas_df = self._load(delta_parts)
        return self._newest(deltas_df).unionByName(
            base_df.join(deltas_df.select(*self.keys), list(self.keys), "left_anti")
        )

    def _parts(self) -> dict[int, list[str]]:
        """Map each bucket to the paths of its latest committed snapshot and subsequent committed deltas."""
        success_markers = glob(self.spark, f"{self.folder}/[0-9]*/_SUCCESS")
        parts_by_bucket = {}
        for path in glob(self.spark, f"{self.folder}/[0-9]*/key_bucket=*"):
            folder, bucket = path.rsplit("/key_bucket=", 1)
            if f"{folder}/_SUCCESS" in success_markers:
                previous_parts = (
                    []
                    if folder.endswith("snapshot")
                    else parts_by_bucket.get(int(bucket), [])
                )
                parts_by_bucket[int(bucket)] = [*previous_parts, path]
        return parts_by_bucket

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return literal_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, df: DataFrame, commit_type: str) -> None:
        existing_ids = (
            int(path.rsplit("/", 1)[1].split("-")[0])
            for path in glob(self.spark, f"{self.folder}/[0-9]*")
        )
        bucketed_df = df.select(
            *StructType.fromDDL(self.schema).names, self._bucket().alias("key_bucket")
        )
        writer = bucketed_df.hint("rebalance", "key_bucket").write.partitionBy(
            "key_bucket"
        )
        writer.parquet(
            f"{self.folder}/{max(existing_ids, default=0) + 1:09d}-{commit_type}"
        )
