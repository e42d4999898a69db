"""Split ordered groups of any size into bounded chunks, and compute digests of chunked text."""

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    every,
    sort_array,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema

from brinelab.cluster import checkpoint
from brinelab.operators.joins import GroupSummaryTable, join_summary
from brinelab.operators.ranking import compute_bucket_offsets

SUMMARIES_PER_BATCH = 4096


def chunk_groups(df: DataFrame, key: str, chunk_size: int) -> DataFrame:
    """Collect the ``item`` values per ``key`` into sorted ``items`` arrays whose ``size`` totals about ``chunk_size``.

    A group that fits in one chunk becomes a single row marked ``whole``. In larger groups, each item is assigned to
    the chunk (``piece``) containing its start offset. These groups are range-partitioned across all tasks, with prefix
    sums computed from the partition sizes, so the chunks don't depend on the input partitioning.
    """
    large_groups = GroupSummaryTable(
        df.groupBy(key)
        .agg(F.sum("size").alias("total"))
        .where(col("total") > chunk_size),
        [key],
    )
    assigned_items = large_groups.join_to(df, "left_anti").selectExpr(
        key, "0L AS piece", "true AS whole", "item"
    )
    if not large_groups.df.isEmpty():
        # Break ties by input partition id so that a long run of equal items can span multiple range partitions.
        sorted_items = large_groups.join_to(df, "left_semi").orderBy(
            key, "item", spark_partition_id()
        )
        bucketed = checkpoint(sorted_items.withColumn("_bucket", spark_partition_id()))
        running_window = (
            Window.partitionBy(key, "_bucket")
            .orderBy("item")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_bucket_offsets = join_summary(
            bucketed,
            compute_bucket_offsets(bucketed, [key], col("size")),
            [key, "_bucket"],
        )
        with_offsets = with_bucket_offsets.withColumn(
            "offset", col("_before") + F.sum("size").over(running_window) - col("size")
        )
        assigned_items = assigned_items.union(
            with_offsets.selectExpr(key, f"`offset` DIV {chunk_size}", "false", "item")
        )
    items = sort_array(collect_list("item")).alias("items")
    return assigned_items.groupBy(key, "piece").agg(
        every("whole").alias("whole"), items
    )


def digest_chunks(
    chunks: DataFrame,
    key: str,
    text_columns: Sequence[str],
    count_columns: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Aggregate chunks by ``key``, summing ``count_columns`` and hashing each of ``text_columns`` with SHA-256.

    Groups marked ``whole`` are hashed before the shuffle. Partial digests can't be combined, so the texts of other
    groups are streamed through the hash in ``piece`` order, one batch at a time, joined by ``separator``.
    """
    schema = chunks.select(key, *text_columns, *count_columns).schema
    arrow_schema = to_arrow_schema(schema)

    def summarise_group(group: Iterable[dict]) -> dict:
        hashers, totals = {name: sha256() for name in text_columns}, dict.fromkeys(
            count_columns, 0
        )
        for index, chunk in enumerate(group):
            if chunk["whole"]:
                return chunk
            totals = {name: total + chunk[name] for name, total in totals.items()}
            for name, hasher in hashers.items():
                hasher.update(((separator if index else "") + chunk[name]).encode())
        return (
            chunk
            | totals
            | {name: hasher.hexdigest() for name, hasher in hashers.items()}
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            summarise_group(group) for _, group in groupby(rows, itemgetter(key))
        )
        while output_rows := list(islice(summaries, SUMMARIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    prehashed = chunks.selectExpr(
        key,
        "piece",
        "whole",
        *count_columns,
        *(f"if(whole, sha2({name}, 256), {name}) AS {name}" for name in text_columns),
    )
    return (
        prehashed.repartition(key)
        .sortWithinPartitions(key, "piece")
        .mapInArrow(summarise_partition, schema)
    )
