"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from brinelab.cluster import checkpoint_with_metrics, get_shuffle_partitions
from brinelab.functions.numeric import quoted

BROADCAST_BYTES = 32 << 20
HOT_KEY_FRACTION = 0.005
SALTS_PER_PARTITION = 16
MAX_SALTS = 4096


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a large ``lookup_df`` that has one row per key, salting the hot keys.

    A one-pass sketch finds every key with more than ``HOT_KEY_FRACTION`` of the rows and returns at most
    ``1 / HOT_KEY_FRACTION`` keys. Rows with those keys are spread across all partitions, and only their
    lookup rows are replicated. ``how`` must be a join type that drops unmatched rows of ``lookup_df``.
    """
    key_hash = xxhash64(*on)
    hot_keys = (
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    if not hot_keys:
        return rows.join(lookup_df, list(on), how)
    is_hot = expr(
        f"xxhash64({', '.join(map(quoted, on))}) IN ({', '.join(map(str, hot_keys))})"
    )
    n_salts = when(
        is_hot,
        min(SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession), MAX_SALTS),
    ).otherwise(1)
    # Hashing the partition ID spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salted = rows.withColumn("_salt", pmod(F.hash("*", spark_partition_id()), n_salts))
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


class GroupSummaryTable:
    """Checkpointed per-group aggregates to be joined back to the rows of their groups.

    The table is broadcast if its estimated size is within ``BROADCAST_BYTES``; otherwise ``salted_join`` is used.
    """

    def __init__(self, df: DataFrame, on: Sequence[str]):
        self.on = list(on)
        string_sizes = [
            f"nvl(octet_length({quoted(name)}), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        ]
        nested_sizes = [
            f"nvl(length(to_json({quoted(name)})), 0)"
            for name, dtype in df.dtypes
            if "<" in dtype
        ]
        row_bytes = " + ".join(
            [str(16 * len(df.columns)), *string_sizes, *nested_sizes]
        )
        self.df, metrics = checkpoint_with_metrics(
            df, n_bytes=expr(f"nvl(sum({row_bytes}), 0)")
        )
        self.is_small = metrics["n_bytes"] <= BROADCAST_BYTES

    def join_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's aggregates. Null keys never match."""
        if not self.on:
            return join_summary(rows, self.df, [])
        if self.is_small:
            return rows.join(broadcast(self.df), self.on, how)
        return salted_join(rows, self.df, self.on, how)


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates in ``summary``, or to the single summary row if ``on`` is empty."""
    if on:
        return GroupSummaryTable(summary, on).join_to(rows, how)
    summary_struct = summary.select(struct("*")).scalar().alias("_figures")
    return rows.select("*", summary_struct).select("*", "_figures.*").drop("_figures")


def semi_join(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose join key occurs in ``keys_df``, which may contain duplicates."""
    return salted_join(rows, keys_df.select(*on).distinct(), on, "left_semi")
