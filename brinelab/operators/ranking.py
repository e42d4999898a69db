"""Exact ranking without sorting a whole table or group in a single task.

Rows are assigned to range buckets on the sort key. Bucket sizes, which aggregate map-side, give each
bucket's row offset, so rows only need to be sorted within a bucket.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from brinelab.cluster import checkpoint, cores, get_shuffle_partitions
from brinelab.operators.joins import join_summary

BUCKETS_PER_CORE = 16
MAX_BUCKETS = 1 << 15


def bucket_count(spark: SparkSession) -> int:
    """Return a bucket count that balances load across cores and keeps buckets no larger than a shuffle partition."""
    return min(
        max(BUCKETS_PER_CORE * cores(spark), get_shuffle_partitions(spark)), MAX_BUCKETS
    )


def with_hash_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add an order-preserving ``_bucket`` for a hash column, either a hex string or a 64-bit integer."""
    if dict(df.dtypes)[column] == "string":
        leading_bits = f"bigint(conv(left({column}, 8), 16, 10))"
    else:
        leading_bits = f"shiftright({column}, 32)"
    return df.withColumn(
        "_bucket",
        expr(f"shiftright({leading_bits} * {bucket_count(df.sparkSession)}, 32)"),
    )


def with_value_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add an order-preserving ``_bucket`` for finite doubles. Edges are approximate, which only affects balance."""
    n_buckets = bucket_count(df.sparkSession)
    probabilities_sql = ", ".join(
        f"{step / n_buckets}D" for step in range(1, n_buckets)
    )
    edges = df.selectExpr(
        f"percentile_approx({column}, array({probabilities_sql}), {2 * n_buckets})"
    ).first()[0]
    splits = [float("-inf"), *sorted(set(edges or [0.0])), float("inf")]
    bucketed = Bucketizer(
        splits=splits, inputCol=column, outputCol="_bucket"
    ).transform(df)
    return bucketed.withColumn("_bucket", col("_bucket").cast("int"))


def compute_bucket_offsets(
    bucketed: DataFrame, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Compute the ``_size``, row offset (``_before``) and group ``total`` for each group and bucket."""
    sizes = bucketed.groupBy(*by, "_bucket").agg(
        (count("*") if weight is None else F.sum(weight)).alias("_size")
    )
    # These windows hold at most MAX_BUCKETS rows.
    running_window = Window.partitionBy(*by).orderBy("_bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset = F.sum("_size").over(running_window) - col("_size")
    return sizes.withColumns(
        {"_before": offset, "total": F.sum("_size").over(group_window)}
    )


def values_at_ranks(
    bucketed: DataFrame, column: str, ranks: Sequence[Column], by: Sequence[str]
) -> DataFrame:
    """Return each group's ``total`` and an array, ``picked``, of the values at the given 1-based ranks.

    ``ranks`` are expressions over ``total``. Only the distinct values in buckets that contain a requested
    rank are shuffled, so neither a large group nor a frequent value overloads a single task.
    """
    keys = [*by, "_bucket"]
    first_rank = col("_before") + 1
    last_rank = col("_before") + col("_size")
    target_buckets = compute_bucket_offsets(bucketed, by).filter(
        exists(array(*ranks), lambda rank: rank.between(first_rank, last_rank))
    )
    counts = (
        join_summary(bucketed.select(*keys, column), target_buckets, keys)
        .groupBy(*keys, "_before", "total", column)
        .count()
    )
    cumulative_count = col("_before") + F.sum("count").over(
        Window.partitionBy(*keys).orderBy(column)
    )
    rank_values = [F.min(when(col("_reach") >= rank, col(column))) for rank in ranks]
    groups = counts.withColumn("_reach", cumulative_count).groupBy(*by)
    return groups.agg(
        F.max("total").alias("total"), array(*rank_values).alias("picked")
    )


def number_by_hash(
    df: DataFrame, hash_expr: Column, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based row number per group, ordered by ``hash_expr`` and then by the unique ``key``."""
    keys = [*by, "_bucket"]
    bucketed = with_hash_bucket(df.withColumn("_hash", hash_expr), "_hash")
    numbered = bucketed.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy("_hash", key))
    )
    # The join reuses the window's partitioning, so the rows are shuffled once.
    with_offsets = numbered.join(
        compute_bucket_offsets(bucketed, by).hint("shuffle_hash"), keys
    )
    return with_offsets.select(
        *df.columns, (col("_before") + col("place")).alias("place")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, a 1-based row number per group, for any total order. Group keys must not be null.

    Range partitioning spreads large groups and long runs of ties. Its bounds are sampled, so the sorted rows
    are checkpointed to keep the offsets consistent with the rows across task retries.
    """
    keys = [*by, "_bucket"]
    position_cols = {
        "_bucket": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    ordered = checkpoint(df.orderBy(*by, *order).withColumns(position_cols))
    bucket_stats = ordered.groupBy(*keys).agg(
        count("*").alias("_size"), F.max("_position").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*by).orderBy("_bucket"))
    with_offsets = join_summary(
        ordered,
        bucket_stats.select(*keys, (cumulative_count - col("_last")).alias("_shift")),
        keys,
    )
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias("place")
    )


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with their 1-based row number, ``place``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )


def min_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], *agg_exprs: Column
) -> DataFrame:
    """Return each group's row with the minimum ``order`` values, plus any aggregates in ``agg_exprs``."""
    return _select_row_per_group(df, by, min_by, order, agg_exprs)


def max_row_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's row with the maximum ``order`` values. Nulls sort lowest."""
    return _select_row_per_group(df, by, max_by, order, ())


def _select_row_per_group(
    df: DataFrame,
    by: Sequence[str],
    select_fn: Callable,
    order: Sequence[Column | str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    # An aggregate, unlike a window, reduces a skewed group before the shuffle.
    value_struct = struct(*(name for name in df.columns if name not in by))
    selected = df.groupBy(*by).agg(
        *agg_exprs, select_fn(value_struct, struct(*order)).alias("_row")
    )
    return selected.filter(col("_row").isNotNull()).select("*", "_row.*").drop("_row")
