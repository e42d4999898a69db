"""Quantiles, histograms and cumulative distributions of a column's finite values.

Groups with a null key are excluded.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    nullifzero,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from brinelab.cluster import checkpoint, get_shuffle_partitions
from brinelab.functions.numeric import all_finite, quoted
from brinelab.operators.joins import join_summary
from brinelab.operators.ranking import (
    compute_bucket_offsets,
    values_at_ranks,
    with_value_bucket,
)

TIED_ROWS_PER_TASK = 100_000


def _select_finite_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    return df.filter(all_finite([column])).select(
        *by, col(quoted(column)).cast("double").alias("_value")
    )


def quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles, interpolated at position p * (n - 1), with one column per entry of ``probabilities``.

    Spark's ``percentile`` returns the same results but collects a group's distinct values in a single task.
    """
    positions = [(col("total") - 1) * Decimal(str(p)) for p in probabilities.values()]
    ranks = [
        round_fn(position) + 1 for position in positions for round_fn in (floor, ceil)
    ]
    rank_values = values_at_ranks(
        with_value_bucket(_select_finite_values(df, column, by), "_value"),
        "_value",
        ranks,
        by,
    )
    quantile_cols = []
    for index, (name, position) in enumerate(zip(probabilities, positions)):
        lower = col("picked")[2 * index]
        upper = col("picked")[2 * index + 1]
        quantile_cols.append(
            (lower + (upper - lower) * (position % 1).cast("double")).alias(name)
        )
    return rank_values.select(*by, *quantile_cols)


def approximate_percentiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles in one pass, one row per group and percent, with rank error at most 1/``accuracy``."""
    estimates = percentile_approx(
        "_value", [percent / 100 for percent in percents], accuracy
    )
    groups = (
        _select_finite_values(df, column, by)
        .groupBy(*by)
        .agg(count("*").alias("n_rows"), estimates.alias("estimates"))
    )
    pairs = explode(map_from_arrays(lit(list(percents)), "estimates")).alias(
        "percent", column
    )
    return groups.select(*by, "n_rows", pairs).select(*by, "percent", "n_rows", column)


def histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins over each group's range. A zero-width range is padded by 0.5 on each side."""
    values = _select_finite_values(df, column, by)
    min_value = F.min("_value")
    max_value = F.max("_value")
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    ranges = values.groupBy(*by).agg(
        (min_value - padding).alias("_from"), (max_value + padding).alias("_to")
    )
    return _count_bins(join_summary(values, ranges, by), bins, by)


def shared_histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str], coverage: float = 0.99
) -> DataFrame:
    """Count values in bins shared by all groups, symmetric around zero and spanning ``coverage`` of all values."""
    values = _select_finite_values(df, column, by)
    abs_quantile = quantiles(
        values.select(F.abs("_value").alias("size")), "size", {"reach": coverage}
    )
    limit = coalesce(nullifzero(F.round("reach", 9)), lit(0.5))
    return _count_bins(
        join_summary(
            values, abs_quantile.select((-limit).alias("_from"), limit.alias("_to")), []
        ),
        bins,
        by,
    )


def _count_bins(values: DataFrame, bins: int, by: Sequence[str]) -> DataFrame:
    """Count ``_value`` in bins from ``_from`` to ``_to`` inclusive, keeping empty bins."""
    value = col("_value")
    start = col("_from")
    width = col("_to") - col("_from")
    bin_index = least(floor((value - start) * bins / width), lit(bins - 1)).cast("int")
    binned = values.withColumn(
        "bin", when(value.between(start, col("_to")), bin_index).otherwise(-1)
    )
    counts = binned.groupBy(*by, "_from", "_to", "bin").count()
    counts_by_bin = map_from_entries(collect_list(struct("bin", "count"))).alias(
        "tallies"
    )
    all_bins = explode(sequence(lit(0), lit(bins - 1)))
    return (
        counts.groupBy(*by, "_from", "_to")
        .agg(counts_by_bin)
        .withColumn("bin", all_bins)
        .select(
            *by,
            "bin",
            (start + col("bin") * width / bins).alias("lo"),
            (start + (col("bin") + 1) * width / bins).alias("hi"),
            zeroifnull(try_element_at("tallies", "bin")).alias("n_rows"),
        )
    )


def ecdf(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each value with its rank in its group (``place``) and ``cdf`` = place / n. Ties get consecutive ranks.

    Duplicate values are aggregated to counts before ranking, then expanded back into rows in bounded-size
    chunks, so even a value that makes up a third of the table causes no skew.
    """
    keys = [*by, "_bucket"]
    counts = with_value_bucket(
        checkpoint(
            _select_finite_values(df, column, by).groupBy(*by, "_value").count()
        ),
        "_value",
    )
    cumulative = counts.withColumn(
        "_reach", F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    )
    last_rank = col("_before") + col("_reach")
    chunk_starts = sequence(
        last_rank - col("count") + 1, last_rank, lit(TIED_ROWS_PER_TASK)
    )
    chunks = (
        cumulative.join(
            compute_bucket_offsets(counts, by, col("count")).hint("shuffle_hash"), keys
        )
        .select(
            *by,
            "_value",
            "total",
            last_rank.alias("_last"),
            explode(chunk_starts).alias("_first"),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *by, "_first")
    )
    ranks = sequence("_first", least("_last", col("_first") + (TIED_ROWS_PER_TASK - 1)))
    cdf = col("place") / col("total")
    return chunks.withColumn("place", explode(ranks)).select(
        *by, "place", col("_value").alias(column), cdf.alias("cdf")
    )
