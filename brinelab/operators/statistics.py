"""Summary statistics and correlations for numeric columns. Non-finite values are ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    posexplode,
    stddev_samp,
    when,
    zeroifnull,
)

from brinelab.functions.aggregates import pearson
from brinelab.functions.numeric import all_finite, finite, finite_array
from brinelab.functions.text import name_at
from brinelab.operators.distributions import quantiles
from brinelab.operators.shaping import columns_by_type


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each column.

    ``columns`` defaults to all numeric columns.
    """
    columns = columns or columns_by_type(df, numeric=True)
    values_df = df.select(posexplode(finite_array(columns)).alias("position", "value"))
    stats_df = values_df.groupBy("position").agg(
        count("value").alias("n_values"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    quartiles_df = quantiles(
        values_df, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, ["position"]
    )
    positions_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS position"
    )
    return (
        positions_df.join(stats_df, "position", "left")
        .join(quartiles_df, "position", "left")
        .select(
            name_at(columns, "position").alias("column_name"),
            zeroifnull("n_values").alias("n_values"),
            *("mean", "std", "minimum", "q25", "q50", "q75", "maximum"),
        )
    )


def group_summary(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min and max of ``column`` per group.

    The output columns are ``n_values``, ``<column>_mean``, ``<column>_std``, ``<column>_min`` and ``<column>_max``.
    """
    values_df = df.select(*by, finite(column))
    agg_funcs = {"mean": avg, "std": stddev_samp, "min": F.min, "max": F.max}
    agg_exprs = (
        agg_func(column).alias(f"{column}_{name}")
        for name, agg_func in agg_funcs.items()
    )
    return values_df.groupBy(*by).agg(count(column).alias("n_values"), *agg_exprs)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n_rows`` rows where both are finite.

    ``position_a`` and ``position_b`` are indices into ``columns``. ``covariance`` is the sample covariance, so
    the diagonal holds the variances. One scan computes the upper triangle, which is then mirrored.
    """
    n_columns = len(columns)
    exploded_df = df.select(finite_array(columns).alias("values")).select(
        "values", posexplode("values").alias("a", "x")
    )
    pairs_df = exploded_df.selectExpr(
        "*", f"explode(sequence(a, {n_columns - 1})) AS b"
    ).selectExpr(f"a * {n_columns} + b AS pair", "x", "values[b] AS y")
    upper_triangle_df = (
        pairs_df.filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("pair")
        .agg(
            count("*").alias("n_rows"),
            pearson("x", "y").alias("r"),
            covar_pop("x", "y").alias("moment"),
        )
    )
    matrix_index_df = df.sparkSession.range(
        n_columns * n_columns, numPartitions=1
    ).selectExpr(
        f"int(id div {n_columns}) AS position_a",
        f"int(id % {n_columns}) AS position_b",
        f"least(position_a, position_b) * {n_columns} + greatest(position_a, position_b) AS pair",
    )
    return matrix_index_df.join(upper_triangle_df, "pair", "left").select(
        "position_a",
        "position_b",
        name_at(columns, "position_a").alias("feature_a"),
        name_at(columns, "position_b").alias("feature_b"),
        zeroifnull("n_rows").alias("n_rows"),
        expr(
            "CASE WHEN position_a = position_b OR abs(r) > 1 THEN sign(r) ELSE r END AS r"
        ),
        expr("try_divide(moment * n_rows, n_rows - 1) AS covariance"),
    )


def correlations_with(
    df: DataFrame, column: str, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute Pearson's ``r`` between ``column`` and each ``feature``, per group.

    Each correlation uses the ``n_rows`` rows where both values are finite.
    """
    feature_values = posexplode(finite_array(features)).alias("position", "x")
    long_df = df.filter(all_finite([column])).select(*by, column, feature_values)
    paired_value = when(col("x").isNotNull(), col(column))
    correlations_df = long_df.groupBy(*by, "position").agg(
        count("x").alias("n_rows"), pearson("x", paired_value).alias("r")
    )
    return correlations_df.select(
        *by, name_at(features, "position").alias("feature"), "n_rows", "r"
    )
