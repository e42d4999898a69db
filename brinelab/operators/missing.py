"""Profiling and imputation of missing values. NaN and infinite values count as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    when,
)

from brinelab.functions.numeric import finite, quoted
from brinelab.operators.distributions import quantiles
from brinelab.operators.joins import join_summary


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, which Spark's aggregates skip."""
    return df.select(
        *(
            finite(name) if dtype in ("double", "float") else quoted(name)
            for name, dtype in df.dtypes
        )
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Compute the total (``n_rows``) and missing (``n_missing``) row counts of every column in a single scan."""
    null_counts_sql = ", ".join(
        f"count(*) - count({quoted(name)})" for name in df.columns
    )
    totals = missing_to_null(df).selectExpr(
        "count(*) AS n_rows", f"array({null_counts_sql}) AS gaps"
    )
    per_column = explode(map_from_arrays(lit(df.columns), "gaps")).alias(
        "column_name", "n_missing"
    )
    return totals.select("n_rows", per_column).select(
        "column_name", "n_rows", "n_missing"
    )


def fill_with_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the most frequent value, breaking ties by smallest value."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("_rows"))
    )
    mode = counts.orderBy(desc("_rows"), column).limit(1).select(column)
    return df.withColumn(column, coalesce(column, mode.scalar()))


def fill_with_group_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Fill missing values with the group median, or null if the group has a null key or no finite values."""
    medians = quantiles(df, column, {"_median": 0.5}, by)
    filled = join_summary(df, medians, by, "left").withColumn(
        column, coalesce(finite(column), "_median")
    )
    return filled.select(*map(quoted, df.columns))


def flag_missing(df: DataFrame, column: str) -> DataFrame:
    """Replace a sparse string column with ``<column>_missing``: 1 where it is null or empty, else 0."""
    is_missing = col(column).isNull() | (col(column) == "")
    return df.withColumn(f"{column}_missing", is_missing.cast("int")).drop(column)


def nullify_where(
    df: DataFrame, condition: Column, columns: Sequence[str]
) -> DataFrame:
    """Set the given columns to null in rows that match ``condition``."""
    return df.withColumns(
        {name: when(condition, None).otherwise(col(quoted(name))) for name in columns}
    )
