"""Selecting and renaming columns; replicating, unioning and pivoting rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, raise_error, when
from pyspark.sql.types import NumericType

from brinelab.functions.numeric import quoted


def columns_by_type(df: DataFrame, numeric: bool) -> list[str]:
    """Return the numeric column names if ``numeric`` is true, otherwise the non-numeric ones."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) == numeric
    ]


def normalize_headers(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Strip and lowercase the column names. If ``keep`` is given, select those columns, ignoring missing ones."""
    renamed = df.toDF(*(name.strip().lower() for name in df.columns))
    return (
        renamed
        if keep is None
        else renamed.select(*(quoted(name) for name in keep if name in renamed.columns))
    )


def repeat_rows(df: DataFrame, column: str, values: Iterable[int]) -> DataFrame:
    """Replicate each row once per value (such as a seed, fold or epoch), storing the value in ``column``."""
    return df.withColumn(
        column,
        expr(f"explode(array({', '.join(str(int(value)) for value in values)}))"),
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[object, DataFrame], label: str) -> DataFrame:
    """Union the tables, adding a leading ``label`` column that identifies each row's source table."""
    return union_tables(
        table.drop(label).select(lit(name).alias(label), "*")
        for name, table in tables.items()
    )


def pivot(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    prefixes: Mapping[str, str],
    values: Sequence[str],
) -> DataFrame:
    """Pivot long to wide, with ``<prefix>_<value>`` columns per listed entry of ``column``. Fails on duplicates."""
    agg_exprs = []
    for entry, prefix in prefixes.items():
        is_match = col(column) == entry
        duplicate_check = when(
            count_if(is_match) > 1,
            raise_error(f"More than one row for {column} = {entry}"),
        )
        agg_exprs += [
            duplicate_check.otherwise(F.max(when(is_match, col(value)))).alias(
                f"{prefix}_{value}"
            )
            for value in values
        ]
    return df.filter(col(column).isin(*prefixes)).groupBy(*index).agg(*agg_exprs)
