"""Numeric column expressions. A value is *finite* unless it is null, NaN or infinite."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots, spaces and brackets are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the Parquet scan.
    return f"({quoted(name)} > double('-inf') AND {quoted(name)} < double('inf'))"


def all_finite_sql(columns: Iterable[str]) -> str:
    """Return the ``all_finite`` predicate as a SQL string."""
    return " AND ".join(map(_finite_sql, columns))


def all_finite(columns: Iterable[str]) -> Column:
    """Build a predicate that matches rows where all ``columns`` are finite."""
    return expr(all_finite_sql(columns))


def finite(value: Column | str) -> Column:
    """Replace non-finite values with null. A column passed by name keeps that name."""
    if isinstance(value, str):
        return expr(
            f"if({_finite_sql(value)}, {quoted(value)}, NULL) AS {quoted(value)}"
        )
    return when((value > float("-inf")) & (value < float("inf")), value)


def finite_array(columns: Iterable[str]) -> Column:
    """Combine ``columns`` into an array of doubles, replacing non-finite values with null."""
    exprs = (
        f"if({_finite_sql(name)}, double({quoted(name)}), NULL)" for name in columns
    )
    return expr(f"array({', '.join(exprs)})")


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double. Spark's own cast would also accept 'NaN', '1d' and '0x1p3'."""
    return when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def bin_index(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the right-closed bin containing ``value``, or null if it is out of range.

    The first bin also includes its lower edge.
    """
    bin_expr = when(value < edges[0], lit(None).cast("int"))
    for index, upper_edge in enumerate(edges[1:]):
        bin_expr = bin_expr.when(value <= upper_edge, index)
    return bin_expr
