"""Aggregate expressions for regression metrics that safely handle constant columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    covar_pop,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)


def has_distinct_values(column: Column | str) -> Column:
    """Check for at least two distinct values. Avoids variance, which rounding can leave nonzero for a constant."""
    return F.min(column) < F.max(column)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Compute Pearson's r for two columns without nulls. Return null if either is constant, where ``corr`` fails."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_distinct_values(x) & has_distinct_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def mse(residual: Column) -> Column:
    """Compute the mean squared error."""
    return avg(residual * residual)


def rmse(residual: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(mse(residual))


def r2(actual: Column, residual: Column) -> Column:
    """Compute R-squared (1 - SSE/SST), or null if ``actual`` is constant. May be negative on held-out data."""
    return when(
        has_distinct_values(actual), 1 - try_divide(mse(residual), var_pop(actual))
    )


def r2_or_exactness(actual: Column, residual: Column) -> Column:
    """Compute ``r2``, scoring a constant target of two or more rows as 1 if all predictions are exact, else 0."""
    fallback_score = (F.max(F.abs(residual)) == 0).cast("double")
    return when(count(residual) > 1, coalesce(r2(actual, residual), fallback_score))
