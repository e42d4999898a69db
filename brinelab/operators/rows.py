"""Row selection by position or by comparison with table-wide statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, when

from brinelab.functions.aggregates import has_distinct_values
from brinelab.functions.numeric import all_finite
from brinelab.operators.distributions import quantiles
from brinelab.operators.joins import join_summary
from brinelab.operators.ranking import number_rows, top_k
from brinelab.operators.shaping import union_with_label


def filter_above_mean(df: DataFrame, column: str, mean_name: str = "mean") -> DataFrame:
    """Return rows whose finite value is strictly above the mean of all finite values, with that mean as a column."""
    finite_df = df.filter(all_finite([column]))
    # Floating-point error can put the mean of a constant column slightly below its value.
    mean = finite_df.agg(
        when(has_distinct_values(column), avg(column)).otherwise(F.min(column))
    ).first()[0]
    return finite_df.withColumn(mean_name, lit(mean).cast("double")).filter(
        col(column) > col(mean_name)
    )


def filter_within_quantiles(
    df: DataFrame, column: str, lower: float = 0.05, upper: float = 0.95
) -> DataFrame:
    """Return rows whose value is between two exact quantiles (inclusive), added as ``lo`` and ``hi``."""
    bounds = quantiles(df, column, {"lo": lower, "hi": upper}).first().asDict()
    with_bounds = df.withColumns(
        {name: lit(bound).cast("double") for name, bound in bounds.items()}
    )
    return with_bounds.filter(col(column).between(col("lo"), col("hi")))


def head_and_tail(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows by a unique key, with their ``section`` and global row number, ``place``."""
    total = df.select(count("*")).scalar()
    tail = top_k(df, [desc(key)], n).withColumn("place", total + 1 - col("place"))
    return union_with_label({"head": top_k(df, [key], n), "tail": tail}, "section")


def slice_rows(df: DataFrame, key: str, offset: int, n: int) -> DataFrame:
    """Return ``n`` rows after ``offset`` by a unique key, with their row number, ``place``. Scales to large offsets."""
    selected_keys = number_rows(df.select(key), [key]).filter(
        col("place").between(offset + 1, offset + n)
    )
    return join_summary(df, selected_keys, [key])
