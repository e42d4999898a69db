"""Metrics and error diagnostics for prediction tables.

These operators read a ``residual`` column, which ``with_residuals`` defines as actual minus predicted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    posexplode,
    stddev_pop,
    stddev_samp,
    when,
    zeroifnull,
)

from brinelab.functions.aggregates import mse, r2, r2_or_exactness, rmse
from brinelab.functions.numeric import bin_index, finite, finite_array
from brinelab.functions.text import name_at
from brinelab.operators.distributions import quantiles
from brinelab.operators.joins import GroupSummaryTable
from brinelab.operators.ranking import max_row_per_group, min_row_per_group
from brinelab.operators.shaping import pivot
from brinelab.study import TARGET


def with_residuals(
    df: DataFrame, actual: str = TARGET, predicted: str = "prediction"
) -> DataFrame:
    """Add ``residual`` and ``abs_error``, both null unless the actual and predicted values are finite."""
    residual = finite(actual) - finite(predicted)
    return df.withColumns({"residual": residual, "abs_error": F.abs(residual)})


def regression_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    actual: str = TARGET,
    r2_fn: Callable[[Column, Column], Column] = r2,
) -> DataFrame:
    """Compute ``n_rows``, ``mse``, ``rmse`` and ``r2`` per group. ``r2_fn`` sets how a constant target is scored."""
    residual = col("residual")
    return (
        scored.filter(residual.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            mse(residual).alias("mse"),
            rmse(residual).alias("rmse"),
            r2_fn(col(actual), residual).alias("r2"),
        )
    )


def holdout_report(
    scored: DataFrame, by: Sequence[str] = (), actual: str = TARGET
) -> DataFrame:
    """Return one row per group with the row count, RMSE and r2 of the train and test sets."""
    metrics = regression_metrics(scored, [*by, "split"], actual)
    wide = pivot(
        metrics,
        by,
        "split",
        {"train": "train", "test": "test"},
        ["n_rows", "rmse", "r2"],
    )
    row_counts = (
        zeroifnull(f"{name}_n_rows").alias(f"n_{name}") for name in ("train", "test")
    )
    return wide.select(
        *by, *row_counts, "train_rmse", "train_r2", "test_rmse", "test_r2"
    )


def compare_predictors(
    df: DataFrame, prediction_cols: Mapping[str, str], actual: str = TARGET
) -> DataFrame:
    """Score several prediction columns, keyed by model name, on the same rows.

    ``range_min`` and ``range_max`` span the actual and predicted values, giving the ends of a parity plot's diagonal.
    """
    wide = df.select(
        actual, *(col(column).alias(model) for model, column in prediction_cols.items())
    )
    long = with_residuals(
        wide.unpivot(actual, list(prediction_cols), "model", "prediction"), actual
    )
    return long.groupBy("model").agg(
        count("*").alias("n_rows"),
        rmse(col("residual")).alias("rmse"),
        r2(col(actual), col("residual")).alias("r2"),
        F.min(least(actual, "prediction")).alias("range_min"),
        F.max(greatest(actual, "prediction")).alias("range_max"),
    )


def error_distribution(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's residual mean and population standard deviation, and exact absolute error percentiles."""
    moments = scored.groupBy(*by).agg(
        count("residual").alias("n_rows"),
        avg("residual").alias("resid_mean"),
        stddev_pop("residual").alias("resid_std"),
    )
    probabilities = {"median_abs_err": 0.5, "p90_abs_err": 0.9, "p95_abs_err": 0.95}
    return moments.join(quantiles(scored, "abs_error", probabilities, by), list(by))


def metrics_by_bins(
    scored: DataFrame,
    edges: Mapping[str, Sequence[float]],
    by: Sequence[str] = (),
    actual: str = TARGET,
    min_rows: int = 20,
) -> DataFrame:
    """Compute metrics per bin of each variable in ``edges``. Bins under ``min_rows`` are dropped as too noisy."""
    bin_indices = array(
        *(bin_index(col(name), bounds) for name, bounds in edges.items())
    )
    binned = scored.select(
        *by, actual, "residual", posexplode(bin_indices).alias("position", "bin")
    )
    residual = col("residual")
    agg_exprs = {
        "n_rows": count("*"),
        "rmse": rmse(residual),
        "r2": r2_or_exactness(col(actual), residual),
        "y_mean": avg(actual),
        "y_std": stddev_samp(actual),
    }
    bounds = get(
        lit([[float(edge) for edge in bounds] for bounds in edges.values()]), "position"
    )
    return (
        binned.filter("bin IS NOT NULL AND residual IS NOT NULL")
        .groupBy(*by, "position", "bin")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .filter(col("n_rows") >= min_rows)
        .select(
            *by,
            name_at(list(edges), "position").alias("variable"),
            "bin",
            get(bounds, "bin").alias("lo"),
            get(bounds, col("bin") + 1).alias("hi"),
            *agg_exprs,
        )
    )


def residuals_against(
    scored: DataFrame, variables: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return residual plot points: one (``variable``, ``x``, ``residual``) per row and finite variable."""
    long = scored.select(
        *keep, "residual", posexplode(finite_array(variables)).alias("position", "x")
    )
    return long.filter("x IS NOT NULL").select(
        *keep, name_at(variables, "position").alias("variable"), "x", "residual"
    )


def worst_cases(scored: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's largest-error row with the group's row count and RMSE, breaking ties by lowest ``key``."""
    agg_exprs = count("*").alias("n_rows"), rmse(col("residual")).alias("rmse")
    return min_row_per_group(
        scored.filter("residual IS NOT NULL"), by, [-col("abs_error"), key], *agg_exprs
    )


def compare_worst_cases(
    scored: DataFrame,
    model: str,
    other_model: str,
    by: Sequence[str],
    item_col: str,
    order_col: str,
) -> DataFrame:
    """Return, per group, ``model``'s worst item, ``other_model``'s latest error on it, the winner and the margin.

    ``order_col`` orders the log: it breaks ties for the worst case and identifies ``other_model``'s latest entry.
    """
    keys = [*by, item_col]
    worst = worst_cases(scored.filter(col("model") == model), order_col, by)
    cases = GroupSummaryTable(
        worst.select(*keys, col("abs_error").alias("error")), keys
    )
    other_errors = scored.filter(col("model") == other_model).select(
        *keys, order_col, col("abs_error").alias("rival_error")
    )
    latest = max_row_per_group(
        cases.join_to(other_errors, "left_semi"), keys, [order_col]
    ).drop(order_col)
    delta = col("rival_error") - col("error")
    winner = when(delta > 0, model).when(delta < 0, other_model).when(delta == 0, "tie")
    return cases.df.join(latest, keys, "left").withColumns(
        {"winner": winner, "margin": F.abs(delta)}
    )
