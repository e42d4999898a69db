"""Least squares regression from means and covariances.

A single aggregation reduces the rows to a small matrix of sufficient statistics per group. Models can then be
fitted on any subset of the features, and evaluated on any group, without another pass over the data.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, expr, lit, when
from pyspark.sql.types import ArrayType, DoubleType

from brinelab.functions.numeric import all_finite, quoted
from brinelab.models.base import RegressorSpec, collect_per_group, exclude_test_split
from brinelab.models.minibatch import BETA1, BETA2, EPSILON
from brinelab.sources.tables import literal_table

# Eigenvalues of the standardised feature covariance at or below this are treated as exact collinearity.
RANK_TOLERANCE = 1e-11


class LinearFit(NamedTuple):
    """Fitted coefficients and intercept. ``unique`` is False if the features are rank deficient."""

    features: Sequence[str]
    coefficients: np.ndarray
    intercept: float
    unique: bool


class Moments(NamedTuple):
    """The row count, means, population covariances, minima and maxima of a dataset. The last column is the target."""

    columns: Sequence[str]
    n_rows: int
    means: np.ndarray
    covariance: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    def of(self, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and covariances of ``features`` and the target. Constant columns get exactly 0 covariance."""
        indices = [*map(self.columns.index, features), -1]
        non_constant = (self.least < self.greatest)[indices]
        return self.means[indices], self.covariance[
            np.ix_(indices, indices)
        ] * np.outer(non_constant, non_constant)

    def fit(self, features: Sequence[str]) -> LinearFit:
        """Fit ordinary least squares with an intercept, using the minimum-norm solution if rank deficient."""
        means, covariance = self.of(features)
        scales = _feature_scales(covariance)
        eigvals, eigvecs = np.linalg.eigh(
            covariance[:-1, :-1] / np.outer(scales, scales)
        )
        eigvecs = eigvecs / scales[:, None]
        nonzero = eigvals > RANK_TOLERANCE
        coefficients = eigvecs[:, nonzero] @ (
            covariance[-1, :-1] @ eigvecs[:, nonzero] / eigvals[nonzero]
        )
        null_space = np.linalg.qr(eigvecs[:, ~nonzero]).Q
        coefficients -= null_space @ (null_space.T @ coefficients)
        return LinearFit(
            features,
            coefficients,
            float(means[-1] - means[:-1] @ coefficients),
            bool(nonzero.all()),
        )

    def mse(self, fit: LinearFit) -> float:
        """Return the fit's mean squared error on this dataset: residual variance plus squared mean residual."""
        means, covariance = self.of(fit.features)
        weights = np.append(-fit.coefficients, 1)
        return float(
            max(weights @ covariance @ weights, 0)
            + (means @ weights - fit.intercept) ** 2
        )

    def r2(self, fit: LinearFit) -> float | None:
        """Return the fit's R-squared (1 - SSE/SST) on this dataset, or None if the target is constant."""
        variance = self.of([])[1][0, 0]
        return float(1 - self.mse(fit) / variance) if variance else None


def _feature_scales(covariance: np.ndarray) -> np.ndarray:
    variances = covariance.diagonal()[:-1]
    return np.sqrt(np.where(variances > 0, variances, 1))


def compute_moments(
    rows: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute the ``Moments`` of each group in a single scan. Rows must have no missing values."""
    columns = [*features, target]
    value_exprs = [f"double({quoted(name)})" for name in columns]
    # One matrix row per aggregate row keeps the aggregation narrow enough for whole-stage code generation.
    exploded = rows.selectExpr(
        "*", f"posexplode(array({', '.join(value_exprs)})) AS (_position, _value)"
    )
    covariances = expr(
        f"array({', '.join(f'covar_pop(_value, {value})' for value in value_exprs)})"
    )
    aggregates = (
        count("*"),
        avg("_value"),
        covariances,
        F.min("_value"),
        F.max("_value"),
    )
    groups = {}
    for row in collect_per_group(
        exploded.groupBy(*by, "_position").agg(*aggregates), len(columns)
    ):
        groups.setdefault(row[: len(by)], []).append(row[len(by) :])
    moments = {}
    for group, matrix_rows in groups.items():
        _, counts, *arrays = map(np.array, zip(*sorted(matrix_rows)))
        moments[group] = Moments(columns, int(counts[0]), *arrays)
    return moments


def merge_moments(parts: Iterable[Moments]) -> Moments | None:
    """Merge partial moments into those of the combined dataset. Return None if ``parts`` is empty."""
    if not (parts := list(parts)):
        return None
    _, counts, means, covariances, minima, maxima = map(np.array, zip(*parts))
    weights = counts / counts.sum()
    offsets = means - weights @ means
    covariance = np.tensordot(weights, covariances, 1) + (weights * offsets.T) @ offsets
    return Moments(
        parts[0].columns,
        int(counts.sum()),
        weights @ means,
        covariance,
        minima.min(0),
        maxima.max(0),
    )


@dataclass(frozen=True)
class LinearModel:
    """A ``LinearFit`` and a training row count per group."""

    features: Sequence[str]
    by: Sequence[str]
    fits: Mapping[tuple, LinearFit]
    sizes: Mapping[tuple, int]

    def predict(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``prediction``, computed with a native column expression."""
        params = [
            (*group, [*fit.coefficients.tolist(), fit.intercept])
            for group, fit in self.fits.items()
        ]
        if self.by:
            schema = rows.select(*self.by).schema.add("_plane", ArrayType(DoubleType()))
            rows = rows.join(
                broadcast(literal_table(rows.sparkSession, params, schema)),
                list(self.by),
                "left",
            )
        else:
            rows = rows.withColumn(
                "_plane", lit(params[0][0] if params else None).cast("array<double>")
            )
        terms = [
            f"_plane[{index}] * {quoted(name)}"
            for index, name in enumerate(self.features)
        ]
        prediction = expr(" + ".join([f"_plane[{len(terms)}]", *terms]))
        return rows.select(
            *keep, when(all_finite(self.features), prediction).alias("prediction")
        )

    def coefficient_ranking(self, spark: SparkSession) -> DataFrame:
        """Return an ungrouped model's terms, with each feature's rank by absolute coefficient in ``place``."""
        terms = []
        if fit := self.fits.get(()):
            by_name = sorted(zip(self.features, fit.coefficients.tolist()))
            ranked = sorted(by_name, key=lambda term: -round(abs(term[1]), 12))
            terms = [
                *((*term, rank) for rank, term in enumerate(ranked, 1)),
                ("intercept", fit.intercept, None),
            ]
        return literal_table(spark, terms, "term string, coefficient double, place int")


@dataclass(frozen=True)
class LinearSpec(RegressorSpec):
    """Ordinary least squares with an intercept. With ``unique_only``, a rank-deficient fit predicts null."""

    unique_only: bool = False

    def fit(self, rows: DataFrame, by: Sequence[str] = ()) -> LinearModel:
        moments = compute_moments(
            exclude_test_split(rows), self.features, self.target, by
        )
        fits = {group: stats.fit(self.features) for group, stats in moments.items()}
        valid_fits = {
            group: fit
            for group, fit in fits.items()
            if fit.unique or not self.unique_only
        }
        return LinearModel(
            self.features,
            by,
            valid_fits,
            {group: stats.n_rows for group, stats in moments.items()},
        )


def run_full_batch_adam(
    moments: Moments, learning_rate: float = 0.1, steps: int = 200
) -> list[tuple[float, np.ndarray]]:
    """Run full-batch Adam from zero on standardised features, returning (loss, [*weights, bias]) for each step.

    The exact gradient of the squared error depends on the data only through its moments.
    """
    means, covariance = moments.of(moments.columns[:-1])
    scales = np.append(_feature_scales(covariance), 1)
    covariance = covariance / np.outer(scales, scales)
    parameters, momentum, velocity = np.zeros((3, len(means)))
    history = []
    for step in range(1, steps + 2):
        error_weights = np.append(parameters[:-1], -1)
        mean_error = parameters[-1] - means[-1]
        history.append(
            (
                float(
                    max(error_weights @ covariance @ error_weights, 0) + mean_error**2
                ),
                parameters,
            )
        )
        gradient = 2 * np.append(covariance[:-1] @ error_weights, mean_error)
        momentum = BETA1 * momentum + (1 - BETA1) * gradient
        velocity = BETA2 * velocity + (1 - BETA2) * gradient**2
        direction = (momentum / (1 - BETA1**step)) / (
            np.sqrt(velocity / (1 - BETA2**step)) + EPSILON
        )
        parameters = parameters - learning_rate * direction
    return history
