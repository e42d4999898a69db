"""Tests for array column correlations against NumPy."""

import numpy as np
import pytest

from brinelab.operators.vectors import MAX_WIDTH, vector_correlations
from brinelab.sources.tables import literal_table
from tests.helpers import to_sorted_pandas


def compute_correlations(spark, vectors, **options):
    df = literal_table(
        spark, [(vector,) for vector in vectors], "vector array<double>"
    ).repartition(3)
    return to_sorted_pandas(
        vector_correlations(df, "vector", **options), "position_a", "position_b"
    )


def test_wide_vector_correlations_are_robust_to_scale_and_offset(spark):
    rng = np.random.default_rng(0)
    values = (
        rng.normal(size=(500, 300)) + rng.normal(size=(500, 1)) + 1e4
    ) * 10.0 ** rng.integers(-30, 30, 300)
    matrix = compute_correlations(spark, values).r.to_numpy().reshape(300, 300)
    np.testing.assert_allclose(matrix, np.corrcoef(values.T), atol=1e-9)
    assert (matrix == matrix.T).all() and (matrix.diagonal() == 1).all()


def test_too_few_rows_or_too_many_features(spark):
    assert (
        compute_correlations(spark, []).empty
        and compute_correlations(spark, [None, [], []]).empty
    )
    single_row_result = compute_correlations(spark, [[1.0, 2.0], [np.nan, 3.0], [4.0]])
    assert (
        list(single_row_result.n_rows) == [1] * 4 and single_row_result.r.isna().all()
    )
    with pytest.raises(ValueError, match="more than"):
        compute_correlations(spark, [], width=MAX_WIDTH + 1)
