"""Reference implementations of shared job logic in pandas and NumPy, and table comparison helpers."""

import math
from hashlib import md5
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from brinelab.study import EXPANDED_DESCRIPTORS, TARGET


def load(data_dir, name) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def to_sorted_pandas(df, *sort_columns) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    pandas_df = df.toArrow().to_pandas()
    return (
        pandas_df.sort_values(list(sort_columns), ignore_index=True)
        if sort_columns
        else pandas_df
    )


def read_report(output_dir, name) -> pd.DataFrame:
    return pd.concat(
        map(pd.read_csv, sorted(Path(output_dir, name).glob("*.csv"))),
        ignore_index=True,
    )


def read_complete_rows(data_dir) -> pd.DataFrame:
    df = load(data_dir, "descriptors")
    return df[np.isfinite(df[[TARGET, *EXPANDED_DESCRIPTORS]]).all(axis=1)].sort_values(
        "row_id", ignore_index=True
    )


def rank_by_hash(df, seed=42, purpose="split") -> pd.Series:
    return df.row_id.map(
        lambda key: md5(f"{seed}:{purpose}:{key}".encode()).hexdigest()
    ).rank()


def with_split(df, three_way=False, seed=42) -> pd.DataFrame:
    rank, n_rows = rank_by_hash(df, seed), len(df)
    holdout_split = np.where(
        three_way & (rank > math.ceil(n_rows / 10)), "validation", "test"
    )
    return df.assign(
        split=np.where(rank <= math.ceil(n_rows / 5), holdout_split, "train")
    )


def fit_least_squares(train_df, features):
    """Return the minimum-norm least-squares coefficients and a prediction function."""
    x = train_df[list(features)].to_numpy(float)
    y = train_df[TARGET].to_numpy()
    coefficients = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=1e-10)[0]
    return (
        coefficients,
        lambda df: (df[list(features)].to_numpy(float) - x.mean(0)) @ coefficients
        + y.mean(),
    )


def rmse(actual, predicted) -> float:
    return float(
        np.sqrt(np.mean(np.square(np.asarray(actual) - np.asarray(predicted))))
    )


def r2(actual, predicted) -> float:
    return 1 - rmse(actual, predicted) ** 2 / np.var(np.asarray(actual))


def predict_with_network(network, df) -> np.ndarray:
    """Run a forward pass of ``network``, given as one row of a saved networks table."""
    activations = (
        df[list(network["features"])].to_numpy(float) - network["means"]
    ) / network["scales"]
    activations[~np.isfinite(activations)] = np.nan
    for depth, layer in enumerate(network["layers"]):
        activations = (np.maximum(activations, 0) if depth else activations) @ np.stack(
            layer["weights"]
        ).T + layer["biases"]
    return activations[:, 0]


def predict_with_forest(trees, df) -> np.ndarray:
    """Return each row's mean prediction across a table of saved trees."""
    columns = {name: df[name].to_numpy() for name in df}

    def predict_subtree(nodes, node_index):
        node = nodes[int(node_index)]
        if node["feature"] is None:
            return np.full(len(df), node["estimate"])
        low_mask = columns[node["feature"]] <= node["threshold"]
        return np.where(
            low_mask,
            predict_subtree(nodes, node["low"]),
            predict_subtree(nodes, node["high"]),
        )

    return np.mean([predict_subtree(nodes, 0) for nodes in trees.nodes], axis=0)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding. Null and NaN are distinct."""

    def to_sorted_rows(table):
        def sort_key(row):
            return [
                f"{value:.7g}" if isinstance(value, float) else str(value)
                for value in row
            ]

        columns = [
            c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
            for c in table.columns
        ]
        columns.sort(key=lambda column: pa.types.is_floating(column.type))
        return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)

    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _same_value(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
