"""Common regressor interfaces and helpers that keep experiments and explanations model-agnostic."""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import and_
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast, col, lit

from brinelab.sources.tables import literal_table
from brinelab.study import KEY, TARGET

MAX_GROUPS = 10_000


class Model(Protocol):
    """A fitted regressor, or one regressor per group of the training data."""

    features: Sequence[str]

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and ``prediction``, which is null if any feature isn't finite.

        The ``keep`` columns must uniquely identify a row.
        """


@dataclass(frozen=True)
class RegressorSpec:
    """Configuration for a regressor that predicts ``target`` from ``features``. ``key`` must be unique per row."""

    features: Sequence[str]
    _: KW_ONLY
    target: str = TARGET
    key: str = KEY

    def fit(self, df: DataFrame, by: Sequence[str] = ()) -> Model:
        """Fit one model per group of complete rows, sharing passes over the data. Test rows are never used."""
        raise NotImplementedError


def exclude_test_split(df: DataFrame) -> DataFrame:
    """Filter out rows whose ``split`` is 'test', if that column exists."""
    return df.filter("split != 'test'") if "split" in df.columns else df


def in_group(by: Sequence[str], keys: Sequence) -> Column:
    """Build a predicate matching rows whose ``by`` columns equal ``keys``."""
    return reduce(and_, (col(name) == key for name, key in zip(by, keys)), lit(True))


def collect_per_group(summary_df: DataFrame, rows_per_group: int = 1) -> list[Row]:
    """Collect a per-group summary (e.g. per seed or fold), raising if there are more than ``MAX_GROUPS`` groups."""
    rows = summary_df.take(MAX_GROUPS * rows_per_group + 1)
    if len(rows) > MAX_GROUPS * rows_per_group:
        raise ValueError(
            f"More than {MAX_GROUPS} models at once; fit the groups in several calls."
        )
    return rows


def with_group_index(
    df: DataFrame, by: Sequence[str], groups: Sequence[Sequence]
) -> DataFrame:
    """Add ``_group``, the index of each row's keys in ``groups`` (at most ``MAX_GROUPS``). Drop unmatched rows."""
    if not by:
        return df.withColumn("_group", lit(0)).filter(lit(bool(groups)))
    indexed_keys = [(*keys, index) for index, keys in enumerate(groups)]
    lookup_df = literal_table(
        df.sparkSession, indexed_keys, df.select(*by).schema.add("_group", "integer")
    )
    return df.join(broadcast(lookup_df), list(by))


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert Arrow columns to a float64 matrix, mapping nulls to NaN."""
    return np.stack(
        [table[name].to_numpy(zero_copy_only=False) for name in columns],
        axis=1,
        dtype=float,
    )
