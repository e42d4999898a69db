"""Integer encoding of training rows: features as bin indices and the target as a fixed-point label.

Integer sums are order-independent, so the fitted trees don't depend on partitioning or row order.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from brinelab.models.base import (
    RegressorSpec,
    collect_per_group,
    with_group_index,
    to_matrix,
)
from brinelab.models.thresholds import compute_thresholds

BINNED_ROWS_SCHEMA = "_group int, key bigint, bins array<smallint>, label bigint"


class BinEncoding(NamedTuple):
    """Encoding for one group. A feature's threshold b is the upper edge of bin b; ``unit`` is the fixed-point scale."""

    keys: tuple
    n_rows: int
    thresholds: list[np.ndarray]
    unit: float
    target_range: tuple[float, float]


def fit_bin_encodings(
    df: DataFrame, spec: RegressorSpec, by: Sequence[str], max_bins: int
) -> list[BinEncoding]:
    """Compute the row count, feature thresholds and target range of each group."""
    thresholds = compute_thresholds(df, spec.features, max_bins, by)
    encodings = []
    target = F.col(spec.target).cast("double")
    summary_df = (
        df.groupBy(*by)
        .agg(count("*").alias("_size"), F.min(target), F.max(target))
        .filter("_size > 0")
    )
    for *keys, n_rows, target_min, target_max in sorted(collect_per_group(summary_df)):
        # Scale the labels so that their sum over any bootstrap sample stays below 2**63.
        unit = 2.0 ** (
            math.frexp(max(-target_min, target_max))[1]
            + (n_rows + 64).bit_length()
            - 61
        )
        encodings.append(
            BinEncoding(
                tuple(keys),
                n_rows,
                thresholds[tuple(keys)],
                unit,
                (target_min, target_max),
            )
        )
    return encodings


def _encode_batches(
    codings: Sequence[BinEncoding], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_ids, values = batch["_group"].to_numpy(), to_matrix(
            batch, batch.column_names[2:]
        )
        encoded = np.empty(values.shape, np.int64)
        for group_id in np.unique(group_ids):
            row_idx, encoding = np.flatnonzero(group_ids == group_id), codings[group_id]
            bins = [
                np.searchsorted(edges, values[row_idx, col])
                for col, edges in enumerate(encoding.thresholds)
            ]
            encoded[row_idx] = np.column_stack(
                [*bins, np.rint(values[row_idx, -1] / encoding.unit).astype(np.int64)]
            )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * (encoded.shape[1] - 1)
        bins = pa.ListArray.from_arrays(
            offsets, encoded[:, :-1].astype(np.int16).ravel()
        )
        yield pa.record_batch(
            {
                "_group": group_ids,
                "key": batch["_key"],
                "bins": bins,
                "label": encoded[:, -1],
            }
        )


def encode_rows(
    df: DataFrame,
    spec: RegressorSpec,
    by: Sequence[str],
    codings: Sequence[BinEncoding],
) -> DataFrame:
    """Encode rows as ``BINNED_ROWS_SCHEMA``, with each row's index into ``codings`` and a hash of its key."""
    indexed_df = with_group_index(df, by, [encoding.keys for encoding in codings])
    values_df = indexed_df.select(
        "_group", xxhash64(spec.key).alias("_key"), *spec.features, spec.target
    )
    return values_df.mapInArrow(partial(_encode_batches, codings), BINNED_ROWS_SCHEMA)
