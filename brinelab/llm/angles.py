"""Exact inner-product search within score windows, pruned using angles to reference directions.

Angles obey the triangle inequality. If two vectors make the angles a and b with a reference direction, the angle
between them lies between |a - b| and the smaller of a + b and 2π - a - b. The cosines of the tightest such limits,
times both norms, bound the inner product, and only rows whose bounds overlap a requested window are scored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brinelab.cluster import MAX_TASKS, Workspace, cores
from brinelab.llm.batches import list_sizes

# Well above the rounding error of single-precision angles and their cosines, so the bounds stay conservative.
COSINE_TOLERANCE = 1e-5
INITIAL_SCORE_BATCH_SIZE = 256
HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "window": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchPlan:
    """Performance settings for a search. They do not affect its results.

    ``references`` directions are selected from ``sample_rows`` rows. Each tile holds about ``tile_values`` vector
    components from the queries and as many from the index.
    """

    references: int = 8
    sample_rows: int = 1024
    tile_values: int = 1 << 22


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to a zero-padded matrix, truncating or padding rows to ``width`` if given."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = list_sizes(lists)
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix[:, :width]


def select_reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` normalized sample rows, each the least collinear with those already selected."""
    norms = np.linalg.norm(sample, axis=1)
    unit_vectors = (
        sample[norms > 0] / norms[norms > 0, None] if norms.any() else np.ones((1, 1))
    )
    directions = []
    max_similarity = np.zeros(len(unit_vectors))
    for _ in range(min(count, len(unit_vectors))):
        directions.append(unit_vectors[max_similarity.argmin()])
        max_similarity = np.maximum(
            max_similarity, np.abs(unit_vectors @ directions[-1])
        )
    return np.array(directions)


def compute_norms_and_angles(
    vectors: pa.Array, directions: np.ndarray
) -> pa.StructArray:
    """Compute each vector's ``norm`` and ``angles`` to the directions. Zero vectors are orthogonal to all of them."""
    norms = np.linalg.norm(_to_padded_matrix(vectors), axis=1)
    # Nonzero integer vectors have a norm of at least 1, so clamping only affects zero vectors.
    cosines = (
        _to_padded_matrix(vectors, directions.shape[1])
        @ directions.T
        / np.maximum(norms, 1)[:, None]
    )
    angles = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)
    offsets = np.arange(len(norms) + 1, dtype=np.int32) * len(directions)
    return pa.StructArray.from_arrays(
        [norms, pa.ListArray.from_arrays(offsets, angles.ravel())], ["norm", "angles"]
    )


def score_bounds(
    angles: np.ndarray, query_angles: np.ndarray, norm_products: np.ndarray
) -> np.ndarray:
    """Compute lower and upper bounds on each vector's score. ``angles`` has shape (n_directions, n_vectors)."""
    query_angles = query_angles[:, None]
    min_angle = np.abs(angles - query_angles).max(axis=0)
    max_angle = math.pi - np.abs(angles + (query_angles - math.pi)).max(axis=0)
    lower = np.cos(max_angle) - COSINE_TOLERANCE
    upper = np.cos(min_angle) + COSINE_TOLERANCE
    return np.stack([np.floor(lower * norm_products), np.ceil(upper * norm_products)])


class Vectors(NamedTuple):
    """A batch of index rows as NumPy arrays, or a single row of such a batch."""

    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int | None = None) -> "Vectors":
        """Convert an Arrow table of index rows to NumPy arrays."""
        ids, labels, norms = (
            rows[name].to_numpy() for name in ("vec_id", "label", "norm")
        )
        return cls(
            ids,
            labels,
            _to_padded_matrix(rows["vector"], width).astype(np.int64),
            norms,
            _to_padded_matrix(rows["angles"]),
        )

    def scores(self, indices: np.ndarray, query: "Vectors") -> np.ndarray:
        """Compute exact inner products between the rows at ``indices`` and a single query."""
        return np.einsum(
            "ij,j->i", self.components.take(indices, axis=0), query.components
        )


def top_k_per_window(
    rows: Vectors, candidates: np.ndarray, query: Vectors, windows: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the ids and scores of the top ``k`` candidates in each (min score, max score) window.

    Candidates are scored in growing batches, highest upper bound first. Once a window has ``k`` hits, its minimum
    score is raised to the k-th best, so more of the remaining candidates can be pruned.
    """
    angles = np.ascontiguousarray(rows.angles.take(candidates, axis=0).T)
    lower, upper = score_bounds(
        angles, query.angles, rows.norms[candidates] * query.norms
    )
    min_scores = windows[:, :1].copy()
    max_scores = windows[:, 1:]
    top_k = [np.empty((2, 0), np.int64)] * len(windows)
    pending = np.argsort(-upper)
    batch_size = INITIAL_SCORE_BATCH_SIZE
    while len(
        pending := pending[
            ((upper[pending] >= min_scores) & (lower[pending] <= max_scores)).any(
                axis=0
            )
        ]
    ):
        batch_indices = candidates[pending[:batch_size]]
        pending = pending[batch_size:]
        batch_size = 4 * batch_size
        scored = np.stack([rows.ids[batch_indices], rows.scores(batch_indices, query)])
        for window_idx, in_window in enumerate(
            (scored[1] >= min_scores) & (scored[1] <= max_scores)
        ):
            ids, scores = merged = np.hstack([top_k[window_idx], scored[:, in_window]])
            top_k[window_idx] = merged[:, np.lexsort((ids, -scores))[:k]]
            if len(ids) >= k:
                min_scores[window_idx] = top_k[window_idx][1, -1]
    return top_k


def search_tile(
    queries: pa.Table, index_block: pa.Table, same_label: bool, k: int
) -> pa.Table:
    """Search one index block for a block of queries and return the hits as a ``HITS_SCHEMA`` table."""

    def iter_hits() -> Iterator[tuple]:
        rows = Vectors.of(index_block)
        query_vectors = map(
            Vectors._make, zip(*Vectors.of(queries, rows.components.shape[1]))
        )
        for query, windows in zip(query_vectors, queries["windows"].to_pylist()):
            candidates = np.flatnonzero(
                ((rows.labels == query.labels) == same_label) & (rows.ids != query.ids)
            )
            for window_idx, top_k in enumerate(
                top_k_per_window(
                    rows, candidates, query, np.reshape(windows, (-1, 2)), k
                )
            ):
                yield from ((query.ids, window_idx, *hit) for hit in top_k.T.tolist())

    hits = np.array(
        list(iter_hits()) if len(queries) and len(index_block) else [], np.int64
    ).reshape(-1, len(HITS_SCHEMA))
    return pa.table(list(hits.T), names=HITS_SCHEMA.names).cast(HITS_SCHEMA)


class AngleIndex:
    """Index of rows with a unique ``vec_id``, a ``label`` and an integer ``vector``, plus their norms and angles."""

    def __init__(
        self, vectors: DataFrame, workspace: Workspace, plan: SearchPlan = SearchPlan()
    ):
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(plan.sample_rows)
            .select("vector")
            .toArrow()
        )
        directions = select_reference_directions(
            _to_padded_matrix(sample["vector"]), plan.references
        )

        @arrow_udf("norm double, angles array<float>")
        def angles_udf(batch: pa.Array) -> pa.Array:
            return compute_norms_and_angles(batch, directions)

        self.rows = workspace.store(
            vectors.withColumn("found", angles_udf("vector")).select(
                *vectors.columns, "found.*"
            )
        )
        self.n_rows, width = self.rows.agg(F.count("*"), F.max(size("vector"))).first()
        self.tile_rows = max(1, plan.tile_values // ((width or 0) + len(directions)))

    def search(self, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` hits (``vec_id``, ``score``, ``rank``) per ``query_id`` and ``window`` index.

        ``queries`` are index rows with a ``windows`` column of (min score, max score) pairs. Each pair of query
        block and index block is processed separately, so neither side is broadcast, and frequent labels or duplicate
        vectors cannot cause partition skew. Self-matches are excluded, and ties are broken by id.
        """
        n_query_blocks = max(1, math.ceil(queries.count() / self.tile_rows))
        n_row_blocks = math.ceil(
            max(
                self.n_rows / self.tile_rows,
                cores(queries.sparkSession) / n_query_blocks,
            )
        )

        def hash_to_block(n_blocks: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(n_blocks))

        def explode_blocks(n_blocks: int) -> Column:
            return explode(sequence(lit(0).cast("bigint"), lit(n_blocks - 1)))

        def group_by_tile(
            df: DataFrame, query_block: Column, row_block: Column
        ) -> GroupedData:
            tiled_df = df.select(
                "*", query_block.alias("query_block"), row_block.alias("row_block")
            )
            task = expr(
                f"int((query_block * {n_row_blocks} + row_block) % {MAX_TASKS}) AS task"
            )
            # Renaming assigns new expression IDs, which are required to cogroup two DataFrames from the same source.
            renamed_df = tiled_df.select("*", task).toDF(*tiled_df.columns, "task")
            partitioned_df = renamed_df.repartitionById(
                min(n_query_blocks * n_row_blocks, MAX_TASKS), "task"
            )
            return partitioned_df.groupBy("task", "query_block", "row_block")

        query_tiles = group_by_tile(
            queries, hash_to_block(n_query_blocks), explode_blocks(n_row_blocks)
        )
        cogrouped = query_tiles.cogroup(
            group_by_tile(
                self.rows, explode_blocks(n_query_blocks), hash_to_block(n_row_blocks)
            )
        )
        hits = cogrouped.applyInArrow(
            lambda left, right: search_tile(left, right, same_label, k),
            from_arrow_schema(HITS_SCHEMA),
        )
        rank = row_number().over(
            Window.partitionBy("query_id", "window").orderBy(desc("score"), "vec_id")
        )
        return hits.withColumn("rank", rank).where(col("rank") <= k)
