"""Test hard negative mining against brute-force scoring, and verify the angle-based score bounds."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from brinelab.llm import angles
from brinelab.llm.angles import SearchPlan
from brinelab.llm.hard_negatives import mine_hard_negatives
from brinelab.llm.tables import read_text_table
from tests.llm.samples import read_stored_rows, table

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_triples(rows, anchor_stride):
    quantized = {
        vec_id: (label, [math.floor(256 * value) for value in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and abs(value) < 8e6 for value in vector)
    }
    triples = []
    for anchor_id, (label, anchor_vector) in quantized.items():
        if anchor_id % anchor_stride:
            continue
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), vec_id)
            for vec_id, (_, vector) in quantized.items()
        ]
        scored.sort(key=lambda hit: (-hit[0], hit[1]))
        for pos_score, pos_id in [
            hit
            for hit in scored
            if quantized[hit[1]][0] == label and hit[1] != anchor_id
        ][:5]:
            negatives = [
                hit
                for hit in scored
                if quantized[hit[1]][0] != label
                and 80 * pos_score <= 100 * hit[0] <= 100 * pos_score
            ]
            triples += [
                (anchor_id, pos_id, rank, neg_id, pos_score, neg_score)
                for rank, (neg_score, neg_id) in enumerate(negatives[:5], 1)
            ]
    return sorted(triples)


def collect_mined_triples(embeddings_df, anchor_stride, **options):
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                embeddings_df, col("vec_id") % anchor_stride == 0, **options
            ).collect(),
        )
    )


def build_index_table(vectors, n_references):
    vector_array = pa.array(list(vectors))
    norms_and_angles = angles.compute_norms_and_angles(
        vector_array, angles.select_reference_directions(vectors[:200], n_references)
    )
    vec_ids = np.arange(len(vectors))
    columns = {"vec_id": vec_ids, "label": vec_ids % 3, "vector": vector_array}
    return pa.table(
        columns | {name: norms_and_angles.field(name) for name in ("norm", "angles")}
    )


@pytest.mark.parametrize(
    ("width", "size"), [(1, 5), (2, 3), (2, 10**9), (3, 300), (64, 100), (2000, 10**6)]
)
def test_score_bounds_hold_for_parallel_opposite_and_zero_vectors(width, size):
    samples = np.random.default_rng(width).integers(-size, size + 1, (60, width))
    vectors = angles.Vectors.of(
        build_index_table(
            np.vstack([samples, -samples, samples // 2, samples + 1, 0 * samples[:1]]),
            8,
        )
    )
    for query in map(angles.Vectors._make, zip(*vectors)):
        lower, upper = angles.score_bounds(
            vectors.angles.T, query.angles, vectors.norms * query.norms
        )
        scores = vectors.components @ query.components
        assert (lower <= scores).all() and (scores <= upper).all()


def test_search_prunes_most_candidates_in_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_scores = angles.Vectors.scores
    vectors = (
        rng.normal(size=(8, 32))[np.arange(8000) % 8] * 100
        + rng.normal(size=(8000, 32)) * 10
    ).astype(int)
    index_table = build_index_table(vectors, 8)
    queries = index_table[:10].append_column(
        "windows", pa.array([[[int(0.8 * v @ v), int(v @ v)]] for v in vectors[:10]])
    )

    def scores_spy(self, candidates, query):
        scored_counts.append(len(candidates))
        return original_scores(self, candidates, query)

    monkeypatch.setattr(angles.Vectors, "scores", scores_spy)
    assert len(angles.search_tile(queries, index_table, same_label=False, k=5)) == 50
    assert sum(scored_counts) < 0.15 * 10 * 8000


@pytest.mark.parametrize(
    "plan", [SearchPlan(), SearchPlan(references=2, sample_rows=9, tile_values=500)]
)
def test_triples_match_brute_force_scoring(spark, plan):
    rng = np.random.default_rng(1)
    # Low dimensionality tightens the bounds, coarse values create ties, and a third of the rows share one vector.
    vectors = [
        [0.5, 0.25, -1.0] if n % 3 == 0 else (rng.integers(-9, 9, 3) / 8).tolist()
        for n in range(3000)
    ]
    rows = [
        (vec_id, vector, int(rng.integers(3))) for vec_id, vector in enumerate(vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [0.5] * 9,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
        [7e6, 0.0],
        [6e6, 1.0],
    ]
    rows += [(-20 * i, vector, i % 2) for i, vector in enumerate(edge_cases, 1)]
    rows += [
        rows[0],
        rows[1],
        (None, [1.0] * 3, 0),
        (4000, [1.0] * 3, None),
        (4020, [1.0] * 3, 9),
    ]
    rows += [(4040, [1.0] * 3, 8), (4041, [-1.0] * 3, 8)]
    assert collect_mined_triples(
        table(spark, rows, EMBEDDINGS_SCHEMA), 20, plan=plan
    ) == reference_triples(rows, 20)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 1)], [(0, [], 1), (1, [], 1), (2, [], 2)]]
)
def test_handles_empty_table_no_anchors_and_empty_vectors(spark, rows):
    assert collect_mined_triples(
        table(spark, rows, EMBEDDINGS_SCHEMA), 100
    ) == reference_triples(rows, 100)


def test_triples_match_reference_on_sample_embeddings(spark, small):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_stored_rows(small, "embeddings")
    ]
    triples = collect_mined_triples(read_text_table(spark, small, "embeddings"), 10)
    assert len(triples) > 1000 and triples == reference_triples(rows, 10)
