"""Test near-duplicate clustering against an all-pairs reference, and signatures against exact similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from brinelab.cluster import Workspace
from brinelab.llm.components import connected_components
from brinelab.llm.frames import block_pairs
from brinelab.llm.jobs import near_duplicate_classes
from brinelab.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from brinelab.llm.probminhash import Shingles, compute_signatures
from tests.llm.samples import (
    collect_ordered_rows,
    random_words,
    random_sentence,
    read_stored_rows,
    table,
    with_edge_case_rows,
    split_words,
)


def count_shingles(text):
    words = split_words(text and text.lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def reference_similarity(x, y):
    if len(x.keys() & y.keys()) == 0:
        return 0
    p, q = np.array(
        [(x[shingle], y[shingle]) for shingle in x.keys() | y.keys()], float
    ).T
    pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() & y.keys())
    return sum(
        count / np.maximum(p / a, q / b).sum() for (a, b), count in pairs.items()
    )


def reference_clusters(docs):
    shingles = {
        doc_id: count_shingles(text) for doc_id, text in docs if doc_id is not None
    }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and reference_similarity(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                doc_id: low if label == high else label
                for doc_id, label in cluster_ids.items()
            }
    return [cluster_ids.get(doc_id) for doc_id, _ in docs]


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"typo{rng.random()}"
    return words


@pytest.fixture(scope="module")
def docs():
    """Build groups of documents derived from each other by a few edits, so many pairs are near the threshold."""
    rng, texts = random.Random(0), []
    for group_id, size in enumerate([90, 12, 5, 2, 1]):
        variants = [random_words(group_id, 120)]
        while len(variants) < size:
            variants.append(
                apply_random_edits(rng.choice(variants), rng, rng.randint(0, 4))
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    long_text = random_sentence(7, 50_000)
    boundary_texts = [
        random_sentence(8, 104),
        random_sentence(8, 84),
        random_sentence(9, 104),
        random_sentence(9, 83),
    ]
    repetitive_texts = [
        "a b c d e " * 50 + random_sentence(seed, 20) for seed in (10, 11)
    ]
    return with_edge_case_rows(
        [
            *texts,
            long_text,
            f"{long_text} more",
            "Two words",
            "two  WORDS",
            *boundary_texts,
            *repetitive_texts,
        ]
    )


@pytest.mark.parametrize("block_bytes", [1 << 21, 4000])
def test_clusters_match_all_pairs_reference(spark, docs, block_bytes):
    rows = collect_ordered_rows(
        mark_near_duplicates(
            table(spark, docs), SimilarityConfig(block_bytes=block_bytes)
        )
    )
    assert [row["class_id"] for row in rows] == reference_clusters(docs)


def test_recall_at_similarity_threshold(spark, record_property):
    n_pairs = 5000
    # A text of 100 shingles has similarity 0.8 to its first 80 shingles and 0.79 to its first 79.
    sizes = [(104, 84)] * n_pairs + [(104, 83)] * n_pairs
    texts = [
        random_sentence(seed, n_words)
        for seed, pair in enumerate(sizes)
        for n_words in pair
    ]
    marked_df = mark_near_duplicates(
        table(spark, list(enumerate(texts)), clashing=False)
    )
    links = dict(
        marked_df.filter("class_id != doc_id").select("doc_id", "class_id").collect()
    )
    record_property("recall", len(links) / n_pairs)
    assert links.items() <= {(2 * pair + 1, 2 * pair) for pair in range(n_pairs)}
    assert len(links) >= 0.998 * n_pairs


def test_keeps_one_document_per_cluster(spark):
    docs = with_edge_case_rows(
        [
            random_sentence(1, 100),
            random_sentence(2, 100),
            random_sentence(1, 101),
            random_sentence(2, 100),
        ]
    )
    deduplicated_df = drop_near_duplicates(table(spark, docs))
    assert deduplicated_df.columns == table(spark, []).columns
    assert Counter(
        row["doc_id"] for row in collect_ordered_rows(deduplicated_df)
    ) == Counter([0, 1, 900, 901, 902, 903, None, None])


def test_handles_empty_input(spark):
    assert mark_near_duplicates(table(spark, [])).count() == 0


def test_signature_match_rate_estimates_weighted_similarity():
    texts = [
        "a b c d e f " * 9 + random_sentence(1, 30),
        "a b c d e f " * 2 + random_sentence(1, 40),
        random_sentence(1, 35),
        "one",
    ]
    signatures = compute_signatures(Shingles.of(pa.array(texts), 5), 20_000)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_similarity(
            count_shingles(texts[a]), count_shingles(texts[b])
        )
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.012
        )
    assert (
        compute_signatures(Shingles.of(pa.array(texts[1:2]), 5), 20_000)
        == signatures[1]
    ).all()


def test_blocks_are_bounded_and_cover_all_pairs_with_an_unsettled_node(spark):
    members_df = spark.range(120).selectExpr(
        "0L AS bucket", "id AS node", "id >= 25 AS settled", "1 AS weight"
    )
    candidate_pairs = set()
    for within_block, block in block_pairs(members_df, 10).collect():
        assert len(block) < 40
        candidate_pairs |= {
            tuple(sorted((a.node, b.node)))
            for a, b in combinations(block, 2)
            if within_block or a.side != b.side
        }
    assert candidate_pairs == {
        pair for pair in combinations(range(120), 2) if pair[0] < 25
    }


def test_connected_components_on_long_shuffled_chains(spark):
    nodes = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        pair for chain in (nodes[:150], nodes[150:]) for pair in zip(chain, chain[1:])
    ]
    with Workspace(spark) as workspace:
        parents = dict(
            connected_components(spark.createDataFrame(edges), workspace).collect()
        )
    assert parents == {
        n: min(chain)
        for chain in (nodes[:150], nodes[150:])
        for n in chain
        if n != min(chain)
    }


def test_sample_corpus_clusters_match_reference(spark, tiny):
    docs = [(row["doc_id"], row["text"]) for row in read_stored_rows(tiny, "documents")]
    cluster_ids = {
        row.doc_id: row.class_id
        for row in near_duplicate_classes(spark, tiny).collect()
    }
    assert (
        [cluster_ids[doc_id] for doc_id, _ in docs]
        == reference_clusters(docs)
        != [doc_id for doc_id, _ in docs]
    )
