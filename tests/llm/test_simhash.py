"""Test SimHash fingerprints and components against naive bit-counting and all-pairs references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from brinelab.cluster import Workspace
from brinelab.llm import golay
from brinelab.llm.jobs import simhash_components
from brinelab.llm.simhash import cluster_fingerprints, mark_simhash_duplicates
from tests.llm.samples import (
    collect_ordered_rows,
    random_words,
    random_sentence,
    read_stored_rows,
    table,
    with_edge_case_rows,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    """Map each fingerprint to the set of fingerprints in its connected component."""
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_result(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    docs_with_ids = [
        (doc_id, value)
        for (doc_id, _), value in zip(docs, fingerprints)
        if doc_id is not None
    ]
    components = reference_components([value for _, value in docs_with_ids], 2)
    return [
        (
            value,
            (
                None
                if doc_id is None
                else min(
                    other_id
                    for other_id, other_value in docs_with_ids
                    if other_value in components[value]
                )
            ),
        )
        for (doc_id, _), value in zip(docs, fingerprints)
    ]


def flip_bits(value, bits):
    return (value ^ sum(1 << bit for bit in bits) ^ 2**63) % 2**64 - 2**63


def test_golay_code_is_perfect_and_words_have_one_or_six_nearby_codewords():
    sample = np.random.default_rng(0).integers(0, 1 << 23, 3000)
    assert (
        np.bincount(golay.decode(np.arange(1 << 23, dtype=np.int32))).tolist()
        == [2048] * 4096
    )
    neighbours = golay.decode(sample[:, None] ^ np.append(0, 1 << np.arange(23)))
    assert list(map(set, golay.nearby_indices(sample))) == list(map(set, neighbours))
    assert {len(set(row)) for row in neighbours} == {1, 6}


def test_all_flips_of_up_to_two_bits_share_a_key_with_original():
    rng = random.Random(0)
    for value in [0, -1, *(flip_bits(rng.getrandbits(64), []) for _ in range(30))]:
        variants = [
            flip_bits(value, bits)
            for n_bits in range(3)
            for bits in combinations(range(64), n_bits)
        ]
        keys = golay.fuzzy_keys(np.array(variants), 2)
        assert keys.shape[1] == 16 and np.isin(keys, keys[0]).any(axis=1).all()


@pytest.mark.parametrize("distance", range(golay.MAX_HAMMING_DISTANCE + 1))
def test_fingerprints_within_supported_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    fingerprints = [flip_bits(rng.getrandbits(64), []) for _ in range(3000)]
    variants = [
        flip_bits(value, rng.sample(range(64), distance)) for value in fingerprints
    ]
    keys, variant_keys = (
        golay.fuzzy_keys(np.array(values), distance)
        for values in (fingerprints, variants)
    )
    assert (keys[:, :, None] == variant_keys[:, None, :]).any(axis=(1, 2)).all()


def test_unrelated_fingerprints_rarely_share_a_key():
    keys = golay.fuzzy_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 50_000), 2
    )
    row_distinct_keys = np.concatenate([np.unique(row) for row in keys])
    assert len(row_distinct_keys) - len(np.unique(row_distinct_keys)) < 100


@pytest.mark.parametrize(("max_distance", "block_size"), [(2, 256), (2, 4), (4, 32)])
def test_chains_and_dense_clusters_match_all_pairs_reference(
    spark, max_distance, block_size
):
    rng = random.Random(block_size)
    fingerprints = [
        0,
        -1,
        *(flip_bits(12345, rng.sample(range(14), 4)) for _ in range(200)),
    ]
    while len(fingerprints) < 700:
        fingerprints.append(
            flip_bits(
                rng.choice(fingerprints[-9:] + fingerprints[:2]),
                rng.sample(range(64), rng.randint(1, 5)),
            )
        )
    nodes_df = table(
        spark, [(value,) for value in set(fingerprints)], "node bigint", clashing=False
    )
    with Workspace(spark) as workspace:
        links = dict(
            cluster_fingerprints(
                nodes_df, workspace, max_distance, block_size
            ).collect()
        )
    expected = {
        value: min(component)
        for value, component in reference_components(fingerprints, max_distance).items()
        if value != min(component)
    }
    assert links == expected


def test_edge_case_documents_match_reference(spark):
    base_words = random_words(1, 3000)
    variants = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 3000, 100)
    ]
    texts = [
        *variants,
        "One",
        "one\tTWO",
        "ONE two ",
        "É é x\x1cy z",
        "a b c d",
        "x " * 9,
        random_sentence(2, 70_000),
    ]
    docs = [*with_edge_case_rows(texts), (3, "another text under a used id")]
    rows = collect_ordered_rows(
        mark_simhash_duplicates(
            table(spark, docs).selectExpr("*", "'extra' AS fingerprint")
        )
    )
    assert [
        (row["fingerprint"] % 2**64, row["component_id"]) for row in rows
    ] == reference_result(docs)
    assert len({row["fingerprint"] for row in rows if row["component_id"] == 0}) > 3


def test_handles_empty_input(spark):
    marked_df = mark_simhash_duplicates(table(spark, []))
    assert (
        marked_df.columns[-2:] == ["fingerprint", "component_id"]
        and marked_df.isEmpty()
    )


def test_sample_corpus_components_match_reference(spark, small):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_stored_rows(small, "documents")
    )
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for (doc_id, _), (value, component_id) in zip(docs, reference_result(docs))
    ]
    assert sorted(map(tuple, simhash_components(spark, small).collect())) == expected
