"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code fuzzy hashing to generate candidates.

Documents with the same fingerprint become one node. Nodes that share a fuzzy key are compared by Hamming distance in
blocks of bounded size, and each block emits only a spanning forest. Every pair within the distance ends up connected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    count,
    explode_outer,
    isnotnull,
    lit,
    nvl,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from brinelab.cluster import Workspace, store
from brinelab.llm.batches import list_sizes, counts_to_offsets, sliced_udf
from brinelab.llm.components import connected_components
from brinelab.llm.frames import (
    block_pairs,
    aggregate_by_key,
    named,
    join_derived_columns,
)
from brinelab.llm.golay import MAX_HAMMING_DISTANCE, fuzzy_keys
from brinelab.operators.joins import salted_join

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15


def _simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() only affects A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    bit_votes = np.zeros(64, np.int64)
    for hashes in batched(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's signed 64-bit fingerprint: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive words joined
    by spaces and counts once per occurrence; a shorter text is a single shingle. Tied bits are 0, so a text without
    words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash(text_bytes, shingle_words) for text_bytes in encoded], pa.int64()
        )

    return sliced_udf(compute_fingerprints, "bigint")(text)


def _spanning_edges(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges linking each fingerprint to the first one reachable in steps of at most ``max_distance`` bits."""
    while len(fingerprints) > 1:
        root = fingerprints[0]
        frontier = fingerprints[:1]
        fingerprints = fingerprints[1:]
        while len(frontier) and len(fingerprints):
            differences = (frontier[:, None] ^ fingerprints).view(np.uint64)
            is_adjacent = (np.bitwise_count(differences) <= max_distance).any(axis=0)
            frontier = fingerprints[is_adjacent]
            fingerprints = fingerprints[~is_adjacent]
            yield from zip(repeat(root), frontier)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["members"].flatten().field("node").to_numpy()
        blocks = np.split(nodes, counts_to_offsets(list_sizes(batch["members"]))[1:-1])
        edges = [
            edge for block in blocks for edge in _spanning_edges(block, max_distance)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def cluster_fingerprints(
    nodes: DataFrame, workspace: Workspace, max_distance: int = 2, block_size: int = 256
) -> DataFrame:
    """Return the ``connected_components`` of distinct ``node`` fingerprints, linking those within ``max_distance``."""
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_HAMMING_DISTANCE}")

    @arrow_udf("array<bigint>")
    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        keys = fuzzy_keys(fingerprints.to_numpy(), max_distance)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()
        )

    keyed = workspace.store(
        nodes.select(
            "node", explode_outer(array_distinct(compute_keys("node"))).alias("bucket")
        )
    )
    shared_buckets = aggregate_by_key(keyed, "bucket", size=count("*")).filter(
        "size > 1"
    )
    members = workspace.store(
        keyed.join(shared_buckets.hint("merge"), "bucket", "left_semi")
    )
    blocks = block_pairs(
        members.withColumns({"weight": lit(1), "settled": lit(False)}), block_size
    )
    edges = blocks.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )
    return connected_components(edges, workspace)


def mark_simhash_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    block_size: int = 256,
) -> DataFrame:
    """Add the ``simhash`` as ``fingerprint``, and ``component_id``: the smallest id in the row's connected component.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. Up to distance 2, the keys are selective
    enough for tens of billions of documents; they lose 12 bits at distance 3 and again at 6, and buckets grow
    accordingly. ``block_size`` limits how many fingerprints are compared at once and doesn't affect the result.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Duplicate rows get the same result, and rows that share an id are each clustered by their own text. A row with a
    null id gets a fingerprint, but adds no edges and has no component.
    """
    # Use a null-safe join key so that rows with a null id still get their fingerprint.
    join_key = {
        "has_id": isnotnull("doc_id"),
        "id": zeroifnull("doc_id").cast("bigint"),
        "hash": xxhash64("text"),
    }
    with Workspace(docs.sparkSession) as workspace:
        fingerprints = workspace.store(
            docs.select(
                *named(join_key), simhash("text", shingle_words).alias("node")
            ).distinct()
        )
        nodes = workspace.store(
            fingerprints.filter("has_id")
            .groupBy("node")
            .agg(F.min("id").alias("first_id"))
        )
        parents = cluster_fingerprints(nodes, workspace, max_distance, block_size)
        node_roots = nodes.join(parents.hint("merge"), "node", "left").withColumn(
            "parent", nvl("parent", "node")
        )
        node_roots = workspace.store(node_roots)
        component_ids = node_roots.groupBy("parent").agg(
            F.min("first_id").alias("component_id")
        )
        components = salted_join(
            node_roots, component_ids.hint("merge"), ["parent"]
        ).select("node", "component_id")
        assignments = store(
            salted_join(fingerprints, components.hint("merge"), ["node"], "left")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "fingerprint": result["node"],
            "component_id": when(join_key["has_id"], result["component_id"]),
        }

    return join_derived_columns(docs, assignments, join_key, build_output_columns)
