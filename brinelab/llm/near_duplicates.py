"""Near-duplicate detection using ProbMinHash signatures, LSH banding, exact verification and connected components.

Exact duplicates are collapsed into one node before banding. Bucket members are first compared only with the bucket's
most central member (the pivot), which clusters even a very large group of near duplicates in linear time. Members that
remain in different classes are then compared in blocks of bounded size. The resulting classes match those from
verifying all pairs in every bucket, without materializing the candidate pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    octet_length,
    sha2,
    unhex,
)

from brinelab.cluster import Workspace, store
from brinelab.llm.batches import (
    GOLDEN_RATIO_64,
    list_sizes,
    mix64,
    counts_to_offsets,
    sliced_udf,
    slice_by_size,
    text_sizes,
)
from brinelab.llm.components import connected_components
from brinelab.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    block_pairs,
    document_key,
    aggregate_by_key,
    select_keyed_texts,
    unused_column_prefix,
    join_derived_columns,
)
from brinelab.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from brinelab.llm.spans import WHITE_SPACE

# Prevents floating-point error from rejecting a similarity that equals the threshold.
TOLERANCE = 1e-9
# Per-member overhead added to the text size, which caps the number of short texts in a block.
MEMBER_BYTES = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 2 in 10,000 at the default threshold and 1 in a million at 0.85.
    ``block_bytes`` limits how much text is compared at once and doesn't affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 7
    block_bytes: int = 2 << 20

    def buckets(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's LSH bucket keys, one per band."""
        signature_size = self.bands * self.band_rows
        salted_signatures = (
            compute_signatures(Shingles.of(texts, self.shingle_words), signature_size)
            + np.arange(signature_size, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        bucket_keys = (
            mix64(salted_signatures)
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * self.bands, bucket_keys
        )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a minimal set of verified edges connecting the matching ``label`` classes in each block pair."""
        for batch in batches:
            members, member_offsets = batch["members"].flatten(), counts_to_offsets(
                list_sizes(batch["members"])
            )
            labels, sides, settled = (
                members.field(name).to_numpy(False)
                for name in ("label", "side", "settled")
            )
            texts = members.field("text")
            is_self_pair = batch["within"].to_pylist()
            edges = []
            for row_slice in slice_by_size(
                np.add.reduceat(text_sizes(texts), member_offsets[:-1], dtype=np.int64)
            ):
                base_offset = member_offsets[row_slice.start]
                shingles = Shingles.of(
                    texts[base_offset : member_offsets[row_slice.stop]],
                    self.shingle_words,
                )
                for row in range(row_slice.start, row_slice.stop):
                    member_slice = slice(member_offsets[row], member_offsets[row + 1])
                    shingle_offsets = shingles.bounds[
                        member_slice.start
                        - base_offset : member_slice.stop
                        - base_offset
                        + 1
                    ]
                    member_sides = (
                        np.arange(member_slice.stop - member_slice.start)
                        if is_self_pair[row]
                        else sides[member_slice]
                    )
                    edges += self._join_classes(
                        shingles,
                        shingle_offsets,
                        labels[member_slice].copy(),
                        member_sides,
                        settled[member_slice],
                    )
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
            )

    def _join_classes(
        self,
        shingles: Shingles,
        offsets: np.ndarray,
        labels: np.ndarray,
        sides: np.ndarray,
        settled: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Compare each unsettled text with texts of a different side and class, yielding an edge per class merge.

        ``offsets`` delimits each text's shingles. ``labels`` is updated in place.
        """
        vocabulary, term_ids = np.unique(
            shingles.hashes[offsets[0] : offsets[-1]], return_inverse=True
        )
        weights = shingles.weights[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        probs = weights / np.repeat(
            np.add.reduceat(weights, offsets[:-1]), np.diff(offsets)
        )
        unvisited = np.ones(len(labels), bool)
        for query in np.flatnonzero(~settled):
            unvisited[query] = False
            is_candidate = (
                unvisited & (sides != sides[query]) & (labels != labels[query])
            )
            if not is_candidate.any():
                continue
            query_slice = slice(offsets[query], offsets[query + 1])
            query_probs = np.bincount(
                term_ids[query_slice], probs[query_slice], len(vocabulary)
            )[term_ids]
            p = np.add.reduceat(query_probs, offsets[:-1])
            q = np.add.reduceat(probs * (query_probs > 0), offsets[:-1])
            # If shared shingles have probability mass p and q in two texts, similarity is at most pq / (p + q - pq).
            for candidate in np.flatnonzero(
                is_candidate & (p * q > (self.threshold - TOLERANCE) * (p + q - p * q))
            ):
                if labels[candidate] != labels[query]:
                    shared = offsets[candidate] + np.flatnonzero(
                        query_probs[offsets[candidate] : offsets[candidate + 1]]
                    )
                    if (
                        probability_jaccard(query_probs[shared], probs[shared])
                        >= self.threshold - TOLERANCE
                    ):
                        yield labels[query], labels[candidate]
                        labels[labels == labels[candidate]] = labels[query]


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each node's ``centrality`` (the sum of its bucket sizes)."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    candidates = members.join(
        aggregate_by_key(members, "bucket", size=count("*")).filter("size > 1"),
        "bucket",
    )
    return candidates.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("node"))
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot, marking every node except the pivot as ``settled``."""
    pivot_groups = members.select(col("pivot").alias("bucket"), "node").distinct()
    return pivot_groups.selectExpr("*", "node AS label", "node != bucket AS settled")


def _find_unresolved_buckets(
    members: DataFrame, classes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return buckets whose non-pivot members span multiple classes, marking the largest class in each ``settled``."""
    non_pivots = members.filter((col("node") != col("pivot")) & (col("size") > 2)).join(
        classes, "node", "left"
    )
    labelled = workspace.store(
        non_pivots.selectExpr("bucket", "node", "nvl(parent, node) AS label")
    )
    class_stats = labelled.groupBy("bucket", "label").agg(
        expr("count(*) AS n"), expr("bit_xor(xxhash64(node)) AS crew")
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        expr("max(struct(n, label)).label AS largest"),
        expr("bit_xor(crew) AS crew"),
        expr("count(*) AS n"),
    )
    # The same nodes often collide in many bands, so deduplicate buckets by their membership hash (``crew``).
    unique_buckets = (
        bucket_stats.filter("n > 1")
        .groupBy("crew", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    return labelled.join(unique_buckets, "bucket").selectExpr(
        "bucket", "node", "label", "label = largest AS settled"
    )


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the ``class_id`` of every document except the one with the smallest id in each class."""
    texts = select_keyed_texts(docs).filter(col("text").rlike(f"[^{WHITE_SPACE}]"))
    signature_bytes = 4 * config.bands * config.band_rows
    buckets_udf = sliced_udf(
        config.buckets,
        "array<bigint>",
        lambda batch: text_sizes(batch) + signature_bytes,
    )
    with Workspace(docs.sparkSession) as workspace:
        digest = unhex(sha2("text", 256)).alias("digest")
        hashed_docs = workspace.store(
            texts.select(
                *DOCUMENT_KEY_COLUMNS, digest, buckets_udf("text").alias("buckets")
            )
        )
        by_digest = hashed_docs.groupBy("digest")
        nodes = workspace.store(
            by_digest.agg(
                F.min("doc_id").alias("node"), first("buckets").alias("buckets")
            )
        )
        candidate_buckets = workspace.store(_find_candidate_buckets(nodes))
        pivots = aggregate_by_key(
            candidate_buckets,
            "bucket",
            pivot=expr("max(struct(centrality, node)).node"),
        )
        members = workspace.store(
            candidate_buckets.join(pivots, "bucket").drop("centrality")
        )
        candidate_ids = members.select("node").distinct().hint("merge")
        candidate_texts = workspace.store(
            texts.selectExpr("doc_id AS node", "text")
            .join(candidate_ids, "node")
            .distinct()
        )

        def verify_candidates(bucket_members: DataFrame) -> DataFrame:
            weight = octet_length("text") + MEMBER_BYTES
            weighted_members = (
                workspace.store(bucket_members)
                .join(candidate_texts.hint("merge"), "node")
                .withColumn("weight", weight)
            )
            return block_pairs(weighted_members, config.block_bytes).mapInArrow(
                config.links, "a bigint, b bigint"
            )

        classes = connected_components(
            verify_candidates(_group_by_pivot(members)), workspace
        )
        classes = connected_components(
            classes.union(
                verify_candidates(_find_unresolved_buckets(members, classes, workspace))
            ),
            workspace,
        )
        doc_nodes = hashed_docs.join(
            nodes.select("digest", "node").hint("merge"), "digest"
        )
        doc_classes = doc_nodes.join(classes.hint("merge"), "node", "left")
        duplicates = doc_classes.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "nvl(parent, node) AS class_id"
        ).filter("class_id != doc_id")
        return store(
            duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                F.min("class_id").alias("class_id")
            )
        )


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest id in each document's connected component of near duplicates.

    Two texts are near duplicates if the probability Jaccard similarity of their frequency-weighted shingles meets the
    threshold. Shingles are n-grams of lowercased words split on ASCII whitespace; a text with fewer than n words is a
    single shingle. If no shingle repeats, this equals the standard Jaccard similarity.

    Texts are compared in full, regardless of length. A null, empty or blank text matches nothing and keeps its own id.
    Duplicate rows get the same class, and different texts that share the same smallest id count as one document.
    Rows with a null id are excluded from matching and get a null ``class_id``.
    """
    return join_derived_columns(
        docs,
        _assign_duplicate_classes(docs, config),
        document_key(),
        lambda derived: {
            "class_id": coalesce(derived["class_id"], col("doc_id").cast("bigint"))
        },
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the smallest-id document in each ``mark_near_duplicates`` class and deduplicate rows by id and text."""
    prefix = unused_column_prefix(docs)
    join_keys = {f"{prefix}_{name}": column for name, column in document_key().items()}
    duplicates = (
        _assign_duplicate_classes(docs, config)
        .select(*DOCUMENT_KEY_COLUMNS)
        .toDF(*join_keys)
    )
    # The window already shuffles by the join keys, so a sort-merge join adds no extra shuffle of the documents.
    canonical_docs = docs.withColumns(join_keys).join(
        duplicates.hint("merge"), list(join_keys), "left_anti"
    )
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(lit(0)))
    return (
        canonical_docs.withColumn(prefix, row_number)
        .filter(col(prefix) == 1)
        .drop(prefix, *join_keys)
    )
