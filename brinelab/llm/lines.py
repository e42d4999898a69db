"""Line deduplication using a segment-partitioned edit-distance join.

Lines are shuffled as hashes: exact duplicates are grouped by a 128-bit digest, and near-duplicate candidates come from
the ``segments`` indexes. Text is joined back only for lines that have a candidate. Candidates are compared in blocks of
bounded size, first by character counts and then by edit distance.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    lit,
    octet_length,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from brinelab.cluster import Workspace, store
from brinelab.llm.batches import list_sizes, counts_to_offsets
from brinelab.llm.edit_distance import bounded_edit_distance
from brinelab.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    block_pairs,
    document_key,
    select_keyed_texts,
    unused_column_prefix,
    join_derived_columns,
)
from brinelab.llm.segments import (
    get_bucket_members,
    find_bucket_collisions,
    split_skewed_buckets,
    with_index_entries,
)
from brinelab.llm.spans import WHITE_SPACE, evaluate_once

LINE_POSITION_SCHEMA = "struct<doc_id: bigint, text_hash: int, line_no: int>"
MATCHES_SCHEMA = (
    f"place {LINE_POSITION_SCHEMA}, earlier {LINE_POSITION_SCHEMA}, distance int"
)
BLOCK_BYTES = 1 << 20
# Per-line overhead added to the text size, to limit the number of short lines in a block.
LINE_BYTES = 256
CHARACTER_CLASSES = 64


def _is_blank(line: Column) -> Column:
    return ~line.rlike(f"[^{WHITE_SPACE}]")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position (``place``) and the columns the segment join needs."""
    lines_df = select_keyed_texts(docs).select(
        *DOCUMENT_KEY_COLUMNS,
        posexplode_outer(split("text", "\n")).alias("line_no", "line"),
    )
    non_blank_df = lines_df.filter(~_is_blank(col("line"))).select(
        struct(*DOCUMENT_KEY_COLUMNS, "line_no").alias("place"), "line"
    )
    return non_blank_df.selectExpr(
        "*",
        "xxhash64(place) AS node",
        "line AS rest",
        "0L AS scope",
        "false AS settled",
    )


def _get_first_occurrences(
    lines_df: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the first position of each distinct line, with its index ``entries`` if it is long enough to compare."""
    entries = when(col("length") >= min_chars, col("entries")).alias("entries")
    digest = xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    hashed_df = with_index_entries(lines_df, max_edits).select(
        *digest, struct("place", entries).alias("first")
    )
    distinct_df = (
        hashed_df.groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    return distinct_df.selectExpr("*", "xxhash64(place) AS node", "false AS settled")


def _character_counts(lines: list[str]) -> np.ndarray:
    char_classes = (
        np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32) % CHARACTER_CLASSES
    )
    bin_ids = (
        np.repeat(
            np.arange(len(lines)) * CHARACTER_CLASSES, [len(line) for line in lines]
        )
        + char_classes
    )
    return (
        np.bincount(bin_ids, minlength=len(lines) * CHARACTER_CLASSES)
        .astype(np.int32)
        .reshape(len(lines), -1)
    )


def _find_first_matches(
    lines: list[str], side_ids: np.ndarray, max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Match each of the ordered ``lines`` to the first earlier one within ``max_edits`` on a different join side.

    Yields the line's index, the matching line's index and their edit distance.
    """
    counts = _character_counts(lines)
    for line_idx in range(1, len(lines)):
        # An edit changes at most two of the counts, by one each.
        is_candidate = (
            np.abs(counts[:line_idx] - counts[line_idx]).sum(axis=1) <= 2 * max_edits
        )
        for match_idx in np.flatnonzero(
            is_candidate & (side_ids[:line_idx] != side_ids[line_idx])
        ):
            # Skip self-matches (distance 0), which occur when several probes put a line in the same bucket.
            if distance := bounded_edit_distance(
                lines[match_idx], lines[line_idx], max_edits
            ):
                yield line_idx, match_idx, distance
                break


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        offsets = counts_to_offsets(list_sizes(batch["members"])).tolist()
        lines = members.field("line")
        sides = members.field("side").to_numpy(False)
        batch_matches = []
        for is_self_join, start, end in zip(
            batch["within"].to_pylist(), offsets, offsets[1:]
        ):
            side_ids = np.arange(end - start) if is_self_join else sides[start:end]
            matches = _find_first_matches(
                lines[start:end].to_pylist(), side_ids, max_edits
            )
            batch_matches += [
                (start + line_idx, start + match_idx, dist)
                for line_idx, match_idx, dist in matches
            ]
        line_idx, match_idx, dist = np.array(batch_matches, np.int32).reshape(-1, 3).T
        positions = members.field("place")
        yield pa.record_batch(
            {
                "place": positions.take(line_idx),
                "earlier": positions.take(match_idx),
                "distance": dist,
            }
        )


def _find_near_duplicate_lines(
    lines_df: DataFrame,
    distinct_df: DataFrame,
    workspace: Workspace,
    max_edits: int,
    block_bytes: int,
) -> DataFrame:
    """Return the positions of distinct lines within ``max_edits`` of an ``earlier`` one. Positions may repeat."""
    members_df = workspace.store(
        get_bucket_members(
            workspace.store(find_bucket_collisions(distinct_df, max_edits)),
            lines_df,
            max_edits,
        )
    )
    weight = (octet_length("line") + LINE_BYTES).alias("weight")
    buckets_df = split_skewed_buckets(members_df, workspace, max_edits).select(
        "bucket", "node", "settled", "place", "line", weight
    )
    sorted_members = expr(
        "sort_array(transform(members, m -> struct(m.place AS place, m.side AS side, m.line AS line)))"
    )
    blocks_df = block_pairs(workspace.store(buckets_df), block_bytes).withColumn(
        "members", sorted_members
    )
    return blocks_df.mapInArrow(
        partial(_verify_candidates, max_edits=max_edits), MATCHES_SCHEMA
    )


def _retained_lines(line_numbers: Column) -> Column:
    """Return a document's blank lines and those in ``line_numbers``, in order, or all lines if ``doc_id`` is null."""

    def select_lines(lines: Column) -> Column:
        blank_indices = array_compact(
            transform(lines, lambda line, idx: when(_is_blank(line), idx))
        )
        indices = sort_array(
            concat(blank_indices, coalesce(line_numbers, array().cast("array<int>")))
        )
        return when(col("doc_id").isNull(), lines).otherwise(
            transform(indices, lambda idx: get(lines, idx))
        )

    return evaluate_once(split("text", "\n"), select_lines)


def _with_retained_lines(
    docs: DataFrame, name: str, max_edits: int, min_chars: int, block_bytes: int
) -> DataFrame:
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and below min_chars")
    with Workspace(docs.sparkSession) as workspace:
        distinct_df = workspace.store(
            _get_first_occurrences(_explode_lines(docs), max_edits, min_chars)
        )
        near_dups_df = _find_near_duplicate_lines(
            _explode_lines(docs), distinct_df, workspace, max_edits, block_bytes
        ).select("place.*")
        retained_df = distinct_df.select("place.*").join(
            near_dups_df.hint("merge"), near_dups_df.columns, "left_anti"
        )
        per_doc_df = store(
            retained_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                collect_list("line_no").alias("originals")
            )
        )
    return join_derived_columns(
        docs,
        per_doc_df,
        document_key(),
        lambda match: {name: _retained_lines(match["originals"])},
    )


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and ordered by ``doc_id``, then position, so duplicates within a document are also
    removed. Near duplicates differ by at most ``max_edits`` code point insertions, deletions or substitutions, and both
    have at least ``min_chars`` characters. Lines are compared against the original input, so no two retained lines are
    near duplicates. Blank lines are always kept. ``block_bytes`` limits the text compared at once and doesn't affect
    the result.

    Lines and texts are compared in full, regardless of length. A null text stays null and has no lines; an empty text
    is one blank line. Duplicate rows get the same result, and different texts with the same id are ordered by hash.
    Rows with a null id are excluded from deduplication: they keep all their lines and don't affect other rows.
    """
    retained_col = unused_column_prefix(docs, "_kept")
    n_lines = coalesce(array_size(split("text", "\n")), lit(0)).cast("bigint")
    output_cols = {
        "text": array_join(retained_col, "\n"),
        "n_lines": n_lines,
        "n_removed": n_lines - coalesce(array_size(retained_col), lit(0)),
    }
    return (
        _with_retained_lines(docs, retained_col, max_edits, min_chars, block_bytes)
        .withColumns(output_cols)
        .drop(retained_col)
    )


def drop_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate ``text`` like ``remove_repeated_lines``, but add no columns and drop rows that become blank."""
    retained_col = unused_column_prefix(docs, "_kept")
    was_blank = _is_blank(col("text"))
    # Exploding an array of zero or one elements filters the rows without building each text twice.
    texts = F.filter(
        array(array_join(retained_col, "\n")),
        lambda text: _is_blank(text).eqNullSafe(was_blank),
    )
    cleaned_df = _with_retained_lines(
        docs, retained_col, max_edits, min_chars, block_bytes
    )
    return cleaned_df.withColumn("text", explode(texts)).drop(retained_col)
