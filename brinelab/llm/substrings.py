"""Substring deduplication: remove long passages that already appear in an earlier document.

Duplicates are found level by level. The first level's windows are *tiles* of half the minimum length, selected by
winnowing (Schleimer et al. 2003), so that identical passages get identical tiles and the tiles leave no gaps. Each
level keeps only the windows shared by multiple documents and merges each with the next, doubling its tile count, until
no shared windows remain. This covers the interior of every repeated passage. Its boundaries, which fall between tiles,
are then found by comparing the remaining minimum-length windows around shared tiles.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lead, lit, struct

from brinelab.cluster import Workspace, store
from brinelab.llm.batches import (
    WordBatch,
    list_sizes,
    counts_to_offsets,
    slice_by_size,
    rolling_reduce,
    text_sizes,
)
from brinelab.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    aggregate_by_key,
    select_keyed_texts,
    join_derived_columns,
)
from brinelab.llm.spans import count_words, remove_spans, merge_spans, spans_or_empty

WINDOWS_SCHEMA = (
    "doc_id bigint, text_hash int, place int, start int, end int, fingerprint bigint"
)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _tile_words(min_words: int) -> int:
    """Return the tile length in words, which is also the number of candidate tiles per ``min_words`` window."""
    return (min_words + 1) // 2


def _build_window_batch(
    rows: pa.RecordBatch,
    words: WordBatch,
    word_indices: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build the windows starting at the sorted ``word_indices``. ``place`` is a window's index within its document."""
    row_indices = words.owner[word_indices]
    start = words.place[word_indices].astype(np.int32)
    ordinals = (
        np.arange(len(word_indices)) - np.searchsorted(row_indices, row_indices)
    ).astype(np.int32)
    columns = {
        "place": ordinals,
        "start": start,
        "end": start + width,
        "fingerprint": hashes[word_indices].view(np.int64),
    }
    return pa.record_batch(
        {name: rows[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS} | columns
    )


def _select_minimizer_tiles(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """For each ``min_words`` window, select the lowest-hash tile among those starting in its first half."""
    width = _tile_words(min_words)
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(text_sizes(batch["text"]))
    ):
        words = WordBatch(rows["text"])
        hashes = words.window_hashes(width)
        minimizers = rolling_reduce(
            hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64),
            width,
            np.minimum,
        )
        tile_starts = (minimizers[words.fits(min_words)] & LOW_32_BITS_MASK).view(
            np.int64
        )
        yield _build_window_batch(
            rows,
            words,
            tile_starts[np.diff(tile_starts, prepend=-1) > 0],
            hashes,
            width,
        )


def _candidate_windows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield every ``min_words`` window whose minimizer could be one of the tiles at a document's ``starts``."""
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(text_sizes(batch["text"]))
    ):
        words = WordBatch(rows["text"])
        doc_offsets = np.repeat(
            counts_to_offsets(words.counts)[:-1], list_sizes(rows["starts"])
        )
        starts = rows["starts"].flatten().to_numpy()
        is_candidate = words.covered(
            doc_offsets + np.maximum(starts - _tile_words(min_words) + 1, 0),
            doc_offsets + starts + 1,
        )
        word_indices = np.flatnonzero(is_candidate & words.fits(min_words))
        yield _build_window_batch(
            rows, words, word_indices, words.window_hashes(min_words), min_words
        )


def _find_shared_windows(windows: DataFrame) -> DataFrame:
    """Return windows that occur in multiple documents, flagged as ``seen`` if an earlier document contains them."""
    doc_id_ranges = aggregate_by_key(
        windows, "fingerprint", first_doc=F.min("doc_id"), last_doc=F.max("doc_id")
    )
    shared = windows.join(doc_id_ranges.filter("first_doc < last_doc"), "fingerprint")
    return shared.withColumn("seen", expr("first_doc < doc_id")).drop(
        "first_doc", "last_doc"
    )


def _double_windows(windows: DataFrame, n_tiles: int) -> DataFrame:
    """Merge each shared window of ``n_tiles`` tiles with the one that follows it, if that one is also shared."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("place")
    next_window = lead(struct("place", "start", "end", "fingerprint"), n_tiles).over(
        doc_window
    )
    pairs = windows.withColumn("next", next_window).filter(
        f"next.place = place + {n_tiles}"
    )
    fingerprint = (
        "xxhash64(fingerprint, next.fingerprint, next.start - start) AS fingerprint"
    )
    return pairs.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "place", "start", "next.end", fingerprint
    )


def _find_unresolved_tiles(
    tiles: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Return the tiles that could be the minimizer of a window not contained in any of the ``passages``."""
    # A window inside a previously seen passage is a known duplicate and can't be a first occurrence, so skip it.
    candidates = tiles.withColumn("position", col("start") - _tile_words(min_words) + 1)
    events = candidates.unionByName(
        passages.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "start AS position", "`end` AS reach"
        ),
        True,
    )
    coverage = events.withColumn(
        "reach",
        F.max("reach").over(
            Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("position")
        ),
    )
    return coverage.filter(f"start + {min_words} > nvl(reach, 0)").drop(
        "position", "reach"
    )


def find_repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return ``spans``, ``n_covered`` and ``longest_repeat`` for each document that repeats part of an earlier one."""
    texts = select_keyed_texts(docs)
    length = col("end") - col("start")
    with Workspace(docs.sparkSession) as workspace:
        tiles = workspace.store(
            texts.mapInArrow(
                partial(_select_minimizer_tiles, min_words=min_words), WINDOWS_SCHEMA
            )
        )
        levels = [
            workspace.store(
                _find_shared_windows(tiles).dropDuplicates(
                    [*DOCUMENT_KEY_COLUMNS, "place"]
                )
            )
        ]
        while not levels[-1].isEmpty():
            levels.append(
                workspace.store(
                    _find_shared_windows(
                        _double_windows(levels[-1], 2 ** (len(levels) - 1))
                    )
                )
            )
        passages = reduce(DataFrame.unionByName, levels).filter(
            col("seen") & (length >= min_words)
        )

        unresolved_tiles = _find_shared_windows(
            workspace.store(_find_unresolved_tiles(levels[0], passages, min_words))
        )
        starts = workspace.store(
            unresolved_tiles.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                collect_list("start").alias("starts")
            )
        )
        unresolved_texts = texts.join(starts.hint("merge"), DOCUMENT_KEY_COLUMNS)
        windows = unresolved_texts.mapInArrow(
            partial(_candidate_windows, min_words=min_words), WINDOWS_SCHEMA
        )
        repeats = workspace.store(
            passages.unionByName(
                _find_shared_windows(workspace.store(windows)).filter("seen")
            ).drop("fingerprint")
        )

        longest = repeats.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.max(length).alias("longest_repeat")
        )
        return store(merge_spans(repeats).join(longest, DOCUMENT_KEY_COLUMNS))


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and are not normalized. Windows are matched on the original input by 64-bit
    fingerprint. Adds ``n_words`` (before removal), ``n_removed``, ``removed_spans`` and ``longest_repeat``: the word
    count of the longest window matched during doubling, a lower bound on the longest passage copied from one document.

    Texts are searched in full. Null, empty and short texts are left unchanged, as are repeats within one document.
    Rows that share an id are not deduplicated against each other, and duplicate rows get the same result. A row with
    a null id can't be ordered, so it is left unchanged and causes no removals from other rows.
    """
    return join_derived_columns(
        docs.withColumn("n_words", count_words("text")),
        find_repeated_spans(docs, min_words),
        document_key(),
        lambda result: {
            "text": remove_spans(col("text"), result["spans"]),
            "n_removed": coalesce(result["n_covered"], lit(0)),
            "removed_spans": spans_or_empty(result["spans"]),
            "longest_repeat": coalesce(result["longest_repeat"], lit(0)),
        },
    )
