"""Benchmark decontamination: find test passages in training documents, with built-in Spark functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    struct,
    xxhash64,
)

from brinelab.cluster import Workspace, store
from brinelab.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    named,
    unused_column_prefix,
    join_derived_columns,
)
from brinelab.llm.spans import (
    ascii_lower,
    count_words,
    remove_spans,
    merge_spans,
    spans_or_empty,
    split_words,
)

# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
BROADCAST_BYTES = 256 << 20
ROW_OVERHEAD_BYTES = 64


def _normalised_words() -> Column:
    return split_words(ascii_lower("text"), SEPARATORS).alias("words")


def _contamination_key() -> dict[str, Column]:
    """Return the document join key. A text hash can replace a null id because hits don't depend on document order."""
    return document_key() | {
        "doc_id": coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    }


def build_benchmark_windows(benchmark: DataFrame, window_size: int = 10) -> DataFrame:
    """Return distinct benchmark n-grams with their ``phrase``, ``length`` in words, ``fingerprint`` and ``item_ids``."""
    items = benchmark.select("item_id", _normalised_words()).filter("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS start",
    )
    windows = starts.groupBy(
        F.slice("words", col("start"), window_size).alias("phrase")
    )
    return windows.agg(collect_set("item_id").alias("item_ids")).withColumns(
        {"length": size("phrase"), "fingerprint": xxhash64("phrase")}
    )


def find_benchmark_hits(
    docs: DataFrame, windows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the document key, span and ``item_ids`` for each match of a window from ``build_benchmark_windows``."""
    row_bytes = octet_length(array_join("phrase", "")) + 16 * (
        col("length") + size("item_ids")
    )
    lengths, n_bytes = windows.agg(
        collect_set("length"), F.sum(row_bytes + ROW_OVERHEAD_BYTES)
    ).first()
    doc_words = docs.select(*named(_contamination_key()), _normalised_words())
    # posexplode_outer stops the optimizer from adding a non-empty filter that would split each text a second time.
    positions = doc_words.select("*", posexplode_outer("words").alias("start", "word"))
    spans = positions.withColumn("span_length", explode(lit(lengths or [1])))
    spans = spans.withColumn("end", expr("start + span_length")).filter(
        col("end") <= size("words")
    )
    span_words = F.slice("words", col("start") + 1, col("end") - col("start"))
    hashed = spans.withColumn("fingerprint", xxhash64(span_words))
    if (n_bytes or 0) <= broadcast_bytes:
        candidates = hashed.join(broadcast(windows), "fingerprint")
    else:
        # Shuffle the hashes without the word arrays, then join the words back to the candidates once per document.
        hash_matches = (
            hashed.drop("words")
            .join(windows.hint("merge"), "fingerprint")
            .groupBy(*DOCUMENT_KEY_COLUMNS)
        )
        doc_matches = hash_matches.agg(
            collect_set(struct("start", "end", "phrase", "item_ids")).alias("found")
        )
        candidates = doc_words.join(doc_matches, DOCUMENT_KEY_COLUMNS).select(
            "*", inline("found")
        )
    # Written as a plain equality, the check would become a second join key and be computed for every window.
    verified = candidates.filter(array_contains(array("phrase"), span_words))
    return verified.select(*DOCUMENT_KEY_COLUMNS, "start", "end", "item_ids")


def _summarize_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int, broadcast_bytes: int
) -> DataFrame:
    with Workspace(docs.sparkSession) as workspace:
        hits = workspace.store(
            find_benchmark_hits(
                docs,
                workspace.store(build_benchmark_windows(benchmark, window_size)),
                broadcast_bytes,
            )
        )
        by_document = hits.select(
            *DOCUMENT_KEY_COLUMNS, explode_outer("item_ids").alias("item_id")
        ).groupBy(*DOCUMENT_KEY_COLUMNS)
        matched_items = by_document.agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        return store(merge_spans(hits).join(matched_items, DOCUMENT_KEY_COLUMNS))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (the number of words covered by benchmark windows), ``hit_spans`` and ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_size``
    consecutive words of a benchmark item (``item_id``, ``text``), or the whole item if it is shorter. The windows are
    broadcast if their estimated size is at most ``broadcast_bytes``; otherwise a sort-merge join is used. Every hash
    match is verified against the actual words.

    Texts of any length are scanned in full, and null or empty texts in either input have no words. An item with a null
    id produces hits but is omitted from ``item_ids``, and duplicate items are listed once. Duplicate documents and
    documents with a null id are checked like any other.
    """
    hit_summary = _summarize_hits(docs, benchmark, window_size, broadcast_bytes)
    empty_item_ids = array().cast(hit_summary.schema["item_ids"].dataType)
    return join_derived_columns(
        docs.withColumn("n_words", count_words("text", SEPARATORS)),
        hit_summary,
        _contamination_key(),
        lambda hits: {
            "n_hit": coalesce(hits["n_covered"], lit(0)),
            "hit_spans": spans_or_empty(hits["spans"]),
            "item_ids": coalesce(hits["item_ids"], empty_item_ids),
        },
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_size: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the ``"documents"`` in which ``mark_contamination`` finds hits, or only the matching ``"spans"``."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    hit_summary = _summarize_hits(docs, benchmark, window_size, broadcast_bytes)
    if remove == "spans":
        return join_derived_columns(
            docs,
            hit_summary,
            _contamination_key(),
            lambda hits: {"text": remove_spans(col("text"), hits["spans"], SEPARATORS)},
        )
    is_clean_col = unused_column_prefix(docs, "_clean")
    return (
        join_derived_columns(
            docs,
            hit_summary,
            _contamination_key(),
            lambda hits: {is_clean_col: hits.isNull()},
        )
        .filter(is_clean_col)
        .drop(is_clean_col)
    )
