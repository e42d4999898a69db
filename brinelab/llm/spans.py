"""Spark expressions for words and word spans. A span is the zero-based, half-open word range ``[start, end)``."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from brinelab.llm.frames import DOCUMENT_KEY_COLUMNS

# Separators are given as a regex character class without the brackets.
WHITE_SPACE = r"\x20\x09-\x0D"
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` reads it for each array element."""
    return transform(array(value), func)[0]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: Column | str, separators: str = WHITE_SPACE) -> Column:
    """Split a text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(f"[^{separators}]+"), 0)


def count_words(text: Column | str, separators: str = WHITE_SPACE) -> Column:
    """Count the words in a text, returning 0 for null."""
    return size(split_words(text, separators)).cast("bigint")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document into sorted ``spans``, with their word count ``n_covered``."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(doc_window))
    merged = numbered.groupBy(*DOCUMENT_KEY_COLUMNS, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        F.sum(col("end") - col("start")).alias("n_covered"),
    )


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, replacing null with an empty array."""
    return coalesce(spans, array().cast(SPANS_SCHEMA))


def remove_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words in sorted, disjoint ``spans`` from a text, along with their trailing separators."""

    def join_remaining_tokens(tokens: Column) -> Column:
        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], size(tokens)),
            lambda start, end: F.slice(tokens, start + 1, end - start),
        )
        return array_join(flatten(gaps), "")

    remaining = evaluate_once(
        regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0),
        join_remaining_tokens,
    )
    return when(
        size(spans) > 0, concat(regexp_extract(text, f"^[{separators}]*", 0), remaining)
    ).otherwise(text)
