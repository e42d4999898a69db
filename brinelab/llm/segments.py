"""Candidate generation for an edit-distance join by segment partitioning (Li et al. 2011, "Pass-Join").

If a text is split into ``max_edits + 1`` segments, at least one is unchanged after ``max_edits`` edits. Each text is
indexed by its length and segments, and probes the indexes for its own and slightly shorter lengths with the few
substrings that could match such a segment. Texts that collide on an index entry form a bucket.

Templated lines skew a few buckets. Removing the shared segment from two similar texts preserves their distance, so a
skewed bucket can be joined again on its members' remaining text without losing any matching pair.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    posexplode,
    reverse,
    split,
    xxhash64,
    zip_with,
)

from brinelab.cluster import Workspace
from brinelab.llm.frames import aggregate_by_key
from brinelab.operators.shaping import union_tables

# Buckets with more than CROWD members are split if at most MAX_SPLIT_COST_RATIO of their comparison cost remains.
CROWD = 512
MAX_SPLIT_COST_RATIO = 0.75


class Probe(NamedTuple):
    """A substring that may match a ``segment`` of a text of ``length``. String fields are SQL over this text's length."""

    segment: int
    length: str
    start: str
    size: str


def _build_probes(max_edits: int) -> list[Probe]:
    """Return probes for a text's own segments, then for other substrings that may match a text of at most its length.

    Some unchanged segment has no more edits than segments before it, and likewise after it, which bounds its shift.
    """

    def build_probe(length_diff: int, segment: int, shift: int) -> Probe:
        length = f"(length - {length_diff})"
        start, end = (
            f"int({length} * {bound}L DIV {max_edits + 1})"
            for bound in (segment, segment + 1)
        )
        return Probe(segment, length, f"({start} + {shift})", f"({end} - {start})")

    extra_probes = [
        build_probe(length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment and (length_diff or shift)
    ]
    return [
        *(build_probe(0, segment, 0) for segment in range(max_edits + 1)),
        *extra_probes,
    ]


def with_index_entries(texts: DataFrame, max_edits: int) -> DataFrame:
    """Add the ``length`` of ``rest`` and the index ``entries`` it probes within its ``scope``."""
    format_entry = "xxhash64(scope, {0.length}, {0.segment}, substring(rest, {0.start} + 1, {0.size}))".format
    entries = array(*(expr(format_entry(probe)) for probe in _build_probes(max_edits)))
    return texts.withColumn("length", F.length("rest")).withColumn("entries", entries)


def find_bucket_collisions(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each colliding ``node`` with its ``bucket`` and matching ``probe``. ``settled`` nodes are not indexed."""
    indexed = texts.filter("NOT settled").select(
        "node", explode(F.slice("entries", 1, max_edits + 1)).alias("bucket")
    )
    index = aggregate_by_key(indexed, "bucket", first_node=F.min("node"))
    probes = texts.select("node", posexplode("entries").alias("probe", "bucket"))
    matches = probes.join(index.hint("merge"), "bucket").filter(
        f"node != first_node OR probe > {max_edits}"
    )
    segments = ", ".join(str(probe.segment) for probe in _build_probes(max_edits))
    unpivot_expr = (
        f"stack(2, node, probe, first_node, array({segments})[probe]) AS (node, probe)"
    )
    return matches.selectExpr("bucket", unpivot_expr).distinct()


def get_bucket_members(
    collisions: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Join collisions to their texts, remove the shared segment from ``rest`` and mark probe-only rows ``settled``."""
    spans = array(
        *(
            expr(f"struct({probe.start} AS start, {probe.size} AS size)")
            for probe in _build_probes(max_edits)
        )
    )
    members = collisions.join(texts.hint("merge"), "node").withColumn(
        "length", F.length("rest")
    )
    updated_columns = {
        "rest": expr(
            "left(rest, span.start) || substring(rest, span.start + span.size + 1)"
        ),
        "settled": expr(f"settled OR probe > {max_edits}"),
    }
    return (
        members.withColumn("span", spans[col("probe")])
        .withColumns(updated_columns)
        .select("bucket", *texts.columns)
    )


def _common_prefix_length(min_col: str, max_col: str) -> Column:
    """Return the common prefix length of all texts that sort between two bounds, or null if the bounds are equal."""
    char_matches = zip_with(
        split(min_col, ""),
        split(max_col, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return (nullifzero(array_position(char_matches, False)) - 1).cast("int")


def _compute_bucket_stats(members: DataFrame, max_edits: int) -> DataFrame:
    """Return each bucket's ``size``, common prefix and suffix lengths (``front``, ``back``) and cost (``work``)."""
    rest = col("rest")
    reversed_rest = reverse("rest")
    bound_aggs = {
        "first": F.min(rest),
        "last": F.max(rest),
        "low_end": F.min(reversed_rest),
        "high_end": F.max(reversed_rest),
    }
    size_aggs = {
        "scope": F.max("scope"),
        "size": count("*"),
        "shortest": F.min(F.length(rest)),
    }
    # Trimming must leave at least one character per segment.
    max_trim = greatest(col("shortest") - max_edits - 1, lit(0))
    return (
        aggregate_by_key(members, "bucket", **size_aggs, **bound_aggs)
        .withColumn("front", least(_common_prefix_length("first", "last"), max_trim))
        .withColumn(
            "back",
            least(
                _common_prefix_length("low_end", "high_end"), max_trim - col("front")
            ),
        )
        .select(
            "bucket",
            *size_aggs,
            "front",
            "back",
            expr("pow(size, 2) * (shortest - front - back) AS work"),
        )
    )


def split_skewed_buckets(
    members: DataFrame, workspace: Workspace, max_edits: int
) -> DataFrame:
    """Repeatedly split oversized buckets from ``get_bucket_members`` wherever that reduces the comparison cost."""
    finished, stats = [], _compute_bucket_stats(members, max_edits)
    while not (
        skewed := workspace.store(
            stats.filter(f"size > {CROWD} AND shortest > {max_edits}")
        )
    ).isEmpty():
        updated_columns = {
            "scope": col("bucket"),
            "node": xxhash64("bucket", "node", "rest", "settled"),
            "rest": expr("substring(rest, front + 1, length(rest) - front - back)"),
        }
        skewed_members = members.join(
            skewed.select("bucket", "front", "back").hint("merge"), "bucket"
        )
        texts = workspace.store(
            skewed_members.withColumns(updated_columns)
            .drop("bucket", "front", "back")
            .distinct()
        )
        sub_buckets = workspace.store(
            get_bucket_members(
                find_bucket_collisions(with_index_entries(texts, max_edits), max_edits),
                texts,
                max_edits,
            )
        )
        stats = workspace.store(_compute_bucket_stats(sub_buckets, max_edits))
        split_costs = (
            stats.groupBy(col("scope").alias("bucket"))
            .agg(F.sum("work").alias("work_left"))
            .hint("merge")
        )
        to_split = skewed.join(split_costs, "bucket", "left").filter(
            f"nvl(work_left, 0) <= {MAX_SPLIT_COST_RATIO} * work"
        )
        to_split = workspace.store(to_split.select("bucket")).hint("merge")
        finished.append(members.join(to_split, "bucket", "left_anti"))
        members, stats = (
            df.join(to_split.toDF("scope"), "scope", "left_semi")
            for df in (sub_buckets, stats)
        )
    return union_tables([*finished, members])
