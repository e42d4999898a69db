"""Licence detection: match notices and licence files to templates by TF-IDF cosine similarity, with folder inheritance.

Templates are sent to every task, so texts are matched map-side and only the match results are shuffled.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from brinelab.cluster import Workspace, store
from brinelab.llm.batches import sliced_udf
from brinelab.llm.frames import named, unused_column_prefix, join_derived_columns
from brinelab.llm.license_matching import MENTION, NOTICE, TemplateIndex
from brinelab.llm.license_templates import TEMPLATES

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?\z"
)
UNKNOWN = "unknown"
MATCH_SCHEMA = "struct<standing: int, evidence: double, license: string, is_passage: boolean, similarity: double>"


def _match_license_text(templates: Sequence[tuple], threshold: float) -> Column:
    """Return the best template match for each row's ``text``, or null if there is none."""
    index = TemplateIndex(templates)
    arrow_type = to_arrow_type(DataType.fromDDL(MATCH_SCHEMA))

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [index.strongest(text or "", threshold) for text in texts.to_pylist()],
            arrow_type,
        )

    return sliced_udf(match_batch, MATCH_SCHEMA)("text")


def _folder_segments() -> Column:
    """Split ``path`` into an array of folder names, excluding the file name."""
    parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    return F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))


def _best_match_agg() -> Column:
    return F.max(struct("standing", "evidence", "license", "similarity", "path")).alias(
        "best"
    )


def _declared_license(match: Column) -> Column:
    """Return a file's declared licence. Licence files with no match, or only a mention, default to "unknown"."""
    is_unknown = col("path").rlike(LICENSE_FILE_PATTERN) & (
        match.isNull() | (match["standing"] == MENTION)
    )
    return when(
        is_unknown,
        struct(*map(lit, (MENTION, 0, UNKNOWN, False, None))).cast(MATCH_SCHEMA),
    ).otherwise(match)


def _resolve_inherited_licenses(
    files: DataFrame, declared_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """For each ``folder`` containing files, return the match of the nearest licence file in it or an ancestor."""
    license_files_df = declared_df.where(col("path").rlike(LICENSE_FILE_PATTERN))
    licenses_df = workspace.store(
        license_files_df.groupBy(_folder_segments().alias("ancestor")).agg(
            _best_match_agg()
        )
    )
    folders_df = (
        files.where("path IS NOT NULL")
        .select(_folder_segments().alias("folder"))
        .distinct()
    )
    depths_df = folders_df.withColumn(
        "depth", explode(sequence(lit(0), size("folder")))
    )
    matches_df = depths_df.withColumn(
        "ancestor", F.slice("folder", 1, col("depth"))
    ).join(licenses_df, "ancestor")
    return (
        matches_df.groupBy("folder")
        .agg(max_by("best", "depth").alias("best"))
        .select("folder", "best.*")
    )


def scan_licenses(
    files: DataFrame, templates: Sequence[tuple] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add ``license``, ``similarity``, ``origin`` and ``license_path`` to a DataFrame with ``path`` and ``text``.

    ``templates`` are tuples of ``LicenseTemplate`` fields. Each is compared with every sentence, paragraph and comment
    block, the full text, and every sliding window of its own length, so surrounding text doesn't mask a notice. A match
    requires a cosine similarity of at least ``threshold`` and three of the template's terms (all, if it has fewer).
    Clauses that negate a licence are ignored. Matches of the same type rank by evidence, then by highest licence id.

    A file's licence is resolved in this order of precedence:

    - a notice in the file itself (origin "own");
    - the nearest licence file (LICENSE, COPYING, etc.) in its folder or an ancestor ("inherited"). A licence file that
      matches no template still overrides those higher up, and resolves to "unknown";
    - a standalone reservation of rights ("own");
    - a licence that is only named in its header ("mention").

    Otherwise the origin is "none" and the other columns are null. Paths use ``/`` and should begin with the repository
    name.

    Texts are scanned in full, regardless of length. A null or empty text declares no licence but can inherit one. A row
    with a null path cannot inherit. Duplicate rows get the same result, and rows that share a path are each matched on
    their own text.
    """
    file_key = {"path_hash": xxhash64("path"), "text_hash": xxhash64("text")}
    with Workspace(files.sparkSession) as workspace:
        scanned_df = files.select(
            *named(file_key),
            "path",
            _match_license_text(templates, threshold).alias("own")
        )
        classified_df = scanned_df.withColumn("own", _declared_license(col("own")))
        matches_df = classified_df.where("own IS NOT NULL").select(
            *file_key, "path", "own.*"
        )
        best_matches_df = matches_df.groupBy(*file_key).agg(_best_match_agg())
        declared_df = store(best_matches_df.select(*file_key, "best.*"))
        inherited_df = store(_resolve_inherited_licenses(files, declared_df, workspace))

    def resolve_license(inherited: Column) -> dict[str, Column]:
        declared = col(match_col)
        inherits = (
            inherited.isNotNull()
            & ~declared["standing"].eqNullSafe(NOTICE)
            & ~declared.eqNullSafe(inherited)
        )
        resolved = when(inherits, inherited).otherwise(declared)
        is_mention = (declared["standing"] == MENTION) & (
            declared["license"] != UNKNOWN
        )
        origin = (
            when(inherits, "inherited")
            .when(is_mention, "mention")
            .when(declared.isNotNull(), "own")
        )
        return {
            "license": resolved["license"],
            "similarity": resolved["similarity"],
            "origin": origin.otherwise("none"),
            "license_path": resolved["path"],
        }

    match_col = unused_column_prefix(files, "_own")
    joined_df = join_derived_columns(
        files, declared_df, file_key, lambda match: {match_col: match}
    )
    return join_derived_columns(
        joined_df, inherited_df, {"folder": _folder_segments()}, resolve_license
    ).drop(match_col)
