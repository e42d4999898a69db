"""Parse small result files from earlier studies, stored as one ``csv_text`` row per file.

These files don't use quoting. Empty lines are skipped, fields are trimmed of spaces, header names are
case-insensitive, and empty, missing or non-numeric values become null.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    get,
    posexplode,
    split,
    transform,
    translate,
    trim,
)

from brinelab.functions.numeric import parse_decimal
from brinelab.functions.text import empty_to_null
from brinelab.operators.ranking import max_row_per_group


def parse_report_lines(
    reports_df: DataFrame, label_col: str, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per data line, with its 1-based ``entry``, the string ``label_col`` and the ``numeric_cols``."""
    lines = array_remove(split("csv_text", r"\r?\n"), "")
    header = split(translate(get("lines", 0), ascii_uppercase, ascii_lowercase), ",")
    records_df = (
        reports_df.select("file_id", "study_id", lines.alias("lines"))
        .withColumn("header", transform(header, lambda name: trim(name)))
        .select(
            "file_id", "study_id", "header", posexplode("lines").alias("entry", "line")
        )
        .filter("entry > 0")
        .withColumn("fields", split("line", ","))
    )

    def get_field(name: str) -> Column:
        return trim(
            get("fields", (array_position("header", name) - 1).cast("int"))
        ).alias(name)

    id_cols = ("file_id", "entry", "study_id")
    raw_fields_df = records_df.select(
        *id_cols, *map(get_field, (label_col, *numeric_cols))
    )
    numeric_values = (parse_decimal(col(name)).alias(name) for name in numeric_cols)
    return raw_fields_df.select(
        *id_cols, empty_to_null(col(label_col)).alias(label_col), *numeric_values
    )


def get_latest_importances(
    reports_df: DataFrame, kind: str, numeric_cols: Sequence[str]
) -> DataFrame:
    """Return the last entry for each ``descriptor`` in each study's latest file of the given ``kind``."""
    latest_df = max_row_per_group(
        reports_df.filter(col("kind") == kind), ["study_id"], ["file_id"]
    )
    lines_df = parse_report_lines(latest_df, "descriptor", numeric_cols).filter(
        "descriptor IS NOT NULL"
    )
    return max_row_per_group(lines_df, ["study_id", "descriptor"], ["entry"]).select(
        "study_id", "descriptor", *numeric_cols
    )
