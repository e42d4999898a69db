"""Parse uploaded CSV files that arrive as one row per line, each file with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    expr,
    get,
    nullifzero,
    transform,
    trim,
    when,
)

from brinelab.functions.numeric import parse_decimal
from brinelab.functions.text import empty_to_null
from brinelab.operators.joins import join_summary
from brinelab.sources.records import split_fields, unquote

# Accepted header names for the structure and measured solubility columns.
SMILES_HEADERS = ("SMILES",)
SOLUBILITY_HEADERS = ("Solubility", "measured log(solubility:mol/L)")


def _find_column_index(header_names: Column, accepted_names: tuple[str, ...]) -> Column:
    """Return the 0-based index of the first header that matches ``accepted_names``, or null if none does."""
    matches = transform(
        header_names, lambda name: trim(unquote(name)).isin(*accepted_names)
    )
    return (nullifzero(array_position(matches, True)) - 1).cast("int")


def parse_upload_headers(lines_df: DataFrame) -> DataFrame:
    """For each file with a header line, return its field count, the required columns' indices and whether both exist."""
    headers_df = (
        lines_df.filter("line_no = 1").select("file_id", "line_text").distinct()
    )
    header_names = col("names")
    return (
        headers_df.withColumn("names", split_fields(col("line_text")))
        .select(
            "file_id",
            array_size(header_names).alias("n_fields"),
            _find_column_index(header_names, SMILES_HEADERS).alias("smiles_at"),
            _find_column_index(header_names, SOLUBILITY_HEADERS).alias("log_s_at"),
        )
        .withColumn("usable", expr("smiles_at IS NOT NULL AND log_s_at IS NOT NULL"))
    )


def parse_uploads(lines_df: DataFrame) -> DataFrame:
    """Parse each data line using its file's header, returning ``status``, ``smiles``, ``log_s`` and the raw text.

    The status is 'bad_header', 'malformed', 'bad_number' or 'ok'; only 'ok' lines have parsed values.
    Lines delivered more than once are deduplicated.
    """
    records_df = (
        lines_df.filter("line_no > 1 AND line_text != ''")
        .select("file_id", "line_no", "line_text")
        .distinct()
    )
    with_headers_df = join_summary(
        records_df, parse_upload_headers(lines_df), ["file_id"], "left"
    )
    fields_df = with_headers_df.withColumn("fields", split_fields(col("line_text")))
    parsed_df = fields_df.withColumns(
        {
            "structure": unquote(get("fields", "smiles_at")),
            "number": trim(unquote(get("fields", "log_s_at"))),
        }
    ).withColumn("value", parse_decimal(col("number")))
    status = expr("""CASE
        WHEN usable IS NOT TRUE THEN 'bad_header'
        WHEN array_size(fields) IS DISTINCT FROM n_fields THEN 'malformed'
        WHEN number != '' AND value IS NULL THEN 'bad_number'
        ELSE 'ok' END""")
    is_valid = col("status") == "ok"
    return parsed_df.withColumn("status", status).select(
        "file_id",
        "line_no",
        "status",
        when(is_valid, empty_to_null(col("structure"))).alias("smiles"),
        when(is_valid, col("value")).alias("log_s"),
        "line_text",
    )
