"""Read records from CSV files of any size in parallel, with one task per file split.

Spark's built-in reader uses a single task per multiline file, because a task starting mid-file can't tell whether it
is inside a quoted field. This module parses each split for both cases, then resolves the actual starting state from
one summary row per split (Ge et al. 2019).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from brinelab.cluster import Workspace
from brinelab.operators.joins import GroupSummaryTable
from brinelab.operators.shaping import union_tables

# RFC 4180 fields. Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
FIELD_PATTERN = rf'{OPEN_FIELD_PATTERN}"|[^",]*+'
ENDS_IN_OPEN_FIELD_PATTERN = rf"\A(?:(?:{FIELD_PATTERN}),)*+{OPEN_FIELD_PATTERN}\z"
MAX_RECORD_BYTES = 16 << 20
SPLIT_KEYS = ["file", "split_start"]


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Return null for malformed quoting, which ``from_csv`` accepts."""
    terminated = concat(record, lit(","))
    return when(
        terminated.rlike(rf"\A(?:(?:{FIELD_PATTERN}),)++\z"),
        regexp_extract_all(terminated, lit(f"({FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("text"),
        lit(True).alias("is_whole"),
    )


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-line or per-split quote state transitions cumulatively over ``window``.

    ``from_closed`` and ``from_open`` indicate whether a quoted field is open after the row, for each starting state.
    A transition where both are equal resets the state; any other preserves or flips it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flips_df = transitions_df.withColumn(
        "flipped",
        count_if(expr("from_closed AND NOT from_open")).over(running_window) % 2 == 1,
    )
    base_state = last(
        expr("if(from_closed = from_open, from_open != flipped, NULL)"),
        ignorenulls=True,
    ).over(running_window)
    end_states = {
        "from_closed": expr("nvl(base, false) != flipped"),
        "from_open": expr("nvl(base, true) != flipped"),
    }
    return (
        flips_df.withColumn("base", base_state)
        .withColumns(end_states)
        .select(transitions_df.columns)
    )


def _number_records(lines_df: DataFrame) -> DataFrame:
    """Add each line's ``record`` number within its file, and an ``alone`` flag for single-line records."""
    split_window = Window.partitionBy(SPLIT_KEYS).orderBy("position")
    file_window = Window.partitionBy("file").orderBy("split_start")
    quote_prefixed = concat(lit('"'), "text")
    transitions = {
        "from_closed": col("text").rlike(ENDS_IN_OPEN_FIELD_PATTERN),
        "from_open": quote_prefixed.rlike(ENDS_IN_OPEN_FIELD_PATTERN),
    }
    line_states_df = _accumulate_quote_state(
        lines_df.withColumns(transitions), split_window
    )

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    splits_df = line_states_df.groupBy(SPLIT_KEYS).agg(
        *(max_by(name, "position").alias(name) for name in transitions),
        *(count_if(~col(name)).alias(f"ends_{name}") for name in transitions),
    )
    split_states_df = _accumulate_quote_state(splits_df, file_window).withColumn(
        "starts_open", lag("from_closed", 1, False).over(file_window)
    )
    n_record_ends = expr("if(starts_open, ends_from_open, ends_from_closed)")
    split_starts = GroupSummaryTable(
        split_states_df.select(
            *SPLIT_KEYS,
            "starts_open",
            sum_preceding(n_record_ends, file_window).alias("first_record"),
        ),
        SPLIT_KEYS,
    )

    resolved_df = split_starts.join_to(line_states_df).withColumn(
        "ends_open", expr("if(starts_open, from_open, from_closed)")
    )
    is_continuation = coalesce(lag("ends_open").over(split_window), "starts_open")
    record_number = col("first_record") + sum_preceding(
        expr("int(NOT ends_open)"), split_window
    )
    return resolved_df.select(
        *lines_df.columns,
        record_number.alias("record"),
        (~is_continuation & ~col("ends_open")).alias("alone"),
    )


def _join_lines(
    lines_df: DataFrame, workspace: Workspace, max_record_bytes: int
) -> DataFrame:
    numbered_df = workspace.store(_number_records(lines_df))
    record_keys = ["file", "record"]
    multiline_df = numbered_df.filter("NOT alone")
    sizes_df = multiline_df.groupBy(record_keys).agg(
        F.sum(octet_length("text") + 1).alias("n_bytes")
    )
    oversized_records = GroupSummaryTable(
        sizes_df.filter(col("n_bytes") > max_record_bytes), record_keys
    )
    sorted_lines = sort_array(
        collect_list(struct("split_start", "position", "text"))
    ).alias("parts")
    grouped_df = (
        oversized_records.join_to(multiline_df, "left_anti")
        .groupBy(record_keys)
        .agg(sorted_lines)
    )
    start_exprs = "parts[0].split_start AS split_start", "parts[0].position AS position"
    assembled_df = grouped_df.selectExpr(
        "file",
        *start_exprs,
        r"array_join(parts.text, '\n') AS text",
        "true AS is_whole",
    )
    fragments_df = oversized_records.join_to(multiline_df, "left_semi").withColumn(
        "is_whole", lit(False)
    )
    return union_tables(
        [numbered_df.filter("alone"), assembled_df, fragments_df]
    ).select(lines_df.columns)


def read_records(
    path: str,
    workspace: Workspace,
    multi_line: bool,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each record's ``text`` from UTF-8 files. ``file``, ``split_start`` and ``position`` give the source order.

    Records end in LF or CRLF, and empty lines are skipped. With ``multi_line``, line breaks in quoted fields are part
    of their record, which costs a second scan and one shuffle. An unterminated quote could then consume the rest of
    the file, so a record larger than ``max_record_bytes`` is returned as separate lines with ``is_whole`` set to false.
    """
    lines_df = _read_lines(workspace.spark, path)
    records_df = (
        _join_lines(lines_df, workspace, max_record_bytes) if multi_line else lines_df
    )
    without_trailing_cr = expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return records_df.filter(~col("text").isin("", "\r")).withColumn(
        "text", without_trailing_cr
    )
