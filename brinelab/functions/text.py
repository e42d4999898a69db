"""Expressions that extract, recode and format text."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    bround,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    map_from_arrays,
    nullifzero,
    regexp_extract,
    size,
    try_element_at,
    when,
)


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def regex_extract(text: Column, pattern: str) -> Column:
    """Extract the first capture group of the first match. Return null, not an empty string, if nothing matches."""
    return when(text.rlike(pattern), regexp_extract(text, pattern, 1))


def collapse_values(value: Column, categories: Iterable[str], label: str) -> Column:
    """Replace any value in ``categories`` with ``label``."""
    return when(value.isin(*categories), label).otherwise(value)


def recode(value: Column, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches using ``mapping``, leaving other values unchanged."""
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup, value), value)


def category_order(value: Column, order: Sequence[str]) -> Column:
    """Build a sort key that puts the listed values first, in the order given."""
    return nullifzero(array_position(lit(list(order)), value)).asc_nulls_last()


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Look up a name by the zero-based index in ``index_col``."""
    return get(lit(list(names)).cast("array<string>"), index_col)


def format_metric(value: Column, digits: int = 3, signed: bool = False) -> Column:
    """Format a number to exactly ``digits`` decimal places, rounding half to even."""
    pattern = f"%{'+' if signed else ''}.{digits}f"
    return when(value.isNotNull(), format_string(pattern, bround(value, digits)))


def format_mean_std(mean: Column, std: Column) -> Column:
    """Format a mean and standard deviation as '0.750 (±0.041)', or just the mean if ``std`` is null."""
    return concat_ws(
        " ", format_metric(mean), concat(lit("(±"), format_metric(std), lit(")"))
    )


def format_layer_widths(widths: Column) -> Column:
    """Format layer widths as a tuple: '(128, 64)', or '(48,)' for a single layer."""
    suffix = when(size(widths) == 1, ",)").otherwise(")")
    return concat(lit("("), array_join(widths.cast("array<string>"), ", "), suffix)
