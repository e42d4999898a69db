"""Import CSV files that have an unknown schema and may contain malformed records."""

from collections.abc import Mapping, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, posexplode, struct, transform, when

from brinelab.cluster import Workspace
from brinelab.functions.numeric import parse_decimal
from brinelab.functions.text import empty_to_null
from brinelab.operators.joins import GroupSummaryTable
from brinelab.sources.files import Outputs
from brinelab.sources.records import (
    MAX_RECORD_BYTES,
    read_records,
    split_fields,
    unquote,
)
from brinelab.sources.tables import literal_table

# Column kinds and their Spark types, ordered from narrowest to widest.
SPARK_TYPE_BY_KIND = {"integer": "bigint", "decimal": "double", "text": "string"}
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"


def _infer_kind_index(value: Column) -> Column:
    """Return the index in ``SPARK_TYPE_BY_KIND`` of the narrowest kind that fits the value, or null for null input."""
    is_integer = value.rlike(INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return (
        when(is_integer, 0)
        .when(parse_decimal(value).isNotNull(), 1)
        .when(value.isNotNull(), 2)
    )


def _deduplicate_column_names(header: Sequence[str | None]) -> list[str]:
    """Return unique column names, using numeric suffixes for missing names and case-insensitive duplicates."""
    names = {}
    for position, raw_name in enumerate(header, 1):
        name = raw_name or f"column_{position}"
        suffixes = count(2)
        while name.lower() in names:
            name = f"{raw_name or 'column'}_{next(suffixes)}"
        names[name.lower()] = name
    return list(names.values())


class CsvScan:
    """One or more CSV files with the same header, parsed once into a workspace. See ``read_records`` for the options.

    Values are preserved, including surrounding whitespace. Empty fields become null, whether quoted or not. A record
    is malformed if it has invalid quoting or its field count differs from the header's.
    """

    def __init__(
        self,
        path: str,
        workspace: Workspace,
        multi_line: bool = False,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        records = read_records(str(path), workspace, multi_line, max_record_bytes)
        parsed = records.withColumn(
            "fields", when(col("is_whole"), split_fields(col("text")))
        )
        # Fields retain their quotes, so the raw text can be reconstructed. Store it only when parsing fails.
        parsed = workspace.store(
            parsed.withColumn("text", expr("if(fields IS NULL, text, NULL)"))
        )

        first_record = F.min(struct("split_start", "position", "fields")).alias(
            "header"
        )
        headers = GroupSummaryTable(
            parsed.filter("split_start = 0").groupBy("file").agg(first_record), ["file"]
        )
        distinct_headers = (
            headers.df.select(transform("header.fields", unquote)).distinct().take(2)
        )
        if len(distinct_headers) != 1 or distinct_headers[0][0] is None:
            raise ValueError(
                f"The files at {path} must begin with one and the same readable header."
            )
        self.columns = _deduplicate_column_names(distinct_headers[0][0])

        data_rows = headers.join_to(parsed, "left").filter(
            "split_start > 0 OR position != header.position"
        )
        self._judged = data_rows.withColumn(
            "reason",
            expr(f"""CASE
                WHEN NOT is_whole THEN 'unclosed_quote'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) < {len(self.columns)} THEN 'too_few_fields'
                WHEN size(fields) > {len(self.columns)} THEN 'too_many_fields' END"""),
        )

    def infer_kinds(self) -> dict[str, str]:
        """Infer the narrowest kind that fits each column's accepted values, or 'text' if they are all null."""
        cells = self._judged.filter("reason IS NULL").select(
            posexplode("fields").alias("number", "field")
        )
        values = cells.select(
            "number", empty_to_null(unquote(col("field"))).alias("value")
        )
        max_kind_index = F.max(_infer_kind_index(col("value"))).alias("kind")
        kind_indices = dict(
            values.groupBy("number").agg(max_kind_index).dropna().collect()
        )
        return {
            name: list(SPARK_TYPE_BY_KIND)[kind_indices.get(index, -1)]
            for index, name in enumerate(self.columns)
        }

    def accepted(
        self, kinds: Mapping[str, str] | None = None, in_order: bool = False
    ) -> DataFrame:
        """Return valid records cast to ``kinds`` (default: text). ``in_order`` adds a sort to preserve file order."""
        valid = self._judged.filter("reason IS NULL")
        records = (
            valid.orderBy("file", "split_start", "position") if in_order else valid
        )
        values = (
            empty_to_null(unquote(get("fields", index)))
            for index in range(len(self.columns))
        )
        typed = (
            value.cast(SPARK_TYPE_BY_KIND[(kinds or {}).get(name, "text")])
            for name, value in zip(self.columns, values)
        )
        return records.select(*typed).toDF(*self.columns)

    def quarantined(self) -> DataFrame:
        """Return malformed records with their ``file``, ``split_start`` byte offset, ``reason`` and raw ``text``."""
        malformed = self._judged.filter("reason IS NOT NULL")
        return malformed.selectExpr(
            "file",
            "split_start",
            "reason",
            "nvl(text, array_join(fields, ',')) AS text",
        )

    def counts(self) -> DataFrame:
        """Return ``n_accepted`` and ``n_quarantined`` for each ``file`` that has data rows."""
        aggregates = expr("count_if(reason IS NULL) AS n_accepted"), expr(
            "count(reason) AS n_quarantined"
        )
        return self._judged.groupBy("file").agg(*aggregates)


class ImportedCsv(NamedTuple):
    """The output tables and column kinds of a CSV import."""

    table: DataFrame
    quarantine: DataFrame
    kinds: dict[str, str]


def import_csv(
    path: str,
    out: Outputs,
    name: str,
    multi_line: bool = False,
    infer_types: bool = True,
) -> ImportedCsv:
    """Import CSV files into the typed table ``name``, writing malformed records to ``<name>_quarantine``.

    Also writes the reports ``<name>_columns`` (column kinds) and ``<name>_counts``. Set ``multi_line`` if quoted fields
    may contain line breaks. Disable ``infer_types`` to read all columns as text and preserve leading zeros, as in 007.
    """
    with Workspace(out.spark) as workspace:
        scan = CsvScan(path, workspace, multi_line)
        kinds = (
            scan.infer_kinds() if infer_types else dict.fromkeys(scan.columns, "text")
        )
        columns = literal_table(
            out.spark,
            zip(count(1), kinds, kinds.values()),
            "place int, name string, kind string",
        )
        out.report(f"{name}_columns", columns, "place")
        out.report(f"{name}_counts", scan.counts(), "file")
        quarantine = out.table(f"{name}_quarantine", scan.quarantined())
        return ImportedCsv(out.table(name, scan.accepted(kinds)), quarantine, kinds)
