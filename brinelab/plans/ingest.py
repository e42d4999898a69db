"""CSV import and export of measurements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from brinelab.cluster import Workspace, checkpoint
from brinelab.operators.missing import missing_to_null
from brinelab.operators.shaping import normalize_headers
from brinelab.sources.csv_import import CsvScan
from brinelab.sources.files import Outputs, read_csv
from brinelab.sources.tables import SCHEMAS, read_table
from brinelab.sources.uploads import parse_uploads

SOLUBILITY_EXPORT_HEADER = "measured log(solubility:mol/L)"


def import_table(
    spark: SparkSession,
    csv_path: str,
    data_dir: str,
    name: str,
    headers: Mapping[str, str],
) -> None:
    """Import CSV files with header rows into ``data_dir`` as the input table ``name``. Fails if the table exists.

    Header matching ignores case and surrounding whitespace; ``headers`` maps other header names to table columns.
    Missing columns and unparseable values become null, except that missing ID columns are generated. Files of any
    size are read in parallel, and malformed records are written to ``<name>_quarantine`` in the same directory.
    """
    column_mapping = {
        header.strip().lower(): column for header, column in headers.items()
    }
    with Workspace(spark) as workspace:
        scan = CsvScan(csv_path, workspace, multi_line=True)
        valid_df = normalize_headers(scan.accepted(in_order=True)).withColumnsRenamed(
            column_mapping
        )
        columns = []
        for field in StructType.fromDDL(SCHEMAS[name]):
            default_value = (
                monotonically_increasing_id()
                if field.name.endswith("_id")
                else lit(None)
            )
            value = col(field.name) if field.name in valid_df.columns else default_value
            columns.append(value.try_cast(field.dataType).alias(field.name))
        valid_df.select(*columns).write.parquet(f"{data_dir}/{name}.parquet")
        Outputs(spark, data_dir).table(f"{name}_quarantine", scan.quarantined())


def compound_csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded CSV lines by header name and return them with a parse status.

    Writes valid lines to ``measurements`` and the rest, with their raw text, to ``quarantine``.
    """
    outputs = Outputs(spark, out_dir)
    parsed_df = checkpoint(parse_uploads(read_table(spark, data_dir, "upload_lines")))
    outputs.table(
        "measurements", parsed_df.filter("status = 'ok'").drop("status", "line_text")
    )
    outputs.table(
        "quarantine", parsed_df.filter("status != 'ok'").drop("smiles", "log_s")
    )
    return parsed_df.drop("line_text")


def csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export ``wide_compounds`` as ``wide_compounds_csv`` and read it back, to show that the round trip is lossless."""
    outputs = Outputs(spark, out_dir)
    export_df = missing_to_null(read_table(spark, data_dir, "wide_compounds"))
    export_df = export_df.withColumnRenamed("solubility", SOLUBILITY_EXPORT_HEADER)
    outputs.csv("wide_compounds_csv", export_df)
    restored_df = read_csv(spark, outputs.path("wide_compounds_csv"), export_df.schema)
    return restored_df.withColumnRenamed(SOLUBILITY_EXPORT_HEADER, "solubility")
