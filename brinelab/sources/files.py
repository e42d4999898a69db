"""CSV and JSON readers, and versioned storage for job outputs."""

import json
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64
from pyspark.sql.types import StructType

from brinelab.cluster import create_marker, glob, new_temp_path
from brinelab.functions.numeric import quoted
from brinelab.sources.tables import literal_table
from brinelab.sources.versions import current_version, next_version

# RFC 4180 quoting. Preserves leading and trailing whitespace and microsecond precision.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}
# Multiline CSV files aren't splittable, so cap the size of each file.
CSV_ROWS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read well-formed CSV files with headers, one task per file. For large or malformed files, see ``csv_import``.

    Empty fields become null. Without a schema, types are inferred if ``infer_types`` is set and are strings otherwise.
    """
    reader = spark.read.options(**CSV_DIALECT, multiLine=True, mode="FAILFAST")
    if schema is None:
        return reader.csv(path, inferSchema=infer_types)
    return reader.csv(path, schema=schema, enforceSchema=False)


def read_parameters(spark: SparkSession, path: str) -> dict:
    """Read the current version of a single JSON object of parameters, which may span multiple lines."""
    current_path = current_version(spark, str(path).rstrip("/"))
    return (
        spark.read.json(current_path, multiLine=True, mode="FAILFAST").first().asDict()
    )


def compute_fingerprint(*inputs) -> str:
    """Return a short hash of the inputs: DataFrames by schema and rows (ignoring row order), settings by value."""

    def compute_signature(df: DataFrame) -> tuple:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
        row_hash = xxhash64("*", *map(isnull, renamed_df.columns)).cast(
            "decimal(28, 0)"
        )
        return df.dtypes, tuple(renamed_df.select(count("*"), F.sum(row_hash)).first())

    signatures = [
        compute_signature(value) if isinstance(value, DataFrame) else value
        for value in inputs
    ]
    return sha256(repr(signatures).encode()).hexdigest()[:20]


class Outputs:
    """The named outputs of a job, each stored in a subfolder of ``folder``.

    Rewriting an output creates a new version (``<name>.v2`` and so on); nothing is ever deleted.
    If ``folder`` is omitted, a new one is used under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_temp_path(spark, "outputs")
        )

    def path(self, name: str) -> str:
        """Return the path to the current version of the output ``name``."""
        return current_version(self.spark, f"{self.folder}/{name}")

    def _new_path(self, name: str) -> str:
        return next_version(self.spark, f"{self.folder}/{name}")

    def finished(self, name: str) -> bool:
        """Return whether the output has a ``_SUCCESS`` marker and at least one data file or partition."""
        return all(
            glob(self.spark, f"{self.path(name)}/{pattern}")
            for pattern in ("_SUCCESS", "[!_.]*")
        )

    def stage(
        self,
        name: str,
        fingerprint: str,
        build_df: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the table ``name``, writing ``build_df()`` unless it is already complete with the same fingerprint.

        Use ``compute_fingerprint`` to derive ``fingerprint`` from the table's inputs.
        """
        marker = f"_RECIPE-{fingerprint}"
        if self.finished(name) and glob(self.spark, f"{self.path(name)}/{marker}"):
            return self.read(name)
        df = self.table(name, build_df(), partition_by)
        create_marker(self.spark, f"{self.path(name)}/{marker}")
        return df

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a previously written table. If a schema is given, a missing table yields an empty DataFrame."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        if glob(self.spark, self.path(name)):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return literal_table(self.spark, [], schema)

    def read_parts(self, name: str, schema: str) -> DataFrame:
        """Read the committed tables under ``name`` as one DataFrame. Each must have only one committed version."""
        paths = [
            marker.removesuffix("/_SUCCESS")
            for marker in glob(self.spark, f"{self.path(name)}/*/_SUCCESS")
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else literal_table(self.spark, [], schema)
        )

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        path = self._new_path(name)
        df.write.partitionBy(*partition_by).save(path, file_format)
        return self.spark.read.load(path, file_format, df.schema).select(
            *map(quoted, df.columns)
        )

    def csv(self, name: str, df: DataFrame) -> None:
        """Write UTF-8 CSV files with headers in parallel. If ``df`` is sorted, file names follow its sort order."""
        writer = df.write.options(
            **CSV_DIALECT, emptyValue="", maxRecordsPerFile=CSV_ROWS_PER_FILE
        )
        writer.csv(self._new_path(name))

    def report(self, name: str, df: DataFrame, *order_by: Column | str) -> None:
        """Write a summary as a single CSV file. Only use this for results that don't grow with the input row count."""
        report_df = df.repartition(1)
        self.csv(
            name, report_df.sortWithinPartitions(*order_by) if order_by else report_df
        )

    def parameters(self, name: str, parameters: Mapping) -> None:
        """Write the parameters as a single indented JSON object."""
        json_df = literal_table(
            self.spark, [(json.dumps(parameters, indent=2),)], "value string"
        )
        json_df.write.text(self._new_path(name))
