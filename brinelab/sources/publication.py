"""Publish datasets under stable catalog names that consumers can query without this library.

Each run is a numbered release. Its outputs are written to ``<folder>/<output>/release=<n>``, and once all of them are
complete, one small file in ``<folder>/manifest`` commits the release. The catalog has a view per output that reads the
latest release in the manifest, so all outputs switch atomically. Nothing is overwritten or deleted, so running queries
are unaffected.
"""

from collections.abc import Iterable
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_list, count

from brinelab.cluster import qualify_path, glob
from brinelab.functions.numeric import quoted
from brinelab.functions.text import sql_string_literal
from brinelab.sources.files import CSV_DIALECT, CSV_ROWS_PER_FILE
from brinelab.sources.tables import literal_table

MANIFEST_SCHEMA = "output string, format string, columns string, n_rows bigint"
WRITE_OPTIONS = {
    "parquet": {},
    "csv": CSV_DIALECT | {"emptyValue": "", "maxRecordsPerFile": CSV_ROWS_PER_FILE},
}
READ_OPTIONS = {"parquet": {}, "csv": CSV_DIALECT | {"multiLine": True}}


class Dataset(NamedTuple):
    """One output of a release. ``file_format`` is 'parquet' or 'csv' (with a header row)."""

    name: str
    rows: DataFrame
    file_format: str = "parquet"


class Publication:
    """The releases in a folder, exposed as ``<database>.<output>`` views. Concurrent publishers are not supported.

    The ``<database>.<output>_releases`` tables hold all releases, partitioned by release number. If ``database`` is
    omitted, its name is derived from a hash of the folder path.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        self.folder = qualify_path(spark, str(folder))
        self.database = (
            database or f"published_{sha256(self.folder.encode()).hexdigest()[:12]}"
        )

    def name_of(self, output: str) -> str:
        """Return the output's qualified name, for use with ``spark.table``."""
        return f"{quoted(self.database)}.{quoted(output)}"

    def manifest(self) -> DataFrame:
        """Return one row per committed ``release`` and ``output``, with its ``format``, ``columns`` and ``n_rows``."""
        path = f"{self.folder}/manifest"
        schema = f"{MANIFEST_SCHEMA}, release int"
        if glob(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return literal_table(self.spark, [], schema)

    def publish(self, datasets: Iterable[Dataset]) -> int:
        """Write and commit a new release, and return its number. A failed write is never visible to readers.

        Readers depend on the outputs' names, formats and schemas, so changing any of them raises ``ValueError``.
        """
        existing_releases = (
            int(path.rpartition("=")[2])
            for path in glob(self.spark, f"{self.folder}/*/release=*")
        )
        release = max(existing_releases, default=0) + 1
        entries = [self._write(dataset, release) for dataset in datasets]
        layout = sorted(entry[:3] for entry in entries)
        published_layout = sorted(self._releases())
        if published_layout and layout != published_layout:
            raise ValueError(
                f"{self.folder} publishes {published_layout}, which a release may not change to {layout}."
            )
        for *output_spec, _ in entries:
            self._add_partitions(*output_spec, [release])
        literal_table(self.spark, entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(
            self._path("manifest", release)
        )
        self.register()
        return release

    def register(self) -> None:
        """Register the tables and views in this session's catalog. A persistent catalog only needs this once."""
        for (output, file_format, columns_ddl), releases in self._releases().items():
            self._add_partitions(output, file_format, columns_ddl, releases)
            self.spark.sql(
                f"""CREATE VIEW IF NOT EXISTS {self.name_of(output)} AS
                SELECT * EXCEPT (release) FROM {self.name_of(f"{output}_releases")}
                WHERE release = (SELECT max(release) FROM parquet.{quoted(f"{self.folder}/manifest")})"""
            )

    def _path(self, output: str, release: int) -> str:
        return f"{self.folder}/{output}/release={release}"

    def _releases(self) -> dict[tuple, list[int]]:
        outputs_df = (
            self.manifest()
            .groupBy("output", "format", "columns")
            .agg(collect_list("release"))
        )
        return {row[:3]: row[3] for row in outputs_df.collect()}

    def _write(self, dataset: Dataset, release: int) -> tuple:
        """Write one output to its uncommitted release partition and return its manifest entry."""
        (name, df, file_format), observation = dataset, Observation()
        if name == "manifest" or "release" in map(str.lower, df.columns):
            raise ValueError(
                "No output may be called 'manifest', and no column 'release'."
            )
        writer = df.observe(observation, count("*").alias("n_rows")).write.options(
            **WRITE_OPTIONS[file_format]
        )
        writer.save(self._path(name, release), file_format)
        columns_ddl = ", ".join(
            f"{quoted(column)} {dtype}" for column, dtype in df.dtypes
        )
        return name, file_format, columns_ddl, observation.get["n_rows"]

    def _add_partitions(
        self, output: str, file_format: str, columns_ddl: str, releases: Iterable[int]
    ) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {sql_string_literal(self.folder)}"
        )
        database_info = dict(
            self.spark.sql(f"DESCRIBE DATABASE {quoted(self.database)}").collect()
        )
        if qualify_path(self.spark, unquote(database_info["Location"])) != self.folder:
            raise ValueError(
                f"The database {self.database} belongs to {database_info['Location']}."
            )
        table_name = self.name_of(f"{output}_releases")
        options = READ_OPTIONS[file_format] | {"path": f"{self.folder}/{output}"}
        options_sql = ", ".join(
            f"{option} {sql_string_literal(str(value))}"
            for option, value in options.items()
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, release int)
            USING {file_format} OPTIONS ({options_sql}) PARTITIONED BY (release)"""
        )
        partitions_sql = " ".join(
            f"PARTITION (release = {release})" for release in releases
        )
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions_sql}")
