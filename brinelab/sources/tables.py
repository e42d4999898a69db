"""The study's input tables, read with explicit schemas from ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinelab.cluster import cores, get_size_bytes
from brinelab.sources.versions import current_version

SPLIT_BYTES = 128 << 20

SCHEMAS = {
    "narrow_compounds": """row_id bigint, compound_name string, smiles string, measured_log_s double,
        baseline_log_s double""",
    "wide_compounds": """row_id bigint, record_id bigint, lab string, compound_name string, smiles string,
        solubility double, revised_at timestamp""",
    "catalog_compounds": "row_id bigint, smiles string",
    "upload_lines": "file_id bigint, line_no int, line_text string",
    "descriptors": """row_id bigint, dataset string, structure_id bigint, log_s double, baseline_log_s double,
        molwt double, logp double, tpsa double, rotb int, aroprop double, hbd int, hba int, ring_count int,
        fraction_csp3 double, heavy_atoms int, bertz_ct double, isotope_share double""",
    "prediction_log": """log_id bigint, model string, train_set string, test_set string, split_no int,
        row_id bigint, y_exp double, y_pred double, logged_at timestamp""",
    "loss_curves": "run_id bigint, model string, epoch int, train_mse double, val_mse double",
    "sweep_trials": """trial_id bigint, sweep_id bigint, n_features int, hidden array<int>, dropout double,
        lr double, weight_decay double, train_curve array<double>, val_curve array<double>, test_rmse double""",
    "study_reports": "file_id bigint, study_id bigint, kind string, csv_text string",
    "saved_networks": """model string, features array<string>, means array<double>, scales array<double>,
        layers array<struct<weights: array<array<double>>, biases: array<double>>>""",
    "saved_trees": """tree_id bigint,
        nodes array<struct<feature: string, threshold: double, low: int, high: int, estimate: double>>""",
    "passengers": """passenger_id bigint, survived int, pclass int, full_name string, sex string, age double,
        sib_sp int, parch int, ticket string, fare double, cabin string, embarked string""",
    "players": """player_id bigint, player_name string, team string, base_age double, player_age double,
        base_fgm double, base_pts double""",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_parquet(
    spark: SparkSession, path: str, schema: str, spread: bool = False
) -> DataFrame:
    """Read the current version of a table, which may be a single file or a folder of files.

    Set ``spread`` for CPU-heavy work: a table too small to give every core a split is repartitioned by its first column.
    """
    path = current_version(spark, path)
    df = spark.read.schema(schema).parquet(path)
    if (
        spread
        and len(df.inputFiles()) < cores(spark)
        and get_size_bytes(spark, path) < cores(spark) * SPLIT_BYTES
    ):
        return df.repartition(cores(spark), df.columns[0])
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read one of the study's input tables."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], spread)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    folder, _, basename = current_version(
        spark, f"{data_dir}/{name}.parquet"
    ).rpartition("/")
    # The braces make the path a glob, which a file stream accepts for a single file as well as a folder.
    return reader.parquet(f"{folder}/{{{basename}}}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as model coefficients or trial settings, as a local relation of known size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
