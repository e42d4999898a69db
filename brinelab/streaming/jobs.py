"""Streaming jobs. Each call processes the files that have arrived since the last run with the same output folder.

The ``*_writer`` functions expose the same logic as a ``DataStreamWriter`` that can be started with any trigger.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr
from pyspark.sql.streaming import DataStreamWriter

from brinelab.cluster import checkpoint, repartition_evenly
from brinelab.functions.aggregates import rmse
from brinelab.functions.numeric import all_finite
from brinelab.models.network import Networks
from brinelab.molecules.featurize import featurize
from brinelab.operators.experiments import score
from brinelab.operators.shaping import union_tables
from brinelab.operators.splits import assign_stable_split
from brinelab.plans.inputs import filter_valid_predictions
from brinelab.sources.files import Outputs
from brinelab.sources.store import KeyedStore
from brinelab.sources.tables import SCHEMAS, read_table, stream_table
from brinelab.study import CORE_DESCRIPTORS, EXPANDED_DESCRIPTORS, KEY, TARGET

DESCRIPTORS_SCHEMA = "row_id bigint, status string, molwt double, logp double, tpsa double, rotb int, aroprop double"
REJECTS_SCHEMA = "row_id bigint, status string"
PREDICTIONS_SCHEMA = "row_id bigint, prediction double, residual double"
DAILY_ERRORS_SCHEMA = (
    "model string, log_day date, n_rows bigint, resid_mean double, rmse double"
)


def _run_available_now(writer: DataStreamWriter) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def featurization_writer(structures_df: DataFrame, out: Outputs) -> DataStreamWriter:
    """Build a writer that appends valid structures to ``stream_descriptors`` and the rest to ``stream_rejects``."""

    def featurize_batch(batch_df: DataFrame, batch_id: int) -> None:
        featurized_df = checkpoint(
            featurize(repartition_evenly(batch_df, KEY), CORE_DESCRIPTORS)
        )
        batch_outputs = {
            f"stream_descriptors/batch-{batch_id}": featurized_df.filter(
                "status = 'ok'"
            ).drop("smiles"),
            f"stream_rejects/batch-{batch_id}": featurized_df.filter(
                "status != 'ok'"
            ).drop(*CORE_DESCRIPTORS),
        }
        # Each batch has its own subfolder in both tables, so replays are idempotent: only missing outputs are written.
        for name, df in batch_outputs.items():
            if not out.finished(name):
                out.table(name, df)

    writer = structures_df.select(KEY, "smiles").writeStream.foreachBatch(
        featurize_batch
    )
    return writer.option("checkpointLocation", out.path("progress/featurization"))


def stream_featurization(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and featurize structures as they arrive, and return all rows processed so far with their status."""
    out = Outputs(spark, out_dir)
    _run_available_now(
        featurization_writer(stream_table(spark, data_dir, "wide_compounds"), out)
    )
    return union_tables(
        [
            out.read_parts("stream_descriptors", DESCRIPTORS_SCHEMA),
            out.read_parts("stream_rejects", REJECTS_SCHEMA),
        ]
    )


def scoring_writer(
    rows: DataFrame, network: Networks, out: Outputs
) -> DataStreamWriter:
    """Build a writer that appends predictions for rows with finite features to ``stream_predictions``, exactly once."""
    scored_df = score(network, rows.filter(all_finite(network.features))).select(
        KEY, "prediction", "residual"
    )
    sink_options = {
        "path": out.path("stream_predictions"),
        "checkpointLocation": out.path("progress/scoring"),
    }
    return scored_df.writeStream.format("parquet").options(**sink_options)


def stream_network_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score modelling rows with the saved base network as they arrive, and return all predictions so far."""
    out = Outputs(spark, out_dir)
    network = Networks(read_table(spark, data_dir, "saved_networks")).named("MLP_base")
    _run_available_now(
        scoring_writer(stream_table(spark, data_dir, "descriptors"), network, out)
    )
    return out.read("stream_predictions", PREDICTIONS_SCHEMA)


def split_writer(rows: DataFrame, out: Outputs) -> DataStreamWriter:
    """Build a stateless writer that appends each complete modelling row to its ``stream_split`` partition, exactly once."""
    split_df = assign_stable_split(
        rows.filter(all_finite([TARGET, *EXPANDED_DESCRIPTORS]))
    )
    sink_options = {
        "path": out.path("stream_split"),
        "checkpointLocation": out.path("progress/split"),
    }
    return (
        split_df.writeStream.format("parquet")
        .partitionBy("split")
        .options(**sink_options)
    )


def read_streamed_split(out: Outputs) -> DataFrame:
    """Read all rows committed by ``split_writer``. Filtering on ``split`` scans only the matching partition."""
    return out.read("stream_split", f"{SCHEMAS['descriptors']}, split string")


def stream_split_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign modelling rows to train or test as they arrive. Existing assignments stay fixed as the dataset grows."""
    out = Outputs(spark, out_dir)
    _run_available_now(split_writer(stream_table(spark, data_dir, "descriptors"), out))
    return read_streamed_split(out).select(KEY, "split", "dataset", TARGET)


def daily_error_store(out: Outputs) -> KeyedStore:
    """Return the error metrics store, keyed by model and day. ``n_rows`` only increases, so it serves as the version."""
    return KeyedStore(
        out.spark,
        out.path("daily_errors"),
        DAILY_ERRORS_SCHEMA,
        keys=["model", "log_day"],
        version=["n_rows"],
    )


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def daily_error_writer(log_df: DataFrame, out: Outputs) -> DataStreamWriter:
    """Build a writer that upserts metrics into ``daily_errors``, deduplicating predictions by ``log_id``.

    Late data is always counted, so there is no watermark and the state store retains every id seen.
    """
    log_day = expr(
        "date_from_unix_date(int(floor(unix_seconds(logged_at) / 86400))) AS log_day"
    )
    errors_df = filter_valid_predictions(log_df).select(
        "log_id", "model", log_day, "residual"
    )
    # Streaming deduplication has no map-side step, so deduplicate locally first to avoid skew from heavily repeated rows.
    locally_deduped_df = errors_df.mapInArrow(_deduplicate_per_batch, errors_df.schema)
    daily_df = (
        locally_deduped_df.dropDuplicates(["log_id"])
        .groupBy("model", "log_day")
        .agg(
            count("*").alias("n_rows"),
            avg("residual").alias("resid_mean"),
            rmse(col("residual")).alias("rmse"),
        )
    )
    store = daily_error_store(out)
    writer = daily_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: store.merge(checkpoint(batch_df))
    )
    return writer.option("checkpointLocation", out.path("progress/daily_errors"))


def stream_daily_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each model's bias and RMSE per UTC day from the prediction log, and return them."""
    out = Outputs(spark, out_dir)
    _run_available_now(
        daily_error_writer(stream_table(spark, data_dir, "prediction_log"), out)
    )
    return daily_error_store(out).read()
