"""Tables maintained incrementally by upserting batches of new and updated rows."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from brinelab.cluster import repartition_evenly
from brinelab.functions.numeric import finite
from brinelab.molecules.featurize import featurize
from brinelab.operators.missing import missing_to_null
from brinelab.sources.files import Outputs
from brinelab.sources.store import KeyedStore
from brinelab.sources.tables import read_table
from brinelab.study import CORE_DESCRIPTORS, KEY, TARGET

BATCHES = 3


def iter_arrival_batches(
    rows: DataFrame, sequence_col: str, n_batches: int = BATCHES
) -> Iterator[DataFrame]:
    """Yield all rows in batches of consecutive ``sequence_col`` ranges. The column must increase in arrival order."""
    min_id, max_id = rows.select(F.min(sequence_col), F.max(sequence_col)).first()
    if min_id is not None:
        for start, stop in pairwise(
            min_id + (max_id + 1 - min_id) * i // n_batches
            for i in range(n_batches + 1)
        ):
            yield rows.filter(col(sequence_col).between(start, stop - 1))


def descriptor_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store of latest record revisions. Invalid ones are kept so late, stale revisions can't replace them."""
    schema = """record_id bigint, revised_at timestamp, row_id bigint, smiles string, log_s double, status string,
        molwt double, logp double, tpsa double, rotb int, aroprop double"""
    return KeyedStore(
        spark, folder, schema, keys=["record_id"], version=["revised_at", KEY]
    )


def upsert_measurements(store: KeyedStore, batch: DataFrame) -> None:
    """Upsert raw measurements into a ``descriptor_store``, featurizing only the revisions that become current."""
    revisions = batch.select(
        "record_id", "revised_at", KEY, "smiles", finite("solubility").alias(TARGET)
    )
    store.merge(
        revisions,
        lambda rows: featurize(repartition_evenly(rows, KEY), CORE_DESCRIPTORS),
    )


def read_current_descriptors(store: KeyedStore) -> DataFrame:
    """Return the records in a ``descriptor_store`` whose latest revision has status ``ok``."""
    return store.read().filter("status = 'ok'").drop("revised_at", "status")


def descriptor_store_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the wide dataset into ``descriptor_store`` in batches and return the current ``ok`` records."""
    store = descriptor_store(spark, Outputs(spark, out_dir).path("descriptor_store"))
    for batch in iter_arrival_batches(
        read_table(spark, data_dir, "wide_compounds"), KEY
    ):
        upsert_measurements(store, batch)
    return read_current_descriptors(store)


def prediction_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the store holding the latest logged prediction for each run and row."""
    schema = """model string, train_set string, test_set string, split_no int, row_id bigint, log_id bigint,
        logged_at timestamp, y_exp double, y_pred double"""
    keys = ["model", "train_set", "test_set", "split_no", KEY]
    return KeyedStore(spark, folder, schema, keys, version=["logged_at", "log_id"])


def prediction_log_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the log into ``prediction_store`` in batches and return its rows. Reruns replace earlier predictions."""
    store = prediction_store(spark, Outputs(spark, out_dir).path("prediction_store"))
    for batch in iter_arrival_batches(
        read_table(spark, data_dir, "prediction_log"), "log_id"
    ):
        store.merge(missing_to_null(batch))
    return store.read()
