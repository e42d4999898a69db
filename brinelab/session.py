"""Build a SparkSession tuned for these jobs. The jobs also run with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lets joins between sorted, bucketed tables skip the sort as well as the shuffle.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Jobs run the same steps repeatedly, and the default codegen cache holds only 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Use RocksDB on clusters, where the streaming state (previously seen IDs) outgrows the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally with the given cores and driver memory."""
    builder = SparkSession.builder.appName("brinelab").config(map=SETTINGS)
    if not cores:
        return builder.config(map=CLUSTER_SETTINGS).getOrCreate()
    local_settings = {
        "spark.sql.shuffle.partitions": cores,
        "spark.driver.memory": memory,
    }
    return builder.master(f"local[{cores}]").config(map=local_settings).getOrCreate()
