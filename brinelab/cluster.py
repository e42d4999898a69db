"""Cluster utilities for checkpointing, file system access and parallelism."""

import math
import pickle
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Above this many tasks per stage, scheduling overhead outweighs the gain from load balancing.
MAX_TASKS = 100_000
ROWS_PER_TASK = 2_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="brinelab-"))
    return configured_dir or sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute aggregate ``metrics`` over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed_df, observation.get


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for actions run inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet, under the checkpoint directory by default, and clean up its shuffle files.

    Unlike a checkpoint, the table is compressed and supports column pruning, which suits large intermediate results.
    """
    spark = df.sparkSession
    path = path or new_temp_path(spark, "table")
    with setting(spark, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = new_temp_path(spark, "workspace")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error) -> None:
        fs, hadoop_path = _get_fs_and_path(self.spark, self.folder)
        fs.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that is deleted when the context exits."""
        return store(df, f"{self.folder}/{uuid.uuid4().hex}")


class _PickleByValue:
    """Wrapper that serializes an object with its class definitions and unpickles as that object."""

    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast an object of bounded size to the Python workers, which don't need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A catalog would resolve a relative path against its warehouse directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the sorted paths that match ``pattern``, mapped to their modification times."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or ()
    return dict(
        sorted(
            (match.getPath().toString(), match.getModificationTime())
            for match in matches
        )
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def cores(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of concurrent tasks."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffling a full dataset, with at least one partition per core."""
    return max(cores(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def task_count(
    spark: SparkSession, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return the task count for ``n_rows``, rounded up to a multiple of the core count and capped at ``MAX_TASKS``."""
    return min(
        cores(spark) * max(1, math.ceil(n_rows / rows_per_task / cores(spark))),
        MAX_TASKS,
    )


def repartition_evenly(
    df: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Checkpoint ``df`` and repartition it evenly by a unique key, ahead of expensive per-row work.

    Adaptive query execution sizes partitions by bytes, and would give such work too few tasks.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(df, n_rows=count("*"))
    return checkpointed_df.repartition(
        task_count(df.sparkSession, metrics["n_rows"], rows_per_task), key
    )
