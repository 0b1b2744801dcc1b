"""Store intermediate results in the shared folder configured by ``spark.checkpoint.dir``.

Nothing is stored on executors, so intermediate results survive executor loss.
"""

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from studylake.storage.filesystem import FileSystem

_MIN_BYTES_PER_TASK = 2 * 1024 * 1024


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_folder = spark.conf.get("spark.checkpoint.dir", None)
        if configured_folder is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="studylake-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a unique, empty scratch folder that is deleted when the application exits."""
    return FileSystem(spark, get_checkpoint_folder(spark)).folder_until_exit()


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a unique, empty scratch folder that is deleted when the ``with`` block exits."""
    return FileSystem(spark, get_checkpoint_folder(spark)).temporary_folder()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Downstream steps benefit from column pruning, and Spark plans joins using the actual size.
    """
    spark = df.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    # Coalesce small results, or each small file gets its own task and produces another small file.
    num_partitions = FileSystem(spark, path).size(path) // _MIN_BYTES_PER_TASK + 1
    is_small = num_partitions < spark.sparkContext.defaultParallelism
    return materialized_df.coalesce(num_partitions) if is_small else materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage. Cheaper than Parquet for narrow rows."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
