"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardlake.storage.paths import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be left unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> StoragePath:
    """Create an empty directory on shared storage that lasts until the application ends."""
    return StoragePath(spark, get_checkpoint_dir(spark)).make_temporary_child(
        f"wardlake-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for iterative algorithms or reuse."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize like :func:`checkpoint`, but as Parquet to allow column and partition pruning."""
    spark = df.sparkSession
    path = str(create_scratch_dir(spark, "stage") / "rows")
    df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
