"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from spendloom.storage.files import Folder, write_parquet


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary_child(
        f"spendloom-{purpose}"
    )


def temporary_scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a scratch directory that is deleted when the context exits, for long-running jobs."""
    return Folder(spark, _get_checkpoint_dir(spark)).passing_child("spendloom-batch")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a summary DataFrame to compute it once and truncate its lineage."""
    sc = df.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    # toDF assigns new attribute IDs, so the result can be joined back to its source unambiguously.
    return df.toDF(*df.columns).checkpoint()


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write a large DataFrame to scratch Parquet and read it back.

    Compared with ``checkpoint``, Parquet is more compact and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{scratch_dir or create_scratch_folder(spark, 'rows')}/data"
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendloom-"))
    return sc.getCheckpointDir()
