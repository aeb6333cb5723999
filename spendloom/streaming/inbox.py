"""Inbox readers and shared sink helpers for streaming jobs.

An inbox has one ``<table>.parquet`` directory per input table, where new Parquet files land.
An input directory whose tables are directories can therefore be streamed in place.

A streaming job is a function that takes the inbox and the warehouse and returns an unstarted
``DataStreamWriter``, so the caller chooses the trigger.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from spendloom.sources.feeds import AD_FEEDS
from spendloom.sources.tables import RawAds, require_input
from spendloom.storage.table import Table
from spendloom.storage.warehouse import Warehouse

MAX_BATCH_BYTES = 256 * 2**30

StreamingJob = Callable[[str, Warehouse], DataStreamWriter]


def file_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips those over a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_stream(
    spark: SparkSession,
    inbox: str,
    table: str,
    schema: str,
    keep_together: bool = False,
) -> DataFrame:
    """Read a table's incoming Parquet files as a stream.

    A large backlog is split into several micro-batches. Set ``keep_together`` if files that arrive
    together must be processed in the same batch.
    """
    reader = file_reader(spark).schema(schema).option("recursiveFileLookup", True)
    if not keep_together:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    return reader.parquet(require_input(spark, f"{inbox}/{table}.parquet"))


def read_ad_streams(spark: SparkSession, inbox: str) -> RawAds:
    """Return a stream of raw rows for each ad platform."""
    return {
        feed: read_stream(spark, inbox, feed.table, feed.raw_schema)
        for feed in AD_FEEDS
    }


def write_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that calls ``process_batch`` and checkpoints in the warehouse."""
    checkpoint_dir = warehouse.stream_checkpoint(job_name)
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch has not yet been committed to the table.

    Spark may replay the last batch after a restart. A sink that checks this first and commits
    ``{"batch": batch_id}`` with its data applies every batch exactly once.
    """
    last_batch_id = table.progress("batch")
    return last_batch_id is None or last_batch_id < batch_id
