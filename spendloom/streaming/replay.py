"""Backfill a streaming job from archived tables.

The archive is staged once and moved into ``<warehouse>/inbox`` in waves (replay batches) to control
micro-batch size. The job processes a wave, stops, and resumes from its checkpoint for the next.
An interrupted replay resumes with the pending waves, and a rerun delivers only the rows added to
the archive since. Afterwards the job can be run live on the same inbox.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spendloom.functions.dates import stamp
from spendloom.operators.frames import union_by_name
from spendloom.operators.joins import join_lookup
from spendloom.plans.increments import get_balanced_cutoffs
from spendloom.session import run_in_parallel
from spendloom.sources.tables import SNAPSHOT_TABLE, read_ads, read_snapshots
from spendloom.storage.files import Folder, write_parquet
from spendloom.storage.scratch import checkpoint, materialize
from spendloom.storage.sizing import small_scans
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.inbox import StreamingJob

REPLAY_BATCHES = 3


def replay(
    job: StreamingJob,
    tables: Mapping[str, DataFrame],
    part: Sequence[str],
    wave: Column,
    warehouse: Warehouse,
) -> Warehouse:
    """Run a streaming job on the rows of ``tables`` not yet delivered to its inbox.

    ``wave`` gives each row's zero-based wave number. The columns in ``part`` identify a load or a
    file; only those whose row count has changed are compared row by row with the delivered data.
    """
    spark = warehouse.spark
    inbox = Folder(spark, f"{warehouse.root}/inbox")

    def process_available() -> None:
        job(inbox.path, warehouse).trigger(availableNow=True).start().awaitTermination()

    def process_pending_waves() -> bool:
        pending = sorted(
            (int(name.removeprefix("wave=")), table, archive_dir)
            for table in tables
            for archive_dir in Folder(spark, f"{inbox.path}/waiting/{table}").names(
                "archive-*"
            )
            for name in Folder(
                spark, f"{inbox.path}/waiting/{table}/{archive_dir}"
            ).names("wave=*")
        )
        for wave_id, partitions in groupby(pending, key=itemgetter(0)):
            for _, table, archive_dir in partitions:
                target_path = f"{table}.parquet/{archive_dir}-{wave_id}"
                inbox.rename(
                    f"waiting/{table}/{archive_dir}/wave={wave_id}", target_path
                )
            process_available()
        return bool(pending)

    for table in tables:
        Folder(spark, f"{inbox.path}/{table}.parquet").create()
    with small_scans(spark):
        process_pending_waves()
        run_in_parallel(
            spark,
            *[
                partial(_stage_pending_rows, inbox, *item, part, wave)
                for item in tables.items()
            ],
        )
        if not process_pending_waves():
            process_available()
    return warehouse


def replay_ads(
    job: StreamingJob, data_dir: str, warehouse: Warehouse, waves: int
) -> Warehouse:
    """Replay all ad feeds in load order without splitting a load across waves."""
    tables = {
        feed.table: df for feed, df in read_ads(warehouse.spark, data_dir).items()
    }
    wave = _assign_batch_by_time(tables, "_loaded_at", waves)
    return replay(job, tables, ["_loaded_at"], wave, warehouse)


def replay_snapshots(
    job: StreamingJob, data_dir: str, warehouse: Warehouse, waves: int
) -> Warehouse:
    """Replay the customer snapshots in run order without splitting a run across waves."""
    tables = {SNAPSHOT_TABLE: read_snapshots(warehouse.spark, data_dir)}
    return replay(
        job,
        tables,
        ["run_ts"],
        _assign_batch_by_time(tables, "run_ts", waves),
        warehouse,
    )


def _assign_batch_by_time(
    tables: Mapping[str, DataFrame], column: str, waves: int
) -> Column:
    cutoffs = get_balanced_cutoffs(
        union_by_name(df.select(column) for df in tables.values()), column, waves
    )
    return sum(
        ((col(column) > stamp(cutoff)).cast("int") for cutoff in cutoffs), lit(0)
    )


def _stage_pending_rows(
    inbox: Folder, table: str, rows: DataFrame, part: Sequence[str], wave: Column
) -> None:
    """Atomically stage the rows missing from the inbox, partitioned by wave."""
    spark = rows.sparkSession
    delivered_dir = Folder(spark, f"{inbox.path}/{table}.parquet")
    if delivered_paths := [
        f"{delivered_dir.path}/{name}" for name in delivered_dir.names("archive-*")
    ]:
        delivered_df = spark.read.schema(rows.schema).parquet(*delivered_paths)
        changed_df = checkpoint(
            rows.groupBy(*part).count().subtract(delivered_df.groupBy(*part).count())
        )
        rows, delivered_df = (
            join_lookup(df, changed_df, part, "left_semi")
            for df in (rows, delivered_df)
        )
        rows = materialize(rows.exceptAll(delivered_df))
        if rows.isEmpty():
            return
    staging_id = uuid4().hex
    staging_dir = Folder(spark, f"{inbox.path}/waiting/{table}/unfinished-{staging_id}")
    write_parquet(rows.withColumn("wave", wave), staging_dir.path, partition_by="wave")
    if not staging_dir.names("wave=*"):
        # Write a batch even for an empty archive, so that the job creates its tables.
        write_parquet(rows, f"{staging_dir.path}/wave=0")
    inbox.rename(
        f"waiting/{table}/unfinished-{staging_id}",
        f"waiting/{table}/archive-{staging_id}",
    )
