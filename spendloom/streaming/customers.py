"""Stream customer snapshots into a current-state table and an SCD Type 2 history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from spendloom.models.customers import (
    HISTORY,
    conform_customers_with_id,
    get_latest_customers,
)
from spendloom.operators.frames import collect_distinct_values
from spendloom.plans.customer_tables import merge_into_history, get_history_table
from spendloom.plans.increments import WATERMARK_KEY
from spendloom.sources.feeds import CUSTOMERS
from spendloom.sources.tables import SNAPSHOT_SCHEMA, SNAPSHOT_TABLE
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.inbox import is_new_batch, read_stream, write_batches
from spendloom.streaming.replay import REPLAY_BATCHES, replay_snapshots

LIVE_CUSTOMERS = "silver.live_customers"
LIVE_HISTORY = "snapshots.live_customer_history"
MIN_BUCKETS = 16
BUCKET_ROWS = 2_000_000


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay all snapshots through ``upsert_customers`` and return the resulting table."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay_snapshots(upsert_customers, data_dir, warehouse, waves)
    return warehouse.read(LIVE_CUSTOMERS).drop("run_ts", "bucket")


def stream_customer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay all snapshots through ``track_customer_history`` and return the resulting history."""
    warehouse = Warehouse(spark, warehouse_dir)
    replay_snapshots(track_customer_history, data_dir, warehouse, waves)
    return warehouse.read(LIVE_HISTORY).select(
        *CUSTOMERS.columns, "valid_from", "valid_to"
    )


def upsert_customers(inbox: str, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest record and a row count for each customer, regardless of arrival order.

    The table is partitioned into hash buckets by customer ID, and a batch rewrites only affected
    buckets. The first batch fixes the bucket count, targeting about ``BUCKET_ROWS`` rows per bucket.
    """
    table = warehouse.table(LIVE_CUSTOMERS, partition_by="bucket")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, batch_id):
            return
        num_buckets = table.progress("buckets") or max(
            MIN_BUCKETS, batch_df.count() // BUCKET_ROWS
        )
        bucket = pmod(xxhash64("customer_id"), num_buckets)
        df = batch_df.withColumn("rows_seen", lit(1))
        affected_buckets = []
        if current_version := table.current():
            affected_buckets = collect_distinct_values(batch_df, bucket, "buckets")
            df = df.unionByName(
                table.read(current_version.only(affected_buckets)).drop("bucket")
            )
        latest_df = get_latest_customers(df, F.sum("rows_seen").alias("rows_seen"))
        bucketed_df = latest_df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        table.replace_partitions(
            bucketed_df, affected_buckets, {"batch": batch_id, "buckets": num_buckets}
        )

    snapshots = read_stream(warehouse.spark, inbox, SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)
    return write_batches(
        conform_customers_with_id(snapshots),
        warehouse,
        "upsert_customers",
        upsert_batch,
    )


def track_customer_history(inbox: str, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain SCD Type 2 history from snapshots. Runs must arrive complete and in order.

    A batch may contain several runs, and the changes between them are preserved. A run at or before
    the history's watermark fails the job, because merging it would corrupt the history.
    """
    table = get_history_table(warehouse, LIVE_HISTORY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(table, batch_id):
            return
        first_run, last_run = batch_df.agg(F.min("run_ts"), F.max("run_ts")).first()
        watermark = table.progress(WATERMARK_KEY)
        if watermark and first_run and str(first_run) <= watermark:
            raise ValueError(
                f"the run of {first_run} arrived after the run of {watermark}"
            )
        progress = {
            "batch": batch_id,
            WATERMARK_KEY: str(last_run) if last_run else watermark,
        }
        merge_into_history(table, batch_df, HISTORY.versions, progress)

    snapshots = read_stream(
        warehouse.spark, inbox, SNAPSHOT_TABLE, SNAPSHOT_SCHEMA, keep_together=True
    )
    return write_batches(snapshots, warehouse, "track_customer_history", merge_batch)
