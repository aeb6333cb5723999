"""Stream ad spend into the staging table, the fact table and the mart."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from spendloom.functions.dates import month_start, stamp
from spendloom.models import star
from spendloom.models.catalog import CHANNELS_TABLE
from spendloom.models.spend import STAGED_COLUMNS, conform_spend_with_flag, spend_rows
from spendloom.plans.incremental_mart import IncrementalMart
from spendloom.session import run_in_parallel
from spendloom.sources import landing
from spendloom.sources.csv_folder import with_line_numbers, stream_text
from spendloom.sources.feeds import AD_FEEDS
from spendloom.sources.tables import LINE_SCHEMA, read_channels, read_lines
from spendloom.storage.files import Folder
from spendloom.storage.scratch import temporary_scratch_folder
from spendloom.storage.sizing import small_shuffles
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.inbox import (
    read_ad_streams,
    file_reader,
    is_new_batch,
    read_stream,
    write_batches,
)
from spendloom.streaming.replay import REPLAY_BATCHES, replay, replay_ads

DELIVERED_SPEND = "silver.delivered_spend"
QUARANTINED_LINES = "quarantine.delivered_spend"
DISTINCT_FACT = "gold.fct_distinct_spend"
LIVE_MART = "gold.live_channel_performance"

# Raw columns that the fact table stores only because deduplication needs them.
_RAW_DEDUP_KEYS = ("campaign_id", "campaign_name", "raw_amount")


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay all delivered ad files through ``ingest_files`` and return the staging table."""
    lines_df = read_lines(spark, data_dir, *AD_FEEDS)
    wave = pmod(xxhash64(*landing.FILE_KEYS), lit(waves))
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        ingest_files, {"landing_lines": lines_df}, landing.FILE_KEYS, wave, warehouse
    )
    return warehouse.read(DELIVERED_SPEND)


def stream_spend_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the ad feeds through ``append_distinct_facts`` and return the fact table."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact_df = replay_ads(append_distinct_facts, data_dir, warehouse, waves).read(
        DISTINCT_FACT
    )
    return fact_df.drop(*_RAW_DEDUP_KEYS, "load_month")


def stream_channel_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the ad feeds through ``maintain_mart`` and return the channel mart."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.table(CHANNELS_TABLE).replace(read_channels(spark, data_dir))
    return replay_ads(maintain_mart, data_dir, warehouse, waves).read(LIVE_MART)


def ingest_files(inbox: str, warehouse: Warehouse) -> DataStreamWriter:
    """Append the conformed rows of incoming ad files exactly once and quarantine invalid lines.

    Reads the CSV files in ``<inbox>/landing`` if that folder exists, and otherwise the
    lines in ``<inbox>/landing_lines.parquet``, where a file's lines must arrive together.
    """
    spark = warehouse.spark
    spend_table = warehouse.table(DELIVERED_SPEND)
    quarantine_table = warehouse.table(QUARANTINED_LINES)
    is_csv_source = Folder(spark, f"{inbox}/landing").exists()
    if is_csv_source:
        stream_df = stream_text(file_reader(spark), f"{inbox}/landing")
    else:
        stream_df = read_stream(
            spark, inbox, "landing_lines", LINE_SCHEMA, keep_together=True
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch_folder(spark) as scratch_dir:
            ingest_lines(
                with_line_numbers(batch_df, scratch_dir) if is_csv_source else batch_df,
                batch_id,
            )

    def ingest_lines(lines_df: DataFrame, batch_id: int) -> None:
        with_layout_df = landing.with_header_layout(
            lines_df, landing.list_files(lines_df)
        )
        records = {
            feed: landing.parse_records(with_layout_df, feed) for feed in AD_FEEDS
        }
        valid_df = spend_rows(
            {feed: landing.filter_accepted(df) for feed, df in records.items()}
        )
        reason = coalesce("reason", when(~col("convertible"), "conversion"))
        outputs = {
            spend_table: valid_df.select(
                "tenant", "delivered_at", "file_name", "line_no", *STAGED_COLUMNS
            ),
            quarantine_table: landing.filter_rejected(
                conform_spend_with_flag(records).withColumn("reason", reason)
            ),
        }
        append_tasks = [
            partial(table.append, df, {"batch": batch_id})
            for table, df in outputs.items()
            if is_new_batch(table, batch_id)
        ]
        run_in_parallel(spark, *append_tasks)

    return write_batches(
        landing.filter_by_feeds(stream_df, *AD_FEEDS),
        warehouse,
        "ingest_files",
        write_batch,
    )


def append_distinct_facts(inbox: str, warehouse: Warehouse) -> DataStreamWriter:
    """Append one fact row per distinct raw row, dropping duplicates however late they arrive.

    Without a watermark, Spark's streaming deduplication would keep every row in state forever.
    Duplicates share a load timestamp, so each micro-batch is instead anti-joined against the
    existing rows in its load time range, and usually there are none.
    """
    fact_table = warehouse.table(DISTINCT_FACT, partition_by="load_month")
    raw_streams = {
        feed: df.withColumn(
            "raw_amount", col(feed.source_of("spend_cents")).cast("double")
        )
        for feed, df in read_ad_streams(warehouse.spark, inbox).items()
    }
    dedup_keys = [
        *_RAW_DEDUP_KEYS,
        "platform",
        "spend_date",
        "impressions",
        "clicks",
        "_loaded_at",
    ]

    def filter_new_rows(
        df: DataFrame, first_load: datetime, last_load: datetime
    ) -> DataFrame:
        start_ts = stamp(first_load)
        end_ts = stamp(last_load)
        existing_df = (
            fact_table.read()
            .filter(
                col("load_month").between(month_start(start_ts), month_start(end_ts))
            )
            .filter(col("_loaded_at").between(start_ts, end_ts))
            .withColumnRenamed("date_key", "spend_date")
        )
        return df.join(
            existing_df,
            [df[c].eqNullSafe(existing_df[c]) for c in dedup_keys],
            "left_anti",
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(fact_table, batch_id):
            return
        with small_shuffles(batch_df.sparkSession, batch_df.rdd.getNumPartitions()):
            deduplicate_and_append(batch_df, batch_id)

    def deduplicate_and_append(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = batch_df.distinct()
        if fact_table.exists():
            first_load, last_load = batch_df.agg(
                F.min("_loaded_at"), F.max("_loaded_at")
            ).first()
            deduped_df = (
                filter_new_rows(deduped_df, first_load, last_load)
                if first_load
                else deduped_df
            )
        fact_df = star.build_daily_fact(
            deduped_df, keep=["_loaded_at", *_RAW_DEDUP_KEYS]
        )
        fact_table.append(
            fact_df.withColumn("load_month", month_start("_loaded_at")),
            {"batch": batch_id},
        )

    return write_batches(
        spend_rows(raw_streams), warehouse, "append_distinct_facts", write_batch
    )


def maintain_mart(inbox: str, warehouse: Warehouse) -> DataStreamWriter:
    """Update the channel mart incrementally. Late rows update their reporting date, however old.

    The channel labels and the calendar are those stored in the warehouse when the job starts.
    """
    mart = IncrementalMart(
        warehouse, "silver.live_spend", LIVE_MART, warehouse.read(CHANNELS_TABLE)
    )
    mart.catch_up()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(mart.fact, batch_id):
            mart.add(batch_df, {"batch": batch_id})

    detail_df = star.to_mart_input(spend_rows(read_ad_streams(warehouse.spark, inbox)))
    columns = [
        "date_key",
        "platform",
        "campaign_id",
        "impressions",
        "clicks",
        "spend_usd",
    ]
    return write_batches(
        detail_df.select(*columns), warehouse, "maintain_mart", write_batch
    )
