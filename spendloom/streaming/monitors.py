"""Streaming data quality and outage monitors for the ad feeds.

Both monitors keep one state row per feed and load date, so they need no watermark and never drop
late data. Each micro-batch overwrites the small result table, which makes retries idempotent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from spendloom.functions.dates import hours_between
from spendloom.models.spend import MEASURES, conform_spend_with_flag
from spendloom.operators.checks import status_from_failures
from spendloom.operators.frames import union_by_name
from spendloom.plans.freshness import freshness_status
from spendloom.sources.feeds import AD_FEEDS, Feed
from spendloom.storage.warehouse import Warehouse
from spendloom.streaming.inbox import read_ad_streams, is_new_batch, write_batches
from spendloom.streaming.replay import REPLAY_BATCHES, replay_ads

FEED_QUALITY = "audit.feed_quality"
FEED_OUTAGES = "audit.feed_outages"
LOAD_DAYS = "audit.feed_load_days"
STATE_PARTITIONS = 2


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the ad feeds through ``monitor_quality`` and return the quality metrics."""
    warehouse = Warehouse(spark, warehouse_dir)
    return replay_ads(monitor_quality, data_dir, warehouse, waves).read(FEED_QUALITY)


def stream_feed_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    waves: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the ad feeds through ``monitor_outages`` and return the detected outages."""
    warehouse = Warehouse(spark, warehouse_dir)
    return replay_ads(monitor_outages, data_dir, warehouse, waves).read(FEED_OUTAGES)


def monitor_quality(inbox: str, warehouse: Warehouse) -> DataStreamWriter:
    """Count quality check failures per feed and load date. A row may fail several checks."""
    streams = read_ad_streams(_create_small_state_session(warehouse.spark), inbox)
    flagged_df = conform_spend_with_flag(
        {feed: _with_quality_flags(df, feed) for feed, df in streams.items()}
    )
    flag_columns = ["null_id", "null_date", "null_measure", "unconverted", "negative"]
    counts_df = (
        flagged_df.withColumn("unconverted", ~col("convertible"))
        .groupBy("platform", to_date("_loaded_at").alias("load_day"))
        .agg(
            count("*").alias("row_count"),
            *[count_if(c).alias(f"{c}_rows") for c in flag_columns],
        )
        .withColumn(
            "status", status_from_failures(sum(col(f"{c}_rows") for c in flag_columns))
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.table(FEED_QUALITY).replace(batch_df, {"batch": batch_id})

    return write_batches(
        counts_df, warehouse, "monitor_quality", write_batch
    ).outputMode("complete")


def monitor_outages(inbox: str, warehouse: Warehouse) -> DataStreamWriter:
    """Record gaps between consecutive loads that breach a feed's freshness thresholds.

    Every threshold is at least a day, so an outage runs from one day's last load to a later day's
    first load. Only those two timestamps are stored per day, however often a feed loads.
    """
    state_table = warehouse.table(LOAD_DAYS)
    load_times_df = union_by_name(
        df.select(
            lit(feed.name).alias("platform"), col("_loaded_at").alias("first_load")
        )
        for feed, df in read_ad_streams(warehouse.spark, inbox).items()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_new_batch(state_table, batch_id):
            loads_df = batch_df.selectExpr(
                "*", "1L AS first_rows", "first_load AS last_load"
            )
            if state_table.exists():
                loads_df = loads_df.unionByName(state_table.read())
            state_table.replace(_summarize_daily_loads(loads_df), {"batch": batch_id})
        warehouse.table(FEED_OUTAGES).replace(
            find_outages(state_table.read()), {"batch": batch_id}
        )

    return write_batches(load_times_df, warehouse, "monitor_outages", write_batch)


def find_outages(daily_loads_df: DataFrame) -> DataFrame:
    """Return the gaps between load dates that breach each platform's freshness thresholds."""
    load_window = Window.partitionBy("platform").orderBy("first_load")
    gap_hours = hours_between(col("silent_from"), col("first_load"))
    severity = coalesce(
        *[
            when(col("platform") == feed.name, freshness_status(gap_hours, feed))
            for feed in AD_FEEDS
        ]
    )
    return (
        daily_loads_df.withColumn("silent_from", lag("last_load").over(load_window))
        .select(
            "platform",
            "silent_from",
            col("first_load").alias("resumed_at"),
            gap_hours.alias("gap_hours"),
            severity.alias("severity"),
            col("first_rows").alias("catch_up_rows"),
        )
        .filter("silent_from IS NOT NULL AND severity != 'pass'")
    )


def _summarize_daily_loads(loads_df: DataFrame) -> DataFrame:
    """Return the first load's time and row count, and the last load's time, per platform and day."""
    last_load = F.max("last_load").alias("last_load")
    return (
        loads_df.groupBy("platform", "first_load")
        .agg(F.sum("first_rows").alias("first_rows"), last_load)
        .groupBy("platform", to_date("first_load"))
        .agg(F.min(struct("first_load", "first_rows")).alias("first"), last_load)
        .select("platform", "first.*", "last_load")
    )


def _with_quality_flags(raw_df: DataFrame, feed: Feed) -> DataFrame:
    impressions, clicks, amount = (col(feed.source_of(name)) for name in MEASURES)
    return raw_df.withColumns(
        {
            "null_id": isnull(feed.id_column),
            "null_date": isnull(feed.source_of("spend_date")),
            "null_measure": impressions.isNull() | clicks.isNull() | amount.isNull(),
            "negative": amount < 0,
        }
    )


def _create_small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's configuration but only a few state store partitions.

    Spark commits every state partition after every micro-batch, and by default there are as many
    as shuffle partitions. The scan and partial aggregation stay fully parallel.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
    return session
