"""Update spend tables incrementally as loads arrive, recomputing only what the new rows affect.

Each table stores a watermark per feed. A job splits the later loads into ``increments`` batches
and, if interrupted, resumes from the first uncommitted batch. The job fails if rows are added to a
load that was already ingested.
"""

from collections import ChainMap
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from spendloom.functions.dates import month_start, stamp
from spendloom.functions.numbers import cents_to_usd
from spendloom.models import star
from spendloom.models.spend import (
    CAMPAIGN_DAY_KEYS,
    MEASURES,
    sum_measures,
    filter_raw_ads,
    spend_rows,
    with_cents,
)
from spendloom.operators.frames import collect_distinct_values, union_by_name
from spendloom.plans.incremental_mart import IncrementalMart
from spendloom.plans.increments import (
    is_after_watermark,
    get_balanced_cutoffs,
    compute_progress,
)
from spendloom.sources.tables import RawAds, read_ads, read_channels
from spendloom.storage.table import Table
from spendloom.storage.warehouse import Warehouse


def spend_restatement_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    increments: int = 3
) -> DataFrame:
    """Upsert one row per campaign and day, keeping the measures from the latest load."""
    raw_ads = read_ads(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table(
        "silver.restated_spend", partition_by="month"
    )
    for loads, progress in _iter_pending_loads(raw_ads, table, increments):
        updates_df = spend_rows(loads).filter(
            "campaign_id IS NOT NULL AND spend_date IS NOT NULL"
        )
        merge_restatements(updates_df, table, progress)
    return table.read().drop("month")


def merge_restatements(updates_df: DataFrame, table: Table, progress: dict) -> None:
    """Upsert spend from complete, newer loads, rewriting only the affected month partitions."""
    versions_df = updates_df.groupBy(*CAMPAIGN_DAY_KEYS, "_loaded_at").agg(
        *sum_measures(), count("*").alias("line_count"), lit(1).alias("load_count")
    )
    current_version, months = table.current(), []
    if current_version:
        months = collect_distinct_values(
            updates_df, month_start("spend_date"), "months"
        )
        versions_df = union_by_name(
            [versions_df, with_cents(table.read(current_version.only(months)))]
        )
    latest_measures = [
        max_by(name, "_loaded_at").alias(name) for name in (*MEASURES, "line_count")
    ]
    merged_df = versions_df.groupBy(*CAMPAIGN_DAY_KEYS).agg(
        *latest_measures,
        F.sum("load_count").alias("load_count"),
        F.max("_loaded_at").alias("_loaded_at"),
    )
    output_df = merged_df.select(
        *CAMPAIGN_DAY_KEYS,
        "impressions",
        "clicks",
        cents_to_usd("spend_cents").alias("spend_usd"),
        "line_count",
        "load_count",
        "_loaded_at",
        month_start("spend_date").alias("month"),
    )
    table.replace_partitions(output_df, months, progress)


def mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    increments: int = 3
) -> DataFrame:
    """Refresh the channel mart, recomputing only the days with new or late-arriving rows."""
    raw_ads = read_ads(spark, data_dir)
    incremental_mart = IncrementalMart(
        Warehouse(spark, warehouse_dir),
        fact="gold.fct_spend_by_load",
        mart="gold.channel_performance_by_load",
        channels=read_channels(spark, data_dir),
        latest=["_loaded_at"],
    )
    incremental_mart.catch_up()
    for loads, progress in _iter_pending_loads(
        raw_ads, incremental_mart.fact, increments
    ):
        incremental_mart.add(
            star.build_daily_fact(
                spend_rows(loads), keep=["_loaded_at", "campaign_id"]
            ),
            progress,
        )
    return incremental_mart.mart.read().withColumnRenamed(
        "_loaded_at", "last_loaded_at"
    )


def _iter_pending_loads(
    raw_ads: RawAds, table: Table, increments: int
) -> Iterator[tuple[RawAds, dict]]:
    """Yield increments of unprocessed loads, each with the progress to store.

    The caller must store that progress before requesting the next increment. A feed's watermark
    never advances past its own latest load, so a lagging feed loses no data.
    """

    def get_unprocessed_ads() -> RawAds:
        return {
            feed: df.filter(is_after_watermark("_loaded_at", table, feed.name))
            for feed, df in raw_ads.items()
        }

    cutoffs = get_balanced_cutoffs(
        union_by_name(get_unprocessed_ads().values()), "_loaded_at", increments
    )
    if not cutoffs and not table.exists():
        yield raw_ads, {}
    progress_per_feed = [
        compute_progress(df, "_loaded_at", cutoffs, table, feed.name)
        for feed, df in raw_ads.items()
    ]
    for cutoff, *progress_at_cutoff in zip(cutoffs, *progress_per_feed):
        yield filter_raw_ads(
            get_unprocessed_ads(), col("_loaded_at") <= stamp(cutoff)
        ), dict(ChainMap(*progress_at_cutoff))
