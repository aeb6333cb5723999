"""Full-refresh jobs that each rebuild one spend table directly from the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, monotonically_increasing_id

from spendloom.functions.numbers import cents_to_usd
from spendloom.models import star
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange, build_date_dimension
from spendloom.models.catalog import MODELS
from spendloom.models.spend import (
    CAMPAIGN_DAY_KEYS,
    MEASURES,
    STAGED_COLUMNS,
    get_spend_in_range,
    conform_spend_with_errors,
    spend_rows,
)
from spendloom.operators.checks import Unique, enforce_checks
from spendloom.sources.tables import RawAds, read_ads, read_channels
from spendloom.storage.sizing import estimate_shuffle_partitions
from spendloom.storage.warehouse import Warehouse

UNCONVERTIBLE_COLUMNS = ("_loaded_at", "failed_columns", "record", "platform")


def stg_spend(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Conform all ad feeds and union them into the staged spend table.

    Duplicates, restatements, nulls and credits are kept. Rows that fail conversion are quarantined.
    """
    return stage_spend(read_ads(spark, data_dir), Warehouse(spark, warehouse_dir))


def stage_spend(raw_ads: RawAds, warehouse: Warehouse) -> DataFrame:
    """Overwrite the staged spend and quarantine tables, which together hold every raw row."""
    table = warehouse.table("silver.stg_spend")
    draft, rejected_df = table.draft_where(
        conform_spend_with_errors(raw_ads), isnull("record"), STAGED_COLUMNS
    )
    warehouse.table("quarantine.stg_spend").replace(
        rejected_df.select(*UNCONVERTIBLE_COLUMNS)
    )
    table.publish(draft)
    return table.read(draft)


def dim_campaign(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the campaign dimension: each campaign name with its key and first and last day."""
    dimension_df = star.build_campaign_dimension(spend_rows(read_ads(spark, data_dir)))
    return Warehouse(spark, warehouse_dir).store("gold.dim_campaign", dimension_df)


def dim_campaign_latest(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a campaign dimension with one row per key to prevent join fan-out.

    The stored dimension is replaced only after the key passes a uniqueness check.
    """
    table = Warehouse(spark, warehouse_dir).table("gold.dim_campaign_latest")
    draft = table.draft(
        star.build_latest_campaign_dimension(spend_rows(read_ads(spark, data_dir)))
    )
    dimension_df = table.read(draft)
    enforce_checks(
        "dim_campaign_latest",
        [Unique("campaign_key")],
        {"dim_campaign_latest": dimension_df},
    )
    table.publish(draft)
    return dimension_df


def fct_daily_spend(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the spend fact: keys, additive measures, cost per click and click-through rate."""
    table = MODELS["fct_daily_spend"].stored_in(Warehouse(spark, warehouse_dir))
    return table.replace(
        build_partitioned_fact(spend_rows(read_ads(spark, data_dir)))
    ).read()


def agg_channel_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build the dashboard mart: campaign counts, totals and ratios per channel and calendar day."""
    detail_df = star.to_mart_input(
        get_spend_in_range(read_ads(spark, data_dir), *calendar)
    )
    dates_df = build_date_dimension(spark, *calendar)
    mart_df = star.build_channel_mart(
        detail_df, dates_df, read_channels(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).store(
        "gold.agg_channel_performance", mart_df
    )


def build_partitioned_fact(spend_df: DataFrame) -> DataFrame:
    """Build the spend fact, repartitioned for a write partitioned by day.

    The shuffle runs before the surrogate keys are added, because they triple the row size.
    """
    repartitioned_df = _repartition_by_day_range(
        spend_df.select(*CAMPAIGN_DAY_KEYS, *MEASURES), "spend_date"
    )
    return star.build_daily_fact(
        repartitioned_df.withColumn("spend_usd", cents_to_usd("spend_cents", 12))
    )


def _repartition_by_day_range(df: DataFrame, date_column: str) -> DataFrame:
    """Range-partition the rows by date into evenly sized partitions.

    A typical day produces one file. A skewed day is split by row position in the scan, which is
    deterministic across task retries.
    """
    num_partitions = estimate_shuffle_partitions(df.sparkSession, df)
    indexed_df = df.withColumn("position", monotonically_increasing_id())
    return indexed_df.repartitionByRange(num_partitions, date_column, "position").drop(
        "position"
    )
