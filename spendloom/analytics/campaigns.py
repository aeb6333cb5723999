"""Campaign rankings and name history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, isnotnull, row_number

from spendloom.functions.dates import month_start
from spendloom.functions.numbers import sum_or_zero, cents_to_usd
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange
from spendloom.models.spend import (
    CAMPAIGN_KEYS,
    get_campaign_spend,
    sum_measures,
    performance_columns,
    spend_rows,
)
from spendloom.models.star import build_latest_campaign_dimension
from spendloom.operators.history import SCD2History
from spendloom.operators.ranking import with_running_totals
from spendloom.sources.tables import read_ads

NAME_HISTORY = SCD2History(
    keys=CAMPAIGN_KEYS,
    at="spend_date",
    values=("campaign_name",),
    tracked=("campaign_name",),
)


def top_campaigns_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rank the top campaigns by spend per platform and month, using their latest names.

    Spark applies the rank limit before the shuffle, so no task sorts a whole month.
    """
    raw_ads = read_ads(spark, data_dir)
    month_window = Window.partitionBy("platform", "month_start")
    spend_rank = row_number().over(
        month_window.orderBy(desc("spend_cents"), "campaign_id")
    )
    top_campaigns = (
        get_campaign_spend(raw_ads, *calendar)
        .groupBy(*CAMPAIGN_KEYS, month_start("spend_date").alias("month_start"))
        .agg(*sum_measures())
        .withColumn("spend_rank", spend_rank)
        .filter(col("spend_rank") <= top)
    )
    return top_campaigns.join(
        build_latest_campaign_dimension(spend_rows(raw_ads)), list(CAMPAIGN_KEYS)
    ).select(
        "platform",
        "month_start",
        "spend_rank",
        "campaign_id",
        "campaign_name",
        *performance_columns(),
    )


def spend_concentration(
    spark: SparkSession,
    data_dir: str,
    *,
    core_percent: int = 80,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rank campaigns by lifetime spend and flag those making up most of each platform's total."""
    lifetime_spend = (
        get_campaign_spend(read_ads(spark, data_dir), *calendar)
        .groupBy(*CAMPAIGN_KEYS)
        .agg(sum_or_zero("spend_cents").alias("cents"))
        .filter("cents > 0")
    )
    ranked = with_running_totals(
        lifetime_spend, ["platform"], [desc("cents"), asc("campaign_id")], value="cents"
    )
    preceding_spend = (col("running_total") - col("cents")).cast("decimal(19,0)")
    platform_spend = col("group_total").cast("decimal(19,0)")
    return ranked.select(
        *CAMPAIGN_KEYS,
        cents_to_usd("cents").alias("spend_usd"),
        col("rank").alias("spend_rank"),
        (col("running_total") / col("group_total")).alias("cumulative_share"),
        (preceding_spend * 100 < platform_spend * core_percent).alias("is_core"),
    )


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of campaign names from the daily ad rows."""
    named_rows = spend_rows(read_ads(spark, data_dir)).filter(
        isnotnull("campaign_name")
    )
    return NAME_HISTORY.numbered(NAME_HISTORY.versions(named_rows)).select(
        *CAMPAIGN_KEYS, "version_no", "campaign_name", "valid_from", "valid_to"
    )
