"""Conform the ad feeds to a common schema.

Throughout the project, "spend rows" have the ``STAGED_COLUMNS`` plus ``spend_cents``, which is used
for summing spend. Other raw columns, such as the load timestamp or tenant, pass through.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from spendloom.functions.numbers import (
    usd_to_cents,
    safe_divide,
    sum_or_zero,
    cents_to_usd,
)
from spendloom.models.calendar import FIRST_DAY, LAST_DAY
from spendloom.operators.conform import conform, conform_with_errors, conform_with_flag
from spendloom.operators.frames import union_by_name
from spendloom.sources.tables import RawAds

CAMPAIGN_KEYS = ("platform", "campaign_id")
CAMPAIGN_DAY_KEYS = (*CAMPAIGN_KEYS, "spend_date")
MEASURES = ("impressions", "clicks", "spend_cents")
STAGED_COLUMNS = (
    "campaign_id",
    "campaign_name",
    "spend_date",
    "impressions",
    "clicks",
    "spend_usd",
    "platform",
)


def spend_rows(raw: RawAds, strict: bool = False) -> DataFrame:
    """Union the convertible rows of all feeds. With ``strict``, conversion errors fail the job."""
    unioned = union_by_name(
        conform(df, feed.fields, strict).withColumn("platform", lit(feed.name))
        for feed, df in raw.items()
    )
    return unioned.withColumn("spend_usd", cents_to_usd("spend_cents", 12))


def conform_spend_with_flag(raw: RawAds) -> DataFrame:
    """Conform all raw rows to the common schema and add a ``convertible`` flag."""
    return union_by_name(
        conform_with_flag(df, feed.fields).withColumn("platform", lit(feed.name))
        for feed, df in raw.items()
    )


def conform_spend_with_errors(raw: RawAds) -> DataFrame:
    """Conform all raw rows for staging, setting ``failed_columns`` and ``record`` on failures."""
    unioned = union_by_name(
        conform_with_errors(df, feed.fields).withColumn("platform", lit(feed.name))
        for feed, df in raw.items()
    )
    return unioned.withColumn("spend_usd", cents_to_usd("spend_cents", 12)).drop(
        "spend_cents"
    )


def with_cents(df: DataFrame) -> DataFrame:
    """Add ``spend_cents`` back to rows read from a stored table."""
    return df.withColumn("spend_cents", usd_to_cents(col("spend_usd")))


def filter_raw_ads(raw: RawAds, condition: Column) -> RawAds:
    """Filter each feed by the given condition."""
    return {feed: df.filter(condition) for feed, df in raw.items()}


def get_spend_in_range(
    raw: RawAds, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return the spend rows in a date range, which defaults to the reporting calendar.

    Valid date strings sort chronologically, so the filter is applied to the raw string column,
    where it is pushed down to the Parquet scan.
    """
    bounds = first_day.isoformat(), last_day.isoformat()
    return spend_rows(
        {
            feed: df.filter(col(feed.source_of("spend_date")).between(*bounds))
            for feed, df in raw.items()
        }
    )


def get_campaign_spend(
    raw: RawAds, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Return the ``get_spend_in_range`` rows that have a non-null ``campaign_id``."""
    return get_spend_in_range(raw, first_day, last_day).filter(isnotnull("campaign_id"))


def campaign_days(spend: DataFrame) -> DataFrame:
    """Sum the measures by campaign and day.

    The result has at most one row per campaign and calendar day regardless of input volume, which
    bounds the size of any window partitioned by campaign.
    """
    return spend.groupBy(*CAMPAIGN_DAY_KEYS).agg(*sum_measures())


def sum_measures() -> list[Column]:
    """Return a sum expression for each measure, keeping its name and treating nulls as 0."""
    return [sum_or_zero(name).alias(name) for name in MEASURES]


def performance_columns() -> list[Column | str]:
    """Return report columns for summed measures. Ratios are derived from sums, never averaged."""
    impressions, clicks, cents = map(col, MEASURES)
    return [
        "impressions",
        "clicks",
        cents_to_usd(cents).alias("spend_usd"),
        safe_divide(clicks, impressions).alias("ctr"),
        safe_divide(cents / 100, clicks).alias("cpc_usd"),
    ]
