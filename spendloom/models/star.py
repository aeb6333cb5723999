"""Build the spend star schema and the daily channel mart.

``by`` lists extra grouping columns, such as the tenant. Each group is modelled independently.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    sequence,
    shiftright,
    struct,
    unix_date,
    when,
)

from spendloom.functions.keys import pack_key, surrogate_key
from spendloom.functions.numbers import rounded_cpc, rounded_ctr, cents_to_usd
from spendloom.models.spend import CAMPAIGN_KEYS, CAMPAIGN_DAY_KEYS, MEASURES
from spendloom.operators.frames import union_by_name


def campaign_key() -> Column:
    """Return the campaign surrogate key. It includes the platform, as IDs repeat across platforms."""
    return surrogate_key(*CAMPAIGN_KEYS).alias("campaign_key")


def build_campaign_dimension(spend: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build one row per campaign and name, so a renamed campaign has duplicate keys."""
    campaigns = spend.groupBy(*by, "campaign_id", "campaign_name", "platform").agg(
        F.min("spend_date").alias("first_seen_date"),
        F.max("spend_date").alias("last_seen_date"),
    )
    return campaigns.select(*by, campaign_key(), *campaigns.columns[len(by) :])


def build_latest_campaign_dimension(spend: DataFrame) -> DataFrame:
    """Build exactly one row per campaign, using its latest non-null name."""
    name = col("campaign_name")
    latest = F.max(when(name.isNotNull(), struct("last_seen_date", name)))
    campaigns = (
        build_campaign_dimension(spend)
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            latest["campaign_name"].alias("campaign_name"),
            F.min("first_seen_date").alias("first_seen_date"),
            F.max("last_seen_date").alias("last_seen_date"),
            count(name).alias("name_count"),
        )
    )
    return campaigns.select(
        campaign_key(),
        "campaign_id",
        "campaign_name",
        "platform",
        "first_seen_date",
        "last_seen_date",
        "name_count",
    )


def build_daily_fact(spend: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per spend row and append the ``keep`` columns, without a shuffle."""
    return spend.select(*_fact_columns(), *keep)


@cache
def _fact_columns() -> tuple[Column | str, ...]:
    impressions, clicks, cents = map(col, MEASURES)
    return (
        surrogate_key(*CAMPAIGN_DAY_KEYS).alias("spend_key"),
        campaign_key(),
        col("spend_date").alias("date_key"),
        "platform",
        "impressions",
        "clicks",
        "spend_usd",
        rounded_cpc(cents, clicks).alias("cpc_usd"),
        rounded_ctr(clicks, impressions).alias("ctr"),
    )


def to_mart_input(spend: DataFrame) -> DataFrame:
    """Adapt spend rows for ``build_channel_mart`` without the cost of hashing surrogate keys.

    Within a platform, the campaign ID identifies a campaign just as the surrogate key does.
    """
    return spend.withColumns(
        {"date_key": col("spend_date"), "campaign_key": col("campaign_id")}
    )


def build_channel_mart(
    fact: DataFrame,
    dim_date: DataFrame,
    channels: DataFrame,
    by: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Build one row per calendar day and platform, with the maximum of each ``latest`` column.

    ``fact`` must include ``spend_cents``. Measures are pre-aggregated map-side, so only campaign
    activity needs a large shuffle. The date dimension and channel labels are joined after the
    daily aggregation. The fact table already has the platform, so it is not joined to the campaign
    dimension, where a renamed campaign would fan out and double-count its spend.
    """
    measures = fact.select(*by, "date_key", "platform", *MEASURES, *latest)
    daily_totals = (
        union_by_name([measures, _active_campaigns(fact, by)])
        .groupBy(*by, "date_key", "platform")
        .agg(
            count("active").alias("active_campaigns"),
            *[F.sum(name).alias(name) for name in MEASURES],
            *[F.max(name).alias(name) for name in latest],
        )
        .withColumn("total_spend_usd", cents_to_usd("spend_cents", 14))
    )
    impressions, clicks, cents = map(col, MEASURES)
    reported_cents = when(isnotnull("total_spend_usd"), cents)
    enriched = daily_totals.join(dim_date, [*by, "date_key"]).join(
        channels, "platform", "left"
    )
    return enriched.select(
        *by,
        "date_day",
        "year",
        "quarter",
        "month",
        "iso_week",
        "is_weekend",
        "platform",
        "channel_name",
        "channel_group",
        "active_campaigns",
        impressions.alias("total_impressions"),
        clicks.alias("total_clicks"),
        "total_spend_usd",
        rounded_ctr(clicks, impressions, wide=True).alias("ctr"),
        rounded_cpc(reported_cents, clicks, wide=True).alias("cpc_usd"),
        *latest,
    )


def _active_campaigns(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ``active`` row per distinct campaign and day, including null campaign keys.

    Each campaign is shuffled as one bitmap per 64-day block, with a bit for each day. A high-volume
    day is spread across all tasks, which avoids skew.
    """
    epoch_day = unix_date("date_key")
    block = shiftright(epoch_day, 6).alias("block")
    day_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), epoch_day.bitwiseAND(63)
    )
    campaign = pack_key(col("campaign_key").cast("string")).alias("campaign")
    bitmaps = fact.groupBy(*by, "platform", campaign, block).agg(
        bit_or(day_mask).alias("bits")
    )
    offsets = explode(sequence(lit(0), lit(63))).alias("offset")
    days = bitmaps.select(*by, "platform", "block", "bits", offsets)
    return days.filter(bit_get("bits", "offset") == 1).select(
        *by,
        date_from_unix_date(col("block") * 64 + col("offset")).alias("date_key"),
        "platform",
        lit(True).alias("active"),
    )
