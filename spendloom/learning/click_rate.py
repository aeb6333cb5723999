"""Predict each campaign's daily click-through rate (CTR).

The prediction uses hierarchical Bayesian smoothing over four levels: the platform, its campaigns
with a similar cost per impression, the campaign itself, and the campaign on weekends or weekdays.
Each level is shrunk toward the previous one according to its impression count, so a new
campaign's estimate relies on its peers and an established one's on its recent history.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    datediff,
    floor,
    greatest,
    lit,
    log2,
    struct,
    when,
)

from spendloom.functions.dates import is_weekend
from spendloom.models.spend import (
    CAMPAIGN_KEYS,
    CAMPAIGN_DAY_KEYS,
    campaign_days,
    get_campaign_spend,
)
from spendloom.sources.tables import read_ads
from spendloom.storage.scratch import materialize

HALF_LIFE_DAYS = 10
# Strength of the prior at each level, as an equivalent number of observed clicks.
PRIOR_CLICKS = 5
PRICE_BANDS_PER_DOUBLING = 4


def click_rate_prediction(
    spark: SparkSession, data_dir: str, *, first_day: date = date(2025, 3, 18)
) -> DataFrame:
    """Train on the days before ``first_day`` and predict CTR from that day onward."""
    ads = read_ads(spark, data_dir)
    history = _prepare_daily_features(
        get_campaign_spend(ads, last_day=first_day - timedelta(1))
    )
    decay = F.pow(lit(2), datediff("spend_date", lit(first_day)) / HALF_LIFE_DAYS)
    totals = materialize(
        history.groupBy(*CAMPAIGN_KEYS, "price_band", "weekend").agg(
            *[F.sum(name).alias(name) for name in ("clicks", "impressions")],
            *[
                F.sum(col(c) * decay).alias(f"recent_{c}")
                for c in ("clicks", "impressions")
            ],
        )
    )
    # Both are small enough to broadcast: a few hundred rows, by platform and log price band.
    platforms = totals.groupBy("platform").agg(
        _sum_clicks_and_impressions("platform_wide")
    )
    peers = totals.groupBy("platform", "price_band").agg(
        _sum_clicks_and_impressions("peers")
    )
    campaigns = totals.groupBy(*CAMPAIGN_KEYS).agg(
        _sum_clicks_and_impressions("own", "recent_"),
        _sum_clicks_and_impressions("own_weekends", "recent_", col("weekend")),
        _sum_clicks_and_impressions("own_weekdays", "recent_", ~col("weekend")),
    )
    scored = (
        _prepare_daily_features(get_campaign_spend(ads, first_day=first_day))
        .join(campaigns, list(CAMPAIGN_KEYS), "left")
        .join(broadcast(peers), ["platform", "price_band"], "left")
        .join(broadcast(platforms), "platform", "left")
    )

    platform_totals = col("platform_wide")
    baseline = coalesce(
        platform_totals["clicks"] / platform_totals["impressions"], lit(0.0)
    )
    day_type_totals = when(col("weekend"), col("own_weekends")).otherwise(
        col("own_weekdays")
    )
    scored = scored.withColumn("rate", baseline)
    for observed in (col("peers"), col("own"), day_type_totals):
        scored = scored.withColumn("rate", _posterior_rate(col("rate"), observed))
    return scored.select(
        *CAMPAIGN_DAY_KEYS,
        (col("clicks") / col("impressions")).alias("actual_ctr"),
        baseline.alias("baseline_ctr"),
        F.round("rate", 9).alias("predicted_ctr"),
    )


def _prepare_daily_features(spend: DataFrame) -> DataFrame:
    valid_days = campaign_days(spend).filter(
        "impressions > 0 AND clicks BETWEEN 0 AND impressions"
    )
    log_price = log2(col("spend_cents") / col("impressions"))
    return valid_days.withColumns(
        {
            "price_band": floor(log_price * PRICE_BANDS_PER_DOUBLING),
            "weekend": is_weekend("spend_date"),
        }
    )


def _sum_clicks_and_impressions(
    name: str, prefix: str = "", condition: Column | None = None
) -> Column:
    def sum_measure(measure: str) -> Column:
        values = col(prefix + measure)
        return F.sum(values if condition is None else when(condition, values)).alias(
            measure
        )

    return struct(sum_measure("clicks"), sum_measure("impressions")).alias(name)


def _posterior_rate(prior_rate: Column, observed: Column) -> Column:
    weight = PRIOR_CLICKS / greatest(prior_rate, lit(1e-6))
    posterior = (observed["clicks"] + prior_rate * weight) / (
        observed["impressions"] + weight
    )
    return coalesce(posterior, prior_rate)
