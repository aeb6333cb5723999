"""Forecast each active campaign's daily spend.

Spend is modelled per campaign as a time-varying level times a weekend factor. The model is fitted
on log spend to limit the influence of outliers. It uses only weighted means, so all campaigns are
fitted in a single aggregation.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    lit,
    log,
    posexplode,
    try_divide,
    when,
)

from spendloom.functions.dates import is_weekend
from spendloom.functions.numbers import cents_to_usd
from spendloom.models.spend import CAMPAIGN_KEYS, campaign_days, get_campaign_spend
from spendloom.sources.tables import read_ads

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
# Budgets change within days, while a campaign's weekly seasonality is stable.
LEVEL_HALF_LIFE_DAYS = 5
PATTERN_HALF_LIFE_DAYS = 60
# Strength, in days, of the prior that there is no weekend effect.
PATTERN_PRIOR_DAYS = 0.5


def campaign_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 3, 18),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily spend from ``first_day`` onward, training only on earlier days.

    A campaign is active if it had spend on at least 14 of the last 28 days. For evaluation, the
    output includes the mean over those spend days as a baseline, and actual spend where available.
    """
    last_day = first_day + timedelta(horizon_days - 1)
    daily_spend = (
        campaign_days(get_campaign_spend(read_ads(spark, data_dir), last_day=last_day))
        .filter("spend_cents > 0")
        .withColumn("offset", datediff("spend_date", lit(first_day)))
    )
    offset = col("offset")
    cents = col("spend_cents")
    recent_cents = when(offset.between(-BASELINE_DAYS, -1), cents)
    actuals = array(*[F.max(when(offset == day, cents)) for day in range(horizon_days)])
    campaigns = (
        daily_spend.groupBy(*CAMPAIGN_KEYS)
        .agg(
            count(recent_cents).alias("recent_days"),
            (avg(recent_cents) / 100).alias("baseline_usd"),
            actuals.alias("actuals"),
            *_fit_level_and_weekend_effect(
                log(cents / 100), is_weekend("spend_date"), offset
            ),
        )
        .filter(col("recent_days") >= MIN_BASELINE_DAYS)
    )
    forecast_date = date_add(lit(first_day), offset)
    log_forecast = col("level") + col("weekend_effect") * is_weekend(
        forecast_date
    ).cast("int")
    return campaigns.select(
        "*", posexplode("actuals").alias("offset", "actual")
    ).select(
        *CAMPAIGN_KEYS,
        forecast_date.alias("date_day"),
        "baseline_usd",
        cents_to_usd("actual").alias("actual_usd"),
        F.round(exp(log_forecast), 4).alias("forecast_usd"),
    )


def _fit_level_and_weekend_effect(
    log_spend: Column, weekend: Column, offset: Column
) -> list[Column]:
    def decay_weight(half_life: int) -> Column:
        return when(offset < 0, F.pow(lit(2), offset / half_life))

    def weighted_mean(value: Column, weight: Column) -> Column:
        return try_divide(F.sum(value * weight), F.sum(weight))

    weekend_weight = when(weekend, decay_weight(PATTERN_HALF_LIFE_DAYS))
    weekday_weight = when(~weekend, decay_weight(PATTERN_HALF_LIFE_DAYS))
    raw_effect = weighted_mean(log_spend, weekend_weight) - weighted_mean(
        log_spend, weekday_weight
    )
    shrinkage = PATTERN_PRIOR_DAYS * (
        1 / F.sum(weekend_weight) + 1 / F.sum(weekday_weight)
    )
    effect = coalesce(raw_effect / (1 + shrinkage), lit(0.0))
    level_weight = decay_weight(LEVEL_HALF_LIFE_DAYS)
    level = weighted_mean(log_spend, level_weight) - effect * weighted_mean(
        weekend.cast("int"), level_weight
    )
    return [level.alias("level"), effect.alias("weekend_effect")]
