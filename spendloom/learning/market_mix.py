"""Fit the media mix model separately for each sales market."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, datediff, isnotnull, lit, when

from spendloom.functions.numbers import safe_divide, sum_or_zero, cents_to_usd
from spendloom.learning import media_mix
from spendloom.learning.media_mix import (
    Attribution,
    estimate_attribution,
    get_insufficient_data_reason,
)
from spendloom.models.calendar import FIRST_DAY, in_calendar
from spendloom.models.spend import CAMPAIGN_KEYS, campaign_days, get_campaign_spend
from spendloom.operators.frames import union_by_name
from spendloom.sources.feeds import PLATFORMS
from spendloom.sources.tables import read_ads, read_parquet

MAX_GAP_DAYS = 90
MARKET_SCHEMA = "market_id bigint, platform string, campaign_id string"
SIGNUP_SCHEMA = "signup_id bigint, market_id bigint, signup_date date"
_FIT_RESULT_TYPES = {
    "market_id": "bigint",
    "platform": "string",
    "day_count": "int",
    "cents": "bigint",
    "signups": "bigint",
    **dict.fromkeys(Attribution._fields, "double"),
    "no_estimate_because": "string",
    "stray_day_count": "int",
    "stray_cents": "bigint",
}

# Pickle the model code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(media_mix)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def market_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each market's signups to platform spend, to show where spend is effective.

    Returns one row per market and platform, with the same estimates as ``media_mix_attribution``.
    A market's fit period runs from its first to its last spend day, excluding isolated days (those
    with no other spend day within ``MAX_GAP_DAYS``) unless all are isolated. ``stray_day_count``
    is the market's number of excluded isolated days, and ``stray_spend_usd`` is the platform's
    spend on them. Longer gaps with no signups are treated as missing data and excluded from the
    fit. Signups are deduplicated. Signups and campaigns without a market are dropped.
    """
    markets = read_parquet(spark, f"{data_dir}/campaign_markets.parquet", MARKET_SCHEMA)
    signups = read_parquet(spark, f"{data_dir}/market_signups.parquet", SIGNUP_SCHEMA)
    spend = campaign_days(get_campaign_spend(read_ads(spark, data_dir))).join(
        markets, list(CAMPAIGN_KEYS)
    )
    valid_signups = signups.where(
        isnotnull("market_id") & in_calendar(col("signup_date"))
    ).distinct()
    day = datediff(coalesce("spend_date", "signup_date"), lit(FIRST_DAY)).alias("day")
    platform_cents = [
        sum_or_zero(when(col("platform") == name, col("spend_cents"))).alias(name)
        for name in PLATFORMS
    ]
    days = (
        union_by_name([spend, valid_signups])
        .groupBy("market_id", day)
        .agg(
            count("signup_id").alias("signups"),
            count("platform").alias("spend_rows"),
            *platform_cents,
        )
    )

    # Each market has at most one row per calendar day: the data is small, but fitting is CPU-heavy.
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _FIT_RESULT_TYPES.items())
    fitted = (
        days.repartition(num_partitions, "market_id")
        .groupBy("market_id")
        .applyInPandas(_fit_market, schema)
    )
    share = safe_divide(col("attributed_signups"), col("signups"))
    usd_names = {"cents": "spend_usd", "stray_cents": "stray_spend_usd"}
    fitted = fitted.withColumns(
        {name: cents_to_usd(name) for name in usd_names}
    ).withColumnsRenamed(usd_names)
    isolated_cols = "stray_day_count", "stray_spend_usd"
    return fitted.select(
        *fitted.drop(*isolated_cols).columns,
        share.alias("attributed_share"),
        *isolated_cols,
    )


def _select_fit_period(
    spend_days: np.ndarray, signup_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the days to fit and the excluded isolated days. ``spend_days`` must be sorted."""
    runs = np.split(spend_days, np.flatnonzero(np.diff(spend_days) > MAX_GAP_DAYS) + 1)
    included = np.concatenate([run for run in runs if len(run) > 1] or runs)
    gaps = [
        np.arange(included[i] + 1, included[i + 1])
        for i in np.flatnonzero(np.diff(included) > 1)
    ]
    gaps = [
        gap
        for gap in gaps
        if len(gap) < MAX_GAP_DAYS or np.isin(gap, signup_days).any()
    ]
    isolated_days = np.setdiff1d(spend_days, included)
    return np.setdiff1d(np.concatenate([included, *gaps]), isolated_days), isolated_days


def _fit_market(days: pd.DataFrame) -> pd.DataFrame:
    spend_days = np.sort(days.day[days.spend_rows > 0])
    period, isolated_days = _select_fit_period(
        spend_days, days.day[days.signups > 0].to_numpy()
    )
    series = days.set_index("day").reindex(period, fill_value=0)
    daily_signups = series.signups.to_numpy(float)
    cents = series[list(PLATFORMS)].to_numpy()
    skip_reason = get_insufficient_data_reason(daily_signups)
    nan_estimates = [[np.nan] * len(Attribution._fields)] * len(PLATFORMS)
    estimates = (
        nan_estimates
        if skip_reason
        else estimate_attribution(daily_signups, cents / 100, period - period[0])
    )
    rows = [
        (
            days.market_id.iloc[0],
            platform,
            len(series),
            total_cents,
            int(daily_signups.sum()),
            *estimate,
            skip_reason,
        )
        for platform, total_cents, estimate in zip(
            PLATFORMS, cents.sum(axis=0), estimates
        )
    ]
    isolated_cents = days.loc[days.day.isin(isolated_days), list(PLATFORMS)].sum()
    rows = [
        (*row, len(isolated_days), amount) for row, amount in zip(rows, isolated_cents)
    ]
    return pd.DataFrame(rows, columns=list(_FIT_RESULT_TYPES))
