"""Estimate how each campaign's clicks respond to its spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from spendloom.models.spend import CAMPAIGN_KEYS, campaign_days, get_campaign_spend
from spendloom.sources.tables import read_ads


def campaign_response_curves(
    spark: SparkSession, data_dir: str, *, min_days: int = 14
) -> DataFrame:
    """Regress log clicks on log daily spend for each campaign.

    An elasticity below 1 indicates diminishing returns. The fits use regression aggregate
    functions, so all campaigns are fitted in one pass.
    """
    spend_usd = col("spend_cents") / 100
    regr_args = log("clicks"), log(spend_usd)
    has_variance = (F.min("spend_cents") < F.max("spend_cents")) & (
        F.min("clicks") < F.max("clicks")
    )
    clicks_at_mean = exp(
        regr_intercept(*regr_args) + regr_slope(*regr_args) * log(avg(spend_usd))
    )
    return (
        campaign_days(get_campaign_spend(read_ads(spark, data_dir)))
        .filter("spend_cents > 0 AND clicks > 0")
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            count("*").alias("day_count"),
            regr_slope(*regr_args).alias("elasticity"),
            clicks_at_mean.alias("clicks_at_mean_spend"),
            when(has_variance, regr_r2(*regr_args)).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter(col("varies") & (col("day_count") >= min_days))
        .drop("varies")
    )
