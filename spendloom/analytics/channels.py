"""Channel performance over calendar periods."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    date_sub,
    explode,
    extract,
    lit,
    unix_date,
    weekday,
    weekofyear,
    year,
)

from spendloom.analytics.customers import signups
from spendloom.functions import dates
from spendloom.functions.numbers import safe_divide, sum_or_zero, cents_to_usd
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange, in_calendar
from spendloom.models.spend import (
    CAMPAIGN_KEYS,
    get_spend_in_range,
    sum_measures,
    performance_columns,
)
from spendloom.operators.frames import union_by_name
from spendloom.sources.tables import read_ads, read_channels, read_snapshots


def channel_period_rollup(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Roll up channel performance by month, quarter, year and all time, with subtotals.

    Rows are pre-aggregated by campaign and month before being exploded into longer periods. Each
    campaign belongs to one platform, so subtotals do not need a separate distinct count.
    """
    month = col("month")
    period_labels = create_map(
        *(lit("month"), dates.month_label(month)),
        *(lit("quarter"), dates.quarter_label(month)),
        *(lit("year"), year(month).cast("string")),
        *(lit("total"), lit("all")),
    )
    period_keys = ["period_type", "period_label"]
    return (
        get_spend_in_range(read_ads(spark, data_dir), *calendar)
        .groupBy(*CAMPAIGN_KEYS, dates.month_start("spend_date").alias("month"))
        .agg(*sum_measures())
        .select("*", explode(period_labels).alias(*period_keys))
        .groupBy(*period_keys, *CAMPAIGN_KEYS)
        .agg(*sum_measures())
        .withColumn("platform", explode_platform_with_total())
        .groupBy(*period_keys, "platform")
        .agg(count("*").alias("active_campaigns"), *sum_measures())
        .select(*period_keys, "platform", "active_campaigns", *performance_columns())
    )


def channel_weekly_trend(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Report each channel's spend, share of total spend and week-over-week change per ISO week."""
    week_start = date_sub("spend_date", weekday("spend_date"))
    weekly_spend = (
        get_spend_in_range(read_ads(spark, data_dir), *calendar)
        .groupBy("platform", week_start.alias("week_start"))
        .agg(sum_or_zero("spend_cents").alias("cents"))
    )
    cents = col("cents")
    platform_window = Window.partitionBy("platform").orderBy(unix_date("week_start"))
    previous_cents = F.sum(cents).over(platform_window.rangeBetween(-7, -7))
    return weekly_spend.join(read_channels(spark, data_dir), "platform", "left").select(
        "platform",
        "week_start",
        extract(lit("YEAROFWEEK"), "week_start").alias("iso_year"),
        weekofyear("week_start").alias("iso_week"),
        "channel_group",
        cents_to_usd(cents).alias("spend_usd"),
        safe_divide(cents, F.sum(cents).over(Window.partitionBy("week_start"))).alias(
            "spend_share"
        ),
        cents_to_usd(previous_cents).alias("previous_spend_usd"),
        cents_to_usd(cents - previous_cents).alias("spend_change_usd"),
    )


def weekday_performance(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare spend, click-through rate and cost per click across the days of the week."""
    return (
        get_spend_in_range(read_ads(spark, data_dir), *calendar)
        .groupBy("platform", "spend_date")
        .agg(*sum_measures())
        .groupBy(
            "platform",
            dates.day_of_week("spend_date").alias("day_of_week"),
            dates.is_weekend("spend_date").alias("is_weekend"),
        )
        .agg(count("*").alias("day_count"), *sum_measures())
        .select(
            "platform", "day_of_week", "is_weekend", "day_count", *performance_columns()
        )
    )


def cost_per_signup(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute monthly ad spend per signup and per signup currently on a paid plan."""
    spend = get_spend_in_range(read_ads(spark, data_dir), *calendar).select(
        col("spend_date").alias("day"), "spend_cents"
    )
    signup_rows = signups(read_snapshots(spark, data_dir)).filter(
        in_calendar(col("day"), *calendar)
    )
    dollars = col("cents") / 100
    return (
        union_by_name([spend, signup_rows])
        .groupBy(dates.month_start("day").alias("month_start"))
        .agg(
            sum_or_zero("spend_cents").alias("cents"),
            count("customer_id").alias("signups"),
            count_if("paying").alias("paying_signups"),
        )
        .select(
            "month_start",
            cents_to_usd("cents").alias("spend_usd"),
            "signups",
            "paying_signups",
            safe_divide(dollars, col("signups")).alias("usd_per_signup"),
            safe_divide(dollars, col("paying_signups")).alias("usd_per_paying_signup"),
        )
    )


def explode_platform_with_total() -> Column:
    """Explode each row into two: one for its platform and one for the ``all`` subtotal."""
    return explode(array("platform", lit("all")))
