"""Approximate aggregates using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from spendloom.analytics.channels import explode_platform_with_total
from spendloom.functions.dates import month_label, month_start, quarter_label
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange
from spendloom.models.spend import CAMPAIGN_KEYS, get_campaign_spend, get_spend_in_range
from spendloom.operators.frames import union_by_name
from spendloom.sources.tables import read_ads
from spendloom.storage.warehouse import Warehouse

# 2^14 registers take about 8 KB and give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / 1000.
QUANTILE_ACCURACY = 1000
# With 4096 counters, the frequency error is below 0.1% of the total row count.
FREQUENCY_COUNTERS = 4096


def approx_active_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Estimate distinct campaigns per month, quarter and all time from stored daily sketches."""
    sketches = daily_campaign_sketches(
        get_campaign_spend(read_ads(spark, data_dir), *calendar)
    )
    stored = Warehouse(spark, warehouse_dir).store(
        "gold.daily_campaign_sketches", sketches
    )
    return campaigns_per_period(stored)


def daily_campaign_sketches(spend: DataFrame) -> DataFrame:
    """Compute a HyperLogLog sketch of campaigns and a row count per platform and day."""
    return spend.groupBy("platform", "spend_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*CAMPAIGN_KEYS), DISTINCT_SKETCH_BITS).alias(
            "campaigns"
        ),
    )


def campaigns_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches by period. Summing daily counts would double-count campaigns."""
    day = col("spend_date")
    period_labels = array(month_label(day), quarter_label(day), lit("all"))
    # Union the sketch with itself so the estimate does not depend on row order.
    merged = hll_union_agg("campaigns")
    estimate = hll_sketch_estimate(hll_union(merged, merged))
    return (
        sketches.withColumn("period_label", explode(period_labels))
        .withColumn("platform", explode_platform_with_total())
        .groupBy("period_label", "platform")
        .agg(
            F.sum("row_count").alias("row_count"), estimate.alias("campaigns_estimate")
        )
    )


def approx_cpc_quantiles(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of cost per click per platform and month."""
    percentiles = (50, 90, 99)
    cpc = col("spend_cents") / 100 / col("clicks")
    quantiles = percentile_approx(
        cpc, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_spend_in_range(read_ads(spark, data_dir), *calendar)
        .filter("clicks > 0 AND spend_cents >= 0")
        .groupBy("platform", month_start("spend_date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            *[
                quantiles[index].alias(f"cpc_p{p}")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter campaigns (1% or more of a feed's rows) with a frequent-items sketch.

    The threshold is an estimated share of 0.75%. The sketch's error is well under 0.25%, so no
    campaign at or above 1% is missed and none below 0.5% is reported.
    """
    campaign_ids = union_by_name(
        df.select(lit(feed.name).alias("platform"), col(feed.id_column).alias("id"))
        for feed, df in read_ads(spark, data_dir).items()
    )
    frequent_items = expr(f"approx_top_k(id, 200, {FREQUENCY_COUNTERS})")
    return (
        campaign_ids.filter(isnotnull("id"))
        .groupBy("platform")
        .agg(count("*").alias("feed_rows"), frequent_items.alias("frequent"))
        .select(
            "platform",
            "feed_rows",
            inline("frequent").alias("campaign_id", "rows_estimate"),
        )
        .filter(col("rows_estimate") >= col("feed_rows") * 0.0075)
        .select(*CAMPAIGN_KEYS, "feed_rows", "rows_estimate")
    )
