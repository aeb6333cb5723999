"""Audit tenant deliveries for invalid lines, header drift, missing data and restatements."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from spendloom.functions.numbers import sum_or_zero, cents_to_usd
from spendloom.models.spend import MEASURES, spend_rows
from spendloom.operators.frames import union_by_name
from spendloom.operators.history import get_next_timestamps
from spendloom.sources import landing
from spendloom.sources.feeds import AD_FEEDS, FEEDS
from spendloom.sources.landing import DELIVERY_KEYS
from spendloom.sources.tables import read_lines
from spendloom.storage.scratch import checkpoint
from spendloom.storage.warehouse import Warehouse


def csv_rejects(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each line against its feed's schema and quarantine rejects with the reason."""
    lines = read_lines(spark, data_dir, *FEEDS)
    with_layout = landing.with_header_layout(lines, landing.list_files(lines))
    rejects = union_by_name(
        landing.filter_rejected(landing.parse_records(with_layout, feed))
        for feed in FEEDS
    )
    return Warehouse(spark, warehouse_dir).store("quarantine.csv_rejects", rejects)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that are missing, added or moved in each delivery's headers."""
    files = landing.list_files(
        read_lines(spark, data_dir, *FEEDS, outline_suffices=True)
    )
    file_columns = files.withColumn("expected", landing.expected_header()).withColumn(
        "column_name", explode(array_union("expected", "header"))
    )
    actual_position = array_position("header", col("column_name"))
    expected_position = array_position("expected", col("column_name"))
    drift = (
        when(actual_position == 0, "missing")
        .when(expected_position == 0, "added")
        .when(actual_position != expected_position, "moved")
    )
    return (
        file_columns.withColumn("drift", drift)
        .filter(isnotnull("drift"))
        .groupBy(*DELIVERY_KEYS, "column_name", "drift")
        .agg(count("*").alias("file_count"))
    )


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or empty deliveries by tenant, feed and day.

    Every feed is expected from every tenant on each day that has at least one delivery.
    """
    deliveries = checkpoint(
        read_lines(spark, data_dir, outline_suffices=True)
        .groupBy(*DELIVERY_KEYS)
        .agg(bool_or(landing.is_data_line()).alias("has_data"))
        .withColumn("delivery_day", to_date("delivered_at"))
    )
    days = deliveries.agg(collect_set("delivery_day")).scalar()
    expected = (
        deliveries.select("tenant")
        .distinct()
        .withColumn("days", days)
        .select("tenant", explode("days").alias("delivery_day"))
        .withColumn("feed", explode(lit([feed.name for feed in FEEDS])))
    )
    daily = (
        union_by_name([expected, landing.filter_by_feeds(deliveries, *FEEDS)])
        .groupBy("tenant", "feed", "delivery_day")
        .agg(
            F.max("delivered_at").alias("latest"),
            max_by("has_data", "delivered_at").alias("has_data"),
        )
    )
    feed_window = Window.partitionBy("tenant", "feed").orderBy("delivery_day")
    prior_days_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(
        "tenant",
        "feed",
        "delivery_day",
        when(isnull("latest"), "absent")
        .when(~col("has_data"), "empty")
        .alias("problem"),
        F.max("latest").over(prior_days_window).alias("previous_delivery"),
    ).filter(isnotnull("problem"))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the campaign days that each ad export added, removed or restated.

    Each row is weighted +1 in its own delivery and -1 in the next, so a single aggregation
    computes all deltas without a self-join.
    """
    lines = read_lines(spark, data_dir, *AD_FEEDS)
    files = checkpoint(landing.list_files(lines))
    feed_window = Window.partitionBy("tenant", "feed").orderBy("delivered_at")
    deliveries = get_next_timestamps(
        files, "delivered_at", ["tenant", "feed"]
    ).withColumn("replaces", row_number().over(feed_window) > 1)
    with_layout = landing.with_header_layout(
        lines, files.join(deliveries, list(DELIVERY_KEYS))
    )
    raw = {
        feed: landing.filter_accepted(landing.parse_records(with_layout, feed))
        for feed in AD_FEEDS
    }
    signed_entries = array(
        struct(when(col("replaces"), col("delivered_at")), lit(1)),
        struct(when(isnotnull("next_at"), col("next_at")), lit(-1)),
    )
    sign = col("sign")
    deltas = (
        spend_rows(raw)
        .filter("campaign_id IS NOT NULL AND spend_date IS NOT NULL")
        .select("*", inline(signed_entries).alias("compared_at", "sign"))
        .filter(isnotnull("compared_at"))
        .groupBy("tenant", "platform", "compared_at", "campaign_id", "spend_date")
        .agg(
            when(F.min(sign) > 0, "added")
            .when(F.max(sign) < 0, "removed")
            .alias("one_sided"),
            *[
                sum_or_zero(col(name).cast("bigint") * sign).alias(name)
                for name in MEASURES
            ],
        )
    )
    has_changed = (
        "one_sided IS NOT NULL OR impressions != 0 OR clicks != 0 OR spend_cents != 0"
    )
    return deltas.filter(has_changed).select(
        "tenant",
        "platform",
        col("compared_at").alias("delivered_at"),
        "campaign_id",
        "spend_date",
        coalesce("one_sided", lit("restated")).alias("change_type"),
        col("impressions").alias("impressions_delta"),
        col("clicks").alias("clicks_delta"),
        cents_to_usd("spend_cents").alias("spend_delta_usd"),
    )
