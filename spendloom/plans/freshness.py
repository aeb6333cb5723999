"""Source freshness checks and refresh requests for stale sources."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count_if,
    greatest,
    inline,
    lit,
    make_dt_interval,
    struct,
    when,
)

from spendloom.functions.dates import hours_between, stamp
from spendloom.operators.frames import union_by_name
from spendloom.plans.defaults import CHECK_TIME
from spendloom.sources import landing
from spendloom.sources.feeds import FEEDS, Feed
from spendloom.sources.tables import read_lines, read_raw_tables, read_sources


def source_freshness(
    spark: SparkSession, data_dir: str, *, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Check each raw source's latest ``_loaded_at`` against its warning and error thresholds."""
    tables = read_raw_tables(spark, data_dir)
    age = hours_between(F.max("_loaded_at"), stamp(checked_at))
    return union_by_name(
        tables[feed.table].agg(
            lit(feed.table).alias("source_name"),
            F.max("_loaded_at").alias("max_loaded_at"),
            age.alias("age_hours"),
            freshness_status(age, feed).alias("status"),
        )
        for feed in FEEDS
    )


def tenant_freshness(
    spark: SparkSession, data_dir: str, *, checked_at: datetime = CHECK_TIME
) -> DataFrame:
    """Check each tenant's latest non-empty delivery per feed against the freshness thresholds.

    Header-only deliveries are ignored, so an exporter that sends no data is still detected.
    """
    is_eligible = landing.is_data_line() & (col("delivered_at") <= stamp(checked_at))

    def build_freshness_struct(feed: Feed) -> Column:
        latest = F.max(
            when(is_eligible & (col("feed") == feed.name), col("delivered_at"))
        )
        age = hours_between(latest, stamp(checked_at))
        return struct(
            lit(feed.name).alias("feed"),
            latest.alias("last_delivery"),
            age.alias("age_hours"),
            freshness_status(age, feed).alias("status"),
        )

    feeds = array(*map(build_freshness_struct, FEEDS)).alias("feeds")
    tenants = (
        read_lines(spark, data_dir, outline_suffices=True).groupBy("tenant").agg(feeds)
    )
    return tenants.select("tenant", inline("feeds"))


def freshness_refresh_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    first_check: datetime = datetime(2025, 3, 19),
    last_check: datetime = datetime(2025, 4, 3),
) -> DataFrame:
    """Replay an hourly sensor that requests a refresh when a source exceeds its error threshold.

    Each load is bucketed into the first check at or after it, so the window functions run over
    one row per check regardless of source size.
    """
    check_count = (last_check - first_check) // timedelta(hours=1) + 1
    check_index = ceil(hours_between(stamp(first_check), col("load")))
    loads = [
        source.rows.filter(col(source.load_column) <= stamp(last_check))
        .groupBy(col(source.load_column).alias("load"))
        .agg(F.max("_loaded_at").alias("stamp"))
        .select(
            greatest(check_index, lit(0)).alias("hour"),
            struct("load", "stamp").alias(source.feed.name),
        )
        for source in read_sources(spark, data_dir)
    ]
    hourly_checks = (
        union_by_name([spark.range(check_count, numPartitions=1).toDF("hour"), *loads])
        .filter(col("hour") < check_count)
        .groupBy("hour")
        .agg(*[F.max(feed.name).alias(feed.name) for feed in FEEDS])
    )

    running_window = Window.orderBy("hour")
    checked_at = stamp(first_check) + make_dt_interval(lit(0), col("hour").cast("int"))

    def is_stale(feed: Feed) -> Column:
        age = hours_between(F.max(feed.name).over(running_window)["stamp"], checked_at)
        return (freshness_status(age, feed) == "error").cast("int")

    needs_refresh = col("stale_sources") > 0
    request_no = (count_if(needs_refresh).over(running_window) - 1).cast("string")
    return hourly_checks.withColumn("stale_sources", sum(map(is_stale, FEEDS))).select(
        checked_at.alias("checked_at"),
        "stale_sources",
        when(needs_refresh, "refresh").otherwise("skip").alias("decision"),
        when(needs_refresh, concat(lit("freshness_alert_"), request_no)).alias(
            "run_key"
        ),
    )


def freshness_status(age_hours: Column, feed: Feed) -> Column:
    """Classify an age as ``pass``, ``warn`` or ``error``.

    An age equal to a threshold does not breach it. A null age is an error.
    """
    return (
        when(age_hours <= feed.warn_hours, "pass")
        .when(age_hours <= feed.error_hours, "warn")
        .otherwise("error")
    )
