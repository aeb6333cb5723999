"""Customer history reports. History that is not stored is derived from snapshots in one pass."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from spendloom.functions.dates import month_start, parse_day, stamp
from spendloom.functions.numbers import sum_or_zero
from spendloom.functions.tiers import TIERS, is_paying, tier_rank
from spendloom.models.customers import (
    CHANGE_CAPTURE,
    CONTACT_HISTORY,
    HISTORY,
    TIER_HISTORY,
)
from spendloom.operators.frames import union_by_name
from spendloom.sources.tables import read_snapshots
from spendloom.storage.warehouse import Warehouse

SNAPSHOT_TABLE = "snapshots.snap_customers"
AS_OF_TIMESTAMPS = (
    datetime(2025, 3, 20, 6),
    datetime(2025, 3, 25, 12),
    datetime(2025, 3, 28, 12),
)


def customers_current(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each customer's current version, with a version count and first-seen timestamp.

    If ``warehouse_dir`` is set, read the stored history instead of the snapshots.
    """
    if warehouse_dir:
        versions = Warehouse(spark, warehouse_dir).read(SNAPSHOT_TABLE)
    else:
        versions = HISTORY.versions(read_snapshots(spark, data_dir))
    version_window = HISTORY.by_version
    versions = versions.withColumns(
        {
            "version_count": count("*").over(version_window),
            "first_seen_at": F.min("valid_from").over(version_window),
        }
    )
    return versions.filter(isnull("valid_to")).select(
        "customer_id",
        "email",
        "full_name",
        "plan_tier",
        "valid_from",
        "version_count",
        "first_seen_at",
    )


def customers_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    moments: tuple[datetime, ...] = AS_OF_TIMESTAMPS,
) -> DataFrame:
    """Return each customer's point-in-time state at the given timestamps.

    If ``warehouse_dir`` is set, read the stored history instead of the snapshots.
    """
    if warehouse_dir:
        versions = Warehouse(spark, warehouse_dir).read(SNAPSHOT_TABLE)
    else:
        snapshots = read_snapshots(spark, data_dir).filter(
            col("run_ts") <= stamp(max(moments))
        )
        versions = CONTACT_HISTORY.versions(snapshots)
    return (
        versions.withColumn("as_of", explode(array(*map(stamp, set(moments)))))
        .filter("valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)")
        .select("as_of", "customer_id", "email", "plan_tier", "valid_from")
    )


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive inserts, updates and deletes from consecutive full customer snapshots."""
    return CHANGE_CAPTURE.changes(read_snapshots(spark, data_dir))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades, downgrades and other plan changes per snapshot run."""
    versions = TIER_HISTORY.versions(read_snapshots(spark, data_dir))
    transitions = versions.select(
        col("valid_to").alias("changed_at"),
        col("plan_tier").alias("from_tier"),
        lead("plan_tier").over(TIER_HISTORY.by_version).alias("to_tier"),
    ).filter(isnotnull("changed_at"))
    rank_change = _tier_rank_change(col("from_tier"), col("to_tier"))
    direction = (
        when(rank_change > 0, "upgrade")
        .when(rank_change < 0, "downgrade")
        .otherwise("other")
    )
    return transitions.groupBy(*transitions.columns).agg(
        direction.alias("direction"), count("*").alias("customer_count")
    )


def daily_plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per plan per day, including days without a snapshot.

    Each version contributes +1 on its start date and -1 on its end date to a running total,
    which avoids exploding versions into daily rows.
    """
    snapshots = read_snapshots(spark, data_dir)
    tier = when(col("plan_tier").isin(*TIERS), col("plan_tier")).otherwise("other")
    deltas = create_map(lit(1), to_date("valid_from"), lit(-1), to_date("valid_to"))
    changes = TIER_HISTORY.versions(snapshots).select(
        tier.alias("plan_tier"), explode(deltas).alias("change", "date_day")
    )
    date_range = sequence(to_date(F.min("run_ts")), to_date(F.max("run_ts")))
    date_spine = (
        snapshots.agg(date_range.alias("days"))
        .select(explode("days").alias("date_day"))
        .withColumn("plan_tier", explode(lit([*TIERS, "other"])))
    )
    net_changes = (
        union_by_name([date_spine, changes.filter(isnotnull("date_day"))])
        .groupBy("date_day", "plan_tier")
        .agg(sum_or_zero("change").alias("net"))
    )
    tier_window = Window.partitionBy("plan_tier").orderBy("date_day")
    return net_changes.select(
        "date_day",
        "plan_tier",
        F.sum("net").over(tier_window).alias("customer_count"),
        when(row_number().over(tier_window) > 1, col("net")).alias("net_change"),
    )


def signup_cohort_upgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report paying customers, upgraded customers and upgrade rate per monthly signup cohort."""
    version_window = HISTORY.by_version
    rank_change = _tier_rank_change(
        lag("plan_tier").over(version_window), col("plan_tier")
    )
    current_versions = (
        HISTORY.versions(read_snapshots(spark, data_dir))
        .withColumn("climb", rank_change)
        .withColumn("upgraded", F.max("climb").over(version_window) > 0)
        .filter(isnull("valid_to"))
        .withColumn("cohort_month", month_start(parse_day(col("signup_date"))))
    )
    return (
        current_versions.filter(isnotnull("cohort_month"))
        .groupBy("cohort_month")
        .agg(
            count("*").alias("customer_count"),
            count_if(is_paying(col("plan_tier"))).alias("paying_count"),
            count_if("upgraded").alias("upgraded_count"),
        )
        .withColumn("upgrade_rate", col("upgraded_count") / col("customer_count"))
    )


def signups(snapshots: DataFrame) -> DataFrame:
    """Return the signup ``day`` and ``paying`` flag from each customer's current version."""
    current_versions = HISTORY.versions(snapshots).filter(isnull("valid_to"))
    return current_versions.select(
        "customer_id",
        parse_day(col("signup_date")).alias("day"),
        is_paying(col("plan_tier")).alias("paying"),
    )


def _tier_rank_change(from_tier: Column, to_tier: Column) -> Column:
    return tier_rank(to_tier) - tier_rank(from_tier)
