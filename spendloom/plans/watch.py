"""Monitor the freshness of the daily job's raw tables and run the job for stale tenants."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, inline, lit, struct, when

from spendloom.functions.dates import hours_between, stamp
from spendloom.models.catalog import MODELS
from spendloom.operators.frames import collect_distinct_values, union_by_name
from spendloom.plans.daily import catch_up, create_daily_job
from spendloom.plans.daily_run import DailyJob, run_partition_name
from spendloom.plans.defaults import utc_now
from spendloom.plans.freshness import freshness_status
from spendloom.sources.feeds import FEEDS, Feed

FRESHNESS_CHECKS = "audit.freshness_checks"
CHECK_TIMES = (
    datetime(2025, 4, 1, 12),
    datetime(2025, 4, 2, 12),
    datetime(2025, 4, 2, 13),
)


def warehouse_freshness_watch(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    schedule_stops_on: date = date(2025, 4, 1),
    check_times: tuple[datetime, ...] = CHECK_TIMES,
) -> DataFrame:
    """Demonstrate how freshness checks refresh stale tenants after the daily schedule stops."""
    job = create_daily_job(spark, data_dir, warehouse_dir)
    catch_up(job, before=schedule_stops_on)
    return union_by_name(
        [refresh_stale_tenants(job, checked_at) for checked_at in sorted(check_times)]
    )


def refresh_stale_tenants(
    job: DailyJob, checked_at: datetime | None = None
) -> DataFrame:
    """Check raw table freshness and run the daily job for tenants with an ``error`` status.

    ``checked_at`` defaults to now. Returns the check results from before the refresh. Files that
    have landed but are not loaded do not count toward freshness. Results are stored first, so
    retrying a check only resumes its unfinished work.
    """
    checked_at = checked_at or utc_now()
    table = job.warehouse.table(FRESHNESS_CHECKS, partition_by="run")
    partition = run_partition_name(checked_at)
    if not (table.exists() and table.current().only([partition]).folders):
        table.append(
            compute_raw_freshness(job, checked_at).withColumn("run", lit(partition))
        )
    freshness_df = table.read(table.current().only([partition])).drop("run")
    stale_tenants = collect_distinct_values(
        freshness_df.filter("refreshed"), "tenant", "tenants"
    )
    last_run_time = job.last_finished_run()
    if stale_tenants and (last_run_time is None or last_run_time < checked_at):
        job.start(
            checked_at, delivered_through=checked_at, tenants=stale_tenants
        ).finish()
    return freshness_df


def compute_raw_freshness(job: DailyJob, checked_at: datetime) -> DataFrame:
    """Compute the age of each tenant's raw tables. Missing or empty tables get status ``error``."""
    placeholder_exprs = "'' AS source", "CAST(NULL AS timestamp_ntz) AS _loaded_at"
    load_time_dfs = [job.files.selectExpr("tenant", *placeholder_exprs)]
    for feed in FEEDS:
        raw_df = job.warehouse.table(MODELS[feed.table].table).read_if_exists()
        if raw_df is not None:
            load_time_dfs.append(
                raw_df.select("tenant", lit(feed.table).alias("source"), "_loaded_at")
            )

    def build_freshness_struct(feed: Feed) -> Column:
        max_loaded_at = F.max(when(col("source") == feed.table, col("_loaded_at")))
        age_hours = hours_between(max_loaded_at, stamp(checked_at))
        return struct(
            lit(feed.table).alias("source_name"),
            max_loaded_at.alias("max_loaded_at"),
            age_hours.alias("age_hours"),
            freshness_status(age_hours, feed).alias("status"),
        )

    freshness_df = (
        union_by_name(load_time_dfs)
        .groupBy("tenant")
        .agg(array(*map(build_freshness_struct, FEEDS)).alias("feeds"))
    )
    return freshness_df.select(
        stamp(checked_at).alias("checked_at"),
        "tenant",
        inline("feeds"),
        array_contains("feeds.status", "error").alias("refreshed"),
    )
