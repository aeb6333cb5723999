"""The daily job, which builds and publishes each tenant's channel mart from its CSV deliveries.

Tables are stored under ``<warehouse>/tenants``. See ``gate`` for how failures are isolated.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date, when

from spendloom.functions.dates import stamp
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange
from spendloom.models.catalog import MODELS
from spendloom.operators.frames import union_by_name
from spendloom.plans.daily_run import (
    CHECK_RESULTS,
    LOAD_LOG,
    MART,
    RUN_FILES,
    STATUSES,
    DailyJob,
    get_tenant_warehouse,
)
from spendloom.plans.defaults import RUN_TIME, utc_now
from spendloom.plans.increments import LateInput
from spendloom.sources.feeds import CUSTOMERS
from spendloom.sources.tables import read_channels, read_lines
from spendloom.storage.warehouse import Warehouse


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Load, build and validate every tenant's tables, and return the published channel marts.

    Rerunning with the same run time resumes that run, or is a no-op if it has finished.
    """
    warehouse = run_daily_job(spark, data_dir, warehouse_dir, run_time, calendar)
    return warehouse.read(MODELS[MART].table).drop("tenant_folder")


def daily_refresh_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run the daily job and report which of each tenant's tables passed, failed or were skipped."""
    warehouse = run_daily_job(spark, data_dir, warehouse_dir, run_time, calendar)
    return _filter_by_run(warehouse.read(STATUSES), run_time)


def daily_refresh_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run the daily job and return the failed data quality checks each tenant needs to fix."""
    results = run_daily_job(spark, data_dir, warehouse_dir, run_time, calendar).read(
        CHECK_RESULTS
    )
    return _filter_by_run(results, run_time).filter("failures > 0").drop("status")


def daily_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_at: time = RUN_TIME.time(),
    rehearse_stop: bool = True,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Run the daily job for each pending delivery day and summarize each tenant's published mart.

    ``rehearse_stop`` simulates a crash: the last run is aborted after staging spend, then
    resumed from persisted state only.
    """
    job = create_daily_job(spark, data_dir, warehouse_dir, calendar=calendar)
    catch_up(job, run_at, rehearse_stop=rehearse_stop)
    return summarize_publications(job.warehouse)


def daily_refresh_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_at: time = RUN_TIME.time(),
    gate_customers: bool = False,
) -> DataFrame:
    """Run the daily job for each pending delivery day and return the customer tables.

    The result unions each tenant's staged customers and history, labeled by ``table_name``.
    Failed checks on the staging table are recorded, but only block it with ``gate_customers``.
    """
    job = create_daily_job(
        spark, data_dir, warehouse_dir, gate_customers=gate_customers
    )
    catch_up(job, run_at)
    combined = union_by_name(
        job.warehouse.read(MODELS[name].table).withColumns(
            {"table_name": lit(name), "signup_date": col("signup_date").cast("string")}
        )
        for name in ("stg_customers", "snap_customers")
    )
    scd_columns = ["valid_from", "valid_to", "version_id"]
    return combined.select("tenant", "table_name", *CUSTOMERS.columns, *scd_columns)


def daily_refresh_load_log(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_at: time = RUN_TIME.time(),
) -> DataFrame:
    """Run the daily job for each pending delivery day and return the load log of every run."""
    job = create_daily_job(spark, data_dir, warehouse_dir)
    catch_up(job, run_at)
    load_log = job.warehouse.read(LOAD_LOG)
    return load_log.select(col("run_time").alias("run_ts"), "*").drop("run", "run_time")


def create_daily_job(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, **options
) -> DailyJob:
    """Create a ``DailyJob`` over all deliveries in ``data_dir``, forwarding ``options`` to it."""
    lines = read_lines(spark, data_dir)
    channels = read_channels(spark, data_dir)
    return DailyJob(
        lines, channels, get_tenant_warehouse(spark, warehouse_dir), **options
    )


def run_daily_job(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    run_time: datetime | None = None,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> Warehouse:
    """Execute or resume one run over the latest deliveries. ``run_time`` defaults to now.

    Repeating a finished run after new files have landed raises ``LateInput``, because the
    run would not read them.
    """
    run_time = run_time or utc_now()
    warehouse = get_tenant_warehouse(spark, warehouse_dir)
    is_new_run = warehouse.table(RUN_FILES).progress("run_time") != str(run_time)
    lines = read_lines(spark, data_dir, latest_suffices=is_new_run)
    job = DailyJob(lines, read_channels(spark, data_dir), warehouse, calendar)
    if job.last_finished_run() == run_time and job.has_unread_deliveries():
        raise LateInput(
            f"files have landed since the run of {run_time}: pass a later run time"
        )
    job.start(run_time).finish()
    return warehouse


def catch_up(
    job: DailyJob,
    run_at: time = RUN_TIME.time(),
    before: date = date.max,
    rehearse_stop: bool = False,
) -> None:
    """Backfill one run per pending delivery day, using the end of that day as the file cutoff."""
    # With no deliveries yet, a placeholder run at date.min creates the empty tables.
    days = [day for day in job.delivery_days() or [date.min] if day < before]
    last_finished = job.last_finished_run()
    for day in days:
        run_time = datetime.combine(day, run_at)
        day_end = datetime.combine(day, time.max)
        if last_finished and run_time <= last_finished:
            continue
        if rehearse_stop and day == days[-1]:
            job.start(run_time, delivered_through=day_end).stage_spend()
        job.start(run_time, delivered_through=day_end).finish()


def summarize_publications(warehouse: Warehouse) -> DataFrame:
    """Return each tenant's published and blocked run counts and its current mart totals."""
    is_published = col("status") == "passed"
    run_stats = (
        warehouse.read(STATUSES)
        .filter(col("table_name") == MART)
        .groupBy("tenant")
        .agg(
            count_if(is_published).alias("published_runs"),
            count_if(~is_published).alias("blocked_runs"),
            F.max(when(is_published, to_date("run_time"))).alias("published_day"),
        )
    )
    mart_totals = (
        warehouse.read(MODELS[MART].table)
        .groupBy("tenant")
        .agg(count("*").alias("rows"), F.sum("total_spend_usd").alias("spend"))
    )
    zero_if_published = when(col("published_runs") > 0, 0)
    return run_stats.join(mart_totals, "tenant", "left").select(
        *run_stats.columns,
        coalesce("rows", zero_if_published).alias("mart_rows"),
        coalesce("spend", zero_if_published)
        .cast("decimal(18,2)")
        .alias("total_spend_usd"),
    )


def _filter_by_run(audit_df: DataFrame, run_time: datetime) -> DataFrame:
    return audit_df.filter(col("run_time") == stamp(run_time)).drop("run", "run_time")
