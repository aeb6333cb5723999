"""The steps of the daily job, executed in table dependency order."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date

from spendloom.functions.dates import stamp
from spendloom.models import customers, star
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange, cross_join_calendar
from spendloom.models.catalog import CHANNELS_TABLE, MODELS
from spendloom.models.spend import STAGED_COLUMNS, conform_spend_with_errors, with_cents
from spendloom.operators.checks import EmptyTable
from spendloom.operators.conform import get_unconvertible_rows
from spendloom.operators.frames import (
    collect_bounded,
    collect_distinct_values,
    create_small_dataframe,
    union_by_name,
)
from spendloom.plans.gate import QualityGate, tenant_folder
from spendloom.plans.loads import load_log, parse_raw_with_rejects
from spendloom.plans.spend_tables import UNCONVERTIBLE_COLUMNS
from spendloom.session import run_in_parallel
from spendloom.sources import landing
from spendloom.sources.feeds import AD_FEEDS, CUSTOMERS, FEEDS, Feed
from spendloom.sources.tables import MissingInput
from spendloom.storage.scratch import checkpoint
from spendloom.storage.table import Table
from spendloom.storage.warehouse import Warehouse

MART = "agg_channel_performance"
STATUSES = "audit.table_statuses"
CHECK_RESULTS = "audit.check_results"
LOAD_LOG = "audit.load_log"
RUN_FILES = "audit.run_files"
TENANT_KEYS = ["tenant"]
_CONVERSION_CHECKS = [EmptyTable("set_aside", "convertible")]


def run_partition_name(run_time: datetime) -> str:
    """Return the name of a run's partition in the audit tables."""
    return run_time.isoformat().replace(":", "")


def get_tenant_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    """Return the daily job's warehouse, rooted at ``<warehouse_dir>/tenants``."""
    return Warehouse(spark, warehouse_dir and f"{warehouse_dir}/tenants")


class DailyJob:
    """The inputs, settings and warehouse shared by all runs of the daily job.

    Without ``gate_customers``, staged customers are published even if they fail their checks.
    """

    def __init__(
        self,
        lines: DataFrame,
        channels: DataFrame,
        warehouse: Warehouse,
        calendar: DateRange = DEFAULT_CALENDAR,
        gate_customers: bool = True,
    ):
        self.lines = lines
        self.channels = channels
        self.warehouse = warehouse
        self.calendar = tuple(calendar)
        self.gate_customers = gate_customers
        self.files = checkpoint(landing.list_files(lines))
        self.tenants = collect_distinct_values(self.files, "tenant", "tenants")

    def start(
        self,
        run_time: datetime,
        delivered_through: datetime = datetime.max,
        tenants: Sequence[str] | None = None,
    ) -> "DailyRun":
        """Start or resume a run over the latest deliveries as of ``delivered_through``.

        Covers all tenants unless ``tenants`` is given. The file manifest is persisted first, so
        a resumed run reads the same files even if new ones have landed.
        """
        manifest = self.warehouse.table(RUN_FILES)
        last_started = manifest.progress("run_time") or ""
        if last_started > str(run_time):
            raise ValueError(
                f"the last run was at {last_started}, later than {run_time}"
            )
        if last_started < str(run_time):
            files = self._latest_files(col("delivered_at") <= stamp(delivered_through))
            if tenants is not None:
                files = files.filter(col("tenant").isin(list(tenants)))
            run_tenants = self.tenants if tenants is None else sorted(tenants)
            manifest.replace(files, {"run_time": str(run_time), "tenants": run_tenants})
        elif self.last_finished_run() != run_time and _has_new_files(
            manifest.read(), self.files
        ):
            raise MissingInput(
                f"files of the run of {run_time} are gone: start a later run"
            )
        return DailyRun(self, manifest, run_time)

    def has_unread_deliveries(self) -> bool:
        """Return whether any tenant's latest files are missing from the last run's manifest."""
        return _has_new_files(
            self._latest_files(lit(True)), self.warehouse.read(RUN_FILES)
        )

    def delivery_days(self) -> list[date]:
        """Return the distinct delivery dates across all tenants."""
        return collect_distinct_values(
            self.files, to_date("delivered_at"), "delivery days"
        )

    def last_finished_run(self) -> datetime | None:
        """Return the run time of the last completed run, if any."""
        run_time = self.warehouse.table(STATUSES).progress("run_time")
        return run_time and datetime.fromisoformat(run_time)

    def _latest_files(self, condition: Column) -> DataFrame:
        return landing.get_latest_delivery(
            landing.filter_by_feeds(self.files, *FEEDS).filter(condition)
        )


def _has_new_files(files: DataFrame, known_files: DataFrame) -> bool:
    return not files.join(known_files, list(landing.FILE_KEYS), "left_anti").isEmpty()


class DailyRun:
    """A single attempt at a run. Skips tables completed by an earlier attempt."""

    def __init__(self, job: DailyJob, manifest: Table, run_time: datetime):
        self.spark = job.warehouse.spark
        self.job = job
        self.files = manifest.read()
        self.lines = landing.with_header_layout(job.lines, self.files)
        self.gate = QualityGate(job.warehouse, manifest.progress("tenants"), run_time)

    def finish(self) -> None:
        """Build all tables, independent ones in parallel, and record the run's results."""
        if self.job.last_finished_run() != self.gate.run_time:
            run_in_parallel(self.spark, self._spend_tables, self._customer_tables)
            self._record_results()

    def stage_spend(self) -> None:
        """Load the ad feeds and stage their rows. This is the first phase of a run."""
        load_steps = {feed.table: partial(self._load, feed) for feed in AD_FEEDS}
        self._build(**load_steps, dim_date=self._calendar)
        self._build(stg_spend=self._staged_spend)

    def _spend_tables(self) -> None:
        store_channels = partial(
            self.gate.warehouse.store, CHANNELS_TABLE, self.job.channels
        )
        _, channels = run_in_parallel(self.spark, self.stage_spend, store_channels)
        if not (
            self.gate.finished("dim_campaign") and self.gate.finished("fct_daily_spend")
        ):
            self._star()
        self._build(agg_channel_performance=partial(self._mart, channels))

    def _customer_tables(self) -> None:
        self._build(customers=partial(self._load, CUSTOMERS))
        self._build(stg_customers=self._staged_customers, snap_customers=self._history)

    def _build(self, **steps: Callable[[], None]) -> None:
        pending = [step for name, step in steps.items() if not self.gate.finished(name)]
        run_in_parallel(self.spark, *pending)

    def _tenants(self, names: Sequence[str]) -> DataFrame:
        return create_small_dataframe(
            self.spark, [[name] for name in names], "tenant string"
        )

    def _load(self, feed: Feed) -> None:
        df, columns = parse_raw_with_rejects(self.lines, feed, self.gate.run_time)
        draft, invalid_df = self.gate.draft_where(
            feed.table, df, isnull("reason"), columns
        )
        rejects = self.gate.quarantine(feed.table, landing.filter_rejected(invalid_df))
        feed_files = landing.filter_by_feeds(self.files, feed)
        missing_tenants = self._tenants(self.gate.tenants).join(
            feed_files, "tenant", "left_anti"
        )
        checks = [
            EmptyTable("silent", "delivered"),
            EmptyTable("rejects", "no_rejected_lines"),
        ]
        related = {"silent": missing_tenants, "rejects": rejects}
        self.gate.publish(feed.table, draft, checks, related, blocking=False)

    def _calendar(self) -> None:
        """Write ``dim_date`` only for tenants where it is missing or has a different date range."""
        current, up_to_date = self.gate.version("dim_date"), set()
        if current:
            bounds = F.min("date_key"), F.max("date_key")
            ranges = self.gate.read("dim_date", current).groupBy("tenant").agg(*bounds)
            up_to_date = {
                row[0]
                for row in collect_bounded(ranges, "tenants")
                if row[1:] == self.job.calendar
            }
        pending = self._tenants(
            [tenant for tenant in self.gate.tenants if tenant not in up_to_date]
        )
        draft = self.gate.draft(
            "dim_date", cross_join_calendar(pending, *self.job.calendar)
        )
        if current:
            draft = draft.plus(current.only(map(tenant_folder, up_to_date)))
        self.gate.publish("dim_date", draft)

    def _staged_spend(self) -> None:
        df = conform_spend_with_errors(
            {feed: self.gate.rows(feed.table, "stg_spend") for feed in AD_FEEDS}
        )
        columns = ["tenant", *STAGED_COLUMNS]
        draft, invalid_df = self.gate.draft_where(
            "stg_spend", df, isnull("record"), columns
        )
        conversion_errors = invalid_df.select("tenant", *UNCONVERTIBLE_COLUMNS)
        quarantined = self.gate.quarantine("stg_spend", conversion_errors)
        self.gate.publish(
            "stg_spend", draft, _CONVERSION_CHECKS, {"set_aside": quarantined}
        )

    def _star(self) -> None:
        spend = with_cents(self.gate.rows("stg_spend", "fct_daily_spend"))
        campaign_draft, fact_draft = run_in_parallel(
            self.spark,
            lambda: self.gate.draft(
                "dim_campaign", star.build_campaign_dimension(spend, TENANT_KEYS)
            ),
            lambda: self.gate.draft(
                "fct_daily_spend", star.build_daily_fact(spend, TENANT_KEYS)
            ),
        )
        # Validate the fact table against this run's dimension, even where it is unpublished.
        dimensions = {
            "dim_campaign": self.gate.read("dim_campaign", campaign_draft),
            "dim_date": self.gate.read("dim_date"),
        }
        run_in_parallel(
            self.spark,
            lambda: self.gate.publish("dim_campaign", campaign_draft),
            lambda: self.gate.publish(
                "fct_daily_spend", fact_draft, related=dimensions
            ),
        )

    def _mart(self, channels: DataFrame) -> None:
        fact = with_cents(self.gate.rows("fct_daily_spend", MART))
        mart = star.build_channel_mart(
            fact, self.gate.rows("dim_date", MART), channels, TENANT_KEYS
        )
        self.gate.publish(MART, self.gate.draft(MART, mart))

    def _staged_customers(self) -> None:
        name = "stg_customers"
        raw = self._customer_snapshot(name)
        df, existing_df = customers.typed_customers(raw), self.gate.rows(name, name)
        if existing_df is not None:
            upsert = customers.TENANT_UPSERT
            published_tenants = self._tenants(self.gate.published_for(name))
            watermarks = upsert.watermarks(
                df, union_by_name([existing_df, published_tenants])
            )
            df = upsert.merge(upsert.admit(df, watermarks), existing_df)
        draft, quarantined = run_in_parallel(
            self.spark,
            lambda: self.gate.draft(name, df.select("tenant", *CUSTOMERS.columns)),
            lambda: self.gate.quarantine(
                name, get_unconvertible_rows(raw, CUSTOMERS.fields)
            ),
        )
        related = {"set_aside": quarantined}
        self.gate.publish(
            name, draft, _CONVERSION_CHECKS, related, blocking=self.job.gate_customers
        )

    def _history(self) -> None:
        """Rewrite the open versions and append newly closed ones to the append-only partition."""
        name = "snap_customers"
        raw = self._customer_snapshot(name)
        open_versions = self.gate.rows(name, name)
        versions = customers.customer_versions(
            raw, open_versions, customers.TENANT_HISTORY
        )
        self.gate.publish(
            name, self.gate.draft(name, versions, final=isnotnull("valid_to"))
        )

    def _customer_snapshot(self, target: str) -> DataFrame:
        return self.gate.rows("customers", target).withColumn(
            "run_ts", stamp(self.gate.run_time)
        )

    def _record_results(self) -> None:
        """Write the run's audit rows. Statuses are published last and mark the run as finished."""
        raw = {feed: self.gate.rows(feed.table, feed.table) for feed in FEEDS}
        rejects = union_by_name(
            self.gate.warehouse.read(MODELS[feed.table].quarantine) for feed in FEEDS
        )
        results = {
            LOAD_LOG: load_log(self.files, raw, rejects),
            CHECK_RESULTS: self.gate.check_results(),
            STATUSES: self.gate.table_statuses(),
        }
        run_time = self.gate.run_time
        run_partition = run_partition_name(self.gate.run_time)
        audit_columns = {"run_time": stamp(run_time), "run": lit(run_partition)}
        tables = [
            self.gate.warehouse.table(name, partition_by="run") for name in results
        ]
        writes = [
            partial(table.draft, df.withColumns(audit_columns).hint("rebalance"))
            for table, df in zip(tables, results.values())
        ]
        for table, draft in zip(tables, run_in_parallel(self.spark, *writes)):
            table.publish(
                draft, replacing=[run_partition], progress={"run_time": str(run_time)}
            )
