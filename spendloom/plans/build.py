"""Build the staging, history and reporting tables from raw data and run data quality checks."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, lit

from spendloom.functions.numbers import sum_or_zero
from spendloom.models import star
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange, build_date_dimension
from spendloom.models.catalog import (
    CHANNELS_TABLE,
    CHANNEL_LOOKUP,
    MODELS,
    get_downstream_tables,
)
from spendloom.models.spend import with_cents
from spendloom.operators.checks import (
    Relationship,
    count_failures,
    format_check_results,
)
from spendloom.operators.difference import diff_row_counts
from spendloom.operators.frames import union_by_name
from spendloom.plans.customer_tables import (
    get_merge_cutoffs,
    update_history,
    stage_customers,
)
from spendloom.plans.defaults import RUN_TIME
from spendloom.plans.quality import REPORT
from spendloom.plans.spend_tables import build_partitioned_fact, stage_spend
from spendloom.plans.views import conform_customers, create_spend_view
from spendloom.session import run_in_parallel
from spendloom.sources.feeds import AD_FEEDS, CUSTOMERS, FEEDS
from spendloom.sources.tables import (
    get_latest_snapshot,
    read_ads,
    read_channels,
    read_snapshots,
)
from spendloom.storage.scratch import checkpoint
from spendloom.storage.sizing import small_shuffles, estimate_shuffle_partitions
from spendloom.storage.table import Version
from spendloom.storage.warehouse import Warehouse

# Maps each output table to (key column to count, spend column to sum). Either may be None.
RECONCILIATION_COLUMNS = {
    "stg_spend": (None, "spend_usd"),
    "stg_customers": ("customer_id", None),
    "snap_customers": ("customer_id", None),
    "dim_campaign": ("campaign_key", None),
    "dim_date": ("date_key", None),
    "fct_daily_spend": ("spend_key", "spend_usd"),
    "agg_channel_performance": (None, "total_spend_usd"),
}
# Date column of each table that has one row per source ad row.
_DATE_COLUMNS = {"stg_spend": "spend_date", "fct_daily_spend": "date_key"}
INPUTS = (*(feed.table for feed in FEEDS), CHANNEL_LOOKUP)

# DataFrames keyed by the names in ``INPUTS``. ``customers`` holds snapshots with their ``run_ts``.
Inputs = Mapping[str, DataFrame]


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    tables: tuple[str, ...] = tuple(RECONCILIATION_COLUMNS),
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build and write the selected tables, and return their row counts, key counts and spend.

    All tables are selected by default. Each is built from its stored upstream tables, and any
    missing upstream tables are built too. Check failures are recorded but do not fail the build.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = read_inputs(spark, data_dir)
    for feed in AD_FEEDS:
        create_spend_view(inputs[feed.table], feed, run_time)
    conform_customers(spark, data_dir, run_time=run_time)
    return _build_and_check(
        _include_missing_upstream(tables, warehouse), inputs, warehouse, calendar
    )


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the ad feeds, customer snapshots and channel lookup for a build."""
    ads = {feed.table: df for feed, df in read_ads(spark, data_dir).items()}
    snapshots = read_snapshots(spark, data_dir)
    channels = read_channels(spark, data_dir)
    return ads | {CUSTOMERS.table: snapshots, CHANNEL_LOOKUP: channels}


def load_raw(warehouse: Warehouse, inputs: Inputs) -> None:
    """Overwrite the raw tables for these inputs, keeping only the latest customer snapshot."""
    raw_dfs = _raw_tables(inputs)
    run_in_parallel(
        warehouse.spark,
        *[partial(warehouse.store, MODELS[n].table, raw_dfs[n]) for n in raw_dfs],
    )


def refresh_downstream(warehouse: Warehouse, changed_inputs: Inputs) -> DataFrame:
    """Load changed inputs, then rebuild and check only the tables that depend on them.

    Unchanged inputs are read from the warehouse, and any missing tables are built too. Returns
    one row per table with a ``refreshed`` flag, its row count, and the number of rows added
    and removed.
    """
    prev_versions = {
        name: MODELS[name].stored_in(warehouse).current()
        for name in RECONCILIATION_COLUMNS
    }
    stale = get_downstream_tables(changed_inputs)
    selected = [
        name
        for name in RECONCILIATION_COLUMNS
        if name in stale or prev_versions[name] is None
    ]
    load_raw(warehouse, changed_inputs)
    if selected:
        _build_and_check(selected, changed_inputs, warehouse, DEFAULT_CALENDAR)
    return union_by_name(
        _diff_table(name, name in selected, prev_versions[name], warehouse)
        for name in RECONCILIATION_COLUMNS
    )


def _include_missing_upstream(
    tables: Collection[str], warehouse: Warehouse
) -> list[str]:
    if not tables or not set(tables) <= set(RECONCILIATION_COLUMNS):
        raise ValueError(f"choose tables among {', '.join(RECONCILIATION_COLUMNS)}")
    selected = set(tables)
    for model in reversed(MODELS.values()):
        if model.name in selected:
            dependencies = {
                *model.inputs,
                *(check.parent for check in model.checks_of(Relationship)),
            }
            selected |= {
                name
                for name in dependencies & set(RECONCILIATION_COLUMNS)
                if not MODELS[name].stored_in(warehouse).exists()
            }
    return [name for name in RECONCILIATION_COLUMNS if name in selected]


def _raw_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        name: get_latest_snapshot(df) if name == CUSTOMERS.table else df
        for name, df in inputs.items()
        if name != CHANNEL_LOOKUP
    }


def _build_and_check(
    selected: Collection[str], inputs: Inputs, warehouse: Warehouse, calendar: DateRange
) -> DataFrame:
    spark = warehouse.spark

    def run_selected(**steps: Callable[[], object]) -> None:
        run_in_parallel(
            spark, *[step for name, step in steps.items() if name in selected]
        )

    # Cache reads to list each table's files only once. A table is never read before it is built.
    @cache
    def read_table(name: str) -> DataFrame:
        return warehouse.read(MODELS[name].table)

    def write_table(name: str, df: DataFrame) -> None:
        MODELS[name].stored_in(warehouse).replace(df)

    def stage_ad_feeds() -> None:
        raw_dfs = {
            f: inputs[f.table] if f.table in inputs else read_table(f.table)
            for f in AD_FEEDS
        }
        stage_spend(raw_dfs, warehouse)

    def build_mart() -> DataFrame:
        if CHANNEL_LOOKUP in inputs:
            warehouse.table(CHANNELS_TABLE).replace(inputs[CHANNEL_LOOKUP])
        fact_df = with_cents(read_table("fct_daily_spend"))
        return star.build_channel_mart(
            fact_df, read_table("dim_date"), warehouse.read(CHANNELS_TABLE)
        )

    def read_staged_spend() -> DataFrame:
        return with_cents(read_table("stg_spend"))

    def build_spend_tables() -> None:
        run_selected(
            stg_spend=stage_ad_feeds,
            dim_date=lambda: write_table(
                "dim_date", build_date_dimension(spark, *calendar)
            ),
        )
        run_selected(
            dim_campaign=lambda: write_table(
                "dim_campaign", star.build_campaign_dimension(read_staged_spend())
            ),
            fct_daily_spend=lambda: write_table(
                "fct_daily_spend", build_partitioned_fact(read_staged_spend())
            ),
        )
        run_selected(
            agg_channel_performance=lambda: write_table(
                "agg_channel_performance", build_mart()
            )
        )

    def build_customer_tables() -> None:
        if not {"stg_customers", "snap_customers"} & set(selected):
            return
        snapshots = inputs[CUSTOMERS.table]
        cutoffs = get_merge_cutoffs(snapshots)
        run_selected(
            stg_customers=lambda: stage_customers(snapshots, cutoffs, warehouse),
            snap_customers=lambda: update_history(snapshots, cutoffs, warehouse),
        )

    staging_table = MODELS["stg_spend"].stored_in(warehouse)
    sources = [
        *inputs.values(),
        *([staging_table.read()] if staging_table.exists() else []),
    ]
    with small_shuffles(spark, estimate_shuffle_partitions(spark, *sources)):
        run_in_parallel(spark, build_spend_tables, build_customer_tables)
        table_dfs = _raw_tables(inputs) | {name: read_table(name) for name in selected}
        return _run_checks(table_dfs, read_table, warehouse).filter(
            col("table_name").isin(*selected)
        )


def _run_checks(
    table_dfs: Mapping[str, DataFrame],
    read_table: Callable[[str], DataFrame],
    warehouse: Warehouse,
) -> DataFrame:
    """Write the check results and return reconciliation metrics, computed in the same scans."""

    def compute_metrics(name: str) -> DataFrame:
        model, (key_col, spend_col) = MODELS[name], RECONCILIATION_COLUMNS.get(
            name, (None, None)
        )
        parents = {
            check.parent: read_table(check.parent)
            for check in model.checks_of(Relationship)
        }
        counts = count_failures(
            table_dfs[name], model.checks, parents, key=key_col, amount=spend_col
        )
        return counts.selectExpr(
            f"'{name}' AS table_name",
            "row_count",
            f"bigint({'key_count' if key_col else 'NULL'}) AS key_count",
            f"CAST({'amount' if spend_col else 'NULL'} AS decimal(18,2)) AS spend_usd",
            "failures",
        )

    metrics = checkpoint(union_by_name(map(compute_metrics, table_dfs)))
    report = format_check_results(
        metrics, {name: MODELS[name].checks for name in table_dfs}
    )
    prev_report = warehouse.table(REPORT).read_if_exists()
    if prev_report is not None:
        report = report.unionByName(
            prev_report.filter(~col("table_name").isin(*table_dfs))
        )
    warehouse.table(REPORT).replace(report.coalesce(1))
    return metrics.drop("failures")


def _diff_table(
    name: str, refreshed: bool, prev_version: Version | None, warehouse: Warehouse
) -> DataFrame:
    """Compare a table with its previous version. The diff skips files shared by both versions."""
    table = MODELS[name].stored_in(warehouse)
    current_version = table.current()
    old_folders = set(prev_version.folders if prev_version else ())
    new_folders = set(current_version.folders)
    diff_inputs = [
        table.read(replace(current_version, folders=sorted(folders))).drop("state")
        for folders in (new_folders - old_folders, old_folders - new_folders)
    ]
    diff_df = diff_row_counts(
        *diff_inputs, _DATE_COLUMNS.get(name) if old_folders - new_folders else None
    )
    count_inputs = [
        diff_df.select("surplus"),
        table.read(current_version).select(lit(1).alias("stored")),
    ]
    return union_by_name(count_inputs).agg(
        lit(name).alias("table_name"),
        lit(refreshed).alias("refreshed"),
        count("stored").alias("row_count"),
        sum_or_zero(greatest(col("surplus"), lit(0))).alias("rows_added"),
        sum_or_zero(greatest(-col("surplus"), lit(0))).alias("rows_removed"),
    )
