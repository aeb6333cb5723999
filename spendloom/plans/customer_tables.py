"""Jobs that merge customer snapshots into stored tables.

Each table tracks the last run it merged, so jobs are incremental and idempotent.
``runs_per_merge=1`` merges runs one at a time. By default the first run creates the table and
the remaining backlog is merged in one batch, which gives the same rows with a single rewrite.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from spendloom.functions.dates import stamp
from spendloom.models import customers
from spendloom.operators.conform import get_unconvertible_rows
from spendloom.operators.frames import collect_bounded, collect_distinct_values
from spendloom.operators.long_history import build_numbered_versions
from spendloom.plans.increments import WATERMARK_KEY, iter_pending_increments
from spendloom.session import run_in_parallel
from spendloom.sources.feeds import CUSTOMERS
from spendloom.sources.tables import read_snapshots
from spendloom.storage.table import Table
from spendloom.storage.warehouse import Warehouse

NextVersions = Callable[[DataFrame, DataFrame | None], DataFrame]


def stg_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    runs_per_merge: int | None = None,
) -> DataFrame:
    """Update the customer staging table, upserting only rows newer than the high watermark."""
    snapshots = read_snapshots(spark, data_dir)
    cutoffs = get_merge_cutoffs(snapshots, runs_per_merge)
    return stage_customers(snapshots, cutoffs, Warehouse(spark, warehouse_dir))


def snap_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    runs_per_merge: int | None = None,
) -> DataFrame:
    """Maintain SCD type 2 customer history, opening a version when plan tier or email changes.

    Reads the raw snapshots, so the history includes rows that the staging table excludes.
    """
    snapshots = read_snapshots(spark, data_dir)
    cutoffs = get_merge_cutoffs(snapshots, runs_per_merge)
    return update_history(snapshots, cutoffs, Warehouse(spark, warehouse_dir))


def customer_history_with_deletes(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    runs_per_merge: int | None = None,
) -> DataFrame:
    """Maintain SCD type 2 customer history that also closes versions on hard deletes."""
    snapshots = read_snapshots(spark, data_dir)
    history = update_history(
        snapshots,
        get_merge_cutoffs(snapshots, runs_per_merge),
        Warehouse(spark, warehouse_dir),
        "snapshots.customers_with_deletes",
        customers.HISTORY.versions_with_deletes,
    )
    return history.select(*CUSTOMERS.columns, "valid_from", "valid_to", "closed_by")


def customer_history_by_source_time(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild customer history in source-time order, so late files cause no spurious changes."""
    snapshots = read_snapshots(spark, data_dir)
    versions = build_numbered_versions(customers.SOURCE_TIME_HISTORY, snapshots).select(
        "customer_id",
        "version_no",
        "email",
        "full_name",
        "plan_tier",
        "signup_date",
        "valid_from",
        "valid_to",
    )
    return Warehouse(spark, warehouse_dir).store(
        "snapshots.customers_by_source_time", versions
    )


def customer_upsert_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    runs_per_merge: int | None = None,
) -> DataFrame:
    """Upsert the latest record per customer, handling duplicate IDs and late-arriving runs."""
    snapshots = read_snapshots(spark, data_dir)
    table = Warehouse(spark, warehouse_dir).table("silver.customers_latest")
    # The merge is idempotent, so any run whose row count has changed is merged again.
    merged_sizes = table.progress("run_sizes") or {}
    counts = collect_bounded(
        snapshots.groupBy("run_ts").count().dropna(), "customer runs"
    )
    run_sizes = {str(run): count for run, count in sorted(counts)}
    pending = [run for run, size in run_sizes.items() if merged_sizes.get(run) != size]
    for runs in _merges(pending, runs_per_merge) or ([] if table.exists() else [[]]):
        in_batch = col("run_ts").isin([stamp(run) for run in runs])
        df = customers.conform_customers_with_id(snapshots.filter(in_batch))
        if table.exists():
            df = df.unionByName(table.read())
        merged_sizes |= {run: run_sizes[run] for run in runs}
        table.replace(customers.get_latest_customers(df), {"run_sizes": merged_sizes})
    return table.read()


def get_merge_cutoffs(
    snapshots: DataFrame, runs_per_merge: int | None = None
) -> list[datetime]:
    """Return the last run timestamp of each merge batch. The first run is always its own batch."""
    return [
        runs[-1] for runs in _merges(_collect_run_timestamps(snapshots), runs_per_merge)
    ]


def stage_customers(
    snapshots: DataFrame, cutoffs: Sequence[datetime], warehouse: Warehouse
) -> DataFrame:
    """Update the customer staging and quarantine tables through the last of ``cutoffs``."""
    table = warehouse.table("silver.stg_customers")
    quarantine = warehouse.table("quarantine.stg_customers")

    def upsert() -> None:
        for batch, progress in iter_pending_increments(
            snapshots, "run_ts", cutoffs, table
        ):
            if table.progress(WATERMARK_KEY):
                table.replace(
                    customers.build_staged_customers(batch, table.read()), progress
                )
            else:
                table.replace(customers.typed_customers(batch).drop("run_ts"), progress)

    def quarantine_invalid_rows() -> None:
        for batch, progress in iter_pending_increments(
            snapshots, "run_ts", cutoffs[-1:], quarantine
        ):
            quarantine.append(get_unconvertible_rows(batch, CUSTOMERS.fields), progress)

    run_in_parallel(warehouse.spark, upsert, quarantine_invalid_rows)
    return table.read()


def update_history(
    snapshots: DataFrame,
    cutoffs: Sequence[datetime],
    warehouse: Warehouse,
    name: str = "snapshots.snap_customers",
    build_versions: NextVersions = customers.customer_versions,
) -> DataFrame:
    """Update a history table through the last of ``cutoffs``."""
    table = get_history_table(warehouse, name)
    for batch, progress in iter_pending_increments(snapshots, "run_ts", cutoffs, table):
        merge_into_history(table, batch, build_versions, progress)
    return table.read().drop("state")


def get_history_table(warehouse: Warehouse, name: str) -> Table:
    """Return a history table, partitioned into open and closed versions."""
    return warehouse.table(name, partition_by="state")


def merge_into_history(
    table: Table, batch: DataFrame, build_versions: NextVersions, progress: dict
) -> None:
    """Merge newer runs into a history table. Closed versions are neither read nor rewritten."""
    current = table.current()
    versions = build_versions(
        batch, table.read(current.only(["open"])) if current else None
    )
    state = when(isnull("valid_to"), "open").otherwise("closed")
    table.replace_partitions(versions.withColumn("state", state), ["open"], progress)


def _collect_run_timestamps(snapshots: DataFrame) -> list[datetime]:
    return collect_distinct_values(snapshots, "run_ts", "customer runs")


def _merges(runs: list, runs_per_merge: int | None) -> list[list]:
    if not runs:
        return []
    size = runs_per_merge or len(runs)
    return [runs[:1]] + [
        runs[start : start + size] for start in range(1, len(runs), size)
    ]
