"""Run the data quality checks and list the rows and values that fail them.

These jobs check the warehouse tables as stored. Missing tables are derived from the input, so the
jobs also work before the first build.
"""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from spendloom.functions.dates import stamp
from spendloom.functions.numbers import cents_to_usd
from spendloom.models import star
from spendloom.models.calendar import build_date_dimension, in_calendar
from spendloom.models.catalog import MODELS
from spendloom.models.customers import build_staged_customers
from spendloom.models.spend import (
    STAGED_COLUMNS,
    filter_raw_ads,
    spend_rows,
    with_cents,
)
from spendloom.operators.checks import (
    AcceptedValues,
    EmptyTable,
    NotNull,
    Relationship,
    Tables,
    Unique,
    build_check_report,
)
from spendloom.operators.conform import failed_values
from spendloom.operators.frames import union_by_name
from spendloom.session import run_in_parallel
from spendloom.sources.tables import (
    MissingInput,
    read_ads,
    read_channels,
    read_raw_tables,
    read_snapshots,
    read_sources,
)
from spendloom.storage.scratch import materialize
from spendloom.storage.sizing import (
    small_shuffles,
    small_tasks,
    estimate_shuffle_partitions,
)
from spendloom.storage.warehouse import Warehouse

REPORT = "audit.quality_report"
AUDIT_REPORT = "audit.warehouse_audit"
MART = "agg_channel_performance"

# Date and spend columns of the tables to reconcile. Each table is built from the previous one.
_DAILY_SPEND = {
    "stg_spend": ("spend_date", "spend_usd"),
    "fct_daily_spend": ("date_key", "spend_usd"),
    MART: ("date_day", "total_spend_usd"),
}


def quality_report(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all 36 checks on the raw, staged and reporting tables and count failures per check."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = read_raw_tables(spark, data_dir) | _get_tables_to_check(
        data_dir, warehouse, reused=True
    )
    if MART not in tables:
        detail_df = star.to_mart_input(tables["stg_spend"])
        channels_df = read_channels(spark, data_dir)
        tables[MART] = star.build_channel_mart(
            detail_df, tables["dim_date"], channels_df
        )
    report_df = build_check_report(
        {name: model.checks for name, model in MODELS.items()}, tables
    )
    return warehouse.store(REPORT, report_df)


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Check every stored table and write the report, without reading input or rebuilding tables.

    In addition to the declared checks, ``reconciled`` counts the (platform, day) pairs where spend
    in the fact or mart differs from its upstream table. The daily job's tables are reported per
    tenant.
    """
    tables = _read_stored_tables(warehouse)
    if not tables:
        raise MissingInput(f"no table to audit under {warehouse.root}")
    num_partitions = estimate_shuffle_partitions(warehouse.spark, *tables.values())
    group_keys = (
        ["tenant"] if all("tenant" in df.columns for df in tables.values()) else []
    )
    checks = {
        name: [
            check
            for check in MODELS[name].checks
            if getattr(check, "parent", name) in tables
        ]
        for name in tables
    }
    for source, name in pairwise(_DAILY_SPEND):
        if source in tables and name in tables:
            tables[f"{name} differences"] = _find_spend_mismatches(
                tables, name, source, group_keys
            )
            checks[name].append(
                EmptyTable(f"{name} differences", "reconciled", _DAILY_SPEND[name][1])
            )
    with small_shuffles(warehouse.spark, num_partitions):
        return warehouse.store(
            AUDIT_REPORT, build_check_report(checks, tables, group_keys)
        )


def dq_null_rows(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List the staged spend rows that fail a not-null check, with the failing columns."""
    checks = MODELS["stg_spend"].checks_of(NotNull)
    null_columns = concat_ws(
        ",", *[when(check.broken(), check.column) for check in checks]
    )
    # Staged nulls only come from raw nulls, so filter out complete rows before conversion.
    raw_with_nulls = {
        feed: df.filter(" OR ".join(f"{name} IS NULL" for name in feed.columns))
        for feed, df in read_ads(spark, data_dir).items()
    }
    warehouse = Warehouse(spark, warehouse_dir)
    staged_df = _read_table_or_default(
        "stg_spend", warehouse, spend_rows(raw_with_nulls)
    )
    flagged_df = staged_df.select(*STAGED_COLUMNS, null_columns.alias("null_columns"))
    return warehouse.store("audit.null_rows", flagged_df.filter("null_columns != ''"))


def dq_duplicate_keys(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List the keys that fail a uniqueness check, with their row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = _get_tables_to_check(data_dir, warehouse)
    violations_df = union_by_name(
        check.violations(df).select(
            lit(name).alias("table_name"),
            col(check.column).cast("string").alias("key_value"),
            "row_count",
        )
        for name, df in tables.items()
        for check in MODELS[name].checks_of(Unique)
    )
    with small_tasks(spark, *tables.values()):
        return warehouse.store("audit.duplicate_keys", violations_df)


def dq_unaccepted_values(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List the plan tiers and platforms that fail an accepted-values check, with row counts."""
    warehouse = Warehouse(spark, warehouse_dir)
    violations_df = union_by_name(
        df.filter(check.broken()).select(
            lit(name).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).alias("bad_value"),
        )
        for name, df in _get_tables_to_check(data_dir, warehouse).items()
        for check in MODELS[name].checks_of(AcceptedValues)
    )
    counts_df = violations_df.groupBy(*violations_df.columns).agg(
        count("*").alias("row_count")
    )
    return warehouse.store("audit.unaccepted_values", counts_df)


def dq_orphan_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    dimension_built_at: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Find fact foreign keys missing from the date dimension or a stale campaign dimension.

    If no campaign dimension is stored, it is derived from rows loaded before ``dimension_built_at``.
    """
    raw_ads = read_ads(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    prior_spend_df = spend_rows(
        filter_raw_ads(raw_ads, col("_loaded_at") < stamp(dimension_built_at))
    )
    dimensions = {
        "dim_campaign": _read_table_or_default(
            "dim_campaign", warehouse, star.build_campaign_dimension(prior_spend_df)
        ),
        "dim_date": _read_table_or_default(
            "dim_date", warehouse, build_date_dimension(spark)
        ),
    }
    fact_df = with_cents(
        _read_table_or_default(
            "fct_daily_spend", warehouse, star.build_daily_fact(spend_rows(raw_ads))
        )
    )
    violations_df = union_by_name(
        check.violations(fact_df, dimensions, sums=["spend_cents"]).select(
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias("key_value"),
            "row_count",
            cents_to_usd("spend_cents").alias("spend_usd"),
        )
        for check in MODELS["fct_daily_spend"].checks_of(Relationship)
    )
    return warehouse.store("audit.orphan_facts", violations_df)


def dq_negative_spend(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List the fact rows with negative spend."""
    raw_credits = {
        feed: df.filter(col(feed.source_of("spend_cents")) < 0)
        for feed, df in read_ads(spark, data_dir).items()
    }
    warehouse = Warehouse(spark, warehouse_dir)
    fact_df = _read_table_or_default(
        "fct_daily_spend", warehouse, star.build_daily_fact(spend_rows(raw_credits))
    )
    violations_df = fact_df.filter("spend_usd < 0")
    return warehouse.store(
        "audit.negative_spend", violations_df.select("spend_key", "spend_usd")
    )


def cast_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """List every raw value that cannot be converted, so that its source can be corrected."""
    failures_df = union_by_name(
        failed_values(source.rows, source.feed.fields).select(
            lit(source.table).alias("table_name"),
            "column_name",
            col(source.feed.id_column).cast("string").alias("record_id"),
            "_loaded_at",
            "bad_text",
            "bad_number",
        )
        for source in read_sources(spark, data_dir)
    )
    return Warehouse(spark, warehouse_dir).store(
        "quarantine.failed_values", failures_df
    )


def _read_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    tables = {
        name: model.stored_in(warehouse).read_if_exists()
        for name, model in MODELS.items()
    }
    return {name: df for name, df in tables.items() if df is not None}


def _read_table_or_default(
    name: str, warehouse: Warehouse, default_df: DataFrame
) -> DataFrame:
    table = MODELS[name].stored_in(warehouse)
    return table.read() if table.exists() else default_df


def _get_tables_to_check(
    data_dir: str, warehouse: Warehouse, reused: bool = False
) -> dict[str, DataFrame]:
    """Return the stored tables, deriving any missing staging, dimension or fact table.

    Set ``reused`` when many checks will read them, so the ad feeds are conformed only once.
    """
    spark = warehouse.spark
    tables = _read_stored_tables(warehouse)

    def get_staged_spend() -> DataFrame:
        if "stg_spend" in tables:
            return with_cents(tables["stg_spend"])
        spend_df = spend_rows(read_ads(spark, data_dir))
        return (
            with_cents(materialize(spend_df.select(*STAGED_COLUMNS)))
            if reused
            else spend_df
        )

    def get_staged_customers() -> DataFrame:
        if "stg_customers" in tables:
            return tables["stg_customers"]
        return build_staged_customers(read_snapshots(spark, data_dir))

    tables["stg_spend"], tables["stg_customers"] = run_in_parallel(
        spark, get_staged_spend, get_staged_customers
    )
    derived_tables = {
        "dim_campaign": star.build_campaign_dimension(tables["stg_spend"]),
        "dim_date": build_date_dimension(spark),
        "fct_daily_spend": star.build_daily_fact(tables["stg_spend"]),
    }
    return derived_tables | tables


def _find_spend_mismatches(
    tables: Tables, target: str, source: str, group_keys: list[str]
) -> DataFrame:
    """Return the (platform, day) pairs whose spend differs between ``target`` and ``source``.

    Only days in the stored calendar are compared, or in the default calendar if none is stored.
    """

    def select_signed_spend(table_name: str, sign: int) -> DataFrame:
        date_col, spend_col = map(col, _DAILY_SPEND[table_name])
        columns = date_col.alias("date_key"), (spend_col * sign).alias("spend")
        return tables[table_name].select(*group_keys, "platform", *columns)

    grouped = union_by_name(
        [select_signed_spend(target, 1), select_signed_spend(source, -1)]
    ).groupBy(*group_keys, "platform", "date_key")
    mismatches_df = grouped.agg(F.sum("spend").alias("difference")).filter(
        "difference != 0"
    )
    if "dim_date" not in tables:
        return mismatches_df.filter(in_calendar(col("date_key")))
    return mismatches_df.join(
        tables["dim_date"], [*group_keys, "date_key"], "left_semi"
    )
