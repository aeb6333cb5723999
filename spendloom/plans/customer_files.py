"""Upsert delivered customer files, evolving the table schema as headers add columns."""

import hashlib
import re
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, count, explode, lit, to_date

from spendloom.models.customers import typed_customers
from spendloom.operators.frames import (
    collect_bounded,
    collect_distinct_values,
    union_by_name,
)
from spendloom.operators.joins import join_lookup
from spendloom.operators.upsert import WatermarkUpsert
from spendloom.plans.increments import LateInput
from spendloom.sources import landing
from spendloom.sources.feeds import CUSTOMERS
from spendloom.sources.tables import read_lines
from spendloom.storage.scratch import checkpoint, materialize
from spendloom.storage.table import Table, Version
from spendloom.storage.warehouse import Warehouse

UPSERT = WatermarkUpsert(
    "customer_id", run="delivered_at", stamp="_loaded_at", scope=("tenant",)
)
_DELIVERY_KEYS = ["tenant", "delivered_at"]

# Column names used internally while parsing and merging a delivery.
_RESERVED_COLUMNS = {
    *landing.FILE_KEYS,
    *(
        "line_no",
        "line_text",
        "width",
        "positions",
        "reason",
        "watermark",
        "creates",
        "taken",
    ),
}


def customer_upsert_new_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    show: tuple[str, ...] = ("sales_zone",),
) -> DataFrame:
    """Upsert each tenant's customer deliveries, adding new header columns to the schema.

    The table stores all extra columns as strings. The result includes only those in ``show``.
    """
    table = Warehouse(spark, warehouse_dir).table("silver.delivered_customers")
    upsert_deliveries(read_lines(spark, data_dir, CUSTOMERS), table)
    customers_df = table.read()
    extra_cols = [
        (
            col(name)
            if name in customers_df.columns
            else lit(None).cast("string").alias(name)
        )
        for name in map(column_name, show)
    ]
    return customers_df.select("tenant", *CUSTOMERS.columns, *extra_cols)


def upsert_deliveries(lines: DataFrame, table: Table) -> None:
    """Merge unprocessed deliveries into the table, one day at a time across all tenants.

    Applied deliveries are tracked in a ledger committed with the data, so a tenant that lags
    behind the others loses no rows. The job fails if a new or changed delivery is at or before
    that tenant's latest applied delivery. New lines are parsed and filtered by the watermarks
    once, before any merge.
    """
    lines = landing.filter_by_feeds(lines, CUSTOMERS)
    ledger = Table(table.spark, f"{table.path}/deliveries")
    progress = table.progress("deliveries")
    ledger_version = progress and Version(**progress)
    deliveries = checkpoint(
        lines.groupBy(*_DELIVERY_KEYS).agg(count("*").alias("line_count"))
    )
    pending, existing_df = deliveries, None
    if ledger_version:
        pending = _get_pending_deliveries(deliveries, ledger.read(ledger_version))
        existing_df = union_by_name(
            [table.read(), ledger.read(ledger_version).select("tenant")]
        )
        lines = join_lookup(
            lines, pending, _DELIVERY_KEYS, "left_semi", prune_by="delivered_at"
        )
    files = checkpoint(landing.list_files(lines))
    first_seen_dates = _find_extra_columns(files)
    parsed_df = materialize(_parse_deliveries(lines, files, list(first_seen_dates)))

    # Include the delivery keys as well as the rows, since an empty delivery also creates a table.
    updates_df = UPSERT.admit(
        parsed_df,
        UPSERT.watermarks(
            union_by_name([parsed_df, pending.select(_DELIVERY_KEYS)]), existing_df
        ),
    )
    days = collect_distinct_values(pending, to_date("delivered_at"), "delivery days")
    for day in days or ([] if table.exists() else [date.min]):
        day_filter = to_date("delivered_at") == day.isoformat()
        ledger_draft = ledger.draft(pending.filter(day_filter))
        ledger_version = (
            ledger_version.plus(ledger_draft) if ledger_version else ledger_draft
        )
        future_cols = [
            column_name(name)
            for name, first_seen in first_seen_dates.items()
            if first_seen > day
        ]
        merged = UPSERT.merge(
            updates_df.filter(day_filter).drop(*future_cols), table.read_if_exists()
        )
        table.replace(merged, {"deliveries": asdict(ledger_version)})


def _get_pending_deliveries(deliveries: DataFrame, applied: DataFrame) -> DataFrame:
    pending = checkpoint(deliveries.join(applied, deliveries.columns, "left_anti"))
    latest_applied = applied.groupBy("tenant").agg(
        F.max("delivered_at").alias("reached")
    )
    if (
        late := pending.join(latest_applied, "tenant")
        .filter("delivered_at <= reached")
        .first()
    ):
        raise LateInput(
            f"the delivery of {late.delivered_at} by {late.tenant!r} is new or has changed, but its"
            f" table has reached {late.reached}: send it again as a later delivery"
        )
    return pending


def column_name(header_name: str) -> str:
    """Convert a header name to a safe column name.

    Lowercase identifiers are kept unless reserved. Other names are sanitized and given a hash
    suffix, since Spark column names are case-insensitive and some characters have special meaning.
    """
    is_valid = re.fullmatch(r"(?!converted_)[a-z][a-z0-9_]*", header_name)
    if is_valid and header_name not in _RESERVED_COLUMNS:
        return header_name
    digest = hashlib.sha256(header_name.encode()).hexdigest()[:12]
    return f"extra_{re.sub(r'[^a-z0-9]+', '_', header_name.lower())}_{digest}"


def _find_extra_columns(files: DataFrame) -> dict[str, date]:
    """Map each header name outside the expected schema to its first delivery date."""
    extra_header = explode(array_except("header", lit(CUSTOMERS.columns)))
    first_seen_df = (
        files.withColumn("name", extra_header)
        .groupBy("name")
        .agg(F.min("delivered_at"))
    )
    return {
        name: ts.date()
        for name, ts in sorted(collect_bounded(first_seen_df, "added columns"))
    }


def _parse_deliveries(
    lines: DataFrame, files: DataFrame, extra_headers: list[str]
) -> DataFrame:
    extra_cols = [column_name(name) for name in extra_headers]
    records = landing.parse_records(
        landing.with_header_layout(lines, files, extra_headers), CUSTOMERS, extra_cols
    )
    typed_df = typed_customers(landing.filter_accepted(records))
    return typed_df.select("tenant", "delivered_at", *CUSTOMERS.columns, *extra_cols)
