"""Test that quality checks, reports and repairs operate on the stored warehouse tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from spendloom import jobs
from spendloom.cli import main
from spendloom.models.catalog import CHANNEL_LOOKUP, MODELS, get_downstream_tables
from spendloom.plans.build import read_inputs, refresh_downstream
from spendloom.plans.quality import audit_warehouse
from tests.compare import assert_same_rows
from tests.inputs import make_ad_row, make_customer_row


@pytest.fixture
def built_from(spark, inputs, warehouse) -> str:
    ad_rows = [make_ad_row("2025-03-01"), make_ad_row("2025-03-02")]
    data_dir = inputs(
        meta_ads_spend=ad_rows, customer_snapshots=[make_customer_row(1, 1)]
    )
    jobs.warehouse_build(spark, data_dir, warehouse_dir=warehouse.root)
    return data_dir


def test_quality_checks_detect_invalid_row_in_stored_table(
    spark, warehouse, built_from, empty_dir, monkeypatch
):
    fact_table = MODELS["fct_daily_spend"].stored_in(warehouse)
    fact_table.append(
        fact_table.read()
        .filter("date_key = '2025-03-01'")
        .withColumn("campaign_key", lit("?"))
    )
    expected_failures = [
        ("spend_key", "unique", 1),
        ("campaign_key", "relationships", 1),
    ]
    columns = ["column_name", "check_name", "failures"]

    report_df = jobs.quality_report(spark, built_from, warehouse_dir=warehouse.root)
    assert_same_rows(
        report_df.filter("failures > 0").select(columns), expected_failures
    )
    expected_failures += [
        ("spend_usd", "reconciled", 1),
        ("total_spend_usd", "reconciled", 1),
    ]
    assert_same_rows(
        audit_warehouse(warehouse).filter("failures > 0").select(columns),
        expected_failures,
    )
    monkeypatch.setattr("spendloom.cli.build_session", lambda: spark)
    assert main(["audit", warehouse.root, "--fail-if", "status = 'fail'"]) == 1
    assert (
        jobs.customers_current(spark, empty_dir, warehouse_dir=warehouse.root).count()
        == 1
    )


def test_backfill_and_lookup_refresh_preserve_unaffected_files(
    spark, inputs, warehouse, built_from, capsys
):
    def list_data_files() -> set[str]:
        tables = [model.stored_in(warehouse) for model in MODELS.values()]
        return {
            path
            for table in tables
            if table.exists()
            for path in table.read().inputFiles()
        }

    files_before = list_data_files()
    day = date(2025, 3, 2)
    options = {"warehouse_dir": warehouse.root, "first_day": day, "last_day": day}
    jobs.fact_backfill(spark, built_from, **options).filter(
        col("date_key") == day
    ).explain()
    assert "PartitionFilters: [isnotnull(date_key" in capsys.readouterr().out

    channels_df = read_inputs(
        spark, inputs(channel_mapping=[("meta", "Feed", "Paid")])
    )[CHANNEL_LOOKUP]
    changes_df = refresh_downstream(warehouse, {CHANNEL_LOOKUP: channels_df})
    assert_same_rows(
        changes_df.filter("refreshed"), [("agg_channel_performance", True, 2, 2, 2)]
    )
    assert files_before - list_data_files() == {
        f for f in files_before if "=2025-03-02" in f or "agg_channel" in f
    }


def test_downstream_tables_are_derived_from_declared_inputs():
    assert get_downstream_tables(["customers"]) == {
        "customers",
        "stg_customers",
        "snap_customers",
    }
    with pytest.raises(ValueError, match="no such table"):
        get_downstream_tables(["orders"])
