"""Test builds, incremental loads and repairs of the stored spend tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from spendloom import jobs
from spendloom.definitions import sql_definition
from spendloom.functions.keys import NULL_KEY_PART
from spendloom.operators.checks import DataQualityError
from spendloom.plans import repair
from tests.compare import assert_matches_sql, assert_same_rows
from tests.inputs import make_ad_row, make_customer_row, march_time


@pytest.mark.parametrize(
    "job, table, good, bad",
    [
        (
            jobs.conform_meta_spend,
            "meta_ads_spend",
            make_ad_row(None),
            make_ad_row("2025-02-29"),
        ),
        (
            jobs.conform_google_spend,
            "google_ads_spend",
            make_ad_row(None),
            make_ad_row(None, amount=1e10),
        ),
        (
            jobs.conform_customers,
            "customer_snapshots",
            make_customer_row(1, 1),
            make_customer_row(2, 1, signup=""),
        ),
    ],
)
def test_invalid_rows_raise_in_strict_mode_and_are_dropped_otherwise(
    spark, inputs, job, table, good, bad
):
    assert job(spark, inputs(**{table: [good]}), strict=True).count() == 1
    dirty_dir = inputs(**{table: [good, bad]})
    assert job(spark, dirty_dir).count() == 1
    with pytest.raises(PySparkException, match="unconvertible value"):
        job(spark, dirty_dir, strict=True).count()


def test_staged_and_quarantined_counts_sum_to_raw_count(spark, hostile_dir, warehouse):
    staged_df = jobs.stg_spend(spark, hostile_dir, warehouse_dir=warehouse.root)
    raw_count = sum(
        row.raw_rows for row in jobs.layer_reconciliation(spark, hostile_dir).collect()
    )
    assert (
        staged_df.count() + warehouse.read("quarantine.stg_spend").count() == raw_count
    )


def test_mart_counts_renamed_campaign_once(spark, inputs):
    data_dir = inputs(
        meta_ads_spend=[
            make_ad_row("2025-03-01", name="old"),
            make_ad_row("2025-03-01", name="new"),
        ]
    )
    (daily_row,) = jobs.agg_channel_performance(spark, data_dir).collect()
    assert (
        daily_row.active_campaigns,
        daily_row.total_spend_usd,
        daily_row.cpc_usd,
    ) == (1, 2, Decimal("0.5"))


def test_dimension_with_key_collision_is_not_published(spark, inputs, warehouse):
    data_dir = inputs(
        meta_ads_spend=[make_ad_row(None, None), make_ad_row(None, NULL_KEY_PART)]
    )
    with pytest.raises(DataQualityError):
        jobs.dim_campaign_latest(spark, data_dir, warehouse_dir=warehouse.root)
    assert warehouse.table_names() == []


@pytest.mark.parametrize(
    "name, table",
    [
        ("spend_restatement_merge", "silver.restated_spend"),
        ("mart_incremental_refresh", "gold.channel_performance_by_load"),
        ("fact_backfill", "gold.fct_daily_spend"),
    ],
)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, hostile_dir, warehouse, crash_before_publishing, name, table
):
    job = getattr(jobs, name)
    with pytest.raises(crash_before_publishing(table, after_versions=1)):
        job(spark, hostile_dir, warehouse_dir=warehouse.root)
    for _ in range(2):
        result_df = job(spark, hostile_dir, warehouse_dir=warehouse.root)
        assert_matches_sql(result_df, sql_definition(name), hostile_dir)


@pytest.mark.parametrize(
    "job", [jobs.spend_restatement_merge, jobs.mart_incremental_refresh]
)
def test_loads_from_lagging_feed_are_not_skipped(spark, inputs, warehouse, job):
    leading_rows = [make_ad_row("2025-03-01", amount=1.0, loaded=march_time(9))]
    lagging_rows = [
        make_ad_row(f"2025-03-0{day}", loaded=march_time(day + 1)) for day in (1, 2, 3)
    ]
    for available_rows in (lagging_rows[:1], lagging_rows, lagging_rows):
        data_dir = inputs(meta_ads_spend=available_rows, google_ads_spend=leading_rows)
        stored_df = job(spark, data_dir, warehouse_dir=warehouse.root)
    assert_same_rows(stored_df, job(spark, data_dir, increments=1))
    assert stored_df.count() == 4


def test_restatement_rewrites_only_affected_month_partition(spark, inputs, warehouse):
    def run_merge(*rows):
        data_dir = inputs(meta_ads_spend=list(rows))
        return jobs.spend_restatement_merge(
            spark, data_dir, warehouse_dir=warehouse.root
        )

    files_before = run_merge(
        make_ad_row("2025-01-05"), make_ad_row("2025-02-05")
    ).inputFiles()
    merged_df = run_merge(make_ad_row("2025-02-05", amount=700, loaded=march_time(9)))
    assert_same_rows(merged_df.select("spend_usd", "load_count"), [(1, 1), (7, 2)])
    assert set(files_before) & set(merged_df.inputFiles()) == {
        f for f in files_before if "month=2025-01" in f
    }


def test_backfill_overwrites_only_partitions_in_date_range(spark, inputs, warehouse):
    days = ["2025-03-01", "2025-03-02", "2025-03-03", None]
    original_dir = inputs(meta_ads_spend=[make_ad_row(day, clicks=1) for day in days])
    corrected_dir = inputs(
        meta_ads_spend=[
            make_ad_row(day, clicks=2) for day in days if day != "2025-03-03"
        ]
    )
    jobs.fct_daily_spend(spark, original_dir, warehouse_dir=warehouse.root)

    def run_backfill():
        date_range = {"first_day": date(2025, 3, 2), "last_day": date(2025, 3, 3)}
        return jobs.fact_backfill(
            spark, corrected_dir, warehouse_dir=warehouse.root, **date_range
        )

    files_before = run_backfill().inputFiles()
    backfilled_df = run_backfill()
    assert_same_rows(
        backfilled_df.select("date_key", "clicks"),
        [(date(2025, 3, 1), 1), (date(2025, 3, 2), 2), (None, 1)],
    )
    assert set(files_before) - set(backfilled_df.inputFiles()) == {
        f for f in files_before if "=2025-03-02" in f
    }


def test_gold_is_rebuilt_from_staged_spend_alone(spark, inputs, empty_dir, warehouse):
    rows = [
        make_ad_row("2025-03-01"),
        make_ad_row("2025-03-01", amount=-5),
        make_ad_row("2025-03-02"),
        make_ad_row("2025-03-02"),
    ]
    jobs.stg_spend(spark, inputs(meta_ads_spend=rows), warehouse_dir=warehouse.root)
    outcomes_df = jobs.gold_rebuild_with_quarantine(
        spark, empty_dir, warehouse_dir=warehouse.root
    )
    assert_same_rows(
        outcomes_df.select("outcome", "row_count"),
        [("published", 1), ("negative_spend", 1), ("repeated_key", 2)],
    )
    mart_df = warehouse.read("gold.agg_channel_performance")
    assert_same_rows(
        mart_df.select("date_day", "total_spend_usd"), [(date(2025, 3, 1), 1)]
    )


def test_gold_is_not_published_if_fact_fails_quality_check(
    spark, inputs, warehouse, monkeypatch
):
    def mark_all_published(staged_df, calendar):
        return staged_df.withColumn("outcome", lit("published"))

    monkeypatch.setattr(repair, "with_outcome", mark_all_published)
    data_dir = inputs(meta_ads_spend=[make_ad_row("2025-03-01", amount=-5)])
    with pytest.raises(DataQualityError, match="non_negative"):
        jobs.gold_rebuild_with_quarantine(spark, data_dir, warehouse_dir=warehouse.root)
    assert not [name for name in warehouse.table_names() if name.startswith("gold.")]


def test_tables_match_sql_definitions_after_rebuild(spark, hostile_dir, warehouse):
    for _ in range(2):
        jobs.warehouse_build(spark, hostile_dir, warehouse_dir=warehouse.root)
    built_tables = [
        t for t in warehouse.table_names() if not t.startswith(("bronze", "quarantine"))
    ]
    assert len(built_tables) == 8
    for table in built_tables:
        definition = sql_definition(table.partition(".")[2])
        assert_matches_sql(warehouse.read(table).drop("state"), definition, hostile_dir)
    view_df = spark.table("bronze_google_spend")
    assert_matches_sql(view_df, sql_definition("conform_google_spend"), hostile_dir)


def test_selective_build_includes_only_missing_dependencies(
    spark, hostile_dir, warehouse
):
    def run_build() -> set[str]:
        options = {"warehouse_dir": warehouse.root, "tables": ("dim_campaign",)}
        return {
            row[0]
            for row in jobs.warehouse_build(spark, hostile_dir, **options).collect()
        }

    assert run_build() == {"stg_spend", "dim_campaign"}
    assert run_build() == {"dim_campaign"}
    assert warehouse.read("audit.quality_report").count() == 17
