"""Test that jobs limit shuffle and storage size and scale parallelism with the input."""

import os
import re
from datetime import date, timedelta
from urllib.parse import urlparse

import pytest

from spendloom import jobs
from spendloom.models import star
from spendloom.models.calendar import DEFAULT_CALENDAR, build_date_dimension
from spendloom.models.spend import spend_rows
from spendloom.operators import difference
from spendloom.operators.checks import Unique, count_failures
from spendloom.plans.incremental_mart import IncrementalMart
from spendloom.plans.repair import with_outcome
from spendloom.sources.tables import read_ads, read_channels
from spendloom.storage import sizing
from spendloom.storage.table import Table
from tests.compare import assert_same_rows
from tests.inputs import make_ad_row

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def many_ads(inputs) -> str:
    rows = [
        make_ad_row(f"2025-03-0{n % 4 + 1}", f"c{n // 4}", n) for n in range(20_000)
    ]
    return inputs(meta_ads_spend=rows + rows[:1])


@pytest.fixture
def widest_stage(spark, monkeypatch, request):
    """Run a job as if its input were large and return its rows and maximum tasks per stage."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 2048)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_job(job) -> tuple[list, int]:
        sc.setLocalProperty("spark.jobGroup.id", request.node.name)
        try:
            rows = job().collect()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_infos = map(
            tracker.getJobInfo, tracker.getJobIdsForGroup(request.node.name)
        )
        stages = [
            tracker.getStageInfo(stage_id)
            for info in job_infos
            for stage_id in info.stageIds
        ]
        return rows, max(stage.numTasks for stage in stages if stage)

    return run_job


def stored_bytes(df) -> int:
    return sum(os.path.getsize(urlparse(file).path) for file in df.inputFiles())


def test_diff_compares_rows_only_in_changed_buckets(spark):
    unchanged_day = date(2025, 3, 1)
    changed_day = date(2025, 3, 2)
    unchanged_rows = [(unchanged_day, n, n) for n in range(500)]
    old_df, new_df = (
        spark.createDataFrame(unchanged_rows + rows, "day date, a int, b int")
        for rows in (
            [(changed_day, 1, None), (None, 2, 2)],
            [(changed_day, None, 1), *[(None, 2, 2)] * 3],
        )
    )
    expected = [(changed_day, 1, None, -1), (changed_day, None, 1, 1), (None, 2, 2, 2)]
    assert_same_rows(difference.diff_row_counts(new_df, old_df, "day"), expected)
    signed_df = new_df.selectExpr("*", "1 AS sign").union(old_df.selectExpr("*", "-1"))
    assert (
        difference._filter_changed_buckets(signed_df, new_df.columns, "day").count()
        == 6
    )


def test_overlapping_jobs_restore_spark_conf(spark):
    original_conf = spark.conf.getAll
    first = sizing.small_shuffles(spark, 50)
    second = sizing.small_shuffles(spark, 90)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == "90"
    assert spark.conf.getAll == original_conf


def test_stored_fact_row_is_smaller_than_its_two_keys(spark, many_ads):
    assert stored_bytes(jobs.fct_daily_spend(spark, many_ads)) < 20_000 * 55


def test_duplicate_key_check_parallelism_scales_with_input(
    spark, many_ads, widest_stage
):
    rows, max_tasks = widest_stage(lambda: jobs.dq_duplicate_keys(spark, many_ads))
    assert [(row.table_name, row.row_count) for row in rows] == [("fct_daily_spend", 2)]
    assert max_tasks > 50


def test_outcome_shuffle_colocates_rows_by_campaign(spark, inputs, as_if_huge):
    rows = [
        make_ad_row(f"2025-03-0{day}", f"c{n}")
        for n in range(40)
        for day in (1, 1, 2, 3, 4)
    ]
    staged_df = jobs.stg_spend(spark, inputs(meta_ads_spend=rows))
    spark.conf.set(aqe_key := "spark.sql.adaptive.enabled", False)
    spark.conf.set(
        broadcast_threshold_key := "spark.sql.autoBroadcastJoinThreshold", -1
    )
    try:
        labelled_df = with_outcome(staged_df, DEFAULT_CALENDAR)
    finally:
        spark.conf.set(aqe_key, True)
        spark.conf.unset(broadcast_threshold_key)
    outcomes_df = labelled_df.groupBy("outcome").count()
    assert_same_rows(outcomes_df, [("published", 120), ("repeated_key", 80)])
    assert (
        labelled_df.selectExpr("campaign_id", "input_file_name()").distinct().count()
        == 40
    )


def test_binary_key_counts_preserve_distinct_strings(spark, capsys):
    # The malformed keys are synthetic test data.
    key = "6a" * 16
    keys = [
        key,
        key,
        key.upper(),
        "j" * 16,
        "z" * 32,
        "y" * 32,
        key[1:],
        "",
        "",
        None,
        None,
    ]
    keys_df = spark.createDataFrame([(value,) for value in keys], "key string")
    counts_df = count_failures(keys_df, [Unique("key")], {}, key="key")
    assert_same_rows(counts_df, [(11, 7, [2])])
    counts_df.explain()
    assert "unhex" in capsys.readouterr().out


def test_mart_avoids_shuffling_by_date_and_campaign(spark, inputs, capsys):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(140)]
    campaigns_by_day = {
        day: ["a", "a", None, "b"][: n % 4 + 1] for n, day in enumerate(days)
    }
    data_dir = inputs(
        meta_ads_spend=[
            make_ad_row(str(day), campaign_id)
            for day in days
            for campaign_id in campaigns_by_day[day]
        ]
    )
    detail_df = star.to_mart_input(spend_rows(read_ads(spark, data_dir)))
    mart_df = star.build_channel_mart(
        detail_df, build_date_dimension(spark), read_channels(spark, data_dir)
    )
    mart_df.explain()
    assert not re.search(
        r"partitioning\(date_key[^)]*campaign_key", capsys.readouterr().out
    )
    expected = [(day, len(set(ids))) for day, ids in campaigns_by_day.items()]
    assert_same_rows(mart_df.select("date_day", "active_campaigns"), expected)


def test_spend_staging_parallelism_scales_with_input(spark, many_ads, widest_stage):
    rows, max_tasks = widest_stage(lambda: jobs.stg_spend(spark, many_ads))
    assert len(rows) == 20_001 and max_tasks > 50


def test_deduplication_parallelism_scales_with_batch_size(
    spark, many_ads, monkeypatch, capsys
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 2048)
    original_draft = Table.draft
    monkeypatch.setattr(
        Table, "draft", lambda table, df: df.explain() or original_draft(table, df)
    )
    assert jobs.stream_spend_dedup(spark, many_ads, waves=1).count() == 20_000
    (num_partitions,) = re.findall(
        r"hashpartitioning\(.*, (\d+)\), ENSURE", capsys.readouterr().out
    )
    assert int(num_partitions) > 20


def test_mart_refresh_parallelism_scales_with_daily_volume(
    spark, many_ads, warehouse, widest_stage, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1024)
    incremental_mart = IncrementalMart(
        warehouse, "silver.spend", "gold.mart", read_channels(spark, many_ads)
    )

    def refresh_mart():
        incremental_mart.add(
            star.to_mart_input(spend_rows(read_ads(spark, many_ads))), {}
        )
        return incremental_mart.mart.read()

    rows, max_tasks = widest_stage(refresh_mart)
    assert [row.active_campaigns for row in rows] == [5000] * 4 and max_tasks > 50


def test_restatement_impact_parallelism_scales_with_input(
    spark, many_ads, widest_stage
):
    (monthly_row,), max_tasks = widest_stage(
        lambda: jobs.restatement_impact(spark, many_ads)
    )
    assert (monthly_row.campaign_days, monthly_row.restated_days) == (
        20_000,
        0,
    ) and max_tasks > 50


def test_restatement_impact_avoids_cartesian_joins_and_python_udfs(
    spark, many_ads, monkeypatch, capsys
):
    monkeypatch.setattr("spendloom.plans.audits.checkpoint", lambda df: df)
    jobs.restatement_impact(spark, many_ads).explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
