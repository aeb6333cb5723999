"""Test the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest

from spendloom import jobs
from spendloom.models import star
from spendloom.models.calendar import build_date_dimension
from spendloom.models.catalog import MODELS
from spendloom.models.spend import spend_rows
from spendloom.operators.checks import count_failures
from spendloom.plans.loads import parse_raw_with_rejects
from spendloom.sources import landing
from spendloom.sources.feeds import META
from spendloom.sources.tables import read_ads, read_lines
from spendloom.storage.scratch import materialize
from tests.inputs import march_time

REPORTS = [
    name
    for name in jobs.__all__
    if re.search(r"\.(analytics|audits|deliveries)", getattr(jobs, name).__module__)
]


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_python_udfs(spark, hostile_dir, plan, name):
    plan_text = plan(getattr(jobs, name)(spark, hostile_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)


def test_daily_fact_avoids_shuffle_and_parses_each_date_once(spark, hostile_dir, plan):
    plan_text = plan(star.build_daily_fact(spend_rows(read_ads(spark, hostile_dir))))
    assert (count_shuffles(plan_text), plan_text.count("RLIKE")) == (0, 2)


def test_csv_lines_are_parsed_without_shuffle(spark, hostile_dir, plan):
    lines_df = read_lines(spark, hostile_dir)
    records_df = landing.parse_records(
        landing.with_header_layout(lines_df, landing.list_files(lines_df)), META
    )
    plan_text = plan(landing.filter_accepted(records_df))
    assert (count_shuffles(plan_text), plan_text.count("split(")) == (0, 1)


def test_scan_pushes_down_date_filter_and_prunes_columns(spark, hostile_dir, plan):
    plan_text = plan(jobs.weekday_performance(spark, hostile_dir))
    assert "GreaterThanOrEqual(report_date,2024-01-01)" in plan_text
    assert "campaign_name" not in plan_text


def test_tier_reports_do_not_read_pii_columns(spark, hostile_dir, plan):
    assert not re.search(
        "email|full_name", plan(jobs.plan_transitions(spark, hostile_dir))
    )


def test_rank_limits_apply_before_shuffle(spark, hostile_dir, plan):
    assert "row_number(), 10, Partial" in plan(
        jobs.top_campaigns_monthly(spark, hostile_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "campaign_rolling_metrics",
        "campaign_calendar_fill",
        "campaign_flights",
        "spend_anomalies",
        "customers_current",
    ],
)
def test_windows_share_one_shuffle_after_aggregation(spark, hostile_dir, plan, name):
    assert count_shuffles(plan(getattr(jobs, name)(spark, hostile_dir))) == 2


def test_fact_checks_and_reconciliation_use_two_scans(spark, hostile_dir, plan):
    fact_df = materialize(
        star.build_daily_fact(spend_rows(read_ads(spark, hostile_dir)))
    )
    campaigns_df = spark.range(1).selectExpr("'' AS campaign_key")
    dimensions = {"dim_campaign": campaigns_df, "dim_date": build_date_dimension(spark)}
    checks = MODELS["fct_daily_spend"].checks
    plan_text = plan(
        count_failures(fact_df, checks, dimensions, key="spend_key", amount="spend_usd")
    )
    assert (
        plan_text.count("ReadSchema"),
        plan_text.count("hashpartitioning(spend_key"),
    ) == (2, 1)


def test_valid_and_rejected_lines_are_parsed_in_one_pass(spark, hostile_dir, plan):
    lines_df = read_lines(spark, hostile_dir)
    parsed_df, _ = parse_raw_with_rejects(
        landing.with_header_layout(lines_df, landing.list_files(lines_df)),
        META,
        march_time(1),
    )
    assert plan(parsed_df).count("split(") == 1
