"""Reports cover the date range of the supplied calendar or the one stored in the warehouse."""

from datetime import date

import pytest

from spendloom import jobs
from spendloom.functions.keys import NULL_KEY_PART
from spendloom.plans.quality import audit_warehouse
from tests.compare import assert_same_rows
from tests.inputs import make_ad_row, make_customer_row

USUAL, LATER = date(2025, 3, 1), date(2027, 1, 5)


@pytest.fixture
def call(spark, inputs, warehouse):
    rows = [
        make_ad_row(str(USUAL), None),
        make_ad_row(str(USUAL), NULL_KEY_PART),
        make_ad_row(str(LATER)),
    ]
    data_dir = inputs(meta_ads_spend=rows)
    return lambda job, **options: job(
        spark, data_dir, warehouse_dir=warehouse.root, **options
    )


def test_rebuild_preserves_extended_calendar(call, warehouse):
    call(jobs.warehouse_build, tables=("dim_date",), calendar=(USUAL, LATER))
    outcomes = call(jobs.gold_rebuild_with_quarantine).select("outcome", "row_count")
    assert_same_rows(outcomes, [("published", 2), ("null_value", 1)])
    days = warehouse.read("gold.agg_channel_performance").select("date_day")
    assert_same_rows(days, [(USUAL,), (LATER,)])


@pytest.mark.parametrize(
    "job", [jobs.mart_incremental_refresh, jobs.stream_channel_mart]
)
def test_mart_counts_campaign_ids_and_backfills_extended_calendar(call, job):
    assert_same_rows(call(job).select("date_day", "active_campaigns"), [(USUAL, 2)])
    call(jobs.warehouse_build, tables=("dim_date",), calendar=(USUAL, LATER))
    assert_same_rows(
        call(job).select("date_day", "active_campaigns"), [(USUAL, 2), (LATER, 1)]
    )


def test_audit_reconciles_every_day_of_extended_calendar(call, warehouse):
    mart = "gold.agg_channel_performance"
    call(
        jobs.warehouse_build,
        tables=("agg_channel_performance",),
        calendar=(USUAL, LATER),
    )
    warehouse.store(mart, warehouse.read(mart).filter("year < 2027"))
    checks = audit_warehouse(warehouse).filter("check_name = 'reconciled'")
    expected = [("fct_daily_spend", 0), ("agg_channel_performance", 1)]
    assert_same_rows(checks.select("table_name", "failures"), expected)


@pytest.mark.parametrize(
    "report, figure, expected",
    [
        (jobs.campaign_rolling_metrics, "max(spend_7d_usd)", 7),
        (jobs.rolling_active_campaigns, "min(date_day)", LATER),
        (jobs.campaign_calendar_fill, "sum(spend_usd)", 7),
        (jobs.campaign_flights, "sum(spend_usd)", 7),
        (jobs.top_campaigns_monthly, "sum(spend_usd)", 7),
        (jobs.spend_concentration, "sum(spend_usd)", 7),
        (jobs.channel_period_rollup, "max(spend_usd)", 7),
        (jobs.channel_weekly_trend, "sum(spend_usd)", 7),
        (jobs.weekday_performance, "sum(spend_usd)", 7),
        (jobs.cost_per_signup, "sum(usd_per_signup)", 7),
        (jobs.approx_active_campaigns, "min(period_label)", "2027-01"),
        (jobs.approx_cpc_quantiles, "sum(cpc_p50)", 3.5),
        (jobs.layer_reconciliation, "sum(reported_spend_usd)", 7),
    ],
)
def test_report_covers_only_requested_date_range(
    spark, inputs, report, figure, expected
):
    data_dir = inputs(
        meta_ads_spend=[make_ad_row(str(USUAL)), make_ad_row(str(LATER), amount=700)],
        customer_snapshots=[make_customer_row(1, 1, signup=str(LATER))],
    )
    result = report(spark, data_dir, calendar=(LATER, LATER))
    assert result.selectExpr(figure).first()[0] == expected
