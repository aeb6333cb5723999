"""Test the reports against hand-computed results for one campaign and three customers."""

from datetime import date

import pytest

from spendloom import jobs
from tests.compare import assert_same_rows
from tests.inputs import make_ad_row, make_customer_row, march_time, write_inputs

FEBRUARY = date(2025, 2, 1)
FRIDAY = date(2025, 2, 28)
SATURDAY, SUNDAY, MONDAY = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("small"),
        meta_ads_spend=[
            make_ad_row("2025-02-28"),
            make_ad_row("2025-03-01", amount=200, name="B"),
            make_ad_row("2025-03-01", amount=300, clicks=None),
            make_ad_row("2025-03-03", amount=400, clicks=6),
        ],
        customer_snapshots=[
            make_customer_row(1, 20, signup="2025-03-02"),
            make_customer_row(1, 22, "growth", signup="2025-03-02"),
            make_customer_row(2, 20, "starter", signup="2025-03-09"),
            make_customer_row(2, 22, None, signup="2025-03-09"),
            make_customer_row(3, 22, signup="soon"),
        ],
    )


PERIODS = {
    ("month", "2025-02"): (1, 10, 2, 1, 0.2, 0.5),
    ("month", "2025-03"): (1, 30, 8, 9, 8 / 30, 1.125),
    ("quarter", "2025-Q1"): (1, 40, 10, 10, 0.25, 1.0),
    ("year", "2025"): (1, 40, 10, 10, 0.25, 1.0),
    ("total", "all"): (1, 40, 10, 10, 0.25, 1.0),
}
COUNTS_AND_CHANGES = {
    "free": [(1, None), (1, 0), (1, 0)],
    "starter": [(1, None), (1, 0), (0, -1)],
    "growth": [(0, None), (0, 0), (1, 1)],
    "enterprise": [(0, None), (0, 0), (0, 0)],
    "other": [(0, None), (0, 0), (1, 1)],
}
EXPECTED = {
    "campaign_rolling_metrics": [
        ("meta", "a", FRIDAY, 1, 1, 1, 1, 0.2, 0.5),
        ("meta", "a", SATURDAY, 5, 6, 6, 5, 4 / 30, 1.5),
        ("meta", "a", MONDAY, 4, 10, 10, 9, 0.25, 1.0),
    ],
    "campaign_calendar_fill": [
        ("meta", "a", FRIDAY, True, 10, 2, 1, FRIDAY),
        ("meta", "a", SATURDAY, True, 20, 2, 5, SATURDAY),
        ("meta", "a", SUNDAY, False, 0, 0, 0, SATURDAY),
        ("meta", "a", MONDAY, True, 10, 6, 4, MONDAY),
    ],
    "campaign_flights": [
        ("meta", "a", 1, FRIDAY, SATURDAY, 2, 6, 4, None),
        ("meta", "a", 2, MONDAY, MONDAY, 1, 4, 6, 1),
    ],
    "campaign_name_history": [
        ("meta", "a", 1, "A", FRIDAY, SATURDAY),
        ("meta", "a", 2, "B", SATURDAY, MONDAY),
        ("meta", "a", 3, "A", MONDAY, None),
    ],
    "top_campaigns_monthly": [
        ("meta", FEBRUARY, 1, "a", "A", 10, 2, 1, 0.2, 0.5),
        ("meta", SATURDAY, 1, "a", "A", 30, 8, 9, 8 / 30, 1.125),
    ],
    "channel_period_rollup": [
        (*period, platform, *metrics)
        for period, metrics in PERIODS.items()
        for platform in ("meta", "all")
    ],
    "weekday_performance": [
        ("meta", 5, False, 1, 10, 2, 1, 0.2, 0.5),
        ("meta", 6, True, 1, 20, 2, 5, 0.1, 2.5),
        ("meta", 1, False, 1, 10, 6, 4, 0.6, 4 / 6),
    ],
    "cost_per_signup": [(FEBRUARY, 1, 0, 0, 0.0, 0.0), (SATURDAY, 9, 2, 1, 4.5, 9.0)],
    "customers_current": [
        (1, "a@x.example", "Ann", "growth", march_time(22), 2, march_time(20)),
        (2, "a@x.example", "Ann", None, march_time(22), 2, march_time(20)),
        (3, "a@x.example", "Ann", "free", march_time(22), 1, march_time(22)),
    ],
    "customers_as_of": [
        (march_time(20), 1, "a@x.example", "free", march_time(20)),
        (march_time(20), 2, "a@x.example", "starter", march_time(20)),
        *(
            (march_time(day, 12), customer_id, "a@x.example", tier, march_time(22))
            for day in (25, 28)
            for customer_id, tier in [(1, "growth"), (2, None), (3, "free")]
        ),
    ],
    "plan_transitions": [
        (march_time(22), "free", "growth", "upgrade", 1),
        (march_time(22), "starter", None, "other", 1),
    ],
    "daily_plan_counts": [
        (date(2025, 3, day), tier, *metrics)
        for tier, daily_metrics in COUNTS_AND_CHANGES.items()
        for day, metrics in enumerate(daily_metrics, 20)
    ],
    "signup_cohort_upgrades": [(SATURDAY, 2, 1, 1, 0.5)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), EXPECTED[name])
