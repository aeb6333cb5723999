"""Test data quality checks and audits against hand-computed results. All bad data is synthetic."""

from datetime import date
from decimal import Decimal
from hashlib import md5

import pytest

from spendloom import jobs
from tests.compare import assert_same_rows
from tests.inputs import (
    HEADERS,
    make_ad_row,
    make_customer_row,
    make_delivery,
    march_time,
    write_inputs,
)


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory) -> str:
    earlier_load_time = march_time(0)
    drifted_header = HEADERS["meta"].replace("date,campaign_id", "campaign_id,day")
    return write_inputs(
        tmp_path_factory.mktemp("faulty"),
        meta_ads_spend=[
            make_ad_row("2025-02-01", loaded=earlier_load_time),
            make_ad_row("2025-02-01", amount=300, name="Renamed"),
            make_ad_row("2025-02-02", "b", -200, clicks=None),
            make_ad_row("2027-01-01", amount=500, loaded=earlier_load_time),
            make_ad_row("2025-02-30", impressions=2**31),
        ],
        customer_snapshots=[
            make_customer_row(1, 1),
            make_customer_row(1, 1, "Free"),
            make_customer_row(2, 1, "Free", email=None),
            make_customer_row(3, 1, None, signup=""),
        ],
        landing_lines=[
            *make_delivery("acme", "meta", 1, "x", header=drifted_header),
            *make_delivery("acme", "google", 1, "x"),
            *make_delivery("acme", "google", 2, ""),
        ],
    )


EXPECTED = {
    "dq_null_rows": [
        ("b", "A", date(2025, 2, 2), 10, None, Decimal("-2.00"), "meta", "clicks")
    ],
    "dq_duplicate_keys": [
        ("stg_customers", "1", 2),
        ("dim_campaign", key("meta-a"), 2),
        ("fct_daily_spend", key("meta-a-2025-02-01"), 2),
    ],
    "dq_unaccepted_values": [("stg_customers", "plan_tier", "Free", 2)],
    "dq_orphan_facts": [
        ("campaign_key", key("meta-b"), 1, -2),
        ("date_key", "2027-01-01", 1, 5),
    ],
    "dq_negative_spend": [(key("meta-b-2025-02-02"), -2)],
    "cast_quarantine": [
        ("meta_ads_spend", "date", "a", march_time(2), "2025-02-30", None),
        ("meta_ads_spend", "impressions", "a", march_time(2), None, 2.0**31),
        ("customer_snapshots", "signup_date", "3", march_time(1, 5), "", None),
    ],
    "header_drift": [
        ("acme", "meta", march_time(1, 5), "date", "missing", 1),
        ("acme", "meta", march_time(1, 5), "campaign_id", "moved", 1),
        ("acme", "meta", march_time(1, 5), "day", "added", 1),
    ],
    "missing_deliveries": [
        ("acme", "customers", date(2025, 3, 1), "absent", None),
        ("acme", "customers", date(2025, 3, 2), "absent", None),
        ("acme", "meta", date(2025, 3, 2), "absent", march_time(1, 5)),
        ("acme", "google", date(2025, 3, 2), "empty", march_time(1, 5)),
    ],
    "plan_distribution": [(march_time(1), "Free", 2, 1), (march_time(1), "free", 1, 2)],
    "restatement_impact": [("meta", date(2025, 2, 1), 2, 1, 2, 1, 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_audit_lists_injected_errors(spark, faulty_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, faulty_dir), EXPECTED[name])


def test_quality_report_counts_only_injected_errors(spark, faulty_dir):
    report_df = jobs.quality_report(spark, faulty_dir)
    assert report_df.count() == 36
    assert_same_rows(
        report_df.filter("status != 'pass' OR failures != 0").drop("status"),
        [
            ("stg_spend", "clicks", "not_null", 1),
            ("stg_customers", "email", "not_null", 1),
            ("stg_customers", "customer_id", "unique", 1),
            ("stg_customers", "plan_tier", "accepted_values", 2),
            ("dim_campaign", "campaign_key", "unique", 1),
            ("fct_daily_spend", "spend_key", "unique", 1),
            ("fct_daily_spend", "date_key", "relationships", 1),
            ("fct_daily_spend", "spend_usd", "expression_is_true", 1),
            ("fct_daily_spend", "spend_usd", "non_negative", 1),
        ],
    )


def test_tenant_freshness_ignores_empty_deliveries(spark, faulty_dir):
    assert_same_rows(
        jobs.tenant_freshness(spark, faulty_dir, checked_at=march_time(2, 7)),
        [
            ("acme", "meta", march_time(1, 5), 26.0, "warn"),
            ("acme", "google", march_time(1, 5), 26.0, "warn"),
            ("acme", "customers", None, None, "error"),
        ],
    )


def test_column_profiles(spark, faulty_dir):
    profile_df = jobs.raw_column_profile(spark, faulty_dir)
    assert_same_rows(
        profile_df.filter("column_name IN ('clicks', 'signup_date', 'report_date')"),
        [
            ("meta_ads_spend", "clicks", 5, 1, 1, 4, None, None),
            ("customer_snapshots", "signup_date", 4, 0, 2, 3, 1, 10),
            ("google_ads_spend", "report_date", 0, 0, 0, 0, 0, None),
        ],
    )


def test_quality_gate_reports_failures_and_skips_downstream_tables(
    spark, inputs, warehouse
):
    lines = make_delivery("acme", "meta", 1, "2025-02-01,c1,N,9,1,-5") + make_delivery(
        "acme", "google", 1
    )
    data_dir = inputs(landing_lines=lines)
    options = {"warehouse_dir": warehouse.root}
    assert_same_rows(
        jobs.daily_refresh_gate(spark, data_dir, **options).drop("tenant"),
        [
            ("meta_ads_spend", "passed", 1),
            ("google_ads_spend", "passed", 0),
            ("customers", "failed", None),
            ("dim_date", "passed", 1095),
            ("stg_spend", "passed", 1),
            ("stg_customers", "skipped", None),
            ("snap_customers", "skipped", None),
            ("dim_campaign", "passed", 1),
            ("fct_daily_spend", "failed", None),
            ("agg_channel_performance", "skipped", None),
        ],
    )
    assert_same_rows(
        jobs.daily_refresh_failures(spark, data_dir, **options).drop("tenant"),
        [
            ("customers", "*", "delivered", 1),
            ("fct_daily_spend", "spend_usd", "expression_is_true", 1),
            ("fct_daily_spend", "spend_usd", "non_negative", 1),
        ],
    )
