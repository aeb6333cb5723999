"""Test report boundary conditions with handcrafted rows at the exact thresholds."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from spendloom import jobs
from tests.compare import assert_same_rows
from tests.inputs import make_ad_row, make_customer_row, make_delivery, march_time


def day(offset: int) -> str:
    return (date(2024, 12, 1) + timedelta(offset)).isoformat()


def test_campaign_after_exactly_80_percent_of_spend_is_not_core(spark, inputs):
    spend = {"a": 600, "c": 200, "b": 200, "nothing": 0, "credit": -50}
    data_dir = inputs(
        meta_ads_spend=[
            make_ad_row(day(0), name, cents) for name, cents in spend.items()
        ]
    )
    assert_same_rows(
        jobs.spend_concentration(spark, data_dir).drop("platform", "spend_usd"),
        [("a", 1, 0.6, True), ("b", 2, 0.8, True), ("c", 3, 1.0, False)],
    )


def test_spend_at_exactly_triple_or_one_third_of_median_is_not_anomalous(spark, inputs):
    last_day_spend = {"triple": 900, "above": 901, "third": 100, "below": 99}
    rows = [make_ad_row(day(n), name, 300) for name in last_day_spend for n in range(7)]
    rows += [
        make_ad_row(day(28), name, cents) for name, cents in last_day_spend.items()
    ]
    rows += [make_ad_row(day(n), "too late", 300) for n in range(7)] + [
        make_ad_row(day(29), "too late", 9000)
    ]
    anomalies_df = jobs.spend_anomalies(spark, inputs(meta_ads_spend=rows))
    assert_same_rows(
        anomalies_df.select("campaign_id", "anomaly"),
        [("above", "spike"), ("below", "drop")],
    )


def test_rolling_count_includes_campaign_for_exact_window_length(spark, inputs):
    # Adding a campaign each day tests every window boundary at every offset within a block.
    rows = [make_ad_row(day(n), f"c{n}") for n in range(100)]
    counts_df = jobs.rolling_active_campaigns(spark, inputs(meta_ads_spend=rows)).drop(
        "platform"
    )
    assert_same_rows(
        counts_df,
        [
            (date.fromisoformat(day(n)), 1, 1, min(n + 1, 7), min(n + 1, 28))
            for n in range(100)
        ],
    )


def test_weekly_trend_uses_iso_year_and_compares_only_consecutive_weeks(spark, inputs):
    rows = [
        make_ad_row("2024-12-29"),
        make_ad_row("2024-12-30", amount=250),
        make_ad_row("2025-01-13"),
    ]
    weekly_df = jobs.channel_weekly_trend(spark, inputs(meta_ads_spend=rows))
    assert_same_rows(
        weekly_df.select("iso_year", "iso_week", "spend_change_usd"),
        [(2024, 52, None), (2025, 1, Decimal("1.50")), (2025, 3, None)],
    )


def test_lag_percentiles_use_nearest_rank(spark, inputs):
    lags = [1] * 50 + [2] * 49 + [30]
    rows = [make_ad_row("2025-03-01", loaded=march_time(1 + lag)) for lag in lags]
    (monthly_row,) = jobs.reporting_lag(spark, inputs(meta_ads_spend=rows)).collect()
    assert monthly_row[2:] == (100, 50, 1, 2, 30)


def test_mart_total_is_null_on_overflow(spark, inputs):
    rows = [make_ad_row(day(0), amount=10**12 - 1)] * 101 + [
        make_ad_row(day(1), None, None, clicks=None)
    ]
    mart_df = jobs.agg_channel_performance(spark, inputs(meta_ads_spend=rows))
    assert_same_rows(
        mart_df.select(
            "total_impressions", "active_campaigns", "total_spend_usd", "ctr", "cpc_usd"
        ),
        [(1010, 1, None, Decimal("0.2"), None), (10, 1, None, None, 0)],
    )


def test_outage_gap_equal_to_threshold_does_not_breach_it(spark, inputs):
    gaps = [
        timedelta(hours=hours, microseconds=extra)
        for hours in (25, 49)
        for extra in (0, 1)
    ]
    load_times = [march_time(7) + sum(gaps[:count], timedelta()) for count in range(5)]
    data_dir = inputs(
        meta_ads_spend=[make_ad_row(None, loaded=loaded_at) for loaded_at in load_times]
    )
    outages_df = jobs.stream_feed_outages(spark, data_dir)
    assert_same_rows(
        outages_df.select("resumed_at", "severity"),
        list(zip(load_times[2:], ["warn", "warn", "error"])),
    )


def test_late_arriving_old_export_makes_customers_stale_again(spark, inputs):
    data_dir = inputs(
        meta_ads_spend=[make_ad_row(None, loaded=march_time(10))],
        google_ads_spend=[make_ad_row(None, amount=1.0, loaded=march_time(10))],
        customer_snapshots=[
            make_customer_row(1, 10),
            make_customer_row(1, 11, stamp=datetime(2025, 1, 1)),
        ],
    )
    check_range = {"first_check": march_time(11, 5), "last_check": march_time(11, 7)}
    assert_same_rows(
        jobs.freshness_refresh_requests(spark, data_dir, **check_range),
        [
            (march_time(11, 5), 0, "skip", None),
            (march_time(11, 6), 1, "refresh", "freshness_alert_0"),
            (march_time(11, 7), 1, "refresh", "freshness_alert_1"),
        ],
    )


def test_empty_export_removes_all_rows_and_next_export_restores_them(spark, inputs):
    line = "2025-02-01,c1,N,10,1,250"
    exports = [[line], [line], [], [line]]
    lines = [
        row
        for n, export in enumerate(exports, 1)
        for row in make_delivery("acme", "meta", n, *export)
    ]
    changes_df = jobs.delivery_diff(spark, inputs(landing_lines=lines))
    assert_same_rows(
        changes_df.select("delivered_at", "change_type", "impressions_delta"),
        [(march_time(3, 5), "removed", -10), (march_time(4, 5), "added", 10)],
    )


def test_tier_without_outgoing_transitions_retains_customers(spark, inputs):
    rows = [
        make_customer_row(1, 1),
        make_customer_row(2, 1),
        make_customer_row(1, 2),
        make_customer_row(2, 2, "growth"),
    ]
    projection_df = jobs.plan_mix_projection(
        spark, inputs(customer_snapshots=rows), steps=3
    )
    assert_same_rows(
        projection_df.filter("step_no = 3 AND expected_customers > 0"),
        [(3, "free", 0.125), (3, "growth", 1.875)],
    )


def test_square_root_response_has_elasticity_of_one_half(spark, inputs):
    rows = [make_ad_row(day(n), "root", n * n * 100, clicks=n) for n in range(1, 15)]
    rows += [make_ad_row(day(n), "flat", n * 100) for n in range(1, 15)]
    (curve,) = jobs.campaign_response_curves(
        spark, inputs(meta_ads_spend=rows)
    ).collect()
    assert (curve.elasticity, curve.r_squared) == pytest.approx((0.5, 1))
