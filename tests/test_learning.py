"""Test the ML models for holdout accuracy, data leakage and reproducibility."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from spendloom import jobs
from spendloom.definitions import sql_definition
from spendloom.learning.media_mix import estimate_attribution
from tests.compare import assert_same_rows, run_sql
from tests.inputs import SCHEMAS, make_ad_row, make_customer_row, march_time, read_table

MODELS = [
    "campaign_spend_forecast",
    "click_rate_prediction",
    "upgrade_propensity",
    "campaign_segments",
    "media_mix_attribution",
]


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


@pytest.mark.parametrize("data", ["hostile_dir", "sample_dir"])
@pytest.mark.parametrize(
    "job, definition, learned, upper",
    [
        (jobs.campaign_spend_forecast, "forecast_days", "forecast_usd", 1e13),
        (jobs.click_rate_prediction, "scored_click_days", "predicted_ctr", 1),
        (jobs.upgrade_propensity, "upgrade_candidates", "score", 1),
        (jobs.campaign_segments, "campaign_profiles", "segment_id", 4),
    ],
)
def test_every_expected_row_has_prediction_in_range(
    spark, request, data, job, definition, learned, upper
):
    data_dir = request.getfixturevalue(data)
    result_df = job(spark, data_dir)
    rows = result_df.collect()
    expected_dtypes, expected_rows = run_sql(sql_definition(definition), data_dir)
    assert result_df.dtypes[:-1] == expected_dtypes
    assert_same_rows([row[:-1] for row in rows], expected_rows)
    assert rows and all(0 <= row[learned] <= upper for row in rows)


def test_forecast_outperforms_recent_mean_baseline(spark, sample_dir):
    forecast_pdf = to_pandas(jobs.campaign_spend_forecast(spark, sample_dir)).dropna()
    actual = forecast_pdf.actual_usd.astype(float)

    def compute_smape(predicted):
        return ((actual - predicted).abs() / (actual + predicted)).mean()

    assert len(forecast_pdf) >= 500
    assert compute_smape(forecast_pdf.forecast_usd) <= 0.8 * compute_smape(
        forecast_pdf.baseline_usd
    )


def test_ctr_prediction_outperforms_platform_mean_baseline(spark, sample_dir):
    predictions_pdf = to_pandas(jobs.click_rate_prediction(spark, sample_dir))
    mae = (
        predictions_pdf[["predicted_ctr", "baseline_ctr"]]
        .sub(predictions_pdf.actual_ctr, axis=0)
        .abs()
        .mean()
    )
    assert len(predictions_pdf) >= 500
    assert mae.predicted_ctr <= 0.4 * mae.baseline_ctr


def test_upgrade_propensity_meets_auc_threshold(spark, sample_dir):
    scores_pdf = to_pandas(jobs.upgrade_propensity(spark, sample_dir))
    positives = scores_pdf.score[scores_pdf.upgraded].to_numpy()
    negatives = scores_pdf.score[~scores_pdf.upgraded].to_numpy()
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.65


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    segments_pdf = to_pandas(jobs.campaign_segments(spark, sample_dir))
    features = np.column_stack(
        [
            np.log(segments_pdf.ctr),
            np.log(segments_pdf.cpm_usd),
            segments_pdf.weekend_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[segments_pdf.segment_id == segment_id].mean(axis=0)
            for segment_id in range(5)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment_id).mean() >= 0.97
    assert ((features - centroids[segments_pdf.segment_id]) ** 2).mean() <= 0.35


def test_spend_models_do_not_leak_holdout_data(spark, sample_dir, inputs):
    def mask_holdout_clicks(row):
        day, campaign_id, name, impressions, clicks, amount, loaded_at = row
        is_holdout = day is not None and day >= "2025-03-18"
        return (
            day,
            campaign_id,
            name,
            impressions,
            0 if is_holdout else clicks,
            amount,
            loaded_at,
        )

    rows = read_table(sample_dir, "meta_ads_spend")
    full_dir = inputs(meta_ads_spend=rows)
    train_only_dir = inputs(
        meta_ads_spend=[row for row in rows if (row[0] or "") < "2025-03-18"]
    )
    assert_same_rows(
        jobs.campaign_spend_forecast(spark, train_only_dir).drop("actual_usd"),
        jobs.campaign_spend_forecast(spark, full_dir).drop("actual_usd"),
    )
    masked_dir = inputs(meta_ads_spend=list(map(mask_holdout_clicks, rows)))
    predictions_df = jobs.click_rate_prediction(spark, full_dir).drop("actual_ctr")
    masked_predictions_df = jobs.click_rate_prediction(spark, masked_dir).drop(
        "actual_ctr"
    )
    assert predictions_df.exceptAll(masked_predictions_df).isEmpty()


def test_propensity_scores_ignore_runs_after_cutoff(spark, sample_dir, inputs):
    rows_through_cutoff = [
        row
        for row in read_table(sample_dir, "customer_snapshots")
        if row[-1] <= march_time(23)
    ]
    assert_same_rows(
        jobs.upgrade_propensity(
            spark, inputs(customer_snapshots=rows_through_cutoff)
        ).drop("upgraded"),
        jobs.upgrade_propensity(spark, sample_dir).drop("upgraded"),
    )


@pytest.mark.parametrize("name", MODELS)
def test_results_are_independent_of_row_order(spark, sample_dir, inputs, name):
    reversed_dir = inputs(
        **{table: read_table(sample_dir, table)[::-1] for table in SCHEMAS}
    )
    assert_same_rows(
        getattr(jobs, name)(spark, reversed_dir), getattr(jobs, name)(spark, sample_dir)
    )


@pytest.mark.parametrize("name", MODELS[:-1])
def test_empty_input_returns_no_predictions(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).collect() == []


def test_models_handle_single_campaign_and_customer(spark, inputs):
    data_dir = inputs(
        meta_ads_spend=[make_ad_row(f"2025-03-{day:02}") for day in range(1, 18)],
        google_ads_spend=[make_ad_row("2025-03-20", amount=1.0)],
        customer_snapshots=[make_customer_row(1, 20, email=None, signup="never")],
    )
    assert [
        row.segment_id for row in jobs.campaign_segments(spark, data_dir).collect()
    ] == [0]
    assert 0 < jobs.upgrade_propensity(spark, data_dir).first().score < 1
    assert jobs.click_rate_prediction(spark, data_dir).first()[-2:] == (0, 0)
    assert set(
        to_pandas(jobs.campaign_spend_forecast(spark, data_dir)).forecast_usd
    ) == {1.0}
    assert (
        to_pandas(jobs.media_mix_attribution(spark, data_dir))
        .attributed_signups.isna()
        .all()
    )


def simulate_market(num_days: int):
    """Simulate two channels, of which only the first drives signups.

    Return daily spend, daily signups and the total signups attributable to the first channel.
    """
    rng = np.random.default_rng(3)
    spend = np.repeat(rng.gamma(1.5, 100, size=(num_days // 5, 2)), 5, axis=0).round(2)
    adstock = pd.Series(spend[:, 0]).ewm(alpha=0.5).mean().to_numpy()
    incremental_signups = 30 * adstock / (adstock + spend[:, 0].mean())
    baseline_signups = (
        10
        + np.arange(num_days) / 50
        + 3 * np.sin(np.arange(num_days) * 2 * np.pi / 365.25)
    )
    return (
        spend,
        rng.poisson(baseline_signups + incremental_signups),
        incremental_signups.sum(),
    )


def test_attribution_recovers_simulated_effect():
    spend, daily_signups, true_effect = simulate_market(700)
    effective, ineffective = estimate_attribution(daily_signups.astype(float), spend)
    assert effective.attributed_signups == pytest.approx(true_effect, rel=0.2)
    assert effective.attributed_low < true_effect < effective.attributed_high
    assert effective.carry_over == 0.5
    assert effective.holdout_error < effective.baseline_holdout_error
    assert (
        ineffective.attributed_signups < 0.1 * true_effect
        and ineffective.attributed_low == 0
    )


def test_attribution_identifies_effective_channel_from_raw_tables(spark, inputs):
    spend, daily_signups, true_effect = simulate_market(400)
    days = [(date(2024, 1, 1) + timedelta(offset)).isoformat() for offset in range(400)]
    signup_days = np.repeat(days, daily_signups).tolist()
    data_dir = inputs(
        meta_ads_spend=[
            make_ad_row(day, amount=round(usd * 100))
            for day, usd in zip(days, spend[:, 0])
        ],
        google_ads_spend=[
            make_ad_row(day, amount=usd) for day, usd in zip(days, spend[:, 1])
        ],
        customer_snapshots=[
            make_customer_row(customer_id, 20, signup=day)
            for customer_id, day in enumerate(signup_days)
        ],
    )
    result_pdf = to_pandas(jobs.media_mix_attribution(spark, data_dir)).set_index(
        "platform"
    )
    assert result_pdf.signups.tolist() == [daily_signups.sum()] * 2
    assert result_pdf.attributed_signups["meta"] == pytest.approx(true_effect, rel=0.3)
    assert result_pdf.attributed_signups["google"] < 0.15 * true_effect


@pytest.mark.parametrize("days", [200, 365, 366])
def test_seasonality_is_not_attributed_to_correlated_spend(days):
    rng = np.random.default_rng(0)
    seasonality = np.exp(0.5 * np.sin(np.arange(days) * 2 * np.pi / 365.25))
    spend = seasonality[:, None] * rng.gamma(4, 25, size=(days, 2))
    daily_signups = rng.poisson(40 * seasonality).astype(float)
    assert [
        channel.attributed_low for channel in estimate_attribution(daily_signups, spend)
    ] == [0, 0]


def test_attribution_identifies_effective_channel_per_market(spark, inputs):
    spend, daily_signups, true_effect = simulate_market(400)
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(400)]

    def make_campaign_rows(effective_market_id: int, convert_usd) -> list[tuple]:
        return [
            make_ad_row(day.isoformat(), f"c{market_id}", convert_usd(usd))
            for market_id in (0, 1)
            for day, usd in zip(days, spend[:, effective_market_id ^ market_id])
        ]

    data_dir = inputs(
        meta_ads_spend=make_campaign_rows(0, lambda usd: round(usd * 100)),
        google_ads_spend=[
            *make_campaign_rows(1, float),
            make_ad_row("2026-12-30", "c0", 1.0),
        ],
    )
    market_rows = [
        (market_id, platform, f"c{market_id}")
        for market_id in (0, 1)
        for platform in ("meta", "google")
    ]
    signup_rows = [
        (market_id, day)
        for market_id in (0, 1, 2)
        for day in np.repeat(days, daily_signups)
    ]
    signup_rows = [
        (signup_id, *signup) for signup_id, signup in enumerate(signup_rows)
    ] * 2
    tables = {
        "campaign_markets": pd.DataFrame(
            market_rows, columns=["market_id", "platform", "campaign_id"]
        ),
        "market_signups": pd.DataFrame(
            signup_rows, columns=["signup_id", "market_id", "signup_date"]
        ),
    }
    for name, table in tables.items():
        table.to_parquet(f"{data_dir}/{name}.parquet")

    result_pdf = to_pandas(jobs.market_attribution(spark, data_dir)).set_index(
        ["market_id", "platform"]
    )
    assert result_pdf.sort_index().signups.tolist() == [daily_signups.sum()] * 4 + [
        0,
        0,
    ]
    for market_id, effective, ineffective in [
        (0, "meta", "google"),
        (1, "google", "meta"),
    ]:
        assert result_pdf.attributed_signups[market_id, effective] == pytest.approx(
            true_effect, rel=0.3
        )
        assert (
            result_pdf.attributed_signups[market_id, ineffective] < 0.15 * true_effect
        )
    assert result_pdf.no_estimate_because[2, "meta"] == "fewer than 56 days"


def test_market_attribution_keeps_both_active_periods_and_reports_outlier_date(
    spark, inputs
):
    spend, daily_signups, true_effect = simulate_market(400)
    days = [
        date(2024, 1, 1) + timedelta(offset)
        for offset in [*range(220), *range(340, 520)]
    ]
    spend_cents = [round(usd * 100) for usd in spend[:, 0]]
    ad_rows = [
        make_ad_row(day.isoformat(), "c0", amount)
        for day, amount in zip(days, spend_cents)
    ]
    data_dir = inputs(meta_ads_spend=[*ad_rows, make_ad_row("2026-12-30", "c0", 700)])
    markets_pdf = pd.DataFrame(
        {"market_id": [0], "platform": "meta", "campaign_id": "c0"}
    )
    markets_pdf.to_parquet(f"{data_dir}/campaign_markets.parquet")
    signups_pdf = pd.DataFrame(
        {"market_id": 0, "signup_date": np.repeat(days, daily_signups)}
    )
    signups_pdf.reset_index(names="signup_id").to_parquet(
        f"{data_dir}/market_signups.parquet"
    )

    (meta_row,) = (
        jobs.market_attribution(spark, data_dir).where("platform = 'meta'").collect()
    )
    assert (meta_row.day_count, meta_row.signups, meta_row.spend_usd * 100) == (
        400,
        daily_signups.sum(),
        sum(spend_cents),
    )
    assert (meta_row.stray_day_count, meta_row.stray_spend_usd) == (1, 7)
    assert meta_row.attributed_signups == pytest.approx(true_effect, rel=0.3)


def test_attribution_fit_limits_linear_solver_calls(monkeypatch):
    solver_calls = []

    def track_calls(solver):
        return lambda *matrices: solver_calls.append(solver) or solver(*matrices)

    for name in ("solve", "cholesky", "inv"):
        monkeypatch.setattr(np.linalg, name, track_calls(getattr(np.linalg, name)))
    spend, daily_signups, true_effect = simulate_market(400)
    effective, _ = estimate_attribution(daily_signups.astype(float), spend)
    assert effective.attributed_signups == pytest.approx(true_effect, rel=0.3)
    assert len(solver_calls) < 100
