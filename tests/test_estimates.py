"""Test that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest

from spendloom import jobs
from spendloom.definitions import sql_definition
from tests.compare import assert_same_rows, run_sql
from tests.inputs import make_ad_row, read_table, write_inputs


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write input whose campaign cardinality is too high for any sketch to track exactly.

    A few campaigns have row counts near the heavy-hitter reporting thresholds.
    """
    rng = np.random.default_rng(5)
    campaign_ids = (
        [str(n) for n in range(64_500)]
        + ["flood"] * 34_001
        + ["heavy"] * 1000
        + ["light"] * 499
    )
    rows = [
        make_ad_row(
            f"2024-0{rng.integers(1, 6)}-1{rng.integers(10)}",
            campaign_id,
            int(rng.lognormal(6, 2)),
        )
        for campaign_id in rng.permutation(campaign_ids).tolist()
    ]
    return write_inputs(tmp_path_factory.mktemp("crowded"), meta_ads_spend=rows)


@pytest.fixture(params=["crowded_dir", "hostile_dir", "empty_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows) -> dict:
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def compute_exact_results(query_name: str, data_dir: str) -> dict:
    return index_by_key(run_sql(sql_definition(query_name), data_dir)[1])


def test_distinct_campaign_counts_are_within_five_percent(spark, data_dir):
    estimated = index_by_key(jobs.approx_active_campaigns(spark, data_dir).collect())
    expected = compute_exact_results("exact_active_campaigns", data_dir)
    assert estimated.keys() == expected.keys()
    for key, (row_count, campaign_count) in expected.items():
        assert estimated[key] == (
            row_count,
            pytest.approx(campaign_count, rel=0.05, abs=2),
        )


def test_distinct_campaign_counts_ignore_duplicates_and_row_order(
    spark, crowded_dir, inputs
):
    rows = read_table(crowded_dir, "meta_ads_spend")
    duplicated_dir = inputs(meta_ads_spend=rows[::-1] + rows)
    assert_same_rows(
        jobs.approx_active_campaigns(spark, duplicated_dir).drop("row_count"),
        jobs.approx_active_campaigns(spark, crowded_dir).drop("row_count"),
    )


def test_quantile_ranks_are_within_half_a_percent(spark, data_dir):
    estimated = index_by_key(jobs.approx_cpc_quantiles(spark, data_dir).collect())
    expected = compute_exact_results("monthly_click_prices", data_dir)
    assert estimated.keys() == expected.keys()
    for key, (row_count, *quantiles) in estimated.items():
        cpc_values = np.array(expected[key][0])
        assert row_count == len(cpc_values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (cpc_values < quantile * (1 - 1e-9)).sum() <= (
                probability + 0.005
            ) * row_count + 1
            assert (cpc_values <= quantile * (1 + 1e-9)).sum() >= (
                probability - 0.005
            ) * row_count - 1


def test_heavy_hitters_include_frequent_and_exclude_rare_campaigns(spark, data_dir):
    heavy_hitters = index_by_key(jobs.approx_heavy_campaigns(spark, data_dir).collect())
    exact_counts = compute_exact_results("campaign_row_counts", data_dir)
    assert {
        key
        for key, (total, row_count) in exact_counts.items()
        if row_count >= 0.01 * total
    } <= set(heavy_hitters)
    for key, estimate in heavy_hitters.items():
        total, row_count = exact_counts[key]
        assert row_count >= 0.005 * total
        assert estimate == (total, pytest.approx(row_count, abs=0.005 * total))
