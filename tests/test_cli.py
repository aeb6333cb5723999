"""Test the command-line interface."""

from datetime import timedelta

import pytest

from spendloom import jobs
from spendloom.cli import main
from spendloom.plans.defaults import utc_now
from tests.inputs import make_ad_row, make_customer_row, write_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("spendloom.cli.build_session", lambda: spark)


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_sql_command_queries_warehouse_table(inputs, warehouse, capsys):
    data_dir = inputs(meta_ads_spend=[make_ad_row("2025-03-01", amount=1234)] * 2)
    assert main(["fct_daily_spend", data_dir, "--warehouse-dir", warehouse.root]) == 0
    assert (
        main(["sql", warehouse.root, "SELECT sum(spend_usd) FROM gold_fct_daily_spend"])
        == 0
    )
    assert "24.68" in capsys.readouterr().out


@pytest.mark.parametrize(
    "time, status", [("2025-03-04T07:00:00", 0), ("2025-03-04T07:00:01", 1)]
)
def test_fail_if_exits_nonzero_past_freshness_threshold(inputs, time, status):
    stale_condition = "source_name = 'meta_ads_spend' AND status = 'error'"
    data_dir = inputs(meta_ads_spend=[make_ad_row("2025-03-01")])
    assert (
        main(
            [
                "source_freshness",
                data_dir,
                "--checked-at",
                time,
                "--fail-if",
                stale_condition,
            ]
        )
        == status
    )


def test_output_option_writes_parquet(spark, inputs, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "load_metrics",
            inputs(meta_ads_spend=[make_ad_row(None)]),
            "--output",
            output_path,
        ]
    )
    assert spark.read.parquet(output_path).first().row_count == 1


def test_stream_stops_after_processing_available_data(tmp_path, warehouse):
    input_path = tmp_path / "customer_snapshots.parquet" / "first.parquet"
    write_table(
        input_path,
        "customer_snapshots",
        [make_customer_row(1, 1), make_customer_row(1, 2)],
    )
    assert main(["stream", "upsert_customers", str(tmp_path), warehouse.root]) == 0
    assert warehouse.read("silver.live_customers").first().rows_seen == 2


def test_missing_input_is_reported_without_traceback(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["load_metrics", str(tmp_path)])
    assert exc_info.value.code == 2 and "no input at" in capsys.readouterr().err


def test_checked_at_defaults_to_current_time(inputs):
    data_dir = inputs(
        meta_ads_spend=[
            make_ad_row("2025-03-01", loaded=utc_now() - timedelta(hours=30))
        ]
    )
    assert main(["source_freshness", data_dir, "--fail-if", "status = 'warn'"]) == 1
