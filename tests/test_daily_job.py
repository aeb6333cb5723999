"""Test the daily job's failure isolation, crash recovery and table persistence across runs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from spendloom import jobs
from spendloom.plans.increments import LateInput
from spendloom.storage.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.inputs import make_delivery, march_time


def make_deliveries(
    tenant: str, day: int, spend_cents: int, tier: str = "free"
) -> list[tuple]:
    """Build a tenant's deliveries with one synthetic spend row and one synthetic customer."""
    customer_line = f"1,a@x.example,Ann,{tier},2024-05-01,2025-03-0{day}T04:00:00Z"
    return [
        *make_delivery(
            tenant, "meta", day, f"2025-02-01,c1,Spring,100,5,{spend_cents}"
        ),
        *make_delivery(tenant, "google", day),
        *make_delivery(tenant, "customers", day, customer_line),
    ]


@pytest.fixture
def tables(spark, warehouse) -> Warehouse:
    return Warehouse(spark, f"{warehouse.root}/tenants")


@pytest.fixture
def refresh(spark, inputs, warehouse):
    def run_refresh(day: int, lines: list[tuple]):
        options = {"warehouse_dir": warehouse.root, "run_time": march_time(day)}
        mart_df = jobs.daily_refresh(spark, inputs(landing_lines=lines), **options)
        return mart_df.select("tenant", "total_spend_usd")

    return run_refresh


def versions(tables: Warehouse, *table_names: str) -> list:
    return [tables.table(name).current() for name in table_names]


def test_tenant_fact_partition_is_sorted_by_date(refresh, tmp_path):
    days = [date(2025, 2, day) for day in (9, 2, 7, 1, 8, 3)]
    meta_lines = make_delivery(
        "acme", "meta", 1, *[f"{day},c1,Spring,100,5,100" for day in days]
    )
    refresh(1, [*meta_lines, *make_delivery("acme", "google", 1)])
    (parquet_path,) = tmp_path.rglob(
        "fct_daily_spend/data/*/tenant_folder=acme/*.parquet"
    )
    assert pq.ParquetFile(parquet_path).read()["date_key"].to_pylist() == sorted(days)


def test_tenant_failing_checks_keeps_last_valid_tables(refresh, tables):
    refresh(1, make_deliveries("acme", 1, 100) + make_deliveries("bolt", 1, 200))
    mart_df = refresh(
        2,
        make_deliveries("acme", 2, 300, "platinum")
        + make_deliveries("bolt", 2, -1, "growth"),
    )

    assert_same_rows(mart_df, [("acme", 3), ("bolt", 2)])
    fact_df = tables.read("gold.fct_daily_spend")
    assert_same_rows(fact_df.select("tenant", "spend_usd"), [("acme", 3), ("bolt", 2)])
    staged_df = tables.read("silver.stg_customers")
    assert_same_rows(
        staged_df.select("tenant", "plan_tier"), [("acme", "free"), ("bolt", "growth")]
    )
    with pytest.raises(ValueError, match="later than"):
        refresh(1, make_deliveries("acme", 1, 100))


def test_crashed_run_resumes_without_duplicates(
    refresh, tables, crash_before_publishing
):
    refresh(1, make_deliveries("acme", 1, 100))
    day2_lines = make_deliveries("acme", 2, 300, "growth")
    with pytest.raises(crash_before_publishing("gold.fct_daily_spend")):
        refresh(2, day2_lines)
    assert tables.read("gold.agg_channel_performance").first().total_spend_usd == 1

    committed_tables = [
        "raw.meta_ads_spend",
        "silver.stg_spend",
        "snapshots.snap_customers",
    ]
    versions_before = versions(tables, *committed_tables)
    for _ in range(2):
        assert_same_rows(refresh(2, day2_lines), [("acme", 3)])
    assert versions(tables, *committed_tables) == versions_before
    assert_same_rows(
        tables.read("snapshots.snap_customers").select(
            "plan_tier", "valid_from", "valid_to"
        ),
        [("free", march_time(1), march_time(2)), ("growth", march_time(2), None)],
    )
    assert (
        tables.read("audit.check_results").filter("column_name != '*'").count()
        == 2 * 36
    )
    assert tables.read("audit.table_statuses").count() == 2 * 10


def test_tables_downstream_of_failure_are_not_written(refresh, tmp_path):
    refresh(1, make_deliveries("acme", 1, 100) + make_deliveries("bolt", 1, "many"))
    written_tables = {
        path.parents[2].name for path in tmp_path.rglob("tenant_folder=bolt")
    }
    assert written_tables == {
        "customers",
        "stg_customers",
        "snap_customers",
        "dim_date",
    }


def test_catchup_processes_only_new_days(spark, inputs, warehouse):
    day1_lines = make_deliveries("acme", 1, 100)
    day2_lines = make_deliveries("acme", 2, -1)
    for lines in (day1_lines, day1_lines + day2_lines):
        data_dir = inputs(landing_lines=lines)
        summary_df = jobs.daily_refresh_restart(
            spark, data_dir, warehouse_dir=warehouse.root
        )
    assert_same_rows(summary_df, [("acme", 1, 1, date(2025, 3, 1), 1, 1)])


def test_delivery_arriving_mid_run_is_deferred_to_next_run(
    refresh, tables, crash_before_publishing
):
    day1_lines = make_deliveries("acme", 1, 100)
    all_lines = (
        day1_lines
        + make_deliveries("acme", 2, 900, "growth")
        + make_deliveries("bolt", 2, 200)
    )
    with pytest.raises(crash_before_publishing("raw.meta_ads_spend")):
        refresh(1, day1_lines)
    assert_same_rows(refresh(1, all_lines), [("acme", 1)])
    with pytest.raises(LateInput, match="later run time"):
        refresh(1, all_lines)
    assert_same_rows(refresh(2, all_lines), [("acme", 9), ("bolt", 2)])

    def get_finalized_files() -> set[str]:
        closed_files = {
            path
            for path in tables.read("snapshots.snap_customers").inputFiles()
            if "final" in path
        }
        return closed_files and closed_files | set(
            tables.read("gold.dim_date").inputFiles()
        )

    files_before = get_finalized_files()
    refresh(3, all_lines)
    assert files_before and get_finalized_files() == files_before


def test_extended_calendar_allows_publishing_later_spend(spark, inputs):
    lines = make_delivery("acme", "meta", 1, "2027-01-05,c1,N,9,1,500") + make_delivery(
        "acme", "google", 1
    )
    calendar_range = date(2024, 1, 1), date(2027, 12, 31)
    mart_df = jobs.daily_refresh(
        spark, inputs(landing_lines=lines), calendar=calendar_range
    )
    assert_same_rows(
        mart_df.select("date_day", "total_spend_usd"), [(date(2027, 1, 5), 5)]
    )


def test_freshness_watch_refreshes_only_stale_tenants(spark, inputs, warehouse, tables):
    def make_nonempty_deliveries(tenant: str, day: int) -> list[tuple]:
        google_lines = make_delivery(
            tenant, "google", day, "2025-02-01,g1,N,9,1,1", file="more.csv"
        )
        return make_deliveries(tenant, day, 100) + google_lines

    data_dir = inputs(
        landing_lines=make_nonempty_deliveries("acme", 1)
        + make_deliveries("bolt", 1, 100)
        + make_nonempty_deliveries("bolt", 2)
    )

    def run_freshness_watch(*check_times):
        options = {"schedule_stops_on": date(2025, 3, 2), "check_times": check_times}
        freshness_df = jobs.warehouse_freshness_watch(
            spark, data_dir, warehouse_dir=warehouse.root, **options
        )
        return freshness_df.filter("source_name = 'google_ads_spend'").drop(
            "checked_at", "source_name"
        )

    expected = [
        ("acme", march_time(1), 26.0, "warn", False),
        ("bolt", None, None, "error", True),
    ]
    assert_same_rows(
        run_freshness_watch(march_time(2, 8), march_time(2, 8)), expected * 2
    )
    runs_df = tables.read("audit.load_log").select("tenant", "run_time").distinct()
    assert_same_rows(
        runs_df,
        [("acme", march_time(1)), ("bolt", march_time(1)), ("bolt", march_time(2, 8))],
    )
    assert_same_rows(
        run_freshness_watch(march_time(3, 8)),
        [
            ("acme", march_time(1), 50.0, "error", True),
            ("bolt", march_time(2, 8), 24.0, "pass", False),
        ],
    )
