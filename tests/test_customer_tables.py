"""Test that stored customer tables are unaffected by batching, reruns and interruptions."""

import random
from datetime import date

import pytest

from spendloom import jobs
from spendloom.definitions import sql_definition
from spendloom.plans.customer_files import column_name
from tests.compare import assert_matches_sql, assert_same_rows
from tests.inputs import HEADERS, make_customer_row, make_delivery, march_time

MERGED_TABLES = {
    "stg_customers": "silver.stg_customers",
    "snap_customers": "snapshots.snap_customers",
    "customer_history_with_deletes": "snapshots.customers_with_deletes",
    "customer_upsert_latest": "silver.customers_latest",
}


@pytest.mark.parametrize("name, table", MERGED_TABLES.items())
def test_incremental_merge_recovers_from_crash_and_is_idempotent(
    spark, hostile_dir, warehouse, crash_before_publishing, name, table
):
    def run_job():
        job = getattr(jobs, name)
        return job(spark, hostile_dir, warehouse_dir=warehouse.root, runs_per_merge=1)

    with pytest.raises(crash_before_publishing(table, after_versions=2)):
        run_job()
    assert len(warehouse.table(table).recent_versions(9)) == 2
    assert_matches_sql(run_job(), sql_definition(name), hostile_dir)
    final_version = warehouse.table(table).current()
    run_job()
    assert warehouse.table(table).current() == final_version


def reference_upsert(rows: list[tuple]) -> list[tuple]:
    target_rows = None
    for run_ts in sorted({row[-1] for row in rows}):
        batch = [
            (*row[:4], date.fromisoformat(row[4]), row[5])
            for row in rows
            if row[-1] == run_ts and row[4] != "bad"
        ]
        if target_rows is None:
            target_rows = batch
            continue
        watermark = max((row[5] for row in target_rows if row[5]), default=None)
        updates = [row for row in batch if watermark and row[5] and row[5] > watermark]
        updated_ids = {row[0] for row in updates} - {None}
        target_rows = [
            row for row in target_rows if row[0] not in updated_ids
        ] + updates
    return target_rows


@pytest.mark.parametrize("seed", range(4))
def test_backlog_merge_matches_sequential_upserts(spark, inputs, seed):
    rng = random.Random(seed)
    rows = [
        make_customer_row(
            rng.choice([None, *range(9)]),
            run_day,
            signup=rng.choice(["2024-05-01", "2024-05-02", "bad"]),
            stamp=rng.choice(
                [None, march_time(run_day), march_time(run_day + rng.randint(-3, 3))]
            ),
        )
        for run_day in rng.choices(range(1, 12), k=90)
    ]
    staged_df = jobs.stg_customers(spark, inputs(customer_snapshots=rows))
    assert_same_rows(staged_df, reference_upsert(rows))


@pytest.mark.parametrize(
    "first",
    [make_customer_row(1, 1, stamp=None), make_customer_row(1, 1, signup="bad")],
)
def test_null_initial_watermark_blocks_later_upserts(spark, inputs, first):
    rows = [first, make_customer_row(2, 2), make_customer_row(3, 3)]
    data_dir = inputs(customer_snapshots=rows)
    assert_same_rows(jobs.stg_customers(spark, data_dir), reference_upsert(rows))
    audit_df = jobs.watermark_audit(spark, data_dir).select("watermark", "late_rows")
    assert_same_rows(audit_df, [(None, 0), (None, 1), (None, 1)])


def test_cast_failures_are_quarantined_once(spark, inputs, warehouse):
    rows = [
        make_customer_row(1, 1),
        make_customer_row(2, 1, signup="2025-02-29"),
        make_customer_row(3, 2, signup=""),
    ]
    for available_rows in (rows[:2], rows, rows):
        jobs.stg_customers(
            spark,
            inputs(customer_snapshots=available_rows),
            warehouse_dir=warehouse.root,
        )
    quarantined_df = warehouse.read("quarantine.stg_customers").select(
        "run_ts", "failed_columns"
    )
    assert_same_rows(
        quarantined_df, [(march_time(1), "signup_date"), (march_time(2), "signup_date")]
    )


def test_scd2_tracks_only_tier_and_email(spark, inputs):
    rows = [
        make_customer_row(1, 1),
        make_customer_row(1, 2, name="Anne"),
        make_customer_row(1, 3, None),
        make_customer_row(1, 4),
    ]
    rows += [make_customer_row(None, 5), make_customer_row(1, 6)]
    data_dir = inputs(customer_snapshots=rows)
    columns = ["full_name", "plan_tier", "valid_from", "valid_to"]
    closed_versions = [
        ("Ann", "free", march_time(1), march_time(3)),
        ("Ann", None, march_time(3), march_time(4)),
    ]
    assert_same_rows(
        jobs.snap_customers(spark, data_dir).select(columns),
        [*closed_versions, ("Ann", "free", march_time(4), None)],
    )
    assert_same_rows(
        jobs.customer_history_with_deletes(spark, data_dir).select(columns),
        [
            *closed_versions,
            ("Ann", "free", march_time(4), march_time(5)),
            ("Ann", "free", march_time(6), None),
        ],
    )


def test_closed_versions_are_not_rewritten(spark, inputs, warehouse):
    def merge_and_get_closed_files(*rows) -> set[str]:
        data_dir = inputs(customer_snapshots=list(rows))
        history_df = jobs.snap_customers(spark, data_dir, warehouse_dir=warehouse.root)
        return {path for path in history_df.inputFiles() if "state=closed" in path}

    files_before = merge_and_get_closed_files(
        make_customer_row(1, 1), make_customer_row(1, 2, "growth")
    )
    assert files_before and files_before < merge_and_get_closed_files(
        make_customer_row(1, 3, "starter")
    )


def test_late_arriving_run_is_upserted(spark, inputs, warehouse):
    for rows in (
        [make_customer_row(1, 5, "growth")],
        [make_customer_row(1, 2), make_customer_row(2, 2)],
    ):
        data_dir = inputs(customer_snapshots=rows)
        customers_df = jobs.customer_upsert_latest(
            spark, data_dir, warehouse_dir=warehouse.root
        )
    assert_same_rows(
        customers_df.select("customer_id", "plan_tier"), [(1, "growth"), (2, "free")]
    )


def test_schema_evolution_adds_column_when_first_delivered(spark, inputs, warehouse):
    extended_header = HEADERS["customers"] + ",sales_zone"
    lines = make_delivery("acme", "customers", 1) + make_delivery(
        "acme", "customers", 2, header=extended_header
    )
    data_dir = inputs(landing_lines=lines)
    jobs.customer_upsert_new_columns(spark, data_dir, warehouse_dir=warehouse.root)
    table = warehouse.table("silver.delivered_customers")
    current_columns, previous_columns = (
        table.read(version).columns for version in table.recent_versions(9)
    )
    assert current_columns == [*previous_columns, "sales_zone"]


def test_new_columns_are_appended_and_never_dropped(spark, inputs, warehouse):
    def make_csv_line(customer_id: int, day: int) -> str:
        return f"{customer_id},a@x.example,Ann,free,2024-05-01,2025-03-0{day}T04:00:00Z"

    extended_header = HEADERS["customers"] + ",sales_zone,Email"
    deliveries = [
        make_delivery("acme", "customers", 1, make_csv_line(1, 1)),
        make_delivery(
            "acme",
            "customers",
            2,
            make_csv_line(2, 2) + ",west,x",
            make_csv_line(3, 2) + ",e,",
            header=extended_header,
        ),
        make_delivery("acme", "customers", 3, make_csv_line(3, 3)),
    ]
    for lines in deliveries:
        customers_df = jobs.customer_upsert_new_columns(
            spark,
            inputs(landing_lines=lines),
            warehouse_dir=warehouse.root,
            show=("sales_zone", "Email"),
        )
    assert_same_rows(
        customers_df.select("customer_id", "sales_zone", column_name("Email")),
        [(1, None, None), (2, "west", "x"), (3, None, None)],
    )
