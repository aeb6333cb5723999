"""Test that running on partial and then full input matches a fresh run or raises a clear error."""

import pytest

from spendloom import jobs
from spendloom.plans.increments import LateInput
from tests.compare import assert_same_rows
from tests.inputs import make_ad_row, make_customer_row, make_delivery, march_time


@pytest.fixture
def call(spark, inputs, warehouse):
    return lambda job, **tables: job(
        spark, inputs(**tables), warehouse_dir=warehouse.root
    )


def make_customer_delivery(
    tenant: str, day: int, file_name: str = "export.csv"
) -> list[tuple]:
    line = f"{day},a@x.example,Ann,free,2024-05-01,2025-03-0{day}T04:00:00Z"
    return make_delivery(tenant, "customers", day, line, file=file_name)


def test_late_data_is_detected_per_tenant(call):
    job = jobs.customer_upsert_new_columns
    initial_lines = make_customer_delivery("bolt", 1) + make_customer_delivery(
        "acme", 5
    )
    call(job, landing_lines=initial_lines)
    customers_df = call(
        job, landing_lines=initial_lines + make_customer_delivery("bolt", 3)
    )
    assert_same_rows(
        customers_df.select("tenant", "customer_id"),
        [("acme", 5), ("bolt", 1), ("bolt", 3)],
    )
    for late_lines in (
        make_customer_delivery("acme", 4),
        make_customer_delivery("acme", 5, "more.csv"),
    ):
        with pytest.raises(LateInput, match="acme"):
            call(job, landing_lines=initial_lines + late_lines)


@pytest.mark.parametrize(
    "job, table, first, late",
    [
        (
            jobs.mart_incremental_refresh,
            "meta_ads_spend",
            make_ad_row("2025-03-01"),
            make_ad_row("2025-03-01", "b"),
        ),
        (
            jobs.spend_restatement_merge,
            "meta_ads_spend",
            make_ad_row(None),
            make_ad_row(None, loaded=march_time(1)),
        ),
        (
            jobs.stg_customers,
            "customer_snapshots",
            make_customer_row(1, 2),
            make_customer_row(2, 2),
        ),
        (
            jobs.snap_customers,
            "customer_snapshots",
            make_customer_row(1, 2),
            make_customer_row(1, 1),
        ),
    ],
)
def test_new_rows_at_or_before_watermark_fail_job(call, job, table, first, late):
    call(job, **{table: [first]})
    with pytest.raises(LateInput, match="later load"):
        call(job, **{table: [first, late]})


def test_additional_rows_from_same_run_are_upserted(call):
    call(jobs.customer_upsert_latest, customer_snapshots=[make_customer_row(1, 2)])
    customers_df = call(
        jobs.customer_upsert_latest,
        customer_snapshots=[make_customer_row(1, 2), make_customer_row(2, 2)],
    )
    assert customers_df.count() == 2


def test_replay_ingests_new_archive_rows_and_rewrites_only_affected_bucket(call):
    initial_rows = [make_customer_row(customer_id, 1) for customer_id in range(200)]
    files_before = call(
        jobs.stream_customer_upsert, customer_snapshots=initial_rows
    ).inputFiles()
    all_rows = [
        *initial_rows,
        make_customer_row(7, 1),
        make_customer_row(7, 2, "growth"),
    ]
    customers_df = call(jobs.stream_customer_upsert, customer_snapshots=all_rows)
    counts_df = customers_df.groupBy("plan_tier", "rows_seen").count()
    assert_same_rows(counts_df, [("free", 1, 199), ("growth", 3, 1)])
    assert (
        len(files_before) > 10
        and len(set(files_before) - set(customers_df.inputFiles())) == 1
    )
