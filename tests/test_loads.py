"""Test reading delivered CSV files and loading them into raw tables."""

import gzip

import pytest

from spendloom import jobs
from spendloom.operators.checks import DataQualityError
from spendloom.sources.tables import MissingInput, read_channels, read_lines
from tests.compare import assert_same_rows
from tests.inputs import HEADERS, make_delivery, march_time, write_csv_files


def test_missing_input_directory_raises_error(spark, tmp_path):
    with pytest.raises(MissingInput, match="nowhere"):
        jobs.load_meta_ads(spark, str(tmp_path / "nowhere"))


def test_only_invalid_lines_are_quarantined_with_first_failure_reason(
    spark, inputs, warehouse
):
    # These lines are intentionally malformed.
    lines = [
        *make_delivery(
            "acme",
            "meta",
            1,
            'x,"c1,N,1,1,1',
            "",
            "x,c2,,1,,1",
            "x,c3,N,1.0,1,1",
            "x,c4",
        ),
        *make_delivery(
            "acme", "meta", 1, "x,c5", header="date,campaign_id", file="other.csv"
        ),
    ]
    raw_df = jobs.load_meta_ads(
        spark, inputs(landing_lines=lines), warehouse_dir=warehouse.root
    )
    assert_same_rows(raw_df, [("acme", "x", "c2", None, 1, None, 1, march_time(32))])
    assert_same_rows(
        warehouse.read("quarantine.meta_ads_spend").select("line_no", "reason"),
        [(2, "shape"), (5, "value"), (6, "shape"), (2, "header")],
    )
    assert_same_rows(
        warehouse.read("audit.meta_ads_spend_load"), [("acme", 1, 1, march_time(32))]
    )


def test_empty_delivery_overwrites_existing_rows(spark, inputs, warehouse):
    initial_lines = make_delivery("acme", "google", 1, "2025-02-01,g1,N,1,1,0.5")
    for lines, expected_count in (
        (initial_lines, 1),
        (initial_lines, 1),
        (initial_lines + make_delivery("acme", "google", 2), 0),
    ):
        raw_df = jobs.load_google_ads(
            spark, inputs(landing_lines=lines), warehouse_dir=warehouse.root
        )
        assert raw_df.count() == expected_count


def test_customer_load_records_row_counts_per_tier(spark, inputs, warehouse):
    lines = make_delivery("acme", "customers", 1, "1,,,free,,", "2,,,free,,", "3,,,,,")
    jobs.load_customers(
        spark, inputs(landing_lines=lines), warehouse_dir=warehouse.root
    )
    metrics_df = warehouse.read("audit.customers_load").select(
        "all_tiers", "plan_tier", "row_count"
    )
    assert_same_rows(
        metrics_df, [(True, None, 3), (False, "free", 2), (False, None, 1)]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    csv_lines = [
        f'2025-02-01,c{n},"é, {n}",1,1,1' if n % 50 else "" for n in range(3000)
    ]
    lines = make_delivery("acme", "meta", 1, *csv_lines) + make_delivery(
        "007", "google", 9
    )
    write_csv_files(tmp_path / "landing", lines)
    gzip_path = (
        tmp_path / "landing/tenant=acme/feed=meta/delivery=20250301T050000/more.csv.gz"
    )
    gzip_path.write_bytes(gzip.compress(f"{HEADERS['meta']}\r\nx\r\n".encode()))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    expected = lines + make_delivery("acme", "meta", 1, "x", file=gzip_path.name)
    assert_same_rows(read_lines(session, str(tmp_path)), expected)


def test_csv_load_uses_latest_delivery_per_tenant(spark, tmp_path):
    deliveries = [("acme", 1), ("acme", 2), ("acme", 3), ("bolt", 2)]
    for tenant, day in deliveries:
        write_csv_files(
            tmp_path / "landing",
            make_delivery(tenant, "meta", day, f"x,c1,N,1,1,{day}"),
        )
    raw_df = jobs.load_meta_ads(spark, str(tmp_path))
    assert_same_rows(raw_df.select("tenant", "spend_cents"), [("acme", 3), ("bolt", 2)])
    delivery_times_df = (
        read_lines(spark, str(tmp_path), latest_suffices=True)
        .select("delivered_at")
        .distinct()
    )
    assert_same_rows(delivery_times_df, [(march_time(2, 5),), (march_time(3, 5),)])


def test_channel_mapping_loads_from_csv_and_rejects_duplicate_keys(spark, tmp_path):
    mapping_path = tmp_path / "channel_mapping.csv"
    mapping_path.write_text(
        'platform,channel_name,channel_group\nmeta,"Feed, ""new""",\n'
    )
    assert_same_rows(
        read_channels(spark, str(tmp_path)), [("meta", 'Feed, "new"', None)]
    )
    mapping_path.write_text("platform,channel_name,channel_group\nmeta,A,\nmeta,B,\n")
    with pytest.raises(DataQualityError, match="unique"):
        read_channels(spark, str(tmp_path))


def test_non_metadata_delivery_entries_are_loaded_or_quarantined(
    spark, tmp_path, warehouse
):
    file_names = [
        "a.csv",
        "B.CSV",
        "odd [1] + 100%.txt",
        "_c.csv",
        "inner/d.csv",
        "a.csv.md5",
    ]
    for spend_cents, name in enumerate([*file_names, "_SUCCESS"]):
        lines = make_delivery("acme", "meta", 1, f"x,c1,N,1,1,{spend_cents}", file=name)
        write_csv_files(tmp_path / "landing", lines)
    raw_df = jobs.load_meta_ads(spark, str(tmp_path), warehouse_dir=warehouse.root)
    assert_same_rows(raw_df.select("spend_cents"), [(0,), (1,), (2,)])
    quarantined_df = warehouse.read("quarantine.meta_ads_spend").select(
        "file_name", "reason"
    )
    assert_same_rows(quarantined_df, [("_c.csv", "header"), ("inner", "header")])
    headers_df = read_lines(spark, str(tmp_path), outline_suffices=True).filter(
        "line_no = 1"
    )
    assert_same_rows(
        headers_df.select("file_name"), [(name,) for name in file_names[:3]]
    )


def test_zero_byte_file_is_treated_as_empty_delivery(spark, tmp_path):
    write_csv_files(
        tmp_path / "landing", make_delivery("acme", "meta", 1, "x,c1,N,1,1,1")
    )
    latest_delivery_dir = (
        tmp_path / "landing/tenant=acme/feed=meta/delivery=20250302T050000"
    )
    latest_delivery_dir.mkdir()
    (latest_delivery_dir / "export.csv").touch()
    assert jobs.load_meta_ads(spark, str(tmp_path)).count() == 0
    missing_df = jobs.missing_deliveries(spark, str(tmp_path)).filter("feed = 'meta'")
    assert_same_rows(
        missing_df, [("acme", "meta", march_time(2).date(), "empty", march_time(1, 5))]
    )


def test_load_does_not_read_files_from_other_feeds(spark, tmp_path):
    # Plain text with a .gz extension is invalid gzip, so reading this file would fail.
    google_lines = make_delivery("acme", "google", 1, file="export.csv.gz")
    write_csv_files(
        tmp_path / "landing",
        make_delivery("acme", "meta", 1, "x,c1,N,1,1,1") + google_lines,
    )
    assert jobs.load_meta_ads(spark, str(tmp_path)).count() == 1
