"""Streaming jobs produce the same tables regardless of arrival order or crashes."""

import os
import random
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from spendloom.definitions import sql_definition
from spendloom.models.catalog import CHANNELS_TABLE
from spendloom.sources.tables import read_channels
from spendloom.storage.files import Folder, write_parquet
from spendloom.streaming import customers, monitors, spend
from tests.compare import assert_same_rows, run_sql
from tests.inputs import (
    make_ad_row,
    make_customer_row,
    make_delivery,
    march_time,
    read_table,
    write_csv_files,
    write_table,
)

AD_SPEND_SOURCES = ["meta_ads_spend", "google_ads_spend"]
SNAPSHOT_SOURCES = ["customer_snapshots"]


def at_random(rows: list[tuple]) -> list[list[tuple]]:
    """Shuffle rows into three batches so that loads and duplicates span batches."""
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[start::3] for start in range(3)]


def by_run(rows: list[tuple]) -> list[list[tuple]]:
    runs = sorted({row[-1] for row in rows})
    return [
        [row for row in rows if row[-1] in batch_runs]
        for batch_runs in (runs[:1], runs[1:5], runs[5:])
    ]


def newest_files_first(rows: list[tuple]) -> list[list[tuple]]:
    times = sorted({row[2] for row in rows}, reverse=True)
    return [
        [row for row in rows if row[2] in batch_times]
        for batch_times in (times[:1], times[1:2], times[2:])
    ]


CASES = {
    "stream_spend_dedup": (
        spend.append_distinct_facts,
        spend.DISTINCT_FACT,
        AD_SPEND_SOURCES,
        at_random,
    ),
    "stream_channel_mart": (
        spend.maintain_mart,
        spend.LIVE_MART,
        AD_SPEND_SOURCES,
        at_random,
    ),
    "stream_quality_monitor": (
        monitors.monitor_quality,
        monitors.FEED_QUALITY,
        AD_SPEND_SOURCES,
        at_random,
    ),
    "stream_feed_outages": (
        monitors.monitor_outages,
        monitors.FEED_OUTAGES,
        AD_SPEND_SOURCES,
        at_random,
    ),
    "stream_customer_upsert": (
        customers.upsert_customers,
        customers.LIVE_CUSTOMERS,
        SNAPSHOT_SOURCES,
        at_random,
    ),
    "stream_customer_history": (
        customers.track_customer_history,
        customers.LIVE_HISTORY,
        SNAPSHOT_SOURCES,
        by_run,
    ),
    "stream_file_ingest": (
        spend.ingest_files,
        spend.DELIVERED_SPEND,
        ["landing_lines"],
        newest_files_first,
    ),
}


def drop(inbox: Path, table: str, rows: list[tuple]) -> Path:
    path = inbox / f"{table}.parquet" / f"{uuid4().hex}.parquet"
    write_table(path, table, rows)
    return path


def catch_up(job, inbox: Path, warehouse) -> None:
    job(str(inbox), warehouse).trigger(availableNow=True).start().awaitTermination()


@pytest.mark.parametrize("name", CASES)
def test_processes_rows_exactly_once_across_crashes_before_and_after_publishing(
    hostile_dir,
    tmp_path,
    warehouse,
    crash_before_publishing,
    crash_after_publishing,
    name,
):
    job, table, sources, split_into_batches = CASES[name]
    inbox = tmp_path / "inbox"
    warehouse.store(CHANNELS_TABLE, read_channels(warehouse.spark, hostile_dir))
    batches_by_source = {
        source: split_into_batches(read_table(hostile_dir, source))
        for source in sources
    }

    for batch_index, inject_crash in enumerate(
        [None, crash_before_publishing, crash_after_publishing]
    ):
        for source in sources:
            drop(inbox, source, batches_by_source[source][batch_index])
        if inject_crash:
            inject_crash(table)
            with pytest.raises(StreamingQueryException, match="Crash"):
                catch_up(job, inbox, warehouse)
        catch_up(job, inbox, warehouse)

    columns, expected = run_sql(sql_definition(name), hostile_dir)
    assert_same_rows(
        warehouse.read(table).select([column for column, _ in columns]), expected
    )


def test_interrupted_replay_resumes_and_live_job_continues_from_its_state(
    spark, inputs, warehouse, crash_before_publishing
):
    data_dir = inputs(
        customer_snapshots=[make_customer_row(1, run) for run in (1, 2, 3)]
    )
    crash_before_publishing(customers.LIVE_CUSTOMERS, after_versions=1)
    with pytest.raises(StreamingQueryException, match="Crash"):
        customers.stream_customer_upsert(spark, data_dir, warehouse_dir=warehouse.root)
    for _ in range(2):
        replayed_df = customers.stream_customer_upsert(
            spark, data_dir, warehouse_dir=warehouse.root
        )
        assert_same_rows(replayed_df.select("plan_tier", "rows_seen"), [("free", 3)])

    (source,), inbox = SNAPSHOT_SOURCES, Path(warehouse.root, "inbox")
    drop(inbox, source, [make_customer_row(1, 4, "growth")])
    catch_up(customers.upsert_customers, inbox, warehouse)
    live_df = warehouse.read(customers.LIVE_CUSTOMERS)
    assert_same_rows(live_df.select("plan_tier", "rows_seen"), [("growth", 4)])


def test_customer_history_fails_on_out_of_order_run(tmp_path, warehouse):
    (source,) = SNAPSHOT_SOURCES
    drop(tmp_path, source, [make_customer_row(1, 5)])
    catch_up(customers.track_customer_history, tmp_path, warehouse)
    drop(tmp_path, source, [make_customer_row(1, 4, "growth")])
    with pytest.raises(StreamingQueryException, match="arrived after"):
        catch_up(customers.track_customer_history, tmp_path, warehouse)
    assert warehouse.read(customers.LIVE_HISTORY).count() == 1


def test_processes_file_with_old_modification_time(tmp_path, warehouse):
    (source,) = SNAPSHOT_SOURCES
    drop(tmp_path, source, [make_customer_row(1, 4)])
    catch_up(customers.track_customer_history, tmp_path, warehouse)
    os.utime(drop(tmp_path, source, [make_customer_row(2, 5)]), (1e9, 1e9))
    catch_up(customers.track_customer_history, tmp_path, warehouse)
    assert warehouse.read(customers.LIVE_HISTORY).count() == 2


def test_ingests_csv_files_incrementally(tmp_path, warehouse):
    # The line with too few fields and the invalid date are deliberate; both should be quarantined.
    for lines in (
        make_delivery("acme", "meta", 1, "short", "2025-02-01,c1,N,1,1,200"),
        make_delivery(
            "bolt", "google", 2, "2025-02-01,g1,N,1,1,3", "2025-02-30,g1,N,1,1,3"
        ),
    ):
        write_csv_files(tmp_path / "landing", lines)
        catch_up(spend.ingest_files, tmp_path, warehouse)
    spend_df = warehouse.read(spend.DELIVERED_SPEND).select(
        "tenant", "line_no", "spend_usd"
    )
    assert_same_rows(spend_df, [("acme", 3, 2), ("bolt", 2, 3)])
    quarantined_df = warehouse.read(spend.QUARANTINED_LINES).select(
        "tenant", "line_no", "reason"
    )
    assert_same_rows(quarantined_df, [("acme", 2, "shape"), ("bolt", 3, "conversion")])


def test_csv_ingestion_cleans_up_scratch_directories(tmp_path, warehouse, monkeypatch):
    scratch_dirs = []

    def write_and_record_path(rows, path):
        write_parquet(rows, path)
        scratch_dirs.append(Folder(warehouse.spark, path))

    monkeypatch.setattr(
        "spendloom.storage.scratch.write_parquet", write_and_record_path
    )
    write_csv_files(
        tmp_path / "landing",
        make_delivery("acme", "meta", 1, "2025-02-01,c1,N,1,1,200"),
    )
    catch_up(spend.ingest_files, tmp_path, warehouse)
    assert scratch_dirs and not any(
        scratch_dir.exists() for scratch_dir in scratch_dirs
    )


def test_outage_state_keeps_one_row_per_day_despite_distinct_load_timestamps(
    tmp_path, warehouse
):
    load_times = [
        march_time(day, 6, minute) for day in (1, 4) for minute in [0, *range(60)]
    ]
    drop(
        tmp_path,
        AD_SPEND_SOURCES[0],
        [make_ad_row(None, loaded=load_time) for load_time in load_times],
    )
    drop(tmp_path, AD_SPEND_SOURCES[1], [])
    catch_up(monitors.monitor_outages, tmp_path, warehouse)
    assert warehouse.read(monitors.LOAD_DAYS).count() == 2
    outages_df = warehouse.read(monitors.FEED_OUTAGES).drop("gap_hours")
    assert_same_rows(
        outages_df, [("meta", march_time(1, 6, 59), march_time(4), "error", 2)]
    )
