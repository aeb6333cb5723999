"""Repair the reporting tables: backfill a date range, or rebuild with invalid rows quarantined."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    when,
)

from spendloom.functions.dates import stamp
from spendloom.functions.numbers import sum_or_zero, cents_to_usd
from spendloom.models import star
from spendloom.models.calendar import (
    DateRange,
    build_date_dimension,
    in_calendar,
    read_calendar_range,
)
from spendloom.models.catalog import MODELS
from spendloom.models.spend import (
    CAMPAIGN_KEYS,
    CAMPAIGN_DAY_KEYS,
    get_spend_in_range,
    filter_raw_ads,
    spend_rows,
    with_cents,
)
from spendloom.operators import joins
from spendloom.operators.checks import enforce_checks
from spendloom.operators.frames import union_by_name
from spendloom.plans.spend_tables import build_partitioned_fact, stage_spend
from spendloom.session import run_in_parallel
from spendloom.sources.tables import RawAds, read_ads, read_channels
from spendloom.storage.scratch import materialize
from spendloom.storage.sizing import (
    small_scans,
    small_shuffles,
    estimate_shuffle_partitions,
)
from spendloom.storage.table import Table
from spendloom.storage.warehouse import Warehouse

FACT = MODELS["fct_daily_spend"]


def fact_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    first_day: date = date(2024, 12, 22),
    last_day: date = date(2025, 3, 21),
    initial_cut: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Recompute a date range in the fact table, leaving other partitions untouched.

    If the fact table does not exist, it is first built from the rows loaded before ``initial_cut``.
    """
    raw_ads = read_ads(spark, data_dir)
    table = FACT.stored_in(Warehouse(spark, warehouse_dir))
    if not table.exists():
        initial_ads = filter_raw_ads(raw_ads, col("_loaded_at") < stamp(initial_cut))
        table.replace(build_partitioned_fact(spend_rows(initial_ads)))
    backfill_days(raw_ads, table, first_day, last_day)
    return table.read()


def backfill_days(
    raw_ads: RawAds, fact: Table, first_day: date, last_day: date
) -> None:
    """Atomically overwrite the partitions in an inclusive date range. A day may end up empty."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it begins on {first_day}"
        )
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    fact.replace_partitions(
        build_partitioned_fact(get_spend_in_range(raw_ads, first_day, last_day)), days
    )


def gold_rebuild_with_quarantine(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the reporting tables from stored staged spend, quarantining invalid rows.

    Raw data is read only if nothing is staged yet. Returns row counts and spend per platform and
    outcome.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("silver.stg_spend").exists():
        stage_spend(read_ads(spark, data_dir), warehouse)
    rebuild_gold(warehouse, read_channels(spark, data_dir))
    published_df = warehouse.read(FACT.table).withColumn("outcome", lit("published"))
    return (
        with_cents(union_by_name([published_df, warehouse.read(FACT.quarantine)]))
        .groupBy("platform", "outcome")
        .agg(
            count("*").alias("row_count"),
            cents_to_usd(sum_or_zero("spend_cents")).alias("spend_usd"),
        )
    )


def rebuild_gold(warehouse: Warehouse, channels: DataFrame) -> None:
    """Rebuild dimensions, fact and mart, publishing them only if the fact passes its checks.

    The warehouse's existing calendar range is preserved.
    """
    staged = warehouse.read("silver.stg_spend")
    with small_shuffles(
        warehouse.spark, estimate_shuffle_partitions(warehouse.spark, staged)
    ):
        _rebuild_from_staged(staged, warehouse, channels)


def _rebuild_from_staged(
    staged: DataFrame, warehouse: Warehouse, channels: DataFrame
) -> None:
    spark = warehouse.spark
    calendar = read_calendar_range(warehouse)
    classified_df = with_outcome(staged, calendar)
    valid_df = with_cents(classified_df.filter("outcome = 'published'"))
    tables = {name: model.stored_in(warehouse) for name, model in MODELS.items()}
    drafts, draft_dfs = {}, {}

    def write_draft(name: str, df: DataFrame) -> None:
        drafts[name] = tables[name].draft(df)
        draft_dfs[name] = tables[name].read(drafts[name])

    run_in_parallel(
        spark,
        lambda: write_draft(FACT.name, build_partitioned_fact(valid_df)),
        lambda: write_draft("dim_campaign", star.build_campaign_dimension(valid_df)),
        lambda: write_draft("dim_date", build_date_dimension(spark, *calendar)),
        lambda: warehouse.table(FACT.quarantine).replace(
            classified_df.filter("outcome != 'published'")
        ),
    )
    mart_df = star.build_channel_mart(
        with_cents(draft_dfs[FACT.name]), draft_dfs["dim_date"], channels
    )
    run_in_parallel(
        spark,
        lambda: enforce_checks(FACT.name, FACT.checks, draft_dfs),
        lambda: write_draft("agg_channel_performance", mart_df),
    )
    for name in MODELS:
        if name in drafts:
            tables[name].publish(drafts[name])


def with_outcome(staged: DataFrame, calendar: DateRange) -> DataFrame:
    """Add an ``outcome`` column with each row's first validation failure, or ``published``.

    Duplicate dates are collected per campaign, so each list is bounded by the calendar length.
    If the join shuffles, a campaign's rows stay in one partition, where its id and name compress
    well and its days can be aggregated locally.
    """
    required_columns = [*CAMPAIGN_DAY_KEYS, "impressions", "clicks", "spend_usd"]
    failure_reason = (
        when(
            expr(" OR ".join(f"{name} IS NULL" for name in required_columns)),
            "null_value",
        )
        .when(col("spend_usd") < 0, "negative_spend")
        .when(~in_calendar(col("spend_date"), *calendar), "off_calendar")
    )
    duplicate_keys_df = (
        staged.filter(failure_reason.isNull())
        .groupBy(*CAMPAIGN_DAY_KEYS)
        .count()
        .filter("count > 1")
    )
    duplicate_dates_df = duplicate_keys_df.groupBy(*CAMPAIGN_KEYS).agg(
        collect_list("spend_date").alias("repeated_days")
    )
    with small_scans(staged.sparkSession):
        duplicate_dates_df, size_bytes = joins.checkpoint_with_size(duplicate_dates_df)
    is_duplicate = array_contains("repeated_days", col("spend_date"))
    uniqueness_outcome = when(is_duplicate, "repeated_key").otherwise("published")
    classified_df = joins.join_sized_lookup(
        staged, duplicate_dates_df, size_bytes, CAMPAIGN_KEYS, "left"
    ).select(
        *staged.columns, coalesce(failure_reason, uniqueness_outcome).alias("outcome")
    )
    with small_scans(staged.sparkSession):
        return (
            materialize(classified_df)
            if size_bytes > joins.BROADCAST_BYTES
            else classified_df
        )
