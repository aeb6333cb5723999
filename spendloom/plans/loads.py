"""Load each tenant's latest CSV delivery of a feed into its raw table."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    grouping,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from spendloom.functions.dates import stamp
from spendloom.functions.numbers import sum_or_zero
from spendloom.models.catalog import MODELS
from spendloom.operators.frames import union_by_name
from spendloom.plans.defaults import RUN_TIME
from spendloom.session import run_in_parallel
from spendloom.sources import landing
from spendloom.sources.feeds import CUSTOMERS, GOOGLE, META, Feed
from spendloom.sources.tables import read_lines
from spendloom.storage.warehouse import Warehouse


def load_meta_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load each tenant's latest campaign export into a raw table, timestamped with the run time."""
    return load_feed(data_dir, META, Warehouse(spark, warehouse_dir), run_time)


def load_google_ads(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load each tenant's latest ad-group export into a raw table, timestamped with the run time."""
    return load_feed(data_dir, GOOGLE, Warehouse(spark, warehouse_dir), run_time)


def load_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load each tenant's latest customer export into a raw table, keeping the source timestamp."""
    return load_feed(data_dir, CUSTOMERS, Warehouse(spark, warehouse_dir), run_time)


def load_feed(
    data_dir: str, feed: Feed, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Overwrite the feed's raw table, its quarantine of rejected lines and its load metrics."""
    model = MODELS[feed.table]
    lines_df = read_lines(warehouse.spark, data_dir, feed, latest_suffices=True)
    latest_df = landing.with_header_layout(
        lines_df, landing.get_latest_delivery(landing.list_files(lines_df))
    )
    table, (parsed_df, raw_columns) = warehouse.table(
        model.table
    ), parse_raw_with_rejects(latest_df, feed, run_time)
    draft, rejected_df = table.draft_where(parsed_df, isnull("reason"), raw_columns)
    table.publish(draft)
    raw_df = table.read(draft)
    metrics_df = _compute_load_metrics(raw_df, feed).withColumn(
        "run_time", stamp(run_time)
    )
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.table(f"audit.{feed.table}_load").replace(metrics_df),
        lambda: warehouse.table(model.quarantine).replace(
            landing.filter_rejected(rejected_df)
        ),
    )
    return raw_df


def parse_raw_with_rejects(
    lines_df: DataFrame, feed: Feed, run_time: datetime
) -> tuple[DataFrame, list[str]]:
    """Parse lines using their header layout and return the records and the raw column names.

    Rejected lines have a non-null ``reason``. If the feed has no ``_loaded_at`` column, it is set
    to the run time.
    """
    records_df = landing.parse_records(lines_df, feed)
    raw_columns = ["tenant", *feed.columns]
    if "_loaded_at" not in raw_columns:
        records_df = records_df.withColumn("_loaded_at", stamp(run_time))
        raw_columns.append("_loaded_at")
    lineage_columns = ["feed", "delivered_at", "file_name", "line_no", "line_text"]
    reject_columns = [
        when(isnotnull("reason"), col(name)).alias(name) for name in lineage_columns
    ]
    return records_df.select(*raw_columns, *reject_columns, "reason"), raw_columns


def load_log(
    files_df: DataFrame, raw_by_feed: Mapping[Feed, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    """Summarize the files, rows, rejects, distinct ids and plan tiers per tenant and feed."""
    group_keys = ["tenant", "feed"]
    ids_df = union_by_name(
        df.selectExpr(
            "tenant", f"'{feed.name}' AS feed", f"string({feed.id_column}) AS id"
        )
        for feed, df in raw_by_feed.items()
    )
    count_exprs = count("*").alias("rows"), count_distinct("id").alias("ids")
    tier_counts_df = (
        raw_by_feed[CUSTOMERS]
        .filter(isnotnull("plan_tier"))
        .groupBy("tenant", "plan_tier")
        .count()
    )
    tier_struct = struct((-col("count")).alias("fewer"), "plan_tier", "count").alias(
        "tier"
    )
    metric_dfs = [
        files_df.select(*landing.FILE_KEYS),
        ids_df.groupBy(*group_keys).agg(*count_exprs),
        rejected_df.select(*group_keys, "reason"),
        tier_counts_df.select("tenant", lit(CUSTOMERS.name).alias("feed"), tier_struct),
    ]
    ranked_tiers = sort_array(collect_list("tier"))
    return (
        union_by_name(metric_dfs)
        .groupBy(*group_keys)
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            sort_array(collect_set("file_name")).alias("source_files"),
            sum_or_zero("rows").alias("row_count"),
            count("reason").alias("rejected_lines"),
            sum_or_zero("ids").alias("distinct_ids"),
            ranked_tiers["plan_tier"].alias("plan_tiers"),
            ranked_tiers["count"].alias("plan_rows"),
        )
        .filter(isnotnull("delivered_at"))
    )


def _compute_load_metrics(raw_df: DataFrame, feed: Feed) -> DataFrame:
    row_count = count("*").alias("row_count")
    if feed is CUSTOMERS:
        is_total = (grouping("plan_tier") == 1).alias("all_tiers")
        grouping_sets = [["tenant"], ["tenant", "plan_tier"]]
        return raw_df.groupingSets(grouping_sets, "tenant", "plan_tier").agg(
            is_total, row_count
        )
    distinct_ids = count_distinct(feed.id_column).alias("distinct_ids")
    return raw_df.groupBy("tenant").agg(row_count, distinct_ids)
