"""The bronze layer: temporary views that expose each source with standard column names and types."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendloom.functions.dates import stamp
from spendloom.models.customers import typed_customers
from spendloom.models.spend import STAGED_COLUMNS, spend_rows
from spendloom.plans.defaults import RUN_TIME
from spendloom.sources.feeds import GOOGLE, META, Feed
from spendloom.sources.tables import read_ad_feed, read_latest_snapshot


def conform_meta_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Conform the campaign feed to the common spend schema, converting cents to dollars."""
    return create_spend_view(
        read_ad_feed(spark, data_dir, META), META, run_time, strict
    )


def conform_google_spend(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Conform the ad-group feed to the common spend schema, treating ad groups as campaigns."""
    return create_spend_view(
        read_ad_feed(spark, data_dir, GOOGLE), GOOGLE, run_time, strict
    )


def conform_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Register the latest customer snapshot, with typed columns, as ``bronze_customers``."""
    customers_df = typed_customers(read_latest_snapshot(spark, data_dir), strict)
    return _register_view("bronze_customers", customers_df, run_time)


def create_spend_view(
    raw_df: DataFrame, feed: Feed, run_time: datetime, strict: bool = False
) -> DataFrame:
    """Register an ad feed as the view ``bronze_<platform>_spend``.

    Rows that fail conversion are filtered out. With ``strict``, a query that reads one fails.
    """
    spend_df = spend_rows({feed: raw_df}, strict).select(*STAGED_COLUMNS)
    return _register_view(f"bronze_{feed.name}_spend", spend_df, run_time)


def _register_view(name: str, df: DataFrame, run_time: datetime) -> DataFrame:
    view_df = df.withColumn("_bronze_loaded_at", stamp(run_time))
    view_df.createOrReplaceTempView(name)
    return view_df
