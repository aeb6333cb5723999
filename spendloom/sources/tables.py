"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendloom.operators.checks import NotNull, Unique, enforce_checks
from spendloom.sources.csv_folder import read_folder
from spendloom.sources.feeds import AD_FEEDS, CUSTOMERS, Feed
from spendloom.storage.files import Folder

SNAPSHOT_TABLE = "customer_snapshots"
SNAPSHOT_SCHEMA = f"{CUSTOMERS.raw_schema}, run_ts timestamp_ntz"
LINE_SCHEMA = (
    "tenant string, feed string, delivered_at timestamp_ntz, file_name string,"
    " line_no bigint, line_text string"
)
CHANNEL_SCHEMA = "platform string, channel_name string, channel_group string"

RawAds = dict[Feed, DataFrame]


class Source(NamedTuple):
    """An input table with all its loads, and the column that identifies each load."""

    table: str
    feed: Feed
    rows: DataFrame
    load_column: str


class MissingInput(FileNotFoundError):
    """Raised when a job's input path does not exist."""


def require_input(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``MissingInput`` if it does not exist."""
    if not Folder(spark, path).exists():
        raise MissingInput(
            f"no input at {path}: check the path and that the export has arrived"
        )
    return str(path)


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet input with an explicit schema."""
    return spark.read.schema(schema).parquet(require_input(spark, path))


def read_ad_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all loads for one ad platform, keeping its source column names."""
    return read_parquet(spark, f"{data_dir}/{feed.table}.parquet", feed.raw_schema)


def read_ads(spark: SparkSession, data_dir: str) -> RawAds:
    """Read the raw data for every ad platform."""
    return {feed: read_ad_feed(spark, data_dir, feed) for feed in AD_FEEDS}


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full customer snapshots, one per ``run_ts``."""
    return read_parquet(spark, f"{data_dir}/{SNAPSHOT_TABLE}.parquet", SNAPSHOT_SCHEMA)


def read_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer table as of the latest run."""
    return get_latest_snapshot(read_snapshots(spark, data_dir))


def get_latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows from the latest run, dropping ``run_ts``."""
    latest_run = snapshots.agg(F.max("run_ts")).scalar()
    return snapshots.filter(col("run_ts") == latest_run).drop("run_ts")


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the current raw table for every feed, keyed by table name."""
    tables = {feed.table: df for feed, df in read_ads(spark, data_dir).items()}
    return tables | {CUSTOMERS.table: read_latest_snapshot(spark, data_dir)}


def read_sources(spark: SparkSession, data_dir: str) -> list[Source]:
    """Read the ad feeds and customer snapshots as ``Source`` objects."""
    ads = read_ads(spark, data_dir)
    return [
        *(Source(feed.table, feed, df, "_loaded_at") for feed, df in ads.items()),
        Source(SNAPSHOT_TABLE, CUSTOMERS, read_snapshots(spark, data_dir), "run_ts"),
    ]


def read_lines(
    spark: SparkSession,
    data_dir: str,
    *feeds: Feed,
    latest_suffices: bool = False,
    outline_suffices: bool = False,
) -> DataFrame:
    """Read the delivered CSV files of the given feeds (all by default), one row per line.

    Reads the ``landing`` directory if it exists, otherwise falls back to a Parquet archive.
    ``latest_suffices`` and ``outline_suffices`` let callers skip unneeded work; see ``read_folder``.
    """
    landing_dir = f"{data_dir}/landing"
    feed_names = [feed.name for feed in feeds] or None
    if Folder(spark, landing_dir).exists():
        return read_folder(
            spark, landing_dir, feed_names, latest_suffices, outline_suffices
        )
    lines = read_parquet(spark, f"{data_dir}/landing_lines.parquet", LINE_SCHEMA)
    return lines.filter(col("feed").isin(feed_names)) if feed_names else lines


def read_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the platform-to-channel mapping from a manually maintained CSV file or from Parquet."""
    csv_path = f"{data_dir}/channel_mapping.csv"
    if not Folder(spark, csv_path).exists():
        return read_parquet(
            spark, f"{data_dir}/channel_mapping.parquet", CHANNEL_SCHEMA
        )
    channels = spark.read.csv(
        csv_path,
        CHANNEL_SCHEMA,
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    # A duplicate platform would fan out the join and double its rows in every report.
    enforce_checks(
        csv_path, [NotNull("platform"), Unique("platform")], {csv_path: channels}
    )
    return channels
