"""Read a landing directory of CSV files as numbered lines.

The directory layout is::

    tenant=<tenant>/feed=<feed>/delivery=<YYYYMMDDTHHMMSS>/<file>

Every entry in a delivery is treated as data, except success markers and checksum files.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    struct,
    to_timestamp_ntz,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from spendloom.operators.frames import create_small_dataframe
from spendloom.operators.joins import join_lookup
from spendloom.sources.landing import FILE_KEYS
from spendloom.storage.files import Folder
from spendloom.storage.scratch import materialize

UNREADABLE = "(not read: a folder, or a file whose name hides it from Spark)"

_FOLDER_SCHEMA = "tenant string, feed string, delivery string"
_MARKER_FILE_PATTERN = r"(?i)\A_SUCCESS$|\.(crc|md5|sha1|sha256|sha512)$"
_HIDDEN_FILE_PATTERN = r"\A[_.]|\._COPYING_$"


class _ListingEntry(NamedTuple):
    tenant: str
    feed: str
    delivery: str
    file_name: str
    is_unreadable: bool = False
    path: str | None = None


def read_folder(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[str] | None = None,
    latest_suffices: bool = False,
    outline_suffices: bool = False,
) -> DataFrame:
    """Read the files of the given feeds (all by default) as numbered lines.

    Files and deliveries come from the directory listing, so none is silently skipped. An empty
    file, or a delivery containing only marker files, yields an empty first line. An unreadable
    entry yields a line without a header, which every load rejects.

    ``latest_suffices`` reads only the latest delivery per tenant and feed. ``outline_suffices``
    returns only each file's header and a data placeholder, which avoids materializing the lines.
    """
    entries = _list_entries(spark, landing_dir, feeds, latest_suffices)
    listing_df = create_small_dataframe(
        spark, entries, f"{_FOLDER_SCHEMA}, file_name string, is_unreadable boolean"
    )
    placeholders = listing_df.withColumn("delivered_at", _delivered_at()).select(
        *FILE_KEYS,
        when(col("is_unreadable"), 2).otherwise(1).cast("bigint").alias("line_no"),
        when(col("is_unreadable"), UNREADABLE).otherwise("").alias("line_text"),
    )
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", entry.path) for entry in entries if entry.path
    ]
    if not paths:
        return placeholders
    reader = spark.read.schema(f"value string, {_FOLDER_SCHEMA}").option(
        "basePath", landing_dir
    )
    text_df = _with_file_metadata(reader.text(paths))
    lines = (
        _summarize_files(text_df) if outline_suffices else with_line_numbers(text_df)
    )
    return lines.unionByName(
        placeholders.join(lines.filter("line_no = 1"), list(FILE_KEYS), "left_anti")
    )


def stream_text(reader: DataStreamReader, landing_dir: str) -> DataFrame:
    """Stream lines from files as they arrive. Hidden files are skipped as incomplete uploads."""
    text_df = _with_file_metadata(
        reader.schema(f"value string, {_FOLDER_SCHEMA}").text(landing_dir)
    )
    return text_df.filter(~col("file_name").rlike(_MARKER_FILE_PATTERN))


def with_line_numbers(text_df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Add a 1-based ``line_no`` within each file. The input must not have been shuffled.

    A large file is read by multiple tasks. Each task numbers its own split, and only the
    per-split line counts are shuffled to compute each split's offset.
    """
    split_keys = [*FILE_KEYS, "split_start"]
    lines = materialize(
        text_df.withColumn("position", monotonically_increasing_id()), scratch_dir
    )
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("position").alias("end")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy(*FILE_KEYS).orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys, (last_line_no - col("end")).alias("shift")
    )
    return join_lookup(lines, offsets, split_keys).select(
        *FILE_KEYS, (col("position") + col("shift")).alias("line_no"), "line_text"
    )


def _list_entries(
    spark: SparkSession,
    landing_dir: str,
    feeds: Sequence[str] | None,
    latest_only: bool,
) -> list[_ListingEntry]:
    def list_partitions(parent: str, column: str) -> list[tuple[str, str]]:
        partition_dirs = Folder(spark, parent).names(f"{column}=*")
        return [
            (unquote(child.partition("=")[2]), f"{parent}/{child}")
            for child in partition_dirs
        ]

    deliveries = [
        ((tenant, feed, delivery), path)
        for tenant, tenant_path in list_partitions(landing_dir, "tenant")
        for feed, feed_path in list_partitions(tenant_path, "feed")
        if feeds is None or feed in feeds
        for delivery, path in reversed(list_partitions(feed_path, "delivery"))
    ]
    entries: list[_ListingEntry] = []
    for delivery_key, path in deliveries:
        if latest_only and entries and entries[-1][:2] == delivery_key[:2]:
            continue
        listing = Folder(spark, path).entries()
        data_entries = {
            name: is_file
            for name, is_file in listing.items()
            if not re.search(_MARKER_FILE_PATTERN, name)
        }
        for name, is_file in data_entries.items():
            if is_file and not re.search(_HIDDEN_FILE_PATTERN, name):
                entries.append(
                    _ListingEntry(*delivery_key, name, path=f"{path}/{name}")
                )
            else:
                entries.append(_ListingEntry(*delivery_key, name, is_unreadable=True))
        if listing and not data_entries:
            entries.append(_ListingEntry(*delivery_key, max(listing)))
    return entries


def _delivered_at() -> Column:
    return to_timestamp_ntz("delivery", lit("yyyyMMdd'T'HHmmss"))


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line with its file keys and the byte offset of its input split."""
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return text_df.select(
        "tenant",
        "feed",
        _delivered_at().alias("delivered_at"),
        url_decode(escaped_name).alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def _summarize_files(text_df: DataFrame) -> DataFrame:
    indexed_df = text_df.withColumn("position", monotonically_increasing_id())
    file_summaries = indexed_df.groupBy(*FILE_KEYS).agg(
        F.min(struct("split_start", "position", "line_text"))["line_text"].alias(
            "header"
        ),
        count_if(col("line_text") != "").alias("filled"),
    )
    has_data = col("filled") > (col("header") != "").cast("int")
    lines = posexplode(array_compact(array("header", when(has_data, "(data)"))))
    return (
        materialize(file_summaries)
        .select(*FILE_KEYS, lines.alias("index", "line_text"))
        .select(
            *FILE_KEYS, (col("index") + 1).cast("bigint").alias("line_no"), "line_text"
        )
    )
