"""Parse the lines of delivered CSV files into typed records.

Each file is parsed using its own header. Headers are reduced to one small row per file and joined
to the lines, so each line is parsed in its existing partition regardless of file size.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    rank,
    size,
    transform,
    when,
)

from spendloom.functions.csv_text import parse_value, split_fields, unquote
from spendloom.operators.frames import computed_once
from spendloom.operators.joins import join_lookup
from spendloom.sources.feeds import FEEDS, Feed

DELIVERY_KEYS = ("tenant", "feed", "delivered_at")
FILE_KEYS = (*DELIVERY_KEYS, "file_name")


def filter_by_feeds(df: DataFrame, *feeds: Feed) -> DataFrame:
    """Filter lines or files to the given feeds."""
    return df.filter(col("feed").isin([feed.name for feed in feeds]))


def is_data_line() -> Column:
    """Return a predicate matching non-empty lines after the header."""
    return (col("line_no") > 1) & (col("line_text") != "")


def expected_header() -> Column:
    """Return the column names declared for the row's feed."""
    feed_names = lit([feed.name for feed in FEEDS])
    return map_from_arrays(feed_names, lit([feed.columns for feed in FEEDS]))[
        col("feed")
    ]


def list_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header`` (empty if line 1 is missing, empty or malformed)."""
    header_lines = lines.filter("line_no = 1 AND line_text != ''").select(
        *FILE_KEYS, "line_text"
    )
    column_names = transform(split_fields(col("line_text")), unquote)
    return (
        lines.select(*FILE_KEYS)
        .distinct()
        .join(header_lines, list(FILE_KEYS), "left")
        .select(*FILE_KEYS, coalesce(column_names, array()).alias("header"))
    )


def get_latest_delivery(files: DataFrame) -> DataFrame:
    """Return the files in the latest delivery for each tenant and feed."""
    latest_first = Window.partitionBy("tenant", "feed").orderBy(desc("delivered_at"))
    return (
        files.withColumn("age", rank().over(latest_first)).filter("age = 1").drop("age")
    )


def with_header_layout(
    lines: DataFrame, files: DataFrame, optional: Sequence[str] = ()
) -> DataFrame:
    """Return the data lines of ``files`` with their header's ``width`` and column ``positions``.

    ``positions`` covers the feed's columns followed by the ``optional`` columns. ``width`` is null
    if the header has missing or duplicate columns. Other columns of ``files`` are passed through.
    """
    header = col("header")
    expected = col("expected")
    has_required_columns = size(array_except(expected, header)) == 0
    has_unique_columns = size(array_distinct(header)) == size(header)
    target_columns = concat(expected, lit(list(optional)))
    layouts = files.withColumn("expected", expected_header()).withColumns(
        {
            "width": when(has_required_columns & has_unique_columns, size(header)),
            "positions": transform(
                target_columns,
                lambda name: (array_position(header, name) - 1).cast("int"),
            ),
        }
    )
    layouts = layouts.drop("header", "expected")
    return join_lookup(
        lines.filter(is_data_line()), layouts, FILE_KEYS, prune_by="delivered_at"
    )


def parse_records(
    lines: DataFrame, feed: Feed, optional: Sequence[str] = ()
) -> DataFrame:
    """Parse one feed's lines from ``with_header_layout`` into typed columns.

    Rejected lines get the first ``reason`` that applies: ``header`` if the file's header is invalid,
    ``shape`` if the line is malformed or its field count differs from the header's, ``value`` if a
    field cannot be parsed as its declared type. ``optional`` names the optional column positions.
    """
    fields, raw_values, typed_values, reason = _parsing_steps(feed, tuple(optional))
    passthrough_columns = [
        name for name in lines.columns if name not in ("width", "positions")
    ]
    parsed_df = (
        filter_by_feeds(lines, feed)
        .select("*", fields)
        .select("*", raw_values)
        .select("*", typed_values)
    )
    return parsed_df.select(*passthrough_columns, *feed.columns, *optional, reason)


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the records that have no rejection reason."""
    return records.filter(isnull("reason")).drop("reason", "line_text")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return records.filter(isnotnull("reason")).select(
        *FILE_KEYS, "line_no", "line_text", "reason"
    )


@cache
def _parsing_steps(feed: Feed, optional: tuple[str, ...]) -> tuple[Column, ...]:
    column_types = {field.name: field.raw_type for field in feed.fields}
    column_types.update(dict.fromkeys(optional, "string"))
    fields = {"_fields": split_fields(col("line_text"))}
    raw_values = {
        f"_text_{name}": unquote(get("_fields", get("positions", index)))
        for index, name in enumerate(column_types)
    }
    typed_values = {
        name: parse_value(col(f"_text_{name}"), data_type)
        for name, data_type in column_types.items()
    }
    parse_failures = [
        (col(f"_text_{name}") != "") & isnull(name)
        for name, data_type in column_types.items()
        if data_type != "string"
    ]
    reason = (
        when(isnull("width"), "header")
        .when(~array_size("_fields").eqNullSafe(col("width")), "shape")
        .when(reduce(or_, parse_failures), "value")
    )
    return *map(computed_once, (fields, raw_values, typed_values)), reason.alias(
        "reason"
    )
