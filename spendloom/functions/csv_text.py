"""Strict field splitting and type conversion for individual CSV lines.

Spark's CSV reader repairs stray quotes and applies one column order to all files. Neither suits
incoming files: malformed lines must be rejected, and every file has its own header.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

from spendloom.functions.dates import parse_timestamp

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"-?[0-9]{1,18}"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse field text as ``data_type`` without trimming. Return null if empty or invalid."""
    match data_type:
        case "string":
            return when(text != "", text)
        case "bigint":
            return when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.cast("bigint"))
        case "double":
            return when(
                text.rlike(rf"\A{_INTEGER_PATTERN}(?:\.[0-9]+)?\z"), text.cast("double")
            )
        case "timestamp_ntz":
            return parse_timestamp(text)
    raise ValueError(f"CSV fields cannot be read as {data_type}")
