"""Rename and convert source columns using a declarative schema mapping.

A conversion fails when a non-null value converts to null. Unmapped columns pass through unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from spendloom.operators.frames import computed_once


@dataclass(frozen=True)
class Field:
    """A source column's name, declared type, conformed name and optional conversion function."""

    name: str
    raw_type: str
    conformed: str
    convert: Callable[[Column], Column] | None = None


Fields = tuple[Field, ...]


def conform(raw: DataFrame, fields: Fields, strict: bool = False) -> DataFrame:
    """Return the successfully converted rows with conformed column names.

    Rows that fail conversion are dropped; with ``strict``, reading one fails the Spark job.
    """
    is_valid = ~_any_conversion_failed(fields)
    if strict:
        record = to_json(struct(*[field.name for field in fields]))
        is_valid = when(is_valid, True).otherwise(
            raise_error(concat(lit("unconvertible value in "), record))
        )
    return (
        _convert(raw, fields).filter(is_valid).select(*_conformed_columns(raw, fields))
    )


def conform_with_flag(raw: DataFrame, fields: Fields) -> DataFrame:
    """Conform all rows and add a ``convertible`` flag that is false if any conversion failed."""
    convertible = (~_any_conversion_failed(fields)).alias("convertible")
    return _convert(raw, fields).select(*_conformed_columns(raw, fields), convertible)


def conform_with_errors(raw: DataFrame, fields: Fields) -> DataFrame:
    """Conform all rows, setting ``failed_columns`` and ``record`` on those that fail conversion."""
    error_cols = [
        when(_any_conversion_failed(fields), expr).alias(name)
        for name, expr in _error_columns(fields).items()
    ]
    return _convert(raw, fields).select(*_conformed_columns(raw, fields), *error_cols)


def get_unconvertible_rows(raw: DataFrame, fields: Fields) -> DataFrame:
    """Return the rows that ``conform`` drops, with the mapped columns as one JSON ``record``."""
    mapped_cols = [field.name for field in fields]
    unmapped_cols = [name for name in raw.columns if name not in mapped_cols]
    invalid_rows = _convert(raw, fields).filter(_any_conversion_failed(fields))
    return invalid_rows.select(
        *unmapped_cols,
        *[expr.alias(name) for name, expr in _error_columns(fields).items()],
    )


def failed_values(raw: DataFrame, fields: Fields) -> DataFrame:
    """Return one row per failed value: the raw row, ``column_name``, and the bad text or number."""

    def build_failure_struct(field: Field) -> Column:
        value, null = col(field.name), lit(None)
        text, number = (value, null) if field.raw_type == "string" else (null, value)
        return struct(
            _conversion_failed(field).alias("failed"),
            lit(field.name).alias("column_name"),
            text.cast("string").alias("bad_text"),
            number.cast("double").alias("bad_number"),
        )

    failures = array(
        *[build_failure_struct(field) for field in fields if field.convert]
    )
    invalid_rows = _convert(raw, fields).filter(_any_conversion_failed(fields))
    return (
        invalid_rows.select(*raw.columns, inline(failures))
        .filter("failed")
        .drop("failed")
    )


def _convert(raw: DataFrame, fields: Fields) -> DataFrame:
    return raw.select("*", _conversions(fields))


def _conformed_columns(raw: DataFrame, fields: Fields) -> list[Column | str]:
    mapped_cols = {field.name for field in fields}
    return [
        *_renamed_columns(fields),
        *(name for name in raw.columns if name not in mapped_cols),
    ]


def _converted_column_name(field: Field) -> str:
    return f"converted_{field.name}" if field.convert else field.name


def _conversion_failed(field: Field) -> Column:
    return isnotnull(field.name) & isnull(_converted_column_name(field))


# These expressions are cached because building them takes hundreds of JVM calls.
@cache
def _conversions(fields: Fields) -> Column:
    return computed_once(
        {_converted_column_name(f): f.convert(col(f.name)) for f in fields if f.convert}
    )


@cache
def _any_conversion_failed(fields: Fields) -> Column:
    return reduce(
        or_,
        [_conversion_failed(field) for field in fields if field.convert],
        lit(False),
    )


@cache
def _error_columns(fields: Fields) -> dict[str, Column]:
    failed_cols = [
        when(_conversion_failed(field), field.name) for field in fields if field.convert
    ]
    record = to_json(struct(*[field.name for field in fields]))
    return {"failed_columns": concat_ws(",", *failed_cols), "record": record}


@cache
def _renamed_columns(fields: Fields) -> tuple[Column, ...]:
    return tuple(
        col(_converted_column_name(field)).alias(field.conformed) for field in fields
    )
