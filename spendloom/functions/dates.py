"""Strict parsing and arithmetic for dates and timezone-naive UTC timestamps.

Nothing here depends on the session's time zone.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    dayofweek,
    expr,
    lit,
    quarter,
    substring_index,
    trunc,
    weekday,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``YYYY-MM-DD`` format. Return null for any other input.

    A plain cast would also accept ``2024``, ``2024-1-5`` and whitespace-padded strings.
    """
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DDTHH:MM:SSZ`` timestamp. Return null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}Z\z"),
        text.try_cast("timestamp_ntz"),
    )


def stamp(moment: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(moment)).cast("timestamp_ntz")


def format_timestamp(moment: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, dropping fractional seconds."""
    return substring_index(moment.cast("string"), ".", 1)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    seconds = (end - start).cast("decimal(20,6)")
    return seconds.cast("double") / 3600


def isin_dates(column: str, days: Collection[date]) -> Column:
    """Build an ``isin``-style date filter in one JVM call instead of several per date."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"`{column}` IN ({literals})") if days else lit(False)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_label(day: Column) -> Column:
    """Format a date as a month label, e.g. ``2024-03``."""
    return substring_index(day.cast("string"), "-", 2)


def quarter_label(day: Column) -> Column:
    """Format a date as a quarter label, e.g. ``2024-Q1``."""
    return concat_ws("-Q", year(day), quarter(day))


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(day) >= 5
