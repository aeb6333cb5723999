"""The reporting calendar. Spend outside it stays in the fact table but is excluded from reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    month,
    quarter,
    sequence,
    weekofyear,
    year,
)

from spendloom.functions.dates import day_of_week, is_weekend
from spendloom.storage.warehouse import Warehouse

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2026, 12, 30)

# Inclusive start and end dates of the reporting period.
DateRange = tuple[date, date]
DEFAULT_CALENDAR: DateRange = (FIRST_DAY, LAST_DAY)


def in_calendar(
    date_col: Column, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> Column:
    """Return a predicate that is true for dates within the reporting calendar."""
    return date_col.between(first_day, last_day)


def read_calendar_range(warehouse: Warehouse) -> DateRange:
    """Return the date dimension's first and last day, or the defaults if it is missing or empty."""
    dim_date = warehouse.table("gold.dim_date").read_if_exists()
    if dim_date is None:
        return DEFAULT_CALENDAR
    first_day, last_day = dim_date.agg(F.min("date_key"), F.max("date_key")).first()
    return first_day or FIRST_DAY, last_day or LAST_DAY


def build_date_dimension(
    spark: SparkSession, first_day: date = FIRST_DAY, last_day: date = LAST_DAY
) -> DataFrame:
    """Build one row per day of an inclusive range. ``year`` is the calendar year, not ISO year."""
    return cross_join_calendar(
        spark.range(1, numPartitions=1).select(), first_day, last_day
    )


def cross_join_calendar(df: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Cross join each row, such as a tenant, with the date dimension. Input columns come first."""
    if last_day < first_day:
        raise ValueError(
            f"the calendar ends on {last_day}, before it begins on {first_day}"
        )
    offsets = explode(sequence(lit(0), lit((last_day - first_day).days)))
    days = df.withColumn("offset", offsets)
    return days.withColumn("date_key", date_add(lit(first_day), "offset")).select(
        *df.columns,
        "date_key",
        col("date_key").alias("date_day"),
        year("date_key").alias("year"),
        quarter("date_key").alias("quarter"),
        month("date_key").alias("month"),
        weekofyear("date_key").alias("iso_week"),
        day_of_week("date_key").alias("day_of_week"),
        is_weekend("date_key").alias("is_weekend"),
    )
