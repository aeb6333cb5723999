"""Load a table in idempotent, resumable increments.

Each table stores a watermark and the number of rows ingested per day. Rows that arrive at or
before the watermark would never be read, so they fail the job instead.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx, to_date, when

from spendloom.functions.dates import stamp
from spendloom.operators.frames import collect_bounded
from spendloom.storage.table import Table

WATERMARK_KEY = "through"


class LateInput(ValueError):
    """The input changed at or before the table's watermark."""


def is_after_watermark(
    column: str, table: Table, watermark_key: str = WATERMARK_KEY
) -> Column:
    """Return a predicate that is true where ``column`` is later than the table's watermark."""
    watermark = table.progress(watermark_key)
    return col(column) > stamp(watermark) if watermark else lit(True)


def iter_pending_increments(
    df: DataFrame, column: str, cutoffs: Sequence[datetime], table: Table
) -> Iterator[tuple[DataFrame, dict]]:
    """Yield the new rows and the progress to store for each cutoff after the watermark.

    The bounds are literals, so they are pushed down to the Parquet scan. If the input is empty
    and the table does not exist, one empty increment is yielded so that the table is created.
    """
    if not cutoffs and not table.exists():
        yield df, {}
    watermark = table.progress(WATERMARK_KEY)
    cutoffs = [
        cutoff
        for cutoff in cutoffs
        if watermark is None or datetime.fromisoformat(watermark) < cutoff
    ]
    for cutoff, progress in zip(cutoffs, compute_progress(df, column, cutoffs, table)):
        yield df.filter(
            is_after_watermark(column, table) & (col(column) <= stamp(cutoff))
        ), progress


def compute_progress(
    df: DataFrame,
    column: str,
    cutoffs: Sequence[datetime],
    table: Table,
    watermark_key: str = WATERMARK_KEY,
) -> list[dict]:
    """Compute the watermark and daily row counts to store at each cutoff.

    The watermark never advances past the latest row. Raises ``LateInput`` if a day's row count
    up to the watermark differs from the count ingested. Days that are missing entirely are
    ignored, so old input can be archived.
    """
    watermark = table.progress(watermark_key)
    ingested_counts = Counter(table.progress(f"{watermark_key}_rows"))
    increment_index = sum(
        ((col(column) > stamp(cutoff)).cast("int") for cutoff in cutoffs), lit(0)
    )
    increment_index = when(
        is_after_watermark(column, table, watermark_key), increment_index
    ).otherwise(-1)
    daily_stats = df.filter(isnotnull(column)).groupBy(
        increment_index, to_date(column).cast("string")
    )
    daily_stats = collect_bounded(
        daily_stats.agg(F.count("*"), F.max(column)), "days of input"
    )
    if late_days := sorted(
        day
        for index, day, count, _ in daily_stats
        if index < 0 and count != ingested_counts[day]
    ):
        raise LateInput(
            f"the input of {', '.join(late_days)} is not what {table.path} took in on its way to {watermark}:"
            " deliver the new rows as a later load, or build the table in a new warehouse"
        )
    progress = []
    for index in range(len(cutoffs)):
        for _, day, count, max_timestamp in sorted(
            row for row in daily_stats if row[0] == index
        ):
            ingested_counts[day], watermark = ingested_counts[day] + count, str(
                max_timestamp
            )
        progress.append(
            {watermark_key: watermark, f"{watermark_key}_rows": dict(ingested_counts)}
        )
    return progress


def get_balanced_cutoffs(
    df: DataFrame, column: str, num_increments: int
) -> list[datetime]:
    """Return cutoffs that split a column's distinct timestamps into roughly equal increments."""
    quantiles = [(index + 1) / num_increments for index in range(num_increments)]
    (cutoffs,) = (
        df.select(column).distinct().agg(percentile_approx(column, quantiles)).first()
    )
    return sorted(set(cutoffs or ()))
