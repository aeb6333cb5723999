"""Numbered SCD Type 2 history for keys with an unbounded number of timestamps.

``SCD2History`` sorts each key's timestamps in one task, which is fine for runs or days. With
per-row timestamps, a hot key has as many timestamps as rows and must be split into time slices.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from spendloom.functions.dates import hours_between, stamp
from spendloom.operators.history import SCD2History
from spendloom.storage.scratch import materialize

# Limits both the number of slices per key per hour and the time range that each slice covers.
SLICES_PER_HOUR = 12


def build_numbered_versions(history: SCD2History, df: DataFrame) -> DataFrame:
    """Build versions with a ``version_no``. ``history.at`` must be a timestamp column."""
    hours = hours_between(stamp("2000-01-01"), col(history.at))
    sliced_df = history.observations(df).withColumn(
        "slice", floor(hours * SLICES_PER_HOUR)
    )
    return _build_versions_by_slice(history, materialize(sliced_df))


def _build_versions_by_slice(history: SCD2History, sliced_df: DataFrame) -> DataFrame:
    """Build versions per key and time slice, sharing only aggregates between slices."""
    ts_col = history.at
    tracked = struct(*history.tracked)
    slice_keys = [*history.keys, "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(ts_col)
    key_window = Window.partitionBy(*history.keys).orderBy("slice")

    last_values = sliced_df.groupBy(*slice_keys).agg(
        max_by(tracked, ts_col).alias("ending")
    )
    prev_slice_values = last_values.select(
        *slice_keys, lag("ending").over(key_window).alias("inherited")
    )
    prev_tracked = coalesce(lag(tracked).over(slice_window), col("inherited"))
    compared = sliced_df.join(prev_slice_values, slice_keys).withColumn(
        "opens", ~tracked.eqNullSafe(prev_tracked)
    )
    version_starts = materialize(
        compared.filter("opens").select(*slice_keys, ts_col, *history.values)
    )

    slice_stats = version_starts.groupBy(*slice_keys).agg(
        count("*").alias("size"), F.min(ts_col).alias("start")
    )
    slice_offsets = slice_stats.select(
        *slice_keys,
        (F.sum("size").over(key_window) - col("size")).alias("versions_before"),
        lead("start").over(key_window).alias("next_start"),
    )
    return version_starts.join(slice_offsets, slice_keys).select(
        *history.keys,
        *history.values,
        col(ts_col).alias("valid_from"),
        coalesce(lead(ts_col).over(slice_window), "next_start").alias("valid_to"),
        (col("versions_before") + row_number().over(slice_window))
        .cast("int")
        .alias("version_no"),
    )
