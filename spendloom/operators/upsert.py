"""Deduplication by key and high-watermark upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    first,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from spendloom.operators.frames import union_by_name
from spendloom.operators.joins import join_lookup


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_cols``, with nulls sorting lowest.

    Partial aggregation means each task shuffles only one row per key, even for skewed keys.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_cols)).alias("greatest"), *aggregates
    )
    return grouped.select("*", "greatest.*").drop("greatest")


@dataclass(frozen=True)
class WatermarkUpsert:
    """Upsert runs into a table in order, accepting only rows newer than its high watermark.

    The first run creates the table from all its rows. Later runs contribute only rows with a
    timestamp strictly greater than the table's maximum, and these replace all existing rows
    with the same key. Null keys never match. Each ``scope`` value has its own watermark.

    A run can only advance the watermark to its own maximum timestamp. The watermark before each
    run can therefore be precomputed, and a backlog of any length needs just one merge.
    """

    key: str
    run: str
    stamp: str
    scope: tuple[str, ...] = ()

    def watermarks(
        self, timestamps: DataFrame, target_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each run's starting ``watermark`` and whether the run ``creates`` the table.

        ``timestamps`` needs a row for every run and ``target_df`` for every scope that already
        has a table. Use a null timestamp for an empty run or table.
        """
        if target_df is not None:
            target_watermarks = target_df.groupBy(*self.scope).agg(
                F.max(self.stamp).alias(self.stamp)
            )
            timestamps = union_by_name([timestamps, target_watermarks])
        runs = timestamps.groupBy(*self.scope, self.run).agg(
            F.max(self.stamp).alias("newest")
        )
        run_window = Window.partitionBy(*self.scope).orderBy(asc_nulls_first(self.run))
        preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
        # A table created without any timestamps rejects all later rows, so its watermark stays null.
        has_initial_ts = first("newest").over(run_window).isNotNull()
        return runs.select(
            *self.scope,
            self.run,
            when(has_initial_ts, F.max("newest").over(preceding_window)).alias(
                "watermark"
            ),
            (row_number().over(run_window) == 1).alias("creates"),
        )

    def mark(self, df: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Add the run's ``watermark`` to each row and flag accepted rows as ``taken``."""
        is_newer = coalesce(col(self.stamp) > col("watermark"), lit(False))
        joined = join_lookup(df, watermarks, [*self.scope, self.run])
        return joined.withColumn("taken", col("creates") | is_newer).drop("creates")

    def admit(self, df: DataFrame, watermarks: DataFrame) -> DataFrame:
        """Return the rows that pass their run's watermark filter."""
        return self.mark(df, watermarks).filter("taken").select(*df.columns)

    def merge(
        self, updates_df: DataFrame, target_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge the rows accepted by ``admit`` into the target, adding any new columns."""
        keys = [*self.scope, self.key]
        latest_runs = updates_df.groupBy(*keys).agg(F.max(self.run).alias("_last_run"))
        candidates = (
            updates_df if target_df is None else union_by_name([target_df, updates_df])
        )
        is_current = isnull("_last_run") | (col(self.run) == col("_last_run"))
        merged = join_lookup(candidates, latest_runs, keys, "left").filter(is_current)
        return merged.select(*candidates.columns).drop(self.run)
