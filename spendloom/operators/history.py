"""SCD Type 2 history and change data capture (CDC) from periodic full snapshots.

Rows are first deduplicated by key and timestamp with an aggregation. Each window partition
therefore holds at most one row per timestamp, no matter how many duplicates a key has.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from spendloom.operators.frames import union_by_name
from spendloom.operators.joins import join_lookup
from spendloom.operators.upsert import greatest_per_key


def get_next_timestamps(
    df: DataFrame, ts_col: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct timestamp with the next one in its partition as ``next_at``."""
    window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_first(ts_col))
    return (
        df.select(*partition_cols, ts_col)
        .distinct()
        .withColumn("next_at", lead(ts_col).over(window))
    )


@dataclass(frozen=True)
class SCD2History:
    """Build SCD Type 2 versions from snapshots.

    ``keys`` identify an entity and ``at`` is the snapshot timestamp column; rows with a null in
    either are ignored. ``values`` are the columns stored in each version. Duplicate keys within
    a snapshot resolve to the greatest row by these columns, compared in order. A new version
    opens when any ``tracked`` column changes, using null-safe comparison.
    """

    keys: tuple[str, ...]
    at: str
    values: tuple[str, ...]
    tracked: tuple[str, ...]

    def observations(self, df: DataFrame) -> DataFrame:
        """Deduplicate to one row per non-null key and timestamp."""
        grain = [*self.keys, self.at]
        valid_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in grain))
        return greatest_per_key(valid_df, grain, self.values)

    def versions(
        self, df: DataFrame, open_versions: DataFrame | None = None
    ) -> DataFrame:
        """Build versions with ``valid_from`` and ``valid_to``, without closing missing keys.

        To extend an existing history, pass its ``open_versions``, which must predate ``df``.
        They are returned, closed or still open, along with the new versions.
        """
        observations = self.observations(df)
        if open_versions is not None:
            observations = observations.unionByName(
                self._as_observations(open_versions)
            )
        version_starts = observations.withColumn("opens", self._changed()).filter(
            "opens"
        )
        return version_starts.select(
            *self.keys,
            *self.values,
            col(self.at).alias("valid_from"),
            lead(self.at).over(self._timeline).alias("valid_to"),
        )

    def versions_with_deletes(
        self, df: DataFrame, open_versions: DataFrame | None = None
    ) -> DataFrame:
        """Like ``versions``, but close a version at the first snapshot that is missing its key.

        ``closed_by`` is ``change`` or ``delete``. A key that reappears opens a new version.
        """
        observations = self.with_next_snapshot(df)
        if open_versions is not None:
            first_snapshot_ts = df.agg(F.min(self.at)).scalar()
            carried_forward = self._as_observations(open_versions).withColumn(
                "next_at", first_snapshot_ts
            )
            observations = union_by_name([observations, carried_forward])
        window = self._timeline
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        version_starts = observations.withColumns(
            {
                "changed": self._changed(),
                "due_at": lag("next_at").over(window),
                "gone_at": last("next_at").over(unbounded_window),
            }
        ).filter(col("changed") | (col("due_at") != col(self.at)))
        valid_to = coalesce(lead("due_at").over(window), col("gone_at"))
        closed_by = when(valid_to == lead(self.at).over(window), "change").when(
            valid_to.isNotNull(), "delete"
        )
        return version_starts.select(
            *self.keys,
            *self.values,
            col(self.at).alias("valid_from"),
            valid_to.alias("valid_to"),
            closed_by.alias("closed_by"),
        )

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the insert, update and delete events between consecutive snapshots.

        Updates list their ``changed_columns``; deletes carry the last observed values.
        """
        window = self._timeline
        changed_col_names = [
            when(~col(name).eqNullSafe(lag(name).over(window)), name)
            for name in self.tracked
        ]
        compared = self.with_next_snapshot(df).withColumns(
            {
                "in_previous": lag("next_at").over(window).eqNullSafe(col(self.at)),
                "leaves": ~lead(self.at).over(window).eqNullSafe(col("next_at")),
                "differing": concat_ws(",", *changed_col_names),
            }
        )

        def build_event(
            ts_col: str, change_type: str, changed_columns: Column
        ) -> Column:
            return struct(
                col(ts_col).alias(self.at),
                lit(change_type).alias("change_type"),
                changed_columns.cast("string").alias("changed_columns"),
            )

        upsert_event = when(
            ~col("in_previous"), build_event(self.at, "insert", lit(None))
        ).when(col("differing") != "", build_event(self.at, "update", col("differing")))
        delete_event = when(col("leaves"), build_event("next_at", "delete", lit(None)))
        events = compared.select(
            *self.keys, *self.tracked, inline(array(upsert_event, delete_event))
        )
        return events.filter(isnotnull("change_type")).select(
            self.at, *self.keys, "change_type", "changed_columns", *self.tracked
        )

    def with_next_snapshot(self, df: DataFrame) -> DataFrame:
        """Return the observations with ``next_at``, the next snapshot timestamp across all keys."""
        return join_lookup(
            self.observations(df), get_next_timestamps(df, self.at), [self.at]
        )

    def numbered(self, versions: DataFrame) -> DataFrame:
        """Add a ``version_no`` that starts at 1 for each key."""
        return versions.withColumn("version_no", row_number().over(self.by_version))

    @property
    def by_version(self) -> WindowSpec:
        """Window over each key's versions, oldest first."""
        return Window.partitionBy(*self.keys).orderBy("valid_from")

    @property
    def _timeline(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.at)

    def _changed(self) -> Column:
        tracked = struct(*self.tracked)
        return ~tracked.eqNullSafe(lag(tracked).over(self._timeline))

    def _as_observations(self, versions: DataFrame) -> DataFrame:
        return versions.select(
            *self.keys, col("valid_from").alias(self.at), *self.values
        )
