"""A channel mart that is refreshed incrementally, by day, from its own fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendloom.functions.dates import isin_dates, month_start
from spendloom.models.calendar import (
    build_date_dimension,
    in_calendar,
    read_calendar_range,
)
from spendloom.models.spend import with_cents
from spendloom.models.star import build_channel_mart
from spendloom.operators.frames import collect_distinct_values
from spendloom.storage.sizing import small_tasks
from spendloom.storage.warehouse import Warehouse


class IncrementalMart:
    """An append-only fact table, partitioned by month, and the mart aggregated from it.

    Distinct campaign counts are not additive, so a day with new rows is recomputed in full. The
    fact's progress metadata lists the affected days and is copied to the mart on refresh, so the
    next ``catch_up`` recovers from a failure between the two writes.

    The mart covers the warehouse's calendar range. The fact retains rows for all dates, so a
    change to that range triggers one full refresh of the mart.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        fact: str,
        mart: str,
        channels: DataFrame,
        latest: Sequence[str] = (),
    ):
        self.fact = warehouse.table(fact, partition_by="month")
        self.mart = warehouse.table(mart)
        self.channels = channels
        self.latest = latest
        self.calendar = read_calendar_range(warehouse)

    def add(self, df: DataFrame, progress: dict) -> None:
        """Append rows to the fact table without a shuffle and refresh the affected days."""
        self.catch_up()
        draft = self.fact.draft(df.withColumn("month", month_start("date_key")))
        in_range_df = self.fact.read(draft).filter(
            in_calendar(col("date_key"), *self.calendar)
        )
        days = [
            str(day)
            for day in collect_distinct_values(in_range_df, "date_key", "calendar days")
        ]
        self.fact.publish(
            draft, replacing=(), progress={**progress, "touched_days": days}
        )
        self.catch_up()

    def catch_up(self) -> None:
        """Refresh the days affected by the last fact append, unless the mart is up to date."""
        fact = self.fact.current()
        mart = self.mart.current()
        date_range = [str(day) for day in self.calendar]
        if fact is None or (
            mart and mart.progress == {**fact.progress, "calendar": date_range}
        ):
            return
        if mart and mart.progress.get("calendar") == date_range:
            days = [date.fromisoformat(day) for day in fact.progress["touched_days"]]
            fact_df = self.fact.read(fact.only(day.replace(day=1) for day in days))
            unchanged_df = self.mart.read(mart).filter(~isin_dates("date_day", days))
            mart_df = self._totals(
                fact_df.filter(isin_dates("date_key", days))
            ).unionByName(unchanged_df)
        else:
            mart_df = self._totals(self.fact.read(fact))
        with small_tasks(self.mart.spark, mart_df):
            # The mart has at most one row per calendar day and platform.
            self.mart.replace(
                mart_df.repartition(1), {**fact.progress, "calendar": date_range}
            )

    def _totals(self, fact_df: DataFrame) -> DataFrame:
        """Aggregate the fact rows within the calendar range into mart rows.

        Campaigns are counted by id because a null id hashes to the same key as one string value.
        """
        in_range_df = fact_df.filter(in_calendar(col("date_key"), *self.calendar))
        in_range_df = with_cents(in_range_df).withColumn(
            "campaign_key", col("campaign_id")
        )
        dates_df = build_date_dimension(self.mart.spark, *self.calendar)
        return build_channel_mart(
            in_range_df, dates_df, self.channels, latest=self.latest
        )
