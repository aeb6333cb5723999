"""Daily time series reports on campaign spend.

Every report first aggregates to at most one row per campaign per day. This bounds each window
partition by the calendar length, even when a feed is heavily skewed toward one campaign.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    get,
    inline,
    lag,
    lead,
    lit,
    rank,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from spendloom.functions.dates import month_start
from spendloom.functions.numbers import safe_divide, cents_to_usd
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange
from spendloom.models.spend import (
    CAMPAIGN_KEYS,
    CAMPAIGN_DAY_KEYS,
    campaign_days,
    get_campaign_spend,
)
from spendloom.operators.frames import computed_once
from spendloom.sources.tables import read_ads


def campaign_rolling_metrics(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each campaign's rolling 7- and 28-day spend, month-to-date spend, CTR and CPC."""
    month_window = Window.partitionBy(
        *CAMPAIGN_KEYS, month_start("spend_date")
    ).orderBy("day_no")
    rolling_sums = _load_daily_series(spark, data_dir, calendar).withColumns(
        {
            "cents_7d": _rolling_sum("spend_cents", 7),
            "cents_28d": _rolling_sum("spend_cents", 28),
            "clicks_28d": _rolling_sum("clicks", 28),
            "impressions_28d": _rolling_sum("impressions", 28),
        }
    )
    return rolling_sums.select(
        *CAMPAIGN_DAY_KEYS,
        cents_to_usd("spend_cents").alias("spend_usd"),
        cents_to_usd("cents_7d").alias("spend_7d_usd"),
        cents_to_usd("cents_28d").alias("spend_28d_usd"),
        cents_to_usd(F.sum("spend_cents").over(month_window)).alias("spend_mtd_usd"),
        safe_divide(col("clicks_28d"), col("impressions_28d")).alias("ctr_28d"),
        safe_divide(col("cents_28d") / 100, col("clicks_28d")).alias("cpc_28d_usd"),
    )


def rolling_active_campaigns(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute exact daily counts of new campaigns and of 1-, 7- and 28-day active campaigns.

    Each campaign's active days are stored as one bitmap per 32-day block. A block and its
    predecessor fit in one 64-bit integer, which covers every trailing window ending in the block.
    """
    blocks = (
        get_campaign_spend(read_ads(spark, data_dir), *calendar)
        .withColumn("day_no", unix_date("spend_date"))
        .groupBy(*CAMPAIGN_KEYS, expr("day_no - day_no % 32").alias("block"))
        .agg(expr("bit_or(1L << (day_no % 32))").alias("days"))
    )
    day_bitmap = col("days")
    is_first_block = (
        rank().over(Window.partitionBy(*CAMPAIGN_KEYS).orderBy("block")) == 1
    )
    lowest_set_bit = day_bitmap.bitwiseAND(-day_bitmap)
    block_contributions = array(
        struct("block", shiftleft(day_bitmap, 32).alias("days"), "debut"),
        struct((col("block") + 32).alias("block"), day_bitmap, lit(0).alias("debut")),
    )
    block_pairs = (
        blocks.withColumn("debut", when(is_first_block, lowest_set_bit).otherwise(0))
        .select(*CAMPAIGN_KEYS, inline(block_contributions))
        .groupBy(*CAMPAIGN_KEYS, "block")
        .agg(bit_or(day_bitmap).alias("days"), bit_or("debut").alias("debut"))
    )

    def count_active(window_days: int) -> Column:
        # The left shift drops days after the window; the right shift drops days before it.
        window_bits = expr(f"(days << (31 - offset)) >>> {64 - window_days}")
        return count_if(window_bits != 0).alias(f"active_{window_days}d")

    return (
        block_pairs.withColumn("offset", explode(sequence(lit(0), lit(31))))
        .groupBy(
            "platform", date_from_unix_date(expr("block + offset")).alias("date_day")
        )
        .agg(
            F.sum(bit_get("debut", "offset")).alias("new_campaigns"),
            *map(count_active, (1, 7, 28)),
        )
        .filter("active_1d > 0")
    )


def campaign_calendar_fill(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Fill gaps in each campaign's daily series, using zeros for unreported days."""
    day_no = col("day_no")
    gap_days = coalesce(lead(day_no).over(_timeline()) - day_no - 1, lit(0))
    filled = (
        _load_daily_series(spark, data_dir, calendar)
        .withColumn("silent_days", gap_days)
        .withColumn("offset", explode(sequence(lit(0), "silent_days")))
    )
    is_reported = col("offset") == 0

    def zero_fill(measure: str) -> Column:
        return when(is_reported, col(measure)).otherwise(0)

    return filled.select(
        *CAMPAIGN_KEYS,
        date_add("spend_date", "offset").alias("date_day"),
        is_reported.alias("reported"),
        zero_fill("impressions").alias("impressions"),
        zero_fill("clicks").alias("clicks"),
        cents_to_usd(zero_fill("spend_cents")).alias("spend_usd"),
        col("spend_date").alias("last_reported_day"),
    )


def campaign_flights(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Split each campaign into flights of consecutive spend days and report the gaps between."""
    # Gaps and islands: day number minus row number is constant across consecutive days.
    flight_key = col("day_no") - row_number().over(_timeline())
    flights = (
        _load_daily_series(spark, data_dir, calendar)
        .filter("spend_cents > 0")
        .withColumn("flight", flight_key)
        .groupBy(*CAMPAIGN_KEYS, "flight")
        .agg(
            F.min("spend_date").alias("first_day"),
            F.max("spend_date").alias("last_day"),
            count("*").cast("int").alias("day_count"),
            cents_to_usd(F.sum("spend_cents")).alias("spend_usd"),
            F.sum("clicks").alias("clicks"),
        )
    )
    flight_window = Window.partitionBy(*CAMPAIGN_KEYS).orderBy("first_day")
    return flights.select(
        *CAMPAIGN_KEYS,
        row_number().over(flight_window).alias("flight_no"),
        "first_day",
        "last_day",
        "day_count",
        "spend_usd",
        "clicks",
        (datediff("first_day", lag("last_day").over(flight_window)) - 1).alias(
            "pause_days"
        ),
    )


def spend_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    window_days: int = 28,
    min_baseline_days: int = 7,
    factor: int = 3,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> DataFrame:
    """Flag days when a campaign's spend spikes or drops relative to its trailing median."""
    prior_spend = collect_list("spend_cents").over(
        _timeline().rangeBetween(-window_days, -1)
    )
    baseline_days = size("baseline")
    lower_idx = shiftright(baseline_days - 1, 1)
    upper_idx = shiftright(baseline_days, 1)
    # Twice the median is an integer number of cents, which keeps the comparisons exact.
    with_baseline = (
        _load_daily_series(spark, data_dir, calendar)
        .withColumn("earlier", prior_spend)
        .select("*", computed_once({"baseline": sort_array("earlier")}))
        .withColumn(
            "twice_median", get("baseline", lower_idx) + get("baseline", upper_idx)
        )
    )
    twice_spend = col("spend_cents") * 2
    twice_median = col("twice_median")
    is_spike = twice_spend > twice_median * factor
    is_drop = twice_spend * factor < twice_median
    anomalies = with_baseline.filter(
        (baseline_days >= min_baseline_days) & (twice_median > 0) & (is_spike | is_drop)
    )
    return anomalies.select(
        *CAMPAIGN_DAY_KEYS,
        cents_to_usd("spend_cents").alias("spend_usd"),
        baseline_days.alias("baseline_days"),
        (cents_to_usd(twice_median, 19) / 2).cast("decimal(19,3)").alias("median_usd"),
        when(is_spike, "spike").otherwise("drop").alias("anomaly"),
    )


def _load_daily_series(
    spark: SparkSession, data_dir: str, calendar: DateRange
) -> DataFrame:
    daily_spend = campaign_days(
        get_campaign_spend(read_ads(spark, data_dir), *calendar)
    )
    return daily_spend.withColumn("day_no", unix_date("spend_date"))


def _timeline() -> WindowSpec:
    return Window.partitionBy(*CAMPAIGN_KEYS).orderBy("day_no")


def _rolling_sum(measure: str, window_days: int) -> Column:
    """Sum a measure over trailing calendar days as the difference of two running totals.

    Spark updates a running total incrementally but recomputes a sliding frame for every row.
    """
    running_total = F.sum(measure).over(_timeline())
    prior_total = F.sum(measure).over(
        _timeline().rangeBetween(Window.unboundedPreceding, -window_days)
    )
    return running_total - coalesce(prior_total, lit(0))
