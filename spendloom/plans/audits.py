"""Audits of the source data and the warehouse tables derived from it."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from spendloom.functions.dates import month_start
from spendloom.functions.numbers import sum_or_zero, cents_to_usd
from spendloom.models import customers, star
from spendloom.models.calendar import DEFAULT_CALENDAR, DateRange, in_calendar
from spendloom.models.spend import (
    CAMPAIGN_KEYS,
    CAMPAIGN_DAY_KEYS,
    get_campaign_spend,
    get_spend_in_range,
    conform_spend_with_flag,
)
from spendloom.operators.conform import conform_with_flag
from spendloom.operators.frames import create_small_dataframe, union_by_name
from spendloom.operators.profile import profile_columns
from spendloom.sources.feeds import CUSTOMERS, PLATFORMS
from spendloom.sources.tables import read_ads, read_snapshots, read_sources
from spendloom.storage.scratch import checkpoint
from spendloom.storage.sizing import small_tasks


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct ids in every load of every raw source."""
    return union_by_name(
        source.rows.groupBy(
            lit(source.table).alias("table_name"),
            col(source.load_column).alias("load_ts"),
        ).agg(
            count("*").alias("row_count"),
            count_distinct(source.feed.id_column).alias("distinct_ids"),
        )
        for source in read_sources(spark, data_dir)
    )


def plan_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw plan tier values in each customer snapshot by row count."""
    rank_window = Window.partitionBy("run_ts").orderBy(desc("row_count"), "plan_tier")
    return (
        read_snapshots(spark, data_dir)
        .filter(isnotnull("plan_tier"))
        .groupBy("run_ts", "plan_tier")
        .agg(count("*").alias("row_count"))
        .withColumn("tier_rank", row_number().over(rank_window))
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column to help define a feed's mappings and data quality checks."""
    return union_by_name(
        profile_columns(source.rows).select(lit(source.table).alias("table_name"), "*")
        for source in read_sources(spark, data_dir)
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Reconcile ad row counts and spend between the raw feeds and the mart.

    ``fanned_spend_usd`` shows the effect of join fan-out: the spend a report would show if it
    joined the fact table to the campaign dimension, where a renamed campaign has several rows.
    """
    is_staged = col("convertible")
    spend_date = col("spend_date")
    cents = col("spend_cents")
    is_reported = is_staged & in_calendar(spend_date, *calendar)
    counts = {
        "raw_rows": count("*"),
        "unconverted_rows": count_if(~is_staged),
        "undated_rows": count_if(is_staged & spend_date.isNull()),
        "off_calendar_rows": count_if(is_staged & ~in_calendar(spend_date, *calendar)),
        "reported_rows": count_if(is_reported),
    }
    amounts = {
        "staged": sum_or_zero(when(is_staged, cents)),
        "reported": sum_or_zero(when(is_reported, cents)),
    }
    sum_exprs = [sum_or_zero(name).alias(name) for name in (*counts, *amounts)]
    campaign_name_totals = (
        conform_spend_with_flag(read_ads(spark, data_dir))
        .groupBy(*CAMPAIGN_KEYS, "campaign_name")
        .agg(*[expr.alias(name) for name, expr in (counts | amounts).items()])
    )
    in_dimension = col("raw_rows") > col("unconverted_rows")
    campaign_totals = campaign_name_totals.groupBy("platform", star.campaign_key()).agg(
        *sum_exprs, (sum_or_zero("reported") * count_if(in_dimension)).alias("fanned")
    )
    all_platforms = create_small_dataframe(
        spark, [[name] for name in PLATFORMS], "platform string"
    )
    return (
        union_by_name([campaign_totals, all_platforms])
        .groupBy("platform")
        .agg(
            *[sum_or_zero(name).alias(name) for name in counts],
            *[
                cents_to_usd(sum_or_zero(name)).alias(f"{name}_spend_usd")
                for name in (*amounts, "fanned")
            ],
        )
    )


def restatement_impact(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Measure how much of the mart's monthly spend has been superseded by later loads.

    The mart sums every load for a campaign day, although only the latest is authoritative.
    """
    load_totals = (
        get_campaign_spend(read_ads(spark, data_dir), *calendar)
        .groupBy(*CAMPAIGN_DAY_KEYS, "_loaded_at")
        .agg(sum_or_zero("spend_cents").alias("cents"))
    )
    daily_totals = load_totals.groupBy(*CAMPAIGN_DAY_KEYS).agg(
        count("*").alias("loads"),
        F.sum("cents").alias("reported"),
        max_by("cents", "_loaded_at").alias("final"),
    )
    monthly_totals = daily_totals.groupBy(
        "platform", month_start("spend_date").alias("month_start")
    ).agg(
        count("*").alias("campaign_days"),
        count_if(col("loads") > 1).alias("restated_days"),
        cents_to_usd(F.sum("reported")).alias("reported_spend_usd"),
        cents_to_usd(F.sum("final")).alias("final_spend_usd"),
        cents_to_usd(F.sum("reported") - F.sum("final")).alias("superseded_spend_usd"),
    )
    with small_tasks(spark, monthly_totals):
        return checkpoint(monthly_totals)


def reporting_lag(
    spark: SparkSession, data_dir: str, *, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Measure the arrival lag of ad rows in days, to help size the backfill lookback window.

    The percentiles are exact and are computed from a histogram with one row per lag value.
    """
    group_cols = ["platform", "month_start"]
    histogram = (
        get_spend_in_range(read_ads(spark, data_dir), *calendar)
        .groupBy(
            "platform",
            month_start("spend_date").alias("month_start"),
            datediff(to_date("_loaded_at"), "spend_date").alias("lag"),
        )
        .count()
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("lag")),
            "all": F.sum("count").over(window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        meets_threshold = col("up_to") * 100 >= col("all") * percent
        return F.min(when(meets_threshold, col("lag"))).alias(f"p{percent}_lag_days")

    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(col("lag") > 1, col("count"))).alias("late_rows"),
        lag_percentile(50),
        lag_percentile(99),
        F.max("lag").alias("max_lag_days"),
    )


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows accepted or silently dropped by the high watermark in each customer run."""
    snapshots = read_snapshots(spark, data_dir)
    flagged_df = customers.UPSERT.mark(
        conform_with_flag(snapshots, CUSTOMERS.fields),
        customers.compute_run_watermarks(snapshots),
    )
    outcome = (
        when(~col("convertible"), "unconverted_rows")
        .when(col("taken"), "taken_rows")
        .when(isnull("_loaded_at"), "unstamped_rows")
        .when(col("_loaded_at") == col("watermark"), "equal_rows")
        .otherwise("late_rows")
    )
    outcomes = [
        "unconverted_rows",
        "taken_rows",
        "unstamped_rows",
        "equal_rows",
        "late_rows",
    ]
    customer_counts = (
        flagged_df.withColumn("fate", outcome)
        .groupBy("customer_id", "run_ts", "watermark")
        .agg(*[count_if(col("fate") == name).alias(name) for name in outcomes])
    )
    is_written = isnotnull("customer_id") & (col("taken_rows") > 0)
    cumulative_window = Window.partitionBy("customer_id").orderBy("run_ts")
    write_no = when(is_written, count_if(is_written).over(cumulative_window))
    return (
        customer_counts.withColumn("write_no", write_no)
        .groupBy("run_ts", "watermark")
        .agg(
            *[F.sum(name).alias(name) for name in outcomes],
            count_if(col("write_no") == 1).alias("inserted_ids"),
            count_if(col("write_no") > 1).alias("replaced_ids"),
        )
    )


def customer_table_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose staging rows do not match their current SCD Type 2 version."""
    snapshots = read_snapshots(spark, data_dir)
    contact = struct("plan_tier", "email")
    current_versions = (
        customers.CONTACT_HISTORY.versions(snapshots)
        .filter(isnull("valid_to"))
        .select("customer_id", contact.alias("history"))
    )
    staged_df = (
        customers.build_staged_customers(snapshots)
        .groupBy("customer_id")
        .agg(count("*").alias("staged_rows"), F.max(contact).alias("staged"))
    )
    staged_count = coalesce("staged_rows", lit(0))
    drift_type = (
        when(staged_count == 0, "not_staged")
        .when(staged_count > 1, "repeated")
        .when(~col("staged").eqNullSafe(col("history")), "differs")
    )
    unique_staged_row = when(staged_count == 1, col("staged"))
    compared = current_versions.join(staged_df, "customer_id", "left").select(
        "customer_id",
        drift_type.alias("problem"),
        staged_count.alias("staged_rows"),
        col("history.plan_tier").alias("history_tier"),
        col("history.email").alias("history_email"),
        unique_staged_row["plan_tier"].alias("staged_tier"),
        unique_staged_row["email"].alias("staged_email"),
    )
    return compared.filter(isnotnull("problem"))
