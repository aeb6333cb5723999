"""Customer tables, all derived from full snapshots tagged with a ``run_ts``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from spendloom.functions.keys import version_id
from spendloom.operators.conform import conform, conform_with_flag
from spendloom.operators.history import SCD2History
from spendloom.operators.upsert import WatermarkUpsert, greatest_per_key
from spendloom.sources.feeds import CUSTOMERS

UPSERT = WatermarkUpsert(key="customer_id", run="run_ts", stamp="_loaded_at")

# Columns that break ties between a customer's equally recent rows, in order of precedence.
TIE_BREAKERS = ("plan_tier", "email", "full_name", "signup_date")

HISTORY = SCD2History(
    keys=("customer_id",),
    at="run_ts",
    values=("_loaded_at", *TIE_BREAKERS),
    tracked=("plan_tier", "email"),
)

# Dropping trailing tie-breakers does not affect the values chosen for earlier ones. These narrower
# histories therefore match the full history on their columns, and read and shuffle much less data.
CONTACT_HISTORY = replace(HISTORY, values=("_loaded_at", "plan_tier", "email"))
TIER_HISTORY = replace(
    HISTORY, values=("_loaded_at", "plan_tier"), tracked=("plan_tier",)
)

SOURCE_TIME_HISTORY = replace(
    HISTORY, at="_loaded_at", values=("run_ts", *TIE_BREAKERS)
)
CHANGE_CAPTURE = replace(
    HISTORY, tracked=("email", "full_name", "plan_tier", "signup_date")
)

TENANT_UPSERT = replace(UPSERT, scope=("tenant",))
TENANT_HISTORY = replace(HISTORY, keys=("tenant", "customer_id"))


def typed_customers(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Conform raw customers, keeping rows whose signup date is valid or null."""
    return conform(raw, CUSTOMERS.fields, strict)


def compute_run_watermarks(
    snapshots: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Compute each run's starting watermark, including runs in which every row fails conversion."""
    load_timestamps = conform_with_flag(snapshots, CUSTOMERS.fields).select(
        "run_ts", when(col("convertible"), col("_loaded_at")).alias("_loaded_at")
    )
    return UPSERT.watermarks(load_timestamps, existing)


def build_staged_customers(
    snapshots: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Build the staging table by upserting the snapshots into ``existing``, or from scratch."""
    updates = UPSERT.admit(
        typed_customers(snapshots), compute_run_watermarks(snapshots, existing)
    )
    return UPSERT.merge(updates, existing)


def customer_versions(
    snapshots: DataFrame,
    open_versions: DataFrame | None = None,
    history: SCD2History = HISTORY,
) -> DataFrame:
    """Return the SCD Type 2 versions of the raw customers, each with a ``version_id``."""
    scope_keys = [key for key in history.keys if key != "customer_id"]
    return history.versions(snapshots, open_versions).select(
        *scope_keys,
        *CUSTOMERS.columns,
        "valid_from",
        "valid_to",
        version_id("customer_id", "valid_from").alias("version_id"),
    )


def conform_customers_with_id(snapshots: DataFrame) -> DataFrame:
    """Conform the rows that have a non-null ``customer_id``."""
    return typed_customers(snapshots.filter(isnotnull("customer_id")))


def get_latest_customers(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest record for each customer, regardless of input order or duplicates."""
    precedence = ("_loaded_at", "run_ts", *TIE_BREAKERS)
    latest = greatest_per_key(df, ["customer_id"], precedence, *aggregates)
    extra_cols = [name for name in latest.columns if name not in CUSTOMERS.columns]
    return latest.select(*CUSTOMERS.columns, *extra_cols)
