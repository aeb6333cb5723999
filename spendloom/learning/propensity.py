"""Score each customer's propensity to upgrade to a higher plan.

A logistic regression predicts the probability of an upgrade between a customer's consecutive
snapshots from their tier, account age and email domain frequency, which distinguishes public
email providers from company domains.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    exp,
    floor,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    log2,
    lower,
    substring_index,
    to_date,
    trim,
    when,
)

from spendloom.functions.dates import parse_day, stamp
from spendloom.functions.tiers import TIERS, tier_rank
from spendloom.models.customers import HISTORY
from spendloom.operators.frames import create_small_dataframe
from spendloom.operators.joins import join_lookup
from spendloom.sources.tables import read_snapshots
from spendloom.storage.scratch import checkpoint, materialize

FEATURES = ("rank", "age_months", "age_unknown", "domain_reach")
MAX_AGE_MONTHS = 60
IMPUTED_AGE_MONTHS = 12
# Domains with a customer share below 2^-5 are treated as equally rare.
MAX_DOMAIN_REACH = 5


def upgrade_propensity(
    spark: SparkSession, data_dir: str, *, cut: datetime = datetime(2025, 3, 23, 6)
) -> DataFrame:
    """Score customers eligible to upgrade as of ``cut``, training only on runs up to that cutoff.

    The score is the probability of an upgrade by the next run. For evaluation, ``upgraded``
    indicates whether the customer's last known tier is higher than their tier at the cutoff.
    """
    states = materialize(_build_customer_states(read_snapshots(spark, data_dir), cut))
    domains = _common_domains(states.filter("at_cut"))
    states = join_lookup(states, domains, ["domain"], "left").fillna(
        {"domain_reach": 0}
    )
    model = _fit_model(states.filter(isnotnull("label")))
    terms = [
        col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients)
    ]
    score = F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 9).alias("score")
    return states.filter("at_cut").select("customer_id", "plan_tier", "upgraded", score)


def _build_customer_states(snapshots: DataFrame, cut: datetime) -> DataFrame:
    """Build features and labels for each run up to the cutoff and customer below the top tier."""
    customer_window = Window.partitionBy("customer_id").orderBy("run_ts")
    full_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = col("rank")
    has_next_by_cutoff = coalesce(
        lead("run_ts").over(customer_window) <= stamp(cut), lit(False)
    )
    outcomes = (
        HISTORY.observations(snapshots)
        .withColumn("rank", tier_rank(col("plan_tier")))
        .withColumns(
            {
                "at_cut": ~has_next_by_cutoff,
                "label": when(
                    has_next_by_cutoff, lead(rank).over(customer_window) > rank
                ).cast("double"),
                "upgraded": coalesce(last(rank).over(full_window) > rank, lit(False)),
            }
        )
        .filter((col("run_ts") <= stamp(cut)) & (rank < len(TIERS)))
    )
    age = floor(datediff(to_date("run_ts"), parse_day(col("signup_date"))) / 30)
    imputed_age = coalesce(age, lit(IMPUTED_AGE_MONTHS))
    return outcomes.select(
        *("customer_id", "plan_tier", "rank", "at_cut", "label", "upgraded"),
        least(greatest(imputed_age, lit(0)), lit(MAX_AGE_MONTHS)).alias("age_months"),
        age.isNull().cast("int").alias("age_unknown"),
        lower(trim(substring_index("email", "@", -1))).alias("domain"),
    )


def _common_domains(customers: DataFrame) -> DataFrame:
    share = col("count") / customers.agg(count("*")).scalar()
    reach = F.round(log2(share)) + MAX_DOMAIN_REACH
    domains = (
        customers.groupBy("domain")
        .count()
        .select("domain", reach.alias("domain_reach"))
    )
    return domains.filter("domain_reach > 0")


def _fit_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit on one weighted row per combination of label and low-cardinality feature values.

    This makes iteration cost independent of the number of customers, and row order deterministic.
    One low-weight pseudo-observation per class keeps the fit defined when there are no upgrades.
    """
    weighted = examples.groupBy(*FEATURES, "label").agg(count("*").alias("weight"))
    pseudo_rows = create_small_dataframe(
        examples.sparkSession,
        [(1, IMPUTED_AGE_MONTHS, 0, 0, label, 0.5) for label in (0, 1)],
        ", ".join(f"{name} double" for name in weighted.columns),
    )
    training = (
        weighted.unionByName(pseudo_rows)
        .repartition(1)
        .sortWithinPartitions(*weighted.columns)
    )
    regression = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-5)
    return regression.fit(
        checkpoint(training).withColumn("features", _feature_vector())
    )


def _feature_vector() -> Column:
    return array_to_vector(array(*FEATURES).cast("array<double>"))
