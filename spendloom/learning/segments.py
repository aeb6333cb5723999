"""Segment campaigns by behaviour using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    stddev_pop,
    when,
)

from spendloom.functions.dates import is_weekend
from spendloom.functions.numbers import sum_or_zero
from spendloom.models.spend import (
    CAMPAIGN_KEYS,
    campaign_days,
    get_campaign_spend,
    sum_measures,
)
from spendloom.session import run_in_parallel
from spendloom.sources.tables import read_ads
from spendloom.storage.scratch import materialize

MIN_DAYS = 14
NUM_RESTARTS = 3
CAMPAIGNS_PER_TASK = 100_000

Centres = list[list[float]]


def campaign_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster campaigns across all platforms by CTR, CPM and weekend share of spend.

    Runs k-means on log CTR, log CPM and weekend share, each scaled to unit variance. Segments are
    numbered in ascending order of CTR.
    """
    profiles = materialize(
        campaign_profiles(get_campaign_spend(read_ads(spark, data_dir)))
    )
    features = [log("ctr"), log("cpm_usd"), col("weekend_share")]
    num_campaigns, *stddevs = profiles.agg(
        count("*"), *map(stddev_pop, features)
    ).first()
    if num_campaigns == 0:
        return profiles.withColumn("segment_id", lit(0))
    # Round the standard deviations to remove floating-point noise caused by summation order.
    scaled = [
        feature / (round(stddev, 9) or 1.0)
        for feature, stddev in zip(features, stddevs)
    ]
    points = profiles.withColumn("point", array(*scaled))

    candidates = _fit_candidate_centres(points, num_campaigns, segments)
    # Recompute the cost, because the value k-means reports double-counts re-executed tasks.
    costs = points.agg(
        *[avg(array_min(_distances(centres))) for centres in candidates]
    ).first()
    _, best_centres = min(zip((round(cost, 9) for cost in costs), candidates))
    nearest = (
        array_position(_distances(best_centres), array_min(_distances(best_centres)))
        - 1
    )
    return points.select(*profiles.columns, nearest.cast("int").alias("segment_id"))


def campaign_profiles(spend: DataFrame) -> DataFrame:
    """Compute features over days with spend, for campaigns with at least ``MIN_DAYS`` such days."""
    cents = col("spend_cents")
    impressions = col("impressions")
    return (
        campaign_days(spend)
        .filter(cents > 0)
        .groupBy(*CAMPAIGN_KEYS)
        .agg(
            count("*").alias("days"),
            sum_or_zero(when(is_weekend("spend_date"), cents)).alias("weekend_cents"),
            *sum_measures(),
        )
        .filter((col("days") >= MIN_DAYS) & (col("clicks") > 0) & (impressions > 0))
        .select(
            *CAMPAIGN_KEYS,
            (col("clicks") / impressions).alias("ctr"),
            (cents / impressions * 10).alias("cpm_usd"),
            (col("weekend_cents") / cents).alias("weekend_share"),
        )
    )


def _fit_candidate_centres(
    points: DataFrame, num_campaigns: int, segments: int
) -> list[Centres]:
    """Run k-means with several seeds and return the sorted cluster centres from each run.

    K-means initialization samples from each partition, so the points are partitioned and sorted
    by campaign key. This makes the result independent of how the input files are split.
    """
    training = (
        points.repartition(num_campaigns // CAMPAIGNS_PER_TASK + 1, *CAMPAIGN_KEYS)
        .sortWithinPartitions(*CAMPAIGN_KEYS)
        .select(array_to_vector(col("point")).alias("features"))
        .persist()
    )
    # The default solver fails when there are fewer distinct points than segments.
    params = {"k": segments, "maxIter": 50, "tol": 0.01, "solver": "row"}
    fit_tasks = [
        partial(KMeans(seed=seed, **params).fit, training)
        for seed in range(NUM_RESTARTS)
    ]
    try:
        models = run_in_parallel(points.sparkSession, *fit_tasks)
    finally:
        training.unpersist()
    return [
        sorted(centre.tolist() for centre in model.clusterCenters()) for model in models
    ]


def _distances(centres: Centres) -> Column:
    """Return the squared Euclidean distance from the row's ``point`` to each centre."""
    squares = [
        [f"pow(point[{i}] - {x!r}D, 2)" for i, x in enumerate(centre)]
        for centre in centres
    ]
    return array(*[expr(" + ".join(terms)) for terms in squares])
