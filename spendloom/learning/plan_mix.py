"""Project the plan mix using a Markov chain with one step per snapshot run."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    isnull,
    lead,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    try_divide,
    when,
)

from spendloom.functions.tiers import TIERS
from spendloom.models.customers import TIER_HISTORY
from spendloom.sources.tables import read_snapshots


def plan_mix_projection(
    spark: SparkSession, data_dir: str, *, steps: int = 30
) -> DataFrame:
    """Project customer counts per plan ``steps`` runs ahead from observed transition rates.

    A single aggregation over all snapshots computes the latest counts and the transition matrix.
    A tier with no observed transitions is treated as an absorbing state.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("run_ts")
    in_next_run = lead("run_ts").over(customer_window) == col("next_at")
    transitions = (
        TIER_HISTORY.with_next_snapshot(read_snapshots(spark, data_dir))
        .filter(col("plan_tier").isin(*TIERS))
        .withColumn(
            "next_tier", when(in_next_run, lead("plan_tier").over(customer_window))
        )
    )

    def transition_rate(source: str, target: str) -> Column:
        next_tier = when(col("plan_tier") == source, col("next_tier"))
        observed_rate = try_divide(count_if(next_tier == target), count(next_tier))
        return coalesce(observed_rate, lit(float(source == target)))

    latest_counts = [
        count_if(isnull("next_at") & (col("plan_tier") == tier)) for tier in TIERS
    ]
    inflows = [
        array(*[transition_rate(source, target) for source in TIERS])
        for target in TIERS
    ]
    chain = transitions.agg(
        array(*latest_counts).cast("array<double>").alias("latest"),
        array(*inflows).alias("inflows"),
    )

    def append_next_step(acc: Column, _: Column) -> Column:
        mix = element_at(acc, -1)
        next_mix = transform(
            "inflows", lambda rates: sum(mix[i] * rates[i] for i in range(len(TIERS)))
        )
        return concat(acc, array(next_mix))

    projection = aggregate(
        array_repeat(lit(0), steps), array("latest"), append_next_step
    )
    mixes = chain.select(posexplode(projection).alias("step_no", "mix"))
    tier_counts = map_from_arrays(lit(list(TIERS)), "mix")
    return mixes.select(
        "step_no", explode(tier_counts).alias("plan_tier", "expected_customers")
    )
