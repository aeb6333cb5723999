"""Test the generic operators against brute-force results on the small- and large-input paths."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, spark_partition_id

from spendloom import jobs
from spendloom.definitions import sql_definition
from spendloom.operators import checks, frames
from spendloom.operators.components import connected_components
from spendloom.operators.frames import collect_bounded, create_small_dataframe
from spendloom.operators.joins import join_large_lookup, join_lookup
from spendloom.operators.ranking import with_running_totals
from tests.compare import assert_matches_sql, assert_same_rows
from tests.inputs import make_customer_row, march_time


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def make_skewed_rows(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 3000, numPartitions=10).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    lookup_df = spark.range(1, 3000, 2).selectExpr("id AS key", "string(id) AS label")
    skewed_df = make_skewed_rows(spark)
    assert_same_rows(
        join_lookup(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_rejects",
        "stg_customers",
        "customer_change_feed",
        "gold_rebuild_with_quarantine",
        "customer_identity_groups",
    ],
)
def test_jobs_match_sql_when_lookups_are_too_large_to_broadcast(
    spark, hostile_dir, as_if_huge, name
):
    assert_matches_sql(
        getattr(jobs, name)(spark, hostile_dir), sql_definition(name), hostile_dir
    )


def test_large_lookup_join_with_known_hot_keys_matches_plain_join(spark, either_size):
    skewed_df = make_skewed_rows(spark)
    lookup_df = skewed_df.filter("key % 2 = 1").groupBy("key").count()
    joined_df = join_large_lookup(
        skewed_df, lookup_df, ["key"], rows_per_key="count", bulky=True
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))


def test_self_join_with_aggregates_works_without_aqe(spark, hostile_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    drift_df = jobs.customer_table_drift(session, hostile_dir)
    assert_matches_sql(drift_df, sql_definition("customer_table_drift"), hostile_dir)


def test_hot_key_rows_stay_distributed_across_partitions(spark, as_if_huge):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = session.range(3000).selectExpr("id AS key", "1 AS label")
    joined_df = join_lookup(make_skewed_rows(session), lookup_df, ["key"], "left")
    partition_counts_df = joined_df.groupBy(spark_partition_id(), "key").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] == 100


def test_connected_components_on_chain_star_and_random_edges(spark, either_size):
    rng = random.Random(4)
    chain = rng.sample(range(-(2**62), 2**62 - 1), 150)
    edges = list(zip(chain, chain[1:])) + [(5000, 5001 + n) for n in range(100)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)] * 2 + [
        (999, 999)
    ]

    groups = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    actual = defaultdict(list)
    edges_df = create_small_dataframe(spark, edges, "a bigint, b bigint")
    for node, component in connected_components(edges_df).collect():
        actual[component].append(node)
    expected = [sorted(group) for group in set(groups.values()) if len(group) > 1]
    assert sorted(map(sorted, actual.values())) == sorted(expected)


def test_history_handles_hot_key_with_distinct_timestamps(spark, inputs, either_size):
    rng = random.Random(6)
    tiers = [
        rng.choice(["free", None]) if 300 < n < 600 else "free" for n in range(900)
    ]
    rows = [
        make_customer_row(
            rng.choice([1, 1, n % 50]),
            9,
            tier,
            stamp=march_time(9) - timedelta(0, n * 20),
        )
        for n, tier in enumerate(tiers)
    ]
    data_dir = inputs(customer_snapshots=rows)
    history_df = jobs.customer_history_by_source_time(spark, data_dir)
    assert_matches_sql(
        history_df, sql_definition("customer_history_by_source_time"), data_dir
    )


def test_running_totals_accumulate_across_range_partitions_and_ties(spark, either_size):
    rng = random.Random(5)
    rows = [
        (rng.choice("aaab"), n, rng.choice([5, 5, rng.randrange(99)]))
        for n in range(3000)
    ]
    expected = []
    for group in "ab":
        sorted_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[2]
        )
        totals = list(accumulate(row[2] for row in sorted_rows))
        expected += [
            (*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(sorted_rows)
        ]
    df = create_small_dataframe(spark, rows, "team string, id int, points bigint")
    order_by = [desc("points"), asc("id")]
    assert_same_rows(with_running_totals(df, ["team"], order_by, "points"), expected)


def test_null_values_fail_only_not_null_check(spark):
    child_df = create_small_dataframe(
        spark, [["a"], ["b"], ["b"], ["b"], [None], [None]], "key string"
    )
    tables = {
        "child": child_df,
        "parent": create_small_dataframe(spark, [["a"], ["a"], [None]], "key string"),
    }
    quality_checks = [
        checks.NotNull("key"),
        checks.Unique("key"),
        checks.AcceptedValues("key", ("b",)),
        checks.ExpressionIsTrue("key", "key > 'b'"),
        checks.Relationship("key", "parent"),
        checks.EmptyTable("parent", "parent_is_empty"),
    ]
    assert checks.count_failures(child_df, quality_checks, tables).collect() == [
        (6, [2, 1, 1, 4, 3, 3])
    ]
    with pytest.raises(checks.DataQualityError, match=r"unique\(key\): 1"):
        checks.enforce_checks("child", quality_checks, tables)


def test_collect_bounded_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_CONTROL_ROWS", 5)
    assert len(collect_bounded(spark.range(5), "runs")) == 5
    with pytest.raises(ValueError, match="more than 5 runs"):
        collect_bounded(spark.range(6), "runs")
