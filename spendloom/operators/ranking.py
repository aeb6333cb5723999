"""Exact ranks and running totals in groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from spendloom.operators.joins import join_lookup
from spendloom.storage.scratch import materialize


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], value: str
) -> DataFrame:
    """Add each row's ``rank`` in its group, the ``running_total`` and the ``group_total``.

    A window over a whole group would sort it in one task. Instead, the rows are range
    partitioned, ranked within each partition and offset by the totals of preceding partitions.
    Range boundaries are sampled, so the partitioned rows are materialized to keep them stable.
    The group columns must not be null, and ``order_by`` must not produce ties.
    """
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    keys = [*group_cols, "range"]
    partition_totals = partitioned_df.groupBy(*keys).agg(
        count("*").alias("size"), F.sum(value).alias("amount")
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy("range")
    offsets = partition_totals.select(
        *keys,
        (F.sum("size").over(cumulative_window) - col("size")).alias("rows_before"),
        (F.sum("amount").over(cumulative_window) - col("amount")).alias("total_before"),
        F.sum("amount").over(group_window).alias("group_total"),
    )
    partition_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return join_lookup(partitioned_df, offsets, keys).select(
        *df.columns,
        (col("rows_before") + row_number().over(partition_window)).alias("rank"),
        (col("total_before") + F.sum(value).over(partition_window)).alias(
            "running_total"
        ),
        "group_total",
    )
