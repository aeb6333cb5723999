"""Exact column profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from spendloom.functions.numbers import sum_or_zero
from spendloom.operators.frames import create_small_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null, distinct and top-value counts and string lengths.

    All columns are profiled in a single scan. The input is unpivoted into one value column per
    data type, so values are compared in their native type and never cast to strings.
    """
    data_types = dict.fromkeys([StringType(), *(field.dataType for field in df.schema)])
    value_cols = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    typed_nulls = {
        data_type: lit(None).cast(data_type).alias(name)
        for data_type, name in value_cols.items()
    }
    cell_structs = [
        struct(
            lit(position).alias("position"),
            isnull(field.name).alias("is_null"),
            *(
                typed_nulls
                | {field.dataType: col(field.name).alias(value_cols[field.dataType])}
            ).values(),
        )
        for position, field in enumerate(df.schema)
    ]
    unpivoted_df = df.select(inline(array(*cell_structs)))
    count = col("count")
    string_value = col(value_cols[StringType()])
    is_not_null = ~col("is_null")
    stats = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(~is_not_null, count)).alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(when(is_not_null, count)).alias("top_count"),
            sum_or_zero(when(string_value == "", count)).alias("empty_count"),
            F.max(length(string_value)).alias("max_length"),
        )
    )
    column_metadata = create_small_dataframe(
        df.sparkSession,
        [
            (i, field.name, field.dataType == StringType())
            for i, field in enumerate(df.schema)
        ],
        "position int, column_name string, is_text boolean",
    )
    return (
        column_metadata.join(stats, "position", "left")
        .fillna(
            0, ["row_count", "null_count", "distinct_count", "top_count", "empty_count"]
        )
        .withColumn("empty_count", when(col("is_text"), col("empty_count")))
        .drop("position", "is_text")
    )
