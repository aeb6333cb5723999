"""DataFrame utilities shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONTROL_ROWS = 200_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def computed_once(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns for a ``select`` so that each is evaluated once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    It cannot inline the output of a generator, which still supports code generation.
    """
    return inline(
        array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
    )


def collect_bounded(rows: DataFrame, label: str) -> list[Row]:
    """Collect a job's control rows, such as its runs, days or tenants, to the driver.

    Intended for results that do not grow with data volume. Raises ``ValueError`` if there are
    more than ``MAX_CONTROL_ROWS``.
    """
    collected = rows.take(MAX_CONTROL_ROWS + 1)
    if len(collected) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"more than {MAX_CONTROL_ROWS} {label}: divide the input between runs"
        )
    return collected


def collect_distinct_values(rows: DataFrame, column: Column | str, label: str) -> list:
    """Return a control column's distinct non-null values, sorted; see ``collect_bounded``."""
    values = collect_bounded(rows.select(column).distinct(), label)
    return sorted(value for (value,) in values if value is not None)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
