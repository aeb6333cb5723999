"""Compare Spark results with each other and with SQL run by DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "meta_ads_spend",
    "google_ads_spend",
    "customer_snapshots",
    "landing_lines",
    "channel_mapping",
)
SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
    "bigint[]": "array<bigint>",
}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in result.description]
        return [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes
        ], result.fetchall()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert result_df.dtypes == expected_dtypes
    assert_same_rows(result_df, expected_rows)


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sorted_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
