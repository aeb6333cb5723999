"""Data quality checks. Each can list its violations, and a table's checks are evaluated together."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    from_json,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from spendloom.functions.keys import pack_key
from spendloom.functions.numbers import sum_or_zero
from spendloom.operators.frames import computed_once, union_by_name

Tables = Mapping[str, DataFrame]


class DataQualityError(RuntimeError):
    """Raised when a table fails a check required for publishing."""


@dataclass(frozen=True)
class NotNull:
    """Fails for every row in which the column is null."""

    column: str
    name: str = "not_null"

    def broken(self) -> Column:
        """Return a predicate that is true for failing rows."""
        return isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues:
    """Fails for every row whose value is not in ``values``. Nulls pass."""

    column: str
    values: tuple[str, ...]
    name: str = "accepted_values"

    def broken(self) -> Column:
        """Return a predicate that is true for failing rows."""
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ExpressionIsTrue:
    """Fails for every row in which a SQL condition is false. Nulls pass."""

    column: str
    condition: str
    name: str = "expression_is_true"

    def broken(self) -> Column:
        """Return a predicate that is true for failing rows."""
        return ~expr(self.condition)


@dataclass(frozen=True)
class Unique:
    """Fails once for every duplicated non-null value."""

    column: str
    name: str = "unique"

    def violations(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the duplicated values with their ``row_count``."""
        return _count_values(df, self.column, by).filter("row_count > 1")


@dataclass(frozen=True)
class Relationship:
    """Fails for every row whose non-null foreign key is not in the same column of ``parent``."""

    column: str
    parent: str
    name: str = "relationships"

    def violations(
        self,
        df: DataFrame,
        tables: Tables,
        by: Sequence[str] = (),
        sums: Sequence[str] = (),
    ) -> DataFrame:
        """Return the orphaned keys with their ``row_count`` and the totals of the ``sums`` columns.

        Rows are aggregated by key first, so a hot key enters the join only once.
        """
        join_keys = [*by, self.column]
        parent_keys = tables[self.parent].select(*join_keys).distinct()
        return _count_values(df, self.column, by, sums).join(
            parent_keys, join_keys, "left_anti"
        )


@dataclass(frozen=True)
class EmptyTable:
    """Fails for every row of another table, such as a load's quarantine table."""

    table: str
    name: str
    column: str = "*"


RowCheck = NotNull | AcceptedValues | ExpressionIsTrue
Check = RowCheck | Unique | Relationship | EmptyTable


def count_failures(
    df: DataFrame,
    checks: Sequence[Check],
    tables: Tables,
    by: Sequence[str] = (),
    key: str | None = None,
    amount: str | None = None,
) -> DataFrame:
    """Return one row per group with its ``row_count`` and a ``failures`` array of per-check counts.

    ``tables`` holds the other tables that the checks reference. Row and relationship checks share
    one scan, which can also sum a column as ``amount``. Each unique column needs an extra scan;
    the scan of the ``key`` column also produces its distinct count, ``key_count``.
    """
    checks_by_alias = {f"check_{index}": check for index, check in enumerate(checks)}

    def filter_checks(check_type: type) -> dict[str, Check]:
        return {
            alias: check
            for alias, check in checks_by_alias.items()
            if isinstance(check, check_type)
        }

    measures = {"row_count": lit(1)} | ({"amount": col(amount)} if amount else {})
    metrics = measures | {
        alias: check.broken().cast("int")
        for alias, check in filter_checks(RowCheck).items()
    }
    partial_counts = [
        _count_row_failures(df, metrics, filter_checks(Relationship), tables, by)
    ]
    for column in sorted(
        {key, *(check.column for check in filter_checks(Unique).values())} - {None}
    ):
        is_duplicate = (col("row_count") > 1).cast("int")
        unique_aliases = [
            alias
            for alias, check in filter_checks(Unique).items()
            if check.column == column
        ]
        counts = [
            *map(is_duplicate.alias, unique_aliases),
            lit(int(column == key)).alias("key_count"),
        ]
        partial_counts.append(
            _count_values(_compact_key(df, column, by), column, by).select(*by, *counts)
        )
    for alias, check in filter_checks(EmptyTable).items():
        partial_counts.append(tables[check.table].select(*by, lit(1).alias(alias)))
    totals = [
        sum_or_zero(name).alias(name)
        for name in [*measures, *(["key_count"] if key else [])]
    ]
    failures = array(*[sum_or_zero(alias) for alias in checks_by_alias]).cast(
        "array<bigint>"
    )
    return (
        union_by_name(partial_counts)
        .groupBy(*by)
        .agg(*totals, failures.alias("failures"))
    )


def build_check_report(
    checks: Mapping[str, Sequence[Check]], tables: Tables, by: Sequence[str] = ()
) -> DataFrame:
    """Build one row per table and check, with its ``failures`` and a ``pass``/``fail`` status."""
    failure_counts = union_by_name(
        count_failures(tables[name], table_checks, tables, by).withColumn(
            "table_name", lit(name)
        )
        for name, table_checks in checks.items()
        if table_checks
    )
    return format_check_results(failure_counts, checks, by)


def format_check_results(
    failure_counts: DataFrame,
    checks: Mapping[str, Sequence[Check]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Format ``count_failures`` output as a report. The input must also have a ``table_name``."""
    labels = {
        name: [[check.column, check.name] for check in table_checks]
        for name, table_checks in checks.items()
    }
    labels = from_json(lit(json.dumps(labels)), "map<string, array<array<string>>>")
    results = inline(arrays_zip(labels[col("table_name")].alias("label"), "failures"))
    return failure_counts.select(*by, "table_name", results).select(
        *by,
        "table_name",
        col("label")[0].alias("column_name"),
        col("label")[1].alias("check_name"),
        "failures",
        status_from_failures(col("failures")).alias("status"),
    )


def status_from_failures(failures: Column) -> Column:
    """Return ``pass`` if the failure count is zero, otherwise ``fail``."""
    return when(failures == 0, "pass").otherwise("fail")


def enforce_checks(name: str, checks: Sequence[Check], tables: Tables) -> None:
    """Raise ``DataQualityError`` unless the named table passes all the checks."""
    counts = count_failures(tables[name], checks, tables).first()["failures"]
    failed = [
        f"{c.name}({c.column}): {count}" for c, count in zip(checks, counts) if count
    ]
    if failed:
        raise DataQualityError(f"{name} failed {', '.join(failed)}")


def _count_row_failures(
    df: DataFrame,
    metrics: Mapping[str, Column],
    relationships: Mapping[str, Relationship],
    tables: Tables,
    by: Sequence[str],
) -> DataFrame:
    """Compute partial sums of the metrics and of each relationship's orphaned rows in one scan."""
    fk_cols = list(dict.fromkeys(check.column for check in relationships.values()))
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    packed_keys = [
        pack_key(col(name)).alias(name) if name in string_cols else name
        for name in fk_cols
    ]
    row_metrics = df.select(
        *by, *packed_keys, *[metric.alias(name) for name, metric in metrics.items()]
    )
    if not relationships:
        return row_metrics

    def to_packed_key(column: str) -> Column:
        return pack_key(col(column).cast("string"))

    # Each grouping set sums all rows, so take the metrics from the first to avoid double counting.
    grouping_col = coalesce(
        *[when(grouping(column) == 0, column) for column in fk_cols]
    )
    key_totals = row_metrics.groupingSets(
        [[*by, column] for column in fk_cols], *by, *fk_cols
    ).agg(grouping_col.alias("_column"), *[F.sum(name).alias(name) for name in metrics])
    key_value = coalesce(
        *[name if name in string_cols else to_packed_key(name) for name in fk_cols]
    )
    key_totals = key_totals.withColumn("_value", key_value)
    join_keys = [*by, "_column", "_value"]
    parent_keys = union_by_name(
        tables[check.parent]
        .select(*by, lit(check.column), to_packed_key(check.column), lit(True))
        .toDF(*join_keys, alias)
        for alias, check in relationships.items()
    )
    parent_keys = parent_keys.groupBy(*join_keys).agg(
        *[F.max(alias).alias(alias) for alias in relationships]
    )

    def count_orphans(alias: str) -> Column:
        check_applies = (col("_column") == relationships[alias].column) & isnotnull(
            "_value"
        )
        return when(check_applies & isnull(alias), col("row_count")).alias(alias)

    first_set_metrics = [
        when(col("_column") == fk_cols[0], col(name)).alias(name) for name in metrics
    ]
    return key_totals.join(parent_keys, join_keys, "left").select(
        *by, *first_set_metrics, *map(count_orphans, relationships)
    )


def _compact_key(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Pack a string key into its most compact form, for use when only counts are needed."""
    if dict(df.dtypes)[column] != "string" or column in by:
        return df
    return df.select(*by, computed_once({column: pack_key(col(column))}))


def _count_values(
    df: DataFrame, column: str, by: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    return (
        df.filter(isnotnull(column))
        .groupBy(*by, column)
        .agg(
            F.count("*").alias("row_count"),
            *[sum_or_zero(name).alias(name) for name in sums],
        )
    )
