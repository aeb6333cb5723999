"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from spendloom.storage.scratch import checkpoint, materialize

BROADCAST_BYTES = 16 * 2**20
HOT_KEY_ROWS = 100_000
# After isolating this many hot keys, no remaining key can hold more than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    prune_by: str | None = None,
    reused: bool = False,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join rows to a lookup that has one row per key; ``how`` is an inner or left join type.

    The lookup is checkpointed and its size estimated. A small lookup is broadcast to avoid a
    shuffle. Otherwise all rows are shuffled except those with hot keys.

    For an inner join, set ``prune_by`` to a time column in the join key to skip scanning rows
    outside the lookup's min/max range. Set ``reused`` if several jobs will read the result, to
    avoid repeating the shuffle. If a lookup column already holds the row count per key, pass
    its name as ``rows_per_key`` to skip the scan that detects hot keys.
    """
    lookup = checkpoint(lookup)
    bound_exprs = [
        f"string({agg_func}(`{prune_by}`))" for agg_func in ("min", "max") if prune_by
    ]
    ((size, *bounds),) = lookup.selectExpr(
        _size_estimate_sql(lookup), *bound_exprs
    ).collect()
    if size and bounds:
        rows = rows.filter(col(prune_by).between(*bounds))
    joined = join_sized_lookup(rows, lookup, size, on, how, rows_per_key)
    return materialize(joined) if reused and size > BROADCAST_BYTES else joined


def checkpoint_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the rows and estimate their in-memory size in bytes."""
    rows = checkpoint(rows)
    ((size,),) = rows.selectExpr(_size_estimate_sql(rows)).collect()
    return rows, size


def join_sized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    on: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Like ``join_lookup``, but take the lookup and size returned by ``checkpoint_with_size``."""
    if size <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(on), how)
    return _skew_join(rows, lookup, list(on), how, rows_per_key)


def join_large_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    rows_per_key: str | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Like ``join_lookup``, but use a shuffle join for a lookup that scales with the input.

    Set ``bulky`` for an inner join of wide rows. If the lookup's join keys are small enough to
    broadcast, a semi join then drops unmatched rows before the shuffle.
    """
    lookup = checkpoint(lookup)
    lookup_keys = lookup.select(*on)
    if (
        bulky
        and lookup_keys.selectExpr(_size_estimate_sql(lookup_keys)).first()[0]
        <= BROADCAST_BYTES
    ):
        rows = rows.join(broadcast(lookup_keys), list(on), "left_semi")
    return _skew_join(rows, lookup, list(on), how, rows_per_key)


def _skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    rows_per_key: str | None,
) -> DataFrame:
    """Shuffle join, with hot keys joined separately by broadcast if their lookup rows fit."""
    key_counts = (
        lookup.select(*on, rows_per_key) if rows_per_key else rows.groupBy(*on).count()
    )
    key_counts = key_counts.toDF(*[f"_hot_{key}" for key in on], "count")
    hot_key_counts = key_counts.filter(col("count") >= HOT_KEY_ROWS).orderBy(
        desc("count")
    )
    hot_keys, size = checkpoint_with_size(
        hot_key_counts.limit(MAX_HOT_KEYS).drop("count")
    )
    if size == 0:
        return rows.join(lookup, on, how)

    is_hot = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in on]
    hot_keys = _broadcast_if_small(hot_keys, size)
    hot_lookup = _broadcast_if_small(
        *checkpoint_with_size(lookup.join(hot_keys, is_hot, "left_semi"))
    )
    hot_joined = rows.join(hot_keys, is_hot, "left_semi").join(hot_lookup, on, how)
    return (
        rows.join(hot_keys, is_hot, "left_anti")
        .join(lookup, on, how)
        .unionByName(hot_joined)
    )


def _size_estimate_sql(rows: DataFrame) -> str:
    length_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in rows.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        )
    ]
    return (
        f"coalesce(sum({' + '.join([str(16 * len(rows.columns)), *length_exprs])}), 0)"
    )


def _broadcast_if_small(rows: DataFrame, size: int) -> DataFrame:
    return broadcast(rows) if size <= BROADCAST_BYTES else rows
