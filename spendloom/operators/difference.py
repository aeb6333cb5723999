"""Diff two versions of a large table, shuffling only the buckets that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    pmod,
    shiftright,
    unix_date,
    xxhash64,
)

from spendloom.operators.frames import computed_once

# The product of these two bounds the size of the broadcast list of changed buckets.
DAY_SLOTS = 2048
BUCKETS_PER_DAY = 64


def diff_row_counts(
    new: DataFrame, old: DataFrame, date_col: str | None = None
) -> DataFrame:
    """Return rows whose counts differ, with ``surplus`` as the count in ``new`` minus ``old``.

    Pass ``date_col`` if most days are likely to be unchanged.
    """
    signed = new.withColumn("sign", lit(1)).unionByName(old.withColumn("sign", lit(-1)))
    if date_col:
        signed = _filter_changed_buckets(signed, new.columns, date_col)
    return (
        signed.groupBy(*new.columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )


def _filter_changed_buckets(
    signed: DataFrame, columns: list[str], date_col: str
) -> DataFrame:
    """Drop the daily hash buckets whose row counts and 128-bit checksums match on both sides."""
    # Hash functions skip nulls, so add null indicators to distinguish which column is null.
    hash_inputs = [value for name in columns for value in (isnull(name), col(name))]
    day_slot = pmod(coalesce(unix_date(date_col), lit(0)), lit(DAY_SLOTS))
    bucket = day_slot * BUCKETS_PER_DAY + pmod(F.hash(*columns), lit(BUCKETS_PER_DAY))
    hashes = {name: xxhash64(lit(name), *hash_inputs) for name in ("high", "low")}
    hashed = signed.select("sign", computed_once({"part": bucket, **hashes}))
    hash_halves = [
        shiftright(name, shift).bitwiseAND(2**32 - 1) - 2**31
        for name in hashes
        for shift in (0, 32)
    ]
    deltas = [F.abs(F.sum(col("sign") * term)) for term in (1, *hash_halves)]
    changed_buckets = (
        hashed.groupBy("part").agg(greatest(*deltas).alias("rest")).filter("rest > 0")
    )
    return signed.join(
        broadcast(changed_buckets.select("part")), bucket == col("part"), "left_semi"
    )
