"""Deterministic keys derived from row values, so no lookup join is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    octet_length,
    unhex,
    when,
)

from spendloom.functions.dates import format_timestamp

# Sentinel hashed in place of a null key part. Keys in existing warehouses depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of the columns, cast to strings and joined with ``-``.

    Parts are not escaped: ``("a-b", "c")`` and ``("a", "b-c")`` produce the same key.
    """
    parts = [coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns]
    return md5(concat_ws("-", *parts))


def version_id(key: str, valid_from: str) -> Column:
    """Return the MD5 hex digest of ``key|valid_from``, with the timestamp truncated to seconds."""
    return md5(
        concat_ws("|", col(key).cast("string"), format_timestamp(col(valid_from)))
    )


def pack_key(key: Column) -> Column:
    """Encode a key as collision-free binary: 16 bytes for a lowercase hex MD5, more otherwise."""
    is_md5 = (octet_length(key) == 32) & (lower(F.hex(unhex(key))) == key)
    return when(is_md5, unhex(key)).otherwise(
        concat(lit(bytes(17)), key.cast("binary"))
    )
