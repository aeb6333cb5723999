"""Corpus table reader and column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    split,
    substring,
    transform,
    unhex,
)

from spendloom.operators.joins import join_lookup
from spendloom.sources.tables import require_input

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from an input directory."""
    return spark.read.parquet(require_input(spark, f"{data_dir}/{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def content_key(content: Column) -> Column:
    """Hash content into a 16-byte join key to avoid shuffling the full text."""
    digest = unhex(substring(sha2(content, 256), 1, 32))
    # A nullable key would be computed a second time for the null filter of each join.
    return coalesce(digest, lit(b""))


def row_key() -> Column:
    """Return the ``content_key`` of a document's ID and text. Only duplicate rows share a key."""
    doc_id = coalesce(col("doc_id").cast("string"), lit(""))
    return content_key(concat(doc_id, lit(":"), text_or_empty()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that cannot collide with a ``df`` column, even if prefixed."""
    existing_columns = {column.lower() for column in df.columns}
    while any(column.endswith(name.lower()) for column in existing_columns):
        name += "_"
    return name


def hash_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``row_hash``, a 64-bit hash of their unique key.

    A plain top-k would send ``size`` rows from every partition to one task. Prefiltering on the
    hash leaves about ``2 * size`` rows in total. This counts ``df``, so it should be materialized.
    """
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def join_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Join ``df`` on a computed key to a lookup table that has one row per ``key``."""
    key_name = unique_column_name(df, "key")
    keyed_df = df.withColumn(key_name, key)
    lookup_df = lookup_df.withColumnRenamed("key", key_name)
    return join_lookup(keyed_df, lookup_df, [key_name], how).drop(key_name)
