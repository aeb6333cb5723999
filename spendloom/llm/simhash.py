"""Detect near-duplicate documents using SimHash fingerprints of their word shingles."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, isnull, struct
from xxhash import xxh64_intdigest

from spendloom.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    word_bounds,
)
from spendloom.llm.corpus import (
    join_by_key,
    row_key,
    unique_column_name,
    text_or_empty,
    words,
)
from spendloom.llm.neighbours import with_components
from spendloom.llm.pigeonhole import hamming_links
from spendloom.operators.joins import join_lookup
from spendloom.storage.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
BATCH_BYTES = 2**19


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half the XXH64 shingle hashes.

    Shingles are space-joined words with ASCII letters lowercased. Duplicate shingles count each
    time. A text with too few words forms one shingle, and a text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts, BATCH_BYTES):
                yield pa.array(
                    _compute_fingerprints(pc.ascii_lower(texts[chunk]), shingle_words)
                )

    return simhash(array_join(words(text), " "))


def simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Find connected components of rows, linking fingerprints within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``key`` (derived from id and text), ``fingerprint``,
    and the columns added by ``with_components``. Texts without words are duplicates of each other.
    A null id is the ``component_id`` only if the component has no other id. The search is exact
    and processes each distinct fingerprint once.
    """
    fingerprint = simhash_fingerprint(text_or_empty(), shingle_words)
    doc_fingerprints = materialize(
        documents.select("doc_id", row_key().alias("key"), fingerprint.alias("node"))
    )
    edges = hamming_links(
        materialize(doc_fingerprints.select("node").distinct()), max_distance
    )
    return with_components(doc_fingerprints, "doc_id", edges).withColumnRenamed(
        "node", "fingerprint"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component of ``simhash_components``, with its columns unchanged.

    The row with the lowest ``doc_id`` (nulls last) is kept, breaking ties by the lowest key. If
    several rows share that id and text, an arbitrary one is kept.
    """
    duplicates = simhash_components(documents, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    canonical_key = F.min(struct(isnull("doc_id"), "doc_id", "key"))["key"].alias(
        "first"
    )
    with_canonical = join_lookup(
        duplicates, duplicates.groupBy("component").agg(canonical_key), ["component"]
    )
    key_counts = with_canonical.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(key_counts.filter("NOT stays OR count > 1"))

    unique_rows = join_by_key(
        documents, row_key(), duplicate_keys.select("key"), "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select("key")
    if tied_keys.isEmpty():
        return unique_rows
    key_col = unique_column_name(documents, "key")
    tied_rows = join_by_key(documents, row_key(), tied_keys, "left_semi")
    return unique_rows.union(
        tied_rows.withColumn(key_col, row_key()).dropDuplicates([key_col]).drop(key_col)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute SimHash fingerprints. Texts must be single-spaced so each shingle is a byte slice."""
    data, offsets = flatten_bytes(texts)
    starts, ends, word_offsets = word_bounds(data, offsets)
    shingle_sizes = np.minimum(np.diff(word_offsets), shingle_words)
    shingle_counts = np.where(
        shingle_sizes > 0, np.diff(word_offsets) - shingle_sizes + 1, 0
    )
    first_words = concat_ranges(word_offsets[:-1], shingle_counts)
    last_words = first_words + np.repeat(shingle_sizes, shingle_counts) - 1
    spans = map(slice, starts[first_words].tolist(), ends[last_words].tolist())
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)

    fingerprints = np.zeros(len(texts), np.uint64)
    has_shingles = shingle_counts > 0
    hash_offsets = lengths_to_offsets(shingle_counts)[:-1][has_shingles]
    vote_threshold = shingle_counts[has_shingles] // 2
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), hash_offsets)
        fingerprints[has_shingles] |= (votes > vote_threshold).astype(np.uint64) << bit
    return fingerprints.view(np.int64)
