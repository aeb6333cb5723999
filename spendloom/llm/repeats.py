"""Remove all occurrences of long duplicate substrings from a corpus using suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded by content. Each
window of ``length`` bytes is anchored at its minimizer, the substring with the lowest hash.
Identical windows have the same anchor, and adjacent windows usually share one, so they are grouped
into an excerpt. Each task builds a suffix array over complete anchor groups and finds duplicates
from its longest common prefix (LCP) array. An anchor that occurs once cannot belong to a duplicate
window, so most unique text is never shuffled.

Group size is bounded in two ways. Identical excerpts are counted and deduplicated before indexing,
and a group is skipped if all its excerpts have exact duplicates. Excerpts of anchors that are
still skewed are searched recursively with longer anchors.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    substr,
    transform,
)
from xxhash import xxh3_128_digest

from spendloom.llm.batches import (
    flatten_bytes,
    run_starts,
    text_slices,
    rebatch_by_group,
)
from spendloom.llm.corpus import (
    content_key,
    join_by_key,
    let,
    unique_column_name,
    text_or_empty,
)
from spendloom.llm.hashing import SpanHasher, minimizer_runs
from spendloom.llm.induced_sort import permuted_lcp, suffix_array
from spendloom.llm.spans import replace_spans, with_span_group_ids
from spendloom.operators.frames import union_by_name
from spendloom.operators.joins import join_large_lookup
from spendloom.storage.scratch import materialize

MIN_LENGTH = 400
SHARD_BYTES = 2 * 2**20
CROWDED_BYTES = 2**20
BATCH_BYTES = 2**17
_EXCERPT_SCHEMA = (
    "key binary, start int, end int, anchor long, digest binary, occurrences int"
)


def remove_duplicate_substrings(
    documents: DataFrame, length: int = MIN_LENGTH
) -> DataFrame:
    """Add ``removed`` (each text's duplicate byte spans) and ``kept`` (the remaining bytes).

    A byte is removed if it is in a substring of ``length`` UTF-8 bytes that also occurs elsewhere,
    in the same text or another, overlapping or not. All occurrences are removed, including the
    first, so a duplicate row loses its entire text if it is long enough. Substrings never span two
    texts. Spans are maximal runs with a ``start`` and an exclusive ``end``. They may split a
    character, so ``kept`` is binary. A null text has no spans and no bytes.
    """
    if length < 1:
        raise ValueError("the length of a repeat must be positive")
    eligible_docs = documents.filter(octet_length(text_or_empty()) >= length)
    texts = eligible_docs.select(
        content_key(text_or_empty()).alias("key"),
        text_or_empty().cast("binary").alias("content"),
    )
    merged_spans = (
        with_span_group_ids(
            _find_duplicate_spans(texts, length, length * 3 // 4), ["key"]
        )
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    spans_col = unique_column_name(documents, "spans")
    spans_by_key = merged_spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias(spans_col)
    )
    joined = join_by_key(documents, content_key(text_or_empty()), spans_by_key, "left")
    remaining_bytes = replace_spans(text_or_empty(), col(spans_col)).cast("binary")
    return joined.withColumns(
        {"removed": coalesce(spans_col, array()), "kept": remaining_bytes}
    ).drop(spans_col)


def _find_duplicate_spans(texts: DataFrame, length: int, slack: int) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) covering the duplicate substrings in ``content``.

    Anchors are ``slack`` bytes shorter than a window. With zero slack, the anchor is the whole
    window, so all its excerpts are identical and its group cannot be skewed.
    """
    excerpts = materialize(
        texts.mapInArrow(partial(_split_into_excerpts, length, slack), _EXCERPT_SCHEMA)
    )
    repeated_anchors = (
        excerpts.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .filter("total > 1")
    )
    excerpts = join_large_lookup(
        excerpts, repeated_anchors, ["anchor"], "left_semi", rows_per_key="total"
    )
    locations = materialize(
        excerpts.groupBy("key", "start", "end", "anchor", "digest").count()
    )
    distinct_excerpts = locations.groupBy("digest", "anchor").agg(
        F.min(struct("key", "start", "end", "count")).alias("place"),
        F.sum("count").alias("copies"),
    )
    distinct_excerpts = materialize(
        distinct_excerpts.selectExpr("*", "place.end - place.start AS size")
    )
    candidate_groups = (
        distinct_excerpts.groupBy("anchor")
        .agg(
            count("*").alias("excerpts"),
            F.min("copies").alias("fewest"),
            ((F.sum("size") > CROWDED_BYTES) & lit(slack > 0)).alias("crowded"),
        )
        .filter("fewest = 1")
    )
    candidates = join_large_lookup(
        distinct_excerpts, candidate_groups, ["anchor"], rows_per_key="excerpts"
    )
    contents = materialize(_fetch_excerpt_bytes(texts, candidates))

    shards = (
        contents.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    exact_duplicates = distinct_excerpts.filter("copies > 1")
    span_dfs = [
        shards.mapInArrow(
            partial(_find_duplicates_in_shards, length),
            "key binary, start int, end int",
        ),
        exact_duplicates.selectExpr(
            "digest AS key", "0 AS start", "size AS end", "copies"
        ),
    ]
    skewed_excerpts = contents.filter("crowded").selectExpr("digest AS key", "content")
    if not skewed_excerpts.isEmpty():
        span_dfs.append(_find_duplicate_spans(skewed_excerpts, length, slack // 4))

    spans_by_digest = (
        union_by_name(span_dfs)
        .groupBy(col("key").alias("digest"))
        .agg(
            collect_set(struct("start", "end")).alias("spans"),
            F.max("copies").alias("copies"),
        )
    )
    joined = join_large_lookup(
        locations, spans_by_digest, ["digest"], rows_per_key="copies"
    )
    return joined.withColumn("span", explode("spans")).selectExpr(
        "key", "start + span.start AS start", "start + span.end AS end"
    )


def _fetch_excerpt_bytes(texts: DataFrame, distinct_excerpts: DataFrame) -> DataFrame:
    """Read the bytes of each distinct excerpt from one of its occurrences."""
    request = struct("place.start", "place.end", "digest", "anchor", "crowded")
    requests_by_key = distinct_excerpts.groupBy("place.key").agg(
        collect_list(request).alias("wanted"), F.max("place.count").alias("rows")
    )
    excerpts = let(
        col("content"),
        lambda content: transform(
            "wanted",
            lambda excerpt: excerpt.dropFields("start", "end").withField(
                "content",
                substr(
                    content, excerpt["start"] + 1, excerpt["end"] - excerpt["start"]
                ),
            ),
        ),
    )
    joined = join_large_lookup(texts, requests_by_key, ["key"], rows_per_key="rows")
    return joined.select(inline(excerpts)).distinct()


def _split_into_excerpts(
    length: int, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each text's windows into excerpts, and count the anchor's occurrences in each."""
    hasher = SpanHasher()
    for batch in batches:
        for chunk in text_slices(batch["content"], BATCH_BYTES):
            data, offsets = flatten_bytes(batch["content"][chunk])
            hashes = hasher.kmers(data, length - slack)
            rows, starts, stops, minimizer_positions = minimizer_runs(
                hashes, offsets, length - slack, slack + 1
            )

            # Periodic text repeats its anchor every few bytes, so merge those runs into one excerpt.
            anchors = hashes[minimizer_positions].view(np.int64)
            first_runs = run_starts(
                rows, anchors, (starts - offsets[rows]) // (slack + 1)
            )
            run_counts = np.diff(first_runs, append=len(rows))
            rows = rows[first_runs]
            starts = starts[first_runs]
            ends = stops[first_runs + run_counts - 1]
            ends = ends + length - 1
            contents = map(
                data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][chunk].take(rows),
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "end": (ends - offsets[rows]).astype(np.int32),
                    "anchor": anchors[first_runs],
                    "digest": pa.array(map(xxh3_128_digest, contents), pa.binary()),
                    "occurrences": run_counts.astype(np.int32),
                }
            )


def _find_duplicates_in_shards(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of each excerpt covered by windows that occur more than once in its shard."""
    separator = 1
    for shard in rebatch_by_group(batches, ["anchor"], SHARD_BYTES):
        data, offsets = flatten_bytes(shard["content"])
        text = np.insert(data + np.uint16(separator + 1), offsets[1:], separator)
        text[-1] = 0
        offsets = offsets + np.arange(len(offsets))
        prev_suffix, lcp = permuted_lcp(text, suffix_array(text))

        last_window_starts = np.repeat(
            (offsets[1:] - 1 - length).astype(np.int32), np.diff(offsets)
        )
        is_duplicate = (lcp >= length) & (
            np.arange(len(text), dtype=np.int32) <= last_window_starts
        )
        is_duplicate[prev_suffix[is_duplicate]] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "key": shard["digest"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "end": (stops - offsets[rows] + length - 1).astype(np.int32),
            }
        )
