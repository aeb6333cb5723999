"""Prefilter a corpus to the shingle segments that may be part of a duplicate passage.

1. Group shingles by hash. Those shared between documents get a bucket (``home``) based on the
   position of their first occurrence. Most shingles of a phrase land in the same bucket, so they
   stay co-located in later steps.
2. Within each document, combine nearby shingles from the same bucket into a segment.
3. Group segments by bucket and compare the shared shingles in and around them. Documents with a
   duplicate passage have several of these in common, while a chance phrase match does not.

No step produces false negatives. Hash collisions only add false positives.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendloom.llm import holders
from spendloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    iter_chunks,
    reduce_per_run,
    concat_ranges,
    run_starts,
    stable_argsort,
    rebatch_by_group,
)
from spendloom.operators.joins import join_lookup
from spendloom.storage.scratch import materialize, temporary_scratch_folder

SEGMENT_SHINGLES = 256
# To avoid skewing a single task, buckets with more segments than this bypass the overlap filter.
HOT_BUCKET_SEGMENTS = 8192
_SHARED_SHINGLE_DTYPE = np.dtype([*holders.SHORT_RECORD_DTYPE.descr, ("home", "i4")])
_SEGMENT_SCHEMA = "home int, doc_id long, start int, end int, is_target boolean"


def find_candidate_segments(
    texts: DataFrame,
    shingle_fn: Callable,
    num_shingles: int,
    reach: int,
    min_shingles: int,
) -> DataFrame:
    """Return candidate shingle ranges (``doc_id``, ``start``, ``end``) to compare per ``home``.

    ``shingle_fn`` supplies roughly ``num_shingles`` shingles to ``holders.map_shared_seeds``. A
    duplicate passage shares ``min_shingles`` shingles with its source, all within ``reach`` of a
    shingle flagged ``holders.OPEN``. ``is_target`` marks segments that may have an earlier source;
    the rest can only be sources.
    """
    spark = texts.sparkSession
    num_partitions = holders.choose_num_partitions(texts, num_shingles)
    callbacks = _assign_buckets, partial(_build_segments, reach, min_shingles)
    schema = f"{_SEGMENT_SCHEMA}, around binary"
    segments = holders.map_shared_seeds(
        texts,
        shingle_fn,
        holders.SHORT_RECORD_DTYPE,
        num_partitions,
        *callbacks,
        schema,
    )
    with temporary_scratch_folder(spark) as scratch_dir:
        segments = materialize(segments, scratch_dir)
        hot_buckets = (
            segments.groupBy("home").count().filter(col("count") > HOT_BUCKET_SEGMENTS)
        )
        segments = join_lookup(segments, hot_buckets, ["home"], "left")
        non_skewed = (
            segments.filter("count IS NULL")
            .repartition("home")
            .sortWithinPartitions("home")
        )
        candidates = non_skewed.drop("count").mapInArrow(
            partial(_filter_segments_by_overlap, min_shingles), _SEGMENT_SCHEMA
        )
        return materialize(
            candidates.union(
                segments.filter("count IS NOT NULL").select(candidates.columns)
            )
        )


def _assign_buckets(held: np.ndarray, first: np.ndarray, _: np.ndarray) -> np.ndarray:
    buckets = first["doc_id"] * 0x9E3779B1 + (first["place"] >> 2) // SEGMENT_SHINGLES
    return holders.build_records(
        _SHARED_SHINGLE_DTYPE,
        *(held[field] for field in held.dtype.names),
        buckets ^ buckets >> 32,
    )


def _build_segments(
    reach: int, min_shingles: int, shared: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield segments with enough shared shingles in or near them, with the tags in ``around``."""
    positions = (
        np.unique(shared["doc_id"], return_inverse=True)[1] << 32 | shared["place"] >> 2
    )
    order = np.argsort(positions)
    shared = shared.take(order)
    positions = positions[order]
    order = stable_argsort(shared["home"].view(np.uint32))
    starts = run_starts(shared["home"][order], positions[order] // SEGMENT_SHINGLES)
    is_target = np.logical_or.reduceat(
        shared["place"][order] & 3 == holders.OPEN, starts
    )
    first_indices = order[starts]
    last_indices = np.maximum.reduceat(order, starts)
    context_starts = np.searchsorted(positions, positions - reach)[first_indices]
    counts = (
        np.searchsorted(positions, positions + reach, "right")[last_indices]
        - context_starts
    )
    for chunk in iter_chunks(np.flatnonzero(counts >= min_shingles), 4096):
        first = shared.take(first_indices[chunk])
        last = shared.take(last_indices[chunk])
        context_tags = shared["tag"][
            concat_ranges(context_starts[chunk], counts[chunk])
        ]
        yield pa.record_batch(
            {
                "home": first["home"].copy(),
                "doc_id": first["doc_id"].copy(),
                "start": (first["place"] >> 2).astype(np.int32),
                "end": (last["place"] >> 2).astype(np.int32) + 1,
                "is_target": is_target[chunk],
                "around": to_binary_array(
                    context_tags, lengths_to_offsets(counts[chunk])
                ),
            }
        )


def _filter_segments_by_overlap(
    min_shingles: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Keep segments sharing enough shingles with their bucket's earlier segments or later targets."""
    for batch in rebatch_by_group(batches, ["home"], 2**20):
        tag_bytes, offsets = flatten_bytes(batch["around"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets) // 4)
        order = stable_argsort(tag_bytes.view(np.uint32))
        row_indices = row_indices[order]
        starts = run_starts(
            tag_bytes.view(np.uint32)[order], batch["home"].to_numpy()[row_indices]
        )
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        is_target = np.array(batch["is_target"])
        in_earlier_doc = reduce_per_run(np.minimum, doc_ids, starts) < doc_ids
        is_target &= np.bincount(row_indices, in_earlier_doc) >= min_shingles
        in_later_target = (
            reduce_per_run(
                np.maximum,
                np.where(is_target[row_indices], doc_ids, holders.NO_ID),
                starts,
            )
            > doc_ids
        )
        is_candidate = is_target | (
            np.bincount(row_indices, in_later_target) >= min_shingles
        )
        batch = batch.drop_columns(["is_target", "around"])
        yield batch.append_column("is_target", pa.array(is_target)).filter(is_candidate)
