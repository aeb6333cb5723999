"""Group postings (seed occurrences) by seed, for seeds as dense as one per word or every few words.

One Spark row per posting would be several times larger than the source texts. Instead, each task
packs its records into a binary row per destination partition before the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendloom.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    reduce_per_run,
    concat_ranges,
    run_starts,
    stable_argsort,
)

RECORDS_PER_TASK = 2**20
# The ``place`` field encodes 4 * position + one of these states. An OPEN seed overlaps no known
# passage, and a NEAR seed is within range of an OPEN one.
FAR, NEAR, OPEN = range(3)
# The ``tag`` field is the full seed, or a 32-bit fingerprint that rarely collides within a partition.
EXACT_RECORD_DTYPE = np.dtype([("doc_id", "i8"), ("tag", "u8"), ("place", "u4")])
SHORT_RECORD_DTYPE = np.dtype([("doc_id", "i8"), ("tag", "u4"), ("place", "u4")])
NO_ID = np.iinfo(np.int64).min
MAX_COUNTED_POSTINGS = 3
_PACKED_SCHEMA = "task int, follows boolean, records binary"
_HASH_MULTIPLIER = 0x1E3779B97F4A7C15


def choose_num_partitions(df: DataFrame, n_records: int) -> int:
    """Return a partition count for ``n_records``, no lower than ``spark.sql.shuffle.partitions``."""
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(min_partitions, n_records // RECORDS_PER_TASK + 1)


def map_shared_seeds(
    texts: DataFrame,
    seeds_of: Callable,
    kind: np.dtype,
    tasks: int,
    build_matches: Callable,
    process_matches: Callable,
    schema: str,
) -> DataFrame:
    """Find seeds shared between documents and process the matches partitioned by document.

    ``seeds_of`` maps batches of texts to arrays of ids, seeds and encoded positions.
    ``build_matches`` builds records with a ``doc_id`` from the output of ``_find_shared_postings``.
    ``process_matches`` receives all records for a set of documents and yields batches that
    conform to ``schema``.
    """
    empty = np.empty(0, kind)
    match_dtype = build_matches(empty, empty, np.empty(0, np.int64)).dtype

    def partition_by_document(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for records in starmap(build_matches, _find_shared_postings(batches, kind)):
            partition_ids = (
                (records["doc_id"] * _HASH_MULTIPLIER >> 32) % tasks
            ).astype(np.uint32)
            order = stable_argsort(partition_ids)
            yield _pack_records(records.take(order), partition_ids[order])

    def process_partition(batches: Iterator) -> Iterator[pa.RecordBatch]:
        for records in _joined(
            map(itemgetter(1), _unpack_records(batches, match_dtype))
        ):
            yield from process_matches(records)

    postings = texts.mapInArrow(
        partial(_partition_seeds, seeds_of, kind, tasks), _PACKED_SCHEMA
    )
    postings = postings.repartitionById(tasks, "task").sortWithinPartitions("follows")
    matches = postings.mapInArrow(partition_by_document, _PACKED_SCHEMA)
    return matches.repartitionById(tasks, "task").mapInArrow(process_partition, schema)


def build_records(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array from one column per field, truncating integers to the low bits that fit."""
    return np.rec.fromarrays(columns, kind).view(kind, np.ndarray)


def _find_shared_postings(
    batches: Iterator, kind: np.dtype
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield postings of shared seeds, each with its seed's first posting and posting count.

    Counts are exact up to ``MAX_COUNTED_POSTINGS``. A seed's postings are emitted up to the last
    document in which it is not FAR, and only if that document comes after the seed's first. The
    leading postings (``follows`` is false) determine these bounds, so the rest can be streamed
    regardless of their number.
    """
    blocks = chain.from_iterable(
        _joined(map(itemgetter(1), rows), RECORDS_PER_TASK if is_trailing else np.inf)
        for is_trailing, rows in groupby(_unpack_records(batches, kind), itemgetter(0))
    )
    for block_index, postings in enumerate(blocks):
        order = stable_argsort(postings["tag"])
        tags = postings["tag"][order]
        if block_index == 0:
            rows, counts = _find_long_runs(tags, 1)
            repeated = postings.take(order[rows])
            first, last = map(
                repeated.take,
                _boundary_postings(repeated, lengths_to_offsets(counts)[:-1]),
            )
            is_shared = (first["doc_id"] < last["doc_id"]) & (last["place"] & 3 != FAR)
            first, last, counts = (
                array.compress(is_shared) for array in (first, last, counts)
            )
        low, high = (
            np.searchsorted(tags, first["tag"], side) for side in ("left", "right")
        )
        seed_indices = np.repeat(np.arange(len(low)), high - low)
        postings = postings.take(order[concat_ranges(low, high - low)])
        in_range = postings["doc_id"] <= last["doc_id"][seed_indices]
        yield postings.compress(in_range), first.take(seed_indices[in_range]), counts[
            seed_indices[in_range]
        ]


def _pack_records(
    records: np.ndarray, tasks: np.ndarray, is_trailing: bool = False
) -> pa.RecordBatch:
    """Pack each run of records with the same task into one row, byte-transposed for compression."""
    starts = run_starts(tasks)
    data = records.view(np.uint8).reshape(-1, records.itemsize)
    runs = map(slice, starts.tolist(), [*starts[1:].tolist(), None])
    return pa.record_batch(
        {
            "task": tasks[starts].astype(np.int32),
            "follows": np.full(len(starts), is_trailing),
            "records": pa.array(
                [data[run].T.copy().tobytes() for run in runs], pa.binary()
            ),
        }
    )


def _unpack_records(
    batches: Iterator, kind: np.dtype
) -> Iterator[tuple[bool, np.ndarray]]:
    """Decode the output of ``_pack_records``, yielding each row's ``follows`` flag and records."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["records"])
        for is_trailing, start, end in zip(
            batch["follows"].to_pylist(), offsets, offsets[1:]
        ):
            yield is_trailing, data[start:end].reshape(
                kind.itemsize, -1
            ).T.flatten().view(kind)


def _joined(
    arrays: Iterable[np.ndarray], target_size: float = np.inf
) -> Iterator[np.ndarray]:
    """Concatenate record arrays into non-empty blocks, flushing on reaching ``target_size`` records."""
    buffer, count = [], 0
    for records in arrays:
        buffer.append(records.view(np.uint8))
        count += len(records)
        if count >= target_size:
            block = np.concatenate(buffer)
            buffer = []
            count = 0
            yield block.view(records.dtype)
    if count:
        block, buffer = np.concatenate(buffer), []
        yield block.view(records.dtype)


def _partition_seeds(
    seeds_of: Callable, kind: np.dtype, tasks: int, batches: Iterator
) -> Iterator:
    """Partition postings by seed and pack them for the shuffle.

    Within each block, a seed's boundary postings and up to ``MAX_COUNTED_POSTINGS`` others are
    marked as leading, and the rest as trailing.
    """
    record_arrays = (
        build_records(EXACT_RECORD_DTYPE, *columns) for columns in seeds_of(batches)
    )
    for block in _joined(record_arrays, min(2048 * tasks, RECORDS_PER_TASK // 2)):
        block = block.take(stable_argsort(block["tag"]))
        keys = (block["tag"] >> np.uint64(20)) * np.uint64(tasks) >> np.uint64(12)
        postings = block.astype(kind)
        is_trailing = np.zeros(len(block), bool)
        if kind != EXACT_RECORD_DTYPE:
            postings["tag"] = keys
        rows, counts = _find_long_runs(
            postings["tag"] if kind == EXACT_RECORD_DTYPE else keys,
            MAX_COUNTED_POSTINGS,
        )
        starts, is_trailing[rows] = lengths_to_offsets(counts)[:-1], True
        counted_indices = starts[:, None] + np.arange(MAX_COUNTED_POSTINGS)
        for leading_indices in (
            *_boundary_postings(postings.take(rows), starts),
            counted_indices,
        ):
            is_trailing[rows[leading_indices]] = False
        for flag in (False, True):
            indices = np.flatnonzero(is_trailing == flag)
            yield _pack_records(
                postings.take(indices), keys[indices] >> np.uint64(32), flag
            )


def _find_long_runs(
    values: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and lengths of runs with more than ``threshold`` equal values."""
    starts = run_starts(values)
    counts = np.diff(starts, append=len(values))
    long_runs = np.flatnonzero(counts > threshold)
    return concat_ranges(starts[long_runs], counts[long_runs]), counts[long_runs]


def _boundary_postings(
    postings: np.ndarray, starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices of each seed's first posting, then of its last non-FAR posting.

    The latter falls back to the start of the seed's run if all of its postings are FAR.
    """
    doc_ids = postings["doc_id"]
    encoded_positions = postings["place"]
    first_priority = np.where(
        doc_ids == reduce_per_run(np.minimum, doc_ids, starts), ~encoded_positions, 0
    )
    for priority in (
        first_priority,
        np.where(encoded_positions & 3 == FAR, NO_ID, doc_ids),
    ):
        max_indices = np.flatnonzero(
            priority == reduce_per_run(np.maximum, priority, starts)
        )
        yield max_indices[np.searchsorted(max_indices, starts)]
