"""Pack token ids into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split, and no tokens are dropped. The chunks are
hash-partitioned into shards and each shard is packed independently: longest chunk first, each into
the sequence with the tightest fit. See Ding et al., "Fewer truncations improve language modeling",
ICML 2024.

Token ids are shuffled in their binary output format, so Spark copies each chunk as a single value
rather than element by element.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from spendloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flat_lists,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from spendloom.llm.corpus import text_or_empty
from spendloom.llm.piece_model import PieceModel
from spendloom.llm.pieces import encode_as_bytes

SHARD_TEXT_BYTES = 4 * 2**20
# Shards with more tokens than this (e.g. due to a skewed doc_id) are packed in several pools.
POOL_IDS = 2**22
OUTPUT_IDS = 2**19
SEQUENCE_SCHEMA = (
    "shard int, sequence int, n_tokens int, input_ids binary, position_ids binary,"
    " cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<int>"
)


@dataclass(frozen=True)
class SequenceLayout:
    """The layout of packed sequences. Ids and positions use uint16 if they fit, else uint32."""

    length: int = 2048
    vocabulary_size: int = 2**16
    pad_id: int = 0

    def __post_init__(self) -> None:
        if self.length < 1 or not 0 <= self.pad_id < self.vocabulary_size:
            raise ValueError(
                "the length must be positive and the pad id within the vocabulary"
            )

    @property
    def id_type(self) -> str:
        """The NumPy dtype of ``input_ids``."""
        return "<u2" if self.vocabulary_size <= 2**16 else "<u4"

    @property
    def position_type(self) -> str:
        """The NumPy dtype of ``position_ids``."""
        return "<u2" if self.length <= 2**16 else "<u4"


class SequenceMatrices(NamedTuple):
    """Training inputs with one row per sequence, plus each sequence's segment boundaries."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def pack(tokenized: DataFrame, layout: SequenceLayout, shards: int) -> DataFrame:
    """Pack rows of ``doc_id`` and token ``ids`` into sequences, returning one row per sequence.

    ``input_ids`` and ``position_ids`` each hold one matrix row encoded as little-endian integers.
    Positions restart with each segment, and the padding after ``n_tokens`` has position 0.
    Segment ``i`` spans ``cu_seqlens[i]`` to ``cu_seqlens[i + 1]`` and is the chunk of
    ``doc_ids[i]`` that starts at ``doc_offsets[i]``.

    Null or empty ``ids`` produce no segment, a null ``doc_id`` stays null, and rows are not
    deduplicated. Chunks of equal length are ordered by ``doc_id``, so the result does not depend
    on how the input is partitioned. A token id outside the vocabulary raises an error.
    """

    @arrow_udf("binary")
    def encode_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flat_lists(id_lists)
        if ids.min(initial=0) < 0 or ids.max(initial=0) >= layout.vocabulary_size:
            raise ValueError(f"ids must lie between 0 and {layout.vocabulary_size - 1}")
        return to_binary_array(ids.astype(layout.id_type), offsets)

    return _pack_bytes(
        tokenized.select("doc_id", encode_ids("ids").alias("ids")), layout, shards
    )


def pack_documents(
    documents: DataFrame, model: PieceModel, length: int = 2048
) -> DataFrame:
    """Tokenize the documents, append the model's EOS token (if any) to each, and ``pack`` them.

    Empty or null text becomes just the EOS token, so every row is accounted for.
    """
    (total_bytes,) = documents.agg(F.sum(octet_length(text_or_empty()) + 1)).first()
    layout = SequenceLayout(length, len(model.pieces))
    tokenized = encode_as_bytes(
        documents.select("doc_id", "text"), model, layout.id_type
    )
    if model.end_id is not None:
        eos_bytes = np.array(model.end_id, layout.id_type).tobytes()
        tokenized = tokenized.withColumn("ids", concat("ids", lit(eos_bytes)))
    return _pack_bytes(
        tokenized, layout, shards=(total_bytes or 0) // SHARD_TEXT_BYTES + 1
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new directory and return a DataFrame that reads them back.

    Uses Parquet, so a lost executor leaves no partial file and any storage backend works.
    """
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    sequences.write.options(**options, **{"parquet.block.size": 2**24}).parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCE_SCHEMA).parquet(path)


def as_matrices(sequences: pa.RecordBatch, layout: SequenceLayout) -> SequenceMatrices:
    """Return NumPy matrix views over a PyArrow batch of written sequences."""

    def to_matrix(name: str, dtype: str) -> np.ndarray:
        return (
            flatten_bytes(sequences[name])[0]
            .view(dtype)
            .reshape(len(sequences), layout.length)
        )

    return SequenceMatrices(
        to_matrix("input_ids", layout.id_type),
        to_matrix("position_ids", layout.position_type),
        sequences["cu_seqlens"].to_pylist(),
    )


class CapacityTree:
    """An index of open sequences by remaining capacity.

    A segment tree over the capacities stores the maximum available in each subtree, so finding
    the best fit takes one root-to-leaf traversal, regardless of how many sequences are open.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, remaining: int, sequence: int) -> None:
        """Add an open sequence with the given remaining capacity."""
        self._open[remaining].append(sequence)
        self._update(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence as (remaining capacity, index), or return None if none fits."""
        if self._greatest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < size)
        remaining = node - self._leaves
        sequence = self._open[remaining].pop()
        if not self._open[remaining]:
            self._update(remaining, 0)
        return remaining, sequence

    def _update(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            value = max(value, self._greatest[node ^ 1])
            node //= 2


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Return the best-fit sequence index for each size, in input order. Sizes must be positive."""
    tree = CapacityTree(capacity)
    num_sequences = 0
    assignments = []
    for size in sizes:
        remaining, sequence = tree.take(size) or (capacity, num_sequences)
        num_sequences = max(num_sequences, sequence + 1)
        if remaining > size:
            tree.add(remaining - size, sequence)
        assignments.append(sequence)
    return assignments


def _pack_bytes(tokenized: DataFrame, layout: SequenceLayout, shards: int) -> DataFrame:
    """Like ``pack``, but for ``ids`` already encoded as bytes of the layout's ``id_type``."""
    length = layout.length
    itemsize = np.dtype(layout.id_type).itemsize
    num_tokens = (F.length("ids") / itemsize).cast("int")
    start = col("start")
    starts = when(num_tokens > 0, F.sequence(lit(0), num_tokens - 1, lit(length)))
    chunks = tokenized.select("doc_id", "ids", explode(starts).alias("start")).select(
        col("doc_id").cast("long"),
        start,
        least(num_tokens - start, lit(length)).alias("size"),
        substring("ids", start * itemsize + 1, length * itemsize).alias("ids"),
        pmod(xxhash64("doc_id", start), shards).cast("int").alias("shard"),
    )
    sort_keys = ["shard", desc("size"), "doc_id", "start", "ids"]
    sorted_chunks = chunks.repartition(shards, "shard").sortWithinPartitions(*sort_keys)
    return sorted_chunks.mapInArrow(partial(_pack_shards, layout), SEQUENCE_SCHEMA)


def _pack_shards(
    layout: SequenceLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_shard, emitted = None, 0
    for pool in _iter_packing_pools(batches):
        shard = pool["shard"][0].as_py()
        if shard != last_shard:
            last_shard, emitted = shard, 0
        assignments = np.array(
            best_fit(pool["size"].to_numpy().tolist(), layout.length)
        )
        order = np.argsort(assignments, kind="stable")
        offsets = lengths_to_offsets(np.bincount(assignments))
        batch_size = max(1, OUTPUT_IDS // layout.length)
        for start in range(0, len(offsets) - 1, batch_size):
            bounds = offsets[start : start + batch_size + 1]
            segments = pool.take(order[bounds[0] : bounds[-1]])
            yield _build_sequence_batch(
                layout, segments, bounds - bounds[0], shard, emitted + start
            )
        emitted += len(offsets) - 1


def _iter_packing_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-shard pools of chunks to pack together, each up to about ``POOL_IDS`` tokens."""
    buffer, num_tokens = [], 0
    for batch in batches:
        bounds = [*run_starts(batch["shard"].to_numpy()), len(batch)]
        for start, end in zip(bounds, bounds[1:]):
            if buffer and (
                num_tokens >= POOL_IDS or buffer[0]["shard"][0] != batch["shard"][start]
            ):
                yield pa.concat_batches(buffer)
                buffer, num_tokens = [], 0
            buffer.append(batch.slice(start, end - start))
            num_tokens += int(buffer[-1]["size"].to_numpy().sum())
    if buffer:
        yield pa.concat_batches(buffer)


def _build_sequence_batch(
    layout: SequenceLayout,
    segments: pa.RecordBatch,
    bounds: np.ndarray,
    shard: int,
    start: int,
) -> pa.RecordBatch:
    """Build padded sequences numbered from ``start`` by splitting ``segments`` at ``bounds``."""
    ids = flatten_bytes(segments["ids"])[0].view(layout.id_type)
    offsets = lengths_to_offsets(segments["size"].to_numpy())
    num_rows = len(bounds) - 1
    num_segments = np.diff(bounds)
    num_tokens = np.diff(offsets[bounds])
    token_mask = np.arange(layout.length) < num_tokens[:, None]
    input_ids = np.full(token_mask.shape, layout.pad_id, layout.id_type)
    position_ids = np.zeros(token_mask.shape, layout.position_type)
    input_ids[token_mask], position_ids[token_mask] = ids, concat_ranges(
        0, np.diff(offsets)
    )

    cu_seqlens = offsets[concat_ranges(bounds[:-1], num_segments + 1)]
    cu_seqlens -= np.repeat(offsets[bounds[:-1]], num_segments + 1)
    row_offsets = np.arange(num_rows + 1) * layout.length

    def to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lengths), pa.int32()), values
        )

    return pa.record_batch(
        {
            "shard": np.full(num_rows, shard, np.int32),
            "sequence": np.arange(start, start + num_rows, dtype=np.int32),
            "n_tokens": num_tokens.astype(np.int32),
            "input_ids": to_binary_array(input_ids.ravel(), row_offsets),
            "position_ids": to_binary_array(position_ids.ravel(), row_offsets),
            "cu_seqlens": to_list_array(
                num_segments + 1, pa.array(cu_seqlens, pa.int32())
            ),
            "doc_ids": to_list_array(num_segments, segments["doc_id"]),
            "doc_offsets": to_list_array(num_segments, segments["start"]),
        }
    )
