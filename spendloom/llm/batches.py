"""Batching helpers that limit how much Arrow data a task processes at once."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert ``flatten_bytes``. Offsets are in elements of ``data``, whatever its item size."""
    offsets = pa.array(np.asarray(offsets, np.int64) * data.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word starts, word ends and per-text word offsets for ``flatten_bytes`` output."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return (
        starts,
        np.flatnonzero(is_boundary & in_word[:-1]),
        np.searchsorted(starts, offsets),
    )


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of items totaling at most ``max_size``. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split texts into ``bounded_slices`` by byte size."""
    return bounded_slices(flatten_bytes(texts)[1], max_bytes)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of unsigned keys. Fastest when keys differ in their high bits."""
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    high_bits = (
        np.left_shift(keys, 64 - 8 * keys.itemsize, dtype=np.uint64) & ~index_mask
    )
    order = (
        np.sort(high_bits | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)
    return (
        order if keys.itemsize <= 4 else order[np.argsort(keys[order], kind="stable")]
    )


def reduce_per_run(
    reducer: np.ufunc, values: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Reduce each run and repeat the result for every value in that run."""
    return np.repeat(
        reducer.reduceat(values, starts), np.diff(starts, append=len(values))
    )


def iter_chunks(items: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    """Yield consecutive chunks of at most ``chunk_size`` items."""
    return (
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by integer keys to about ``target_bytes``, never splitting a group."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        chunk_size = max(1, len(batch) * target_bytes // (4 * batch.nbytes + 1))
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            if buffered_bytes >= target_bytes:
                same_key = [
                    chunk[key].to_numpy() == buffered[-1][key][-1].as_py()
                    for key in keys
                ]
                group_end = int(np.all(same_key, axis=0).sum())
                if group_end < len(chunk):
                    yield pa.concat_batches([*buffered, chunk.slice(0, group_end)])
                    buffered, buffered_bytes, chunk = [], 0, chunk.slice(group_end)
            buffered.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffered:
        yield pa.concat_batches(buffered)
