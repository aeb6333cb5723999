"""Vectorized rolling hashes and minimizers for batches of texts."""

import numpy as np

from spendloom.llm.batches import iter_chunks, run_starts

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


class SpanHasher:
    """Compute 64-bit polynomial hashes of arbitrary spans with a single prefix-sum pass."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ):
        """Hash each ``values[start:end]``. The hash depends only on the span's contents."""
        count = len(values)
        if count >= len(self._powers):
            self._powers = np.cumprod(
                np.full(count * 5 // 4 + 1, _HASH_BASE, np.uint64)
            )
            self._inverses = np.cumprod(
                np.full_like(self._powers, pow(_HASH_BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(count + 1, np.uint64)
        np.cumsum(values * self._powers[:count], out=prefix_sums[1:])
        hashes = prefix_sums[ends] - prefix_sums[starts]
        hashes *= self._inverses[starts]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_HASH_BASE)
        return hashes

    def kmers(self, values: np.ndarray, k: int) -> np.ndarray:
        """Hash every window of ``k`` consecutive values."""
        return self.spans(values, slice(0, max(len(values) - k + 1, 0)), slice(k, None))


def row_hashes(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each selected row, copying rows in chunks to limit memory use."""
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=matrix.shape[1], dtype=np.uint64)
        | 1
    )
    chunks = iter_chunks(rows, 2**17 // len(multipliers) + 1)
    hashes = [matrix[chunk].astype(np.uint64) @ multipliers for chunk in chunks]
    return np.concatenate([np.empty(0, np.uint64), *hashes])


def minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes, leftmost on ties."""
    if len(hashes) < width:
        return np.empty(0, np.int64)
    minima = hashes & ~_POSITION_MASK
    minima |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)


def minimizer_runs(
    hashes: np.ndarray, offsets: np.ndarray, k: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows of ``width`` k-mers into runs that share a minimizer.

    ``hashes`` covers concatenated texts delimited by ``offsets``; windows that cross a text
    boundary are dropped. Returns each run's text index, start window, end window (exclusive) and
    minimizer position.
    """
    positions = minimizers(hashes, width)
    starts = np.union1d(run_starts(positions), offsets[offsets < len(positions)])
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(positions))[1:], offsets[text_ids + 1] - (k + width - 2)
    )
    in_bounds = starts < stops
    return (
        text_ids[in_bounds],
        starts[in_bounds],
        stops[in_bounds],
        positions[starts[in_bounds]],
    )
