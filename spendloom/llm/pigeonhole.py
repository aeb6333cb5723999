"""Find 64-bit codes within a Hamming distance using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of -1 or more, summing to
``distance - m + 1``. Two codes within ``distance`` are then within the threshold of at least one
partition. Any such allocation finds every matching pair, so each code uses the one with the lowest
estimated cost. See Qin et al., "GPH: similarity search in Hamming space", ICDE 2018.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, lit, posexplode

from spendloom.llm.batches import bounded_slices, lengths_to_offsets, concat_ranges
from spendloom.llm.neighbours import UnionFind, partition_into_tiles, tile_batches
from spendloom.storage.scratch import materialize

BITS = 64
# Partitions are split into slices of at most this many bits to bound the histogram size.
SLICE_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 20.0
PAIR_BATCH_SIZE = 2**20


def hamming_links(
    codes: DataFrame, distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as all pairs within ``distance``.

    ``codes`` holds distinct codes in ``node``. It is scanned several times, so it should be
    materialized. The number of bit partitions affects only the cost, and defaults to the cheapest
    for the same number of uniformly distributed codes.
    """
    num_codes, correlation = bit_correlation(codes)
    groups = group_bits(
        correlation, num_partitions or choose_partition_count(num_codes, distance)
    )
    plan_probes = partial(_plan_probes, groups, _slice_counts(codes, groups), distance)
    probe_plan = codes.mapInArrow(
        plan_probes, "node long, part int, home long, threshold int"
    )
    verify = partial(_verify_candidates, distance)
    return partition_into_tiles(
        _explode_probes(materialize(probe_plan), groups)
    ).mapInArrow(verify, "a long, b long")


def choose_partition_count(num_codes: int, distance: int) -> int:
    """Return the cheapest number of bit partitions, trading probe count against bucket size."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        radius, remainder = divmod(distance + 1, num_partitions)
        num_probes = remainder * _hamming_ball_size(width, radius) + (
            num_partitions - remainder
        ) * _hamming_ball_size(width, radius - 1)
        return num_probes * (PROBE_COST + num_codes / 2**width)

    # With more partitions, the candidate count would grow quadratically beyond a few thousand codes.
    return min(range(2, max(3, distance // 2 + 1) + 1), key=estimate_cost)


def bit_correlation(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes and the absolute pairwise correlation matrix of their bits."""

    def compute_gram_matrix(nodes: np.ndarray) -> np.ndarray:
        bits = np.column_stack([_unpack_bits(nodes), np.ones(len(nodes))])
        return (bits.T @ bits).astype(np.int64).ravel()

    totals = _sum_count_vectors(codes, compute_gram_matrix, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    moments = totals / max(totals[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    stddev = np.sqrt(np.diag(covariance)) + 1e-12
    return int(totals[-1, -1]), np.abs(covariance / np.outer(stddev, stddev))


def group_bits(correlation: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Split the bits into equal-width partitions, greedily grouping correlated bits.

    This concentrates bucket skew in a few partitions, which the affected codes can then skip.
    """
    unassigned, groups = list(range(BITS)), []
    for remaining in range(num_partitions, 0, -1):
        width, group = len(unassigned) // remaining, []
        while len(group) < width:
            affinity = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(affinity.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming over the partitions.

    ``costs[p, t + 1, code]`` is the cost of the threshold ``t`` in partition ``p``, for ``t`` from
    -1 to the distance. The result is indexed by partition and code.
    """
    _, num_levels, num_codes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: budget + 1] + min_costs[budget::-1] for budget in range(num_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_codes, num_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_codes)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _split_bit_group(group: list[int]) -> list[np.ndarray]:
    return np.array_split(group, -(-len(group) // SLICE_BITS))


def _slice_counts(codes: DataFrame, groups: list[list[int]]) -> np.ndarray:
    """Compute a histogram of code values for each slice of each bit partition."""
    slices = [bit_slice for group in groups for bit_slice in _split_bit_group(group)]

    def compute_histograms(nodes: np.ndarray) -> np.ndarray:
        bits = _unpack_bits(nodes)
        values = [_bits_to_int(bits, bit_slice) for bit_slice in slices]
        return np.concatenate(
            [np.bincount(value, minlength=2**SLICE_BITS) for value in values]
        )

    return _sum_count_vectors(
        codes, compute_histograms, len(slices) << SLICE_BITS
    ).reshape(len(slices), -1)


def _plan_probes(
    groups: list[list[int]],
    counts: np.ndarray,
    distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign thresholds to each code, assuming the slices of a partition are independent."""
    num_codes = counts[0].sum()
    radii = range(distance + 1)
    # fractions[d, slice, value]: the fraction of codes at Hamming distance exactly d from the value.
    fractions = np.zeros((distance + 1, *counts.shape))
    fractions[0] = counts / max(num_codes, 1)
    for bit in range(SLICE_BITS):
        fractions[1:] += fractions[:-1][:, :, np.arange(2**SLICE_BITS) ^ (1 << bit)]

    for batch in batches:
        nodes = batch["node"].to_numpy()
        bits, slice_tables = _unpack_bits(nodes), iter(fractions.swapaxes(0, 1))
        costs = np.zeros((len(groups), distance + 2, len(nodes)))
        for cost, group in zip(costs, groups):
            distance_pmf, *slice_pmfs = [
                next(slice_tables)[:, _bits_to_int(bits, bit_slice)]
                for bit_slice in _split_bit_group(group)
            ]
            for slice_pmf in slice_pmfs:
                distance_pmf = np.array(
                    [
                        (distance_pmf[: d + 1] * slice_pmf[d::-1]).sum(axis=0)
                        for d in radii
                    ]
                )
            probe_counts = np.array(
                [[float(_hamming_ball_size(len(group), radius))] for radius in radii]
            )
            cost[1:] = (
                num_codes * distance_pmf.cumsum(axis=0) + PROBE_COST * probe_counts
            )
        for partition, thresholds in enumerate(
            allocate_thresholds(costs).astype(np.int32)
        ):
            yield pa.record_batch(
                {
                    "node": nodes,
                    "part": np.full(len(nodes), partition, np.int32),
                    "home": _bits_to_int(bits, groups[partition]),
                    "threshold": thresholds,
                }
            )


def _explode_probes(probe_plan: DataFrame, groups: list[list[int]]) -> DataFrame:
    """Emit a member row for each code's own bucket and a probe row per bucket within its threshold."""
    width = max(map(len, groups))
    max_threshold = probe_plan.agg(F.max("threshold")).first()[0] or 0
    masks = [
        sum(1 << bit for bit in flipped_bits)
        for radius in range(max_threshold + 1)
        for flipped_bits in combinations(range(width), radius)
    ]
    # The first XOR mask produces the member row; the rest are probes, ordered by distance.
    masks = from_json(lit(str([0, *masks])), "array<long>")
    mask_counts = lit(
        [
            1 + _hamming_ball_size(width, radius)
            for radius in range(-1, max_threshold + 1)
        ]
    )
    exploded_masks = posexplode(
        F.slice(masks, 1, mask_counts[col("threshold") + 1])
    ).alias("number", "flip")
    mask_limit = array(*[lit(1 << len(group)).cast("long") for group in groups])[
        col("part")
    ]
    bucket = col("home").bitwiseXOR(col("flip")) * len(groups) + col("part")
    return (
        probe_plan.select("node", "part", "home", exploded_masks)
        .filter(col("flip") < mask_limit)
        .select(bucket.alias("bucket"), "node", (col("number") == 0).alias("member"))
    )


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, starts, probe_starts, ends in tile_batches(batches):
        nodes = batch["node"].to_numpy()
        union_find = UnionFind(nodes)
        probe_rows = concat_ranges(probe_starts, ends - probe_starts)
        member_starts, member_counts = np.repeat(
            [starts, probe_starts - starts], ends - probe_starts, axis=1
        )
        for chunk in bounded_slices(lengths_to_offsets(member_counts), PAIR_BATCH_SIZE):
            a = np.repeat(probe_rows[chunk], member_counts[chunk])
            b = concat_ranges(member_starts[chunk], member_counts[chunk])
            is_match = (
                np.bitwise_count((nodes[a] ^ nodes[b]).view(np.uint64)) <= distance
            )
            union_find.link(a[is_match], b[is_match])
        roots = union_find.roots()
        yield pa.record_batch({"a": roots, "b": union_find.nodes}).filter(
            roots != union_find.nodes
        )


def _sum_count_vectors(codes: DataFrame, count_fn, length: int) -> np.ndarray:
    """Sum the fixed-length count vectors that ``count_fn`` returns for each batch of codes."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (count_fn(batch["node"].to_numpy()) for batch in batches)
        totals = sum(counts, np.zeros(length, np.int64))
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    cells = (
        codes.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
    )
    cells, totals = cells.toArrow().columns
    return np.bincount(cells.to_numpy(), totals.to_numpy(), length)


def _unpack_bits(nodes: np.ndarray) -> np.ndarray:
    as_bytes = np.ascontiguousarray(nodes, "<i8").view(np.uint8)
    return np.unpackbits(as_bytes, bitorder="little").reshape(-1, BITS)


def _bits_to_int(bits: np.ndarray, positions: list[int] | np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, num_flipped) for num_flipped in range(radius + 1))
