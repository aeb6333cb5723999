"""Shared near-duplicate search utilities: bounded tiles, union-find and connected components.

A search indexes each node in some buckets (as a member) and probes others (as a visitor). Tasks
compare a bucket's visitors with its members and emit only a spanning forest of the matches. This
preserves connectivity without materializing every pair in a cluster of near-duplicates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from spendloom.llm.batches import run_starts, rebatch_by_group
from spendloom.operators.components import connected_components
from spendloom.operators.joins import join_lookup
from spendloom.storage.scratch import materialize

TILE_ROWS = 1024
BATCH_BYTES = 8 * 2**20
_TILE_KEYS = ["bucket", "tile"]


def partition_into_tiles(rows: DataFrame) -> DataFrame:
    """Partition and sort rows with a ``bucket``, ``node`` and ``member`` flag for ``tile_batches``.

    A skewed bucket's members and visitors are each hashed into blocks of about ``TILE_ROWS`` rows,
    and each (member block, visitor block) pair forms a tile. Every visitor is therefore compared
    with every member exactly once, and no task has to hold an entire skewed bucket. Bucket sizes
    are estimated from a hash sample of the nodes, which affects the tiling but not the pairs.
    """
    stride = max(1, TILE_ROWS // 32)
    is_member = col("member")
    sampled = rows.filter(pmod(xxhash64(lit("sample"), "node"), stride) == 0)
    block_counts = [
        greatest(ceil(count_if(condition) * stride / TILE_ROWS), lit(1)).alias(name)
        for condition, name in (
            (is_member, "member_blocks"),
            (~is_member, "visitor_blocks"),
        )
    ]
    skewed = (
        sampled.groupBy("bucket")
        .agg(*block_counts)
        .filter("member_blocks * visitor_blocks > 1")
    )
    width, height = (
        coalesce(name, lit(1)) for name in ("member_blocks", "visitor_blocks")
    )
    block_id = pmod(xxhash64("node"), when(is_member, width).otherwise(height))
    column_tiles = sequence(block_id, block_id + (height - 1) * width, width)
    row_tiles = sequence(block_id * width, (block_id + 1) * width - 1)
    tiled = join_lookup(rows, skewed, ["bucket"], "left").select(
        *rows.columns,
        explode(when(is_member, column_tiles).otherwise(row_tiles)).alias("tile"),
    )
    return tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, desc("member")
    )


def tile_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles, with each tile's start, first-visitor and end offsets."""
    for batch in rebatch_by_group(batches, _TILE_KEYS, BATCH_BYTES):
        starts = run_starts(*[batch[key].to_numpy() for key in _TILE_KEYS])
        is_member = batch["member"].to_numpy(zero_copy_only=False)
        visitor_starts = starts + np.add.reduceat(is_member, starts, dtype=np.int64)
        yield batch, starts, visitor_starts, np.append(starts[1:], len(batch))


class UnionFind:
    """Union-find over the nodes of a batch's rows."""

    def __init__(self, nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self.nodes))

    def link(self, rows: np.ndarray, other_rows: np.ndarray) -> None:
        """Union the nodes of two equal-length arrays of row indices, pairwise."""
        a = self._root[self.node_of_row[rows]]
        b = self._root[self.node_of_row[other_rows]]
        while (disjoint := a != b).any():
            a, b = a[disjoint], b[disjoint]
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            a, b = self._root[a], self._root[b]

    def roots(self) -> np.ndarray:
        """For each of ``nodes``, return the smallest node in its connected component."""
        return self.nodes[self._root]


def with_components(rows: DataFrame, id_column: str, links: DataFrame) -> DataFrame:
    """Group rows that share a ``node`` or whose nodes are connected by ``links``.

    Adds ``component`` (a representative node), ``component_size`` (the row count) and
    ``component_id`` (the minimum id). A row with a null node forms a singleton component.
    """
    labelled = join_lookup(rows, connected_components(links), ["node"], "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    stats = labelled.groupBy("component").agg(
        F.min(id_column).alias("component_id"), count("*").alias("component_size")
    )
    stats = stats.filter("component_size > 1")
    joined = join_lookup(
        labelled, stats, ["component"], "left", rows_per_key="component_size"
    )
    return joined.withColumns(
        {
            "component_id": coalesce("component_id", id_column),
            "component_size": coalesce("component_size", lit(1)),
        }
    )
