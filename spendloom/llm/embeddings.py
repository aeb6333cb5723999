"""Find near-duplicate embeddings with an inverted multi-index.

Each distinct vector is assigned to its nearest cell and probes as many neighbouring cells as the
target recall requires. Candidates are verified by cosine similarity in double precision. Tasks
emit link counts and a spanning forest, never the full set of pairs.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from spendloom.llm.batches import flat_lists, lengths_to_offsets
from spendloom.llm.corpus import hash_sample
from spendloom.llm.multi_index import MultiIndex
from spendloom.llm.neighbours import (
    UnionFind,
    partition_into_tiles,
    tile_batches,
    with_components,
)
from spendloom.operators.frames import (
    collect_bounded,
    create_small_dataframe,
    union_by_name,
)
from spendloom.operators.joins import join_lookup
from spendloom.storage.scratch import materialize

log = logging.getLogger(__name__)

BLOCK_ROWS = 1024
MARGIN_STEP = 0.001
_LINK_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class VectorSearchConfig:
    """Configuration for the approximate similarity search.

    The codebooks are fitted on a hash sample of at most ``sample_values`` vector components in
    total, and sized for about ``cell_rows`` vectors per cell. ``recall_queries`` of the sampled
    vectors are compared with all others by brute force to calibrate the probe margin.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.995
    cell_rows: int = 64
    sample_values: int = 2**21
    recall_queries: int = 512
    seed: int = 0


def embedding_components(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Group rows of ``vec_id`` and ``embedding`` into connected components by cosine similarity.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the component's minimum id) and ``kept`` (whether the row has that id).

    Links are verified against ``min_cosine``, so there are no false positives. Identical vectors,
    including duplicate rows, are always linked. Vectors that are null, empty or zero, or contain
    a null or non-finite value, are never linked, nor are vectors of different dimensions. A row
    with a null id is kept only if its component has no non-null id.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    keys = {f"key{n}": when(is_valid, xxhash64(lit(n), vector)) for n in range(2)}
    keyed = embeddings.select("vec_id", vector).withColumns(keys)
    distinct = keyed.groupBy(*keys, vector).agg(F.count("*").alias("copies")).dropna()
    nodes = materialize(distinct.withColumn("node", monotonically_increasing_id()))

    dim_counts = collect_bounded(
        nodes.groupBy(size(vector)).count().filter("count > 1"), "lengths"
    )
    link_dfs = [
        _link_similar_vectors(nodes.filter(size(vector) == dim), dim, count, config)
        for dim, count in dim_counts
    ]
    links = materialize(
        union_by_name(
            link_dfs or [create_small_dataframe(nodes.sparkSession, [], _LINK_SCHEMA)]
        )
    )
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = (
        nodes.drop("embedding")
        .join(degrees, "node", "left")
        .filter("links > 0 OR copies > 1")
    )
    rows = join_lookup(keyed.drop("embedding"), linked_nodes, list(keys), "left")
    components = with_components(
        rows, "vec_id", links.selectExpr("node AS a", "root AS b")
    )
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    is_canonical = col("vec_id").eqNullSafe(col("component_id"))
    return components.select(
        "vec_id", n_links.alias("n_links"), "component_id", is_canonical.alias("kept")
    )


def _link_similar_vectors(
    nodes: DataFrame, dim: int, n_vectors: int, config: VectorSearchConfig
) -> DataFrame:
    """Find similarity links among ``n_vectors`` distinct vectors of dimension ``dim``."""
    sample_df = hash_sample(nodes, col("key0"), max(2, config.sample_values // dim))
    sample = _unit_vectors(
        sample_df.select("embedding").toArrow()["embedding"].combine_chunks()
    )
    n_codewords = math.ceil(math.sqrt(n_vectors / config.cell_rows))
    index = MultiIndex.fit(sample, n_codewords, np.random.default_rng(config.seed))
    margin = _calibrate_margin(nodes.select("embedding"), index, sample, config)

    @arrow_udf("array<long>")
    def nearest_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in _iter_normalized_blocks(batches):
            cells, counts = index.traverse(vectors, margin)
            yield pa.ListArray.from_arrays(
                lengths_to_offsets(counts).astype(np.int32), cells
            )

    routed = nodes.select(
        "node", "copies", "embedding", nearest_cells("embedding").alias("cells")
    )
    primary_cell = F.slice("cells", 1, 1)
    assignments = materialize(routed).select(
        "*", posexplode(concat(primary_cell, "cells"))
    )
    is_member = col("pos") == 0
    assignments = assignments.select(
        col("col").alias("bucket"),
        "node",
        "copies",
        "embedding",
        is_member.alias("member"),
        when(is_member, col("cells")).otherwise(primary_cell).alias("cells"),
    )
    return partition_into_tiles(assignments).mapInArrow(
        partial(_verify_candidates, config.min_cosine), _LINK_SCHEMA
    )


def _calibrate_margin(
    vectors: DataFrame,
    index: MultiIndex,
    sample: np.ndarray,
    config: VectorSearchConfig,
):
    """Return the smallest margin that meets the target recall on observed and synthetic pairs.

    Real links may be too rare to appear in the sample, so each sampled vector is also rotated
    towards another to form a synthetic pair exactly at the similarity threshold.
    """
    queries = sample[: config.recall_queries]

    def count_pairs_by_step(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_normalized_blocks(batch["embedding"] for batch in batches):
            cosines = queries @ block.T
            pairs = np.nonzero((cosines >= config.min_cosine) & (cosines < 1 - 1e-12))
            steps = np.ceil(index.margins(queries, block, pairs) / MARGIN_STEP).astype(
                np.int64
            )
            yield pa.record_batch(
                list(np.unique(steps, return_counts=True)), ["step", "pairs"]
            )

    histogram = (
        vectors.mapInArrow(count_pairs_by_step, "step long, pairs long")
        .groupBy("step")
        .sum("pairs")
    )
    steps, counts = np.array([(0, 0), *sorted(histogram.collect())]).T
    observed_margin = (
        steps[np.searchsorted(counts.cumsum(), config.target_recall * counts.sum())]
        * MARGIN_STEP
    )

    others = np.roll(sample, 1, axis=0)
    orthogonal = others - sample * (others * sample).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    rotated = (
        config.min_cosine * sample + math.sqrt(1 - config.min_cosine**2) * orthogonal
    )
    blocks = [
        slice(start, start + BLOCK_ROWS) for start in range(0, len(sample), BLOCK_ROWS)
    ]
    synthetic_margins = [
        index.margins(
            sample[block], rotated[block], np.diag_indices(len(sample[block]))
        )
        for block in blocks
    ]
    margin = float(
        max(
            observed_margin,
            np.quantile(np.concatenate(synthetic_margins), config.target_recall),
        )
    )
    n_recalled = counts[steps * MARGIN_STEP <= margin].sum()
    log.info(
        "margin %.3f finds %d of %d links known by brute force",
        margin,
        n_recalled,
        counts.sum(),
    )
    return margin


def _verify_candidates(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs and yield each linked node's link count and union-find root.

    Each link is counted once, even when both vectors probe each other's cell.
    """
    for batch, starts, splits, ends in tile_batches(batches):
        nodes = batch["node"].to_numpy()
        copies = batch["copies"].to_numpy()
        vectors, (cells, offsets) = _unit_vectors(batch["embedding"]), flat_lists(
            batch["cells"]
        )
        unique_cells, cells = np.unique(cells, return_inverse=True)
        primary_cells = cells[offsets[:-1]]
        probe_keys = (
            np.repeat(np.arange(len(batch)), np.diff(offsets)) * len(unique_cells)
            + cells
        )
        forest = UnionFind(nodes)
        link_counts = np.zeros(len(batch), np.int64)
        for start, split, end in zip(starts, splits, ends):
            cosines = vectors[start:split] @ vectors[split:end].T
            member, query = np.nonzero(cosines >= min_cosine)
            member, query = member + start, query + split
            member_probes = probe_keys[offsets[start] : offsets[split]]
            is_mutual = np.isin(
                member * len(unique_cells) + primary_cells[query], member_probes
            )
            should_count = ~is_mutual | (nodes[query] < nodes[member])
            member = member[should_count]
            query = query[should_count]
            np.add.at(link_counts, member, copies[query])
            np.add.at(link_counts, query, copies[member])
            forest.link(member, query)
        link_counts = np.bincount(forest.node_of_row, link_counts).astype(np.int64)
        result = pa.record_batch(
            {"node": forest.nodes, "links": link_counts, "root": forest.roots()}
        )
        yield result.filter(link_counts > 0)


def _iter_normalized_blocks(batches: Iterator[pa.Array]) -> Iterator[np.ndarray]:
    for vectors in batches:
        for start in range(0, len(vectors), BLOCK_ROWS):
            yield _unit_vectors(vectors.slice(start, BLOCK_ROWS))


def _unit_vectors(embeddings: pa.Array) -> np.ndarray:
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
