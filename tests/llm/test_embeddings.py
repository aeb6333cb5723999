"""Test that multi-index search has high recall and no false positives against brute force."""

import math

import numpy as np
import pytest

from spendloom.llm import neighbours
from spendloom.llm.embeddings import VectorSearchConfig, embedding_components
from spendloom.llm.multi_index import MultiIndex
from spendloom.operators.frames import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import min_component_ids

SCHEMA = "vec_id long, embedding array<float>, node string, copies string, key0 string"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_search(
    spark, vectors: np.ndarray, config: VectorSearchConfig
) -> tuple[list, np.ndarray]:
    """Return the search results sorted by ID and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(np.float64)
    df = create_small_dataframe(spark, list(enumerate(vectors.tolist())), SCHEMA)
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    return sorted(embedding_components(df, config).collect()), adjacency


@pytest.mark.parametrize("margin", [0.0, 0.2, 99.0])
def test_traversal_visits_cells_in_distance_order(margin):
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 6, rng)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    cells, counts = index.traverse(vectors, margin)
    for vector, visited in zip(vectors, np.split(cells, counts.cumsum())):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        num_within_margin = (distances <= distances.min() + margin).sum()
        assert visited.tolist() == distances.argsort()[:num_within_margin].tolist()


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [originals, originals + 0.32 * l2_normalize(rng.normal(size=(2000, 64)))]
    )
    result, adjacency = run_search(spark, vectors, VectorSearchConfig(cell_rows=8))
    link_counts = np.array([row.n_links for row in result])
    assert (
        1000 < adjacency.sum() < 4000 and (link_counts <= adjacency.sum(axis=1)).all()
    )
    assert link_counts.sum() >= 0.98 * adjacency.sum()


def test_dense_cluster_links_are_counted_once_across_cells_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 32)
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [rng.normal(size=(200, 3)), 1 + 0.1 * rng.normal(size=(200, 3))]
    )
    vectors = np.vstack([vectors, vectors[[0, 0, 0, 399]]])
    result, adjacency = run_search(
        spark, vectors, VectorSearchConfig(target_recall=1.0, cell_rows=16)
    )
    ids = list(range(len(vectors)))
    component_ids = min_component_ids(ids, np.argwhere(adjacency).tolist())
    assert result == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i) for i in ids
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 10))
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3e38, 0.0]), (None, [1e-44, 0.0])]
    rows += [(3, [1.0, 0.0, 0.0]), (4, [-1.0, 0.0]), (5, [2.0]), (6, [3.0])]
    expected = [(i, 0, i, True) for i in (3, 4, *range(10, 22))]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    expected += [(5, 1, 5, True), (6, 1, 5, False)]
    assert_same_rows(
        embedding_components(create_small_dataframe(spark, rows, SCHEMA)), expected
    )
