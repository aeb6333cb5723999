"""Connected components by randomized contraction.

Each iteration maps every node to the member of its neighbourhood with the smallest hash and drops
the resulting self-loops. The graph shrinks by a constant fraction per iteration regardless of its
topology, so even a long chain needs only O(log n) iterations. See Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from spendloom.operators.joins import (
    join_lookup,
    join_sized_lookup,
    checkpoint_with_size,
)
from spendloom.storage.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` and its ``component``, given integer edges (``a``, ``b``).

    A component's ID is the ID of an arbitrary node in that component.
    """
    mappings = []
    while True:
        edges = checkpoint(_normalize_edges(edges))
        if edges.isEmpty():
            break
        mapping, size = checkpoint_with_size(
            _choose_contraction_targets(edges, seed=len(mappings))
        )
        for endpoint in ("a", "b"):
            remapped = join_sized_lookup(
                edges, mapping.toDF(endpoint, "target"), size, [endpoint]
            )
            edges = remapped.drop(endpoint).withColumnRenamed("target", endpoint)
        mappings.append(mapping)

    components = (mappings.pop() if mappings else edges).toDF("node", "component")
    for mapping in reversed(mappings):
        joined = join_lookup(
            mapping, components.toDF("target", "component"), ["target"], "left"
        )
        components = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(least("a", "b"), greatest("a", "b"))
    return ordered.toDF("a", "b").distinct()


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: str):
        return xxhash64(lit(seed), node)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_node.alias("target")
    )
    return endpoints.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )
