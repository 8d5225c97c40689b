"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from changetide.graphs.nodes import symmetrize_edges
from changetide.operators.joins import null_safe_join
from changetide.storage.scratch import IterationCheckpointer, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for materialized, undirected edges ``(a, b)``.

    Each component is labelled with one of its nodes. Every iteration merges each node into the
    lowest-hashing node among itself and its neighbours. The graph shrinks by a constant factor
    each time, so even a long chain converges in a few iterations.
    """
    checkpointer = IterationCheckpointer("contracted-edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_select_min_neighbours(edges, seed=len(mappings)), "merges")
        )
        edges = checkpointer.advance(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = null_safe_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def _select_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each node's representative. On even seeds a leaf always picks its neighbour, contracting a star in one step."""
    node_hash = xxhash64("node", lit(seed))
    neighbour_hash = xxhash64("neighbour", lit(seed))
    maps_to_self = (node_hash < F.min(neighbour_hash)) & (
        count("*") > (0 if seed % 2 else 1)
    )
    representative = when(maps_to_self, col("node")).otherwise(
        min_by("neighbour", neighbour_hash)
    )
    return (
        symmetrize_edges(edges).groupBy("node").agg(representative.alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = null_safe_join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    cross_edges = edges.filter(col("new_a") != col("new_b"))
    return cross_edges.select(
        least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
    ).distinct()
