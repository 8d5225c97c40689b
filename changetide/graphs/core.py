"""The 2-core of a graph: the subgraph left after repeatedly removing nodes with fewer than two neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, struct, when

from changetide.graphs.components import connected_components
from changetide.graphs.nodes import symmetrize_edges
from changetide.operators.joins import null_safe_join
from changetide.storage.scratch import IterationCheckpointer, materialize

PEELS_PER_JOB = 6
JOBS_BEFORE_CHAIN_PRUNING = 4


def two_core(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree)`` within the 2-core of distinct undirected edges ``(a, b)`` with integer node ids.

    Leaf peeling does not need the edge table: each node tracks its degree and the XOR of its neighbour
    ids, which equals the remaining neighbour's id at degree one. Peeling shortens a chain by only one
    node per iteration, so if it does not converge quickly, entire dangling chains are pruned at once.
    """
    node_checkpointer = IterationCheckpointer("core-nodes")
    edge_checkpointer = IterationCheckpointer("core-edges")
    while True:
        nodes = symmetrize_edges(edges).groupBy("node")
        nodes = nodes.agg(
            count("*").alias("degree"), bit_xor("neighbour").alias("neighbours")
        )
        for _ in range(JOBS_BEFORE_CHAIN_PRUNING):
            for _ in range(PEELS_PER_JOB):
                nodes = _peel_leaves(nodes)
            nodes = node_checkpointer.advance(nodes)
            if nodes.filter(col("degree") == 1).isEmpty():
                return nodes.drop("neighbours")
        edges = edge_checkpointer.advance(_prune_dangling_chains(edges, nodes))


def _peel_leaves(nodes: DataFrame) -> DataFrame:
    """Remove each leaf by replacing it with a delta row that updates its neighbour's degree and XOR."""
    leaf_delta = struct(
        col("neighbours").alias("node"),
        (-col("degree")).alias("degree"),
        col("node").alias("neighbours"),
    )
    row = when(col("degree") == 1, leaf_delta).otherwise(
        struct("node", "degree", "neighbours")
    )
    return (
        nodes.groupBy(row.node.alias("node"))
        .agg(
            F.sum(row.degree).alias("degree"),
            bit_xor(row.neighbours).alias("neighbours"),
        )
        .filter(col("degree") > 0)
    )


def _prune_dangling_chains(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges among ``nodes``, excluding chains of degree-two nodes that end in a leaf."""
    chains = connected_components(
        materialize(
            _induced_subgraph(edges, nodes.filter(col("degree") <= 2)), "chains"
        )
    )
    dangling_chains = chains.join(nodes.filter(col("degree") == 1), "node").select(
        "component"
    )
    pruned_nodes = null_safe_join(chains, dangling_chains, ["component"], "left_semi")
    return _induced_subgraph(edges, nodes.join(pruned_nodes, "node", "left_anti"))


def _induced_subgraph(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = null_safe_join(
            edges, nodes.select(col("node").alias(endpoint)), [endpoint], "left_semi"
        )
    return edges
