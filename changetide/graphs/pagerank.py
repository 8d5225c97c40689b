"""PageRank over weighted edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from changetide.functions.columns import int_div
from changetide.graphs.nodes import numbered
from changetide.operators.joins import null_safe_join
from changetide.storage.scratch import IterationCheckpointer, cached, materialize

# To avoid skew, a hub's outgoing edges are salted into buckets ("lanes") of roughly this total weight.
WEIGHT_PER_LANE = 10_000
MAX_LANES = 4096


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(name, weight_in, score)`` for each node of materialized, distinct edges ``(origin, goal, weight)``.

    Weights are counts. The edges are partitioned once, so each iteration shuffles only scores.
    Only the contributions received along edges are checkpointed: scores sum to one, so the
    remainder is the mass distributed uniformly by teleportation and dangling nodes.
    """
    nodes = _build_nodes(edges)
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.select("name", "weight_in", lit(0.0).alias("score"))

    transitions = (
        materialize(_build_transitions(edges, nodes), "routes")
        .repartition("lane")
        .sortWithinPartitions("lane")
    )
    checkpointer = IterationCheckpointer("inflows")
    inflows = nodes.select("node", "lanes", lit(0.0).alias("inflow")).limit(0)
    base_score = 1 / num_nodes
    with cached(transitions):
        for _ in range(iterations):
            salted_keys = sequence(
                _salted_node_key(0), _salted_node_key(col("lanes") - 1)
            )
            # Keep the changing base_score literal outside the sums so every iteration reuses the join's generated code.
            contributions = (
                F.sum(col("share") * zeroifnull("inflow")) + F.sum("share") * base_score
            )
            inflows = checkpointer.advance(
                transitions.join(
                    inflows.select(explode(salted_keys).alias("lane"), "inflow"),
                    "lane",
                    "left",
                )
                .groupBy(
                    col("target").alias("node"), col("target_lanes").alias("lanes")
                )
                .agg((damping * contributions).alias("inflow"))
            )
            base_score = (1 - inflows.agg(F.sum("inflow")).first()[0]) / num_nodes
    score = zeroifnull("inflow") + base_score
    return nodes.join(inflows, "node", "left").select(
        "name", "weight_in", score.alias("score")
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    zero = lit(0)
    endpoints = edges.select("origin", "weight", zero).union(
        edges.select("goal", zero, "weight")
    )
    return numbered(
        endpoints.toDF("name", "weight_out", "weight_in")
        .groupBy("name")
        .agg(
            F.sum("weight_out").alias("weight_out"),
            F.sum("weight_in").alias("weight_in"),
        )
        .withColumn(
            "lanes", least(int_div("weight_out", WEIGHT_PER_LANE) + 1, lit(MAX_LANES))
        )
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transition probability (``share``) to each ``target``, keyed by salted source node (``lane``)."""
    sources = nodes.select(col("name").alias("origin"), "node", "lanes", "weight_out")
    targets = nodes.select("name", "node", "lanes").toDF(
        "goal", "target", "target_lanes"
    )
    salted_key = _salted_node_key(pmod(xxhash64("target"), "lanes"))
    probability = col("weight") / col("weight_out")
    joined = null_safe_join(
        null_safe_join(edges, sources, ["origin"]), targets, ["goal"]
    )
    return joined.select(
        salted_key.alias("lane"), "target", "target_lanes", probability.alias("share")
    )


def _salted_node_key(salt: Column | int) -> Column:
    """Combine the ``node`` id and a salt into a single integer join key."""
    return col("node") * MAX_LANES + salt
