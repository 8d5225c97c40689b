"""Bipartite community detection by modularity optimization (Barber and Clark, 2009; Liu and Murata, 2010).

Edge counts are scored against the count expected by chance given the endpoint degrees. Plain label
propagation lacks that correction, so one hub can collapse the graph into a single community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, lit, struct

from changetide.operators.joins import null_safe_join
from changetide.operators.ranking import first_per_key
from changetide.storage.scratch import IterationCheckpointer, materialize


def find_communities(edges: DataFrame) -> DataFrame:
    """Return ``(member, community)`` for materialized, distinct edges ``(member, item, member_degree, item_degree)``.

    Members start in singleton communities. Each item, then each member, is assigned to the community with
    the highest modularity gain. Communities are then merged until no pairwise merge increases modularity.
    """
    num_edges = max(edges.count(), 1)
    singletons = edges.select(
        "member", "member_degree", col("member").alias("community")
    ).distinct()
    items = materialize(
        _assign_communities(edges, "item", singletons, "member", num_edges),
        "item-communities",
    )
    members = materialize(
        _assign_communities(edges, "member", items, "item", num_edges),
        "member-communities",
    )

    members = members.select("member", "community")
    community_edges = edges.select("member", "item", lit(1).alias("links"))
    community_edges = _remap_column(
        _remap_column(community_edges, "member", members),
        "item",
        items.select("item", "community"),
    )
    checkpointer = IterationCheckpointer("community-links")
    while True:
        community_edges = checkpointer.advance(
            community_edges.groupBy("member", "item").agg(F.sum("links").alias("links"))
        )
        merges = materialize(
            _find_best_merges(community_edges, num_edges).drop("gain"),
            "community-merges",
        )
        if merges.isEmpty():
            return members
        members = _remap_column(members, "community", merges)
        community_edges = _remap_column(
            _remap_column(community_edges, "member", merges), "item", merges
        )


def _assign_communities(
    edges: DataFrame,
    side: str,
    other_assignments: DataFrame,
    other_side: str,
    num_edges: int,
) -> DataFrame:
    """Assign each node of ``side`` to the adjacent community in ``other_assignments`` with the highest modularity gain."""
    degree_col = f"{side}_degree"
    volumes = other_assignments.groupBy("community").agg(
        F.sum(f"{other_side}_degree").alias("volume")
    )
    candidates = null_safe_join(
        edges, other_assignments.select(other_side, "community"), [other_side]
    ).groupBy(side, degree_col, "community")
    candidates = null_safe_join(candidates.count(), volumes, ["community"])
    gain = col("count") - col(degree_col) * (col("volume") / num_edges)
    return first_per_key(candidates, [side], [gain.desc(), "community"]).select(
        side, degree_col, "community"
    )


def _find_best_merges(community_edges: DataFrame, num_edges: int) -> DataFrame:
    """Return ``(community, partner, gain)``: the best larger merge target for each community that is not itself a target."""
    zero = lit(0)
    symmetric_edges = community_edges.select("member", "item", "links", zero).union(
        community_edges.select("item", "member", zero, "links")
    )
    symmetric_edges = symmetric_edges.toDF(
        "community", "partner", "from_members", "from_items"
    )
    volumes = symmetric_edges.groupBy("community").agg(
        struct(
            F.sum("from_members").alias("members"), F.sum("from_items").alias("items")
        )
    )
    pairs = symmetric_edges.groupBy("community", "partner").agg(
        (F.sum("from_members") + F.sum("from_items")).alias("links")
    )
    pairs = null_safe_join(pairs, volumes.toDF("community", "own"), ["community"])
    pairs = null_safe_join(pairs, volumes.toDF("partner", "other"), ["partner"])
    volume = col("own")
    partner_volume = col("other")
    gain = (
        col("links")
        - volume.members * (partner_volume["items"] / num_edges)
        - partner_volume.members * (volume["items"] / num_edges)
    )
    partner_is_larger = array(partner_volume.members, "partner") > array(
        volume.members, "community"
    )
    candidates = pairs.filter(partner_is_larger & (gain > 0)).select(
        "community", "partner", gain.alias("gain")
    )
    best_merges = first_per_key(candidates, ["community"], [desc("gain"), "partner"])
    return best_merges.join(
        best_merges.select(col("partner").alias("community")).distinct(),
        "community",
        "left_anti",
    )


def _remap_column(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in ``column`` using a two-column ``mapping``, leaving unmapped values unchanged."""
    joined = null_safe_join(df, mapping.toDF(column, "_to"), [column], "left")
    return joined.withColumn(column, coalesce("_to", column)).drop("_to")
