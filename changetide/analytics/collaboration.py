"""Analytics on the bipartite graph of human editors and pages. Each report takes a DataFrame of decoded events."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    countDistinct,
    greatest,
    least,
    zeroifnull,
)

from changetide.graphs.communities import find_communities
from changetide.graphs.components import connected_components
from changetide.graphs.core import two_core
from changetide.graphs.nodes import numbered
from changetide.graphs.similarity import jaccard_self_join
from changetide.operators.events import filter_not_null, humans, filter_saves
from changetide.operators.joins import null_safe_join
from changetide.schema import PAGE_KEY
from changetide.storage.scratch import materialize


class EditorGraph(NamedTuple):
    """Bipartite editor-page graph.

    ``editors`` holds ``(user, member_degree, member)`` rows; ``links`` holds the edges from
    an editor (``member``) to a page (``item``).
    """

    editors: DataFrame
    links: DataFrame


def build_editor_graph(events: DataFrame) -> EditorGraph:
    """Build the graph of distinct editor-page edges, with integer ids and degrees for both endpoints.

    Most pages have a single editor. They count toward that editor's degree but get no id or edge.
    """
    editor_pages = materialize(
        filter_not_null(humans(filter_saves(events)), "user", *PAGE_KEY)
        .select("user", *PAGE_KEY)
        .distinct(),
        "editor-pages",
    )
    editors = numbered(editor_pages.groupBy("user").count(), "user").toDF(
        "user", "member_degree", "member"
    )
    pages = numbered(
        editor_pages.groupBy(*PAGE_KEY).count().filter(col("count") > 1), *PAGE_KEY
    ).toDF(*PAGE_KEY, "item_degree", "item")
    edges = null_safe_join(
        null_safe_join(editor_pages, pages, PAGE_KEY), editors, ["user"]
    ).drop("user", *PAGE_KEY)
    return EditorGraph(editors, materialize(edges, "links"))


def coediting_components(events: DataFrame) -> DataFrame:
    """Find the connected components of editors linked by shared pages.

    Each page connects its editors to one anchor editor instead of pairwise, so its edge count is
    linear in its number of editors. Each component is labeled with its minimum user name.
    """
    editors, edges = build_editor_graph(events)
    anchors = edges.groupBy("item").agg(F.min("member").alias("anchor"))
    anchor_edges = null_safe_join(edges, anchors, ["item"]).filter(
        col("member") != col("anchor")
    )
    anchor_edges = materialize(anchor_edges.groupBy("member", "anchor").count(), "ties")
    components = connected_components(
        anchor_edges.select(col("member").alias("a"), col("anchor").alias("b"))
    )
    # Attribute each page only to its anchor to avoid double counting.
    non_anchor_page_counts = anchor_edges.groupBy("member").agg(
        F.sum("count").alias("tied_pages")
    )
    members = _with_group(
        editors.join(non_anchor_page_counts, "member", "left"), components
    )
    component_stats = members.groupBy("group").agg(
        F.min("user").alias("component"),
        count("*").alias("component_users"),
        F.sum(col("member_degree") - zeroifnull("tied_pages")).alias("component_pages"),
    )
    return null_safe_join(
        members.select("user", "group"), component_stats, ["group"]
    ).drop("group")


def coediting_core(events: DataFrame) -> DataFrame:
    """Return the editors in the 2-core, found by iteratively pruning single-page editors and single-editor pages."""
    editors, edges = build_editor_graph(events)
    # Map page ids to negative numbers to avoid collisions with editor ids.
    core = two_core(
        edges.select(col("member").alias("a"), bitwise_not("item").alias("b"))
    )
    return editors.join(core.toDF("member", "core_pages"), "member").select(
        "user", "core_pages", col("member_degree").alias("all_pages")
    )


def editing_communities(events: DataFrame) -> DataFrame:
    """Detect communities of editors who work on the same pages, each labeled with its minimum user name.

    Communities never span connected components, so this subdivides the giant component. An editor
    with no shared pages forms a singleton community.
    """
    editors, edges = build_editor_graph(events)
    shared_degrees = edges.groupBy("member").agg(count("*").alias("member_degree"))
    edges = materialize(
        null_safe_join(edges.drop("member_degree"), shared_degrees, ["member"]),
        "shared-links",
    )
    members = _with_group(editors, find_communities(edges))
    duplicate_page_counts = (
        null_safe_join(edges, members.select("member", "group"), ["member"])
        .groupBy("group")
        .agg((count("*") - countDistinct("item")).alias("repeats"))
    )
    community_stats = (
        members.groupBy("group")
        .agg(
            F.min("user").alias("community"),
            count("*").alias("community_users"),
            F.sum("member_degree").alias("pairs"),
        )
        .join(duplicate_page_counts, "group", "left")
        .withColumn("community_pages", col("pairs") - zeroifnull("repeats"))
    )
    return null_safe_join(
        members.select("user", "group"), community_stats, ["group"]
    ).drop("group", "pairs", "repeats")


def similar_editors(events: DataFrame, min_pages: int = 3) -> DataFrame:
    """Find possible sockpuppets: account pairs whose page sets have a Jaccard similarity of at least 0.5."""
    editors, edges = build_editor_graph(events)
    pairs = jaccard_self_join(edges.filter(col("member_degree") >= min_pages))
    for id_column in ("member", "other"):
        pairs = null_safe_join(
            pairs,
            editors.select("member", "user").toDF(id_column, f"{id_column}_name"),
            [id_column],
        )
    return pairs.select(
        least("member_name", "other_name").alias("user_a"),
        greatest("member_name", "other_name").alias("user_b"),
        col("shared").alias("shared_pages"),
        "jaccard",
    )


def _with_group(editors: DataFrame, assignments: DataFrame) -> DataFrame:
    """Add a ``group`` column from ``(member, group)`` assignments. Unassigned editors get a singleton group."""
    joined = editors.join(assignments.toDF("member", "group"), "member", "left")
    return materialize(
        joined.withColumn("group", coalesce("group", "member")), "editor-groups"
    )
