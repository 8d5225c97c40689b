"""Page transition and category graph analytics. Each report takes a DataFrame of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from changetide.functions.clock import MINUTE
from changetide.functions.columns import to_decimal
from changetide.graphs.pagerank import pagerank
from changetide.graphs.paths import shortest_paths
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_by_type,
    filter_saves,
    filter_valid_timestamps,
)
from changetide.operators.joins import null_safe_join
from changetide.operators.sequences import with_distinct_sequence_columns, lag_struct
from changetide.schema import PAGE_KEY
from changetide.storage.scratch import materialize

# Matches the full comment of a categorize event: the member's title followed by the action.
MEMBERSHIP_COMMENT = r"(?s)\A\[\[(.+)\]\] (?:put in|taken out)\z"


def page_attention_rank(
    events: DataFrame, max_gap_seconds: int = 30 * MINUTE, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over the page-to-page transitions of human editors."""
    transitions = materialize(_count_page_transitions(events, max_gap_seconds), "moves")
    return pagerank(transitions, iterations).select(
        "name.*", col("weight_in").alias("moves_in"), "score"
    )


def category_memberships(events: DataFrame) -> DataFrame:
    """Return the ``(category, member)`` pairs whose latest action is 'put in'. Ties resolve to 'taken out'."""
    member = regexp_extract("comment", MEMBERSHIP_COMMENT, 1)
    is_addition = col("comment").endswith("put in")
    last_added_at, last_removed_at = (
        F.max(when(condition, col("timestamp")))
        for condition in (is_addition, ~is_addition)
    )
    return (
        filter_valid_timestamps(
            filter_not_null(filter_by_type(events, "categorize"), *PAGE_KEY, "comment")
        )
        .groupBy(*PAGE_KEY, member.alias("member"))
        .agg((last_added_at > coalesce(last_removed_at, lit(-1))).alias("is_member"))
        .filter(
            col("is_member") & (col("member") != "") & (col("member") != col("title"))
        )
        .select(
            struct(*PAGE_KEY).alias("category"),
            struct("server_name", col("member").alias("title")).alias("member"),
        )
    )


def category_reach(events: DataFrame) -> DataFrame:
    """Compute each category's direct and transitive member counts, its depth, and whether it is in a cycle.

    Only edges between categories are traversed. Leaf pages are joined afterwards, with pages
    that have the same set of categories aggregated into one weighted group.
    """
    memberships = materialize(category_memberships(events), "memberships")
    member_counts = memberships.groupBy("category").agg(
        count("*").alias("direct_members")
    )
    categories = member_counts.select("category")
    subcategory_edges = null_safe_join(
        memberships, categories.toDF("member"), ["member"], "left_semi"
    )
    leaf_edges = null_safe_join(
        memberships, categories.toDF("member"), ["member"], "left_anti"
    )

    paths = shortest_paths(subcategory_edges.toDF("source", "target"))
    paths_with_self = paths.union(categories.select("category", "category", lit(0)))
    reachable_leaves = (
        null_safe_join(
            paths_with_self,
            _group_by_category_set(leaf_edges).withColumnRenamed("category", "target"),
            ["target"],
        )
        .groupBy("source", "bundle", "titles")
        .agg((F.min("steps") + 1).alias("steps"))
        .select("source", "steps", "titles", lit(False).alias("is_itself"))
    )
    is_not_self = ~col("is_itself")
    descendant_stats = (
        paths.withColumns(
            {"titles": lit(1), "is_itself": col("source") == col("target")}
        )
        .drop("target")
        .unionByName(reachable_leaves)
        .groupBy(col("source").alias("category"))
        .agg(
            F.sum(when(is_not_self, col("titles"))).alias("all_members"),
            F.max(when(is_not_self, col("steps"))).alias("depth"),
            bool_or("is_itself").alias("in_loop"),
        )
    )
    return member_counts.join(descendant_stats, "category").select(
        "category.server_name",
        col("category.title").alias("category"),
        "direct_members",
        *descendant_stats.columns[1:],
    )


def _group_by_category_set(leaf_edges: DataFrame) -> DataFrame:
    """Group pages by their set of categories and return ``(category, bundle, titles)`` rows.

    Each set is fingerprinted by two sums of 64-bit hashes, so a page's categories never need to fit in one row.
    """
    checksums = (F.sum(to_decimal(xxhash64(lit(seed), "category"))) for seed in (0, 1))
    fingerprints = leaf_edges.groupBy("member").agg(struct(*checksums).alias("bundle"))
    return (
        null_safe_join(leaf_edges, fingerprints, ["member"])
        .groupBy("category", "bundle")
        .agg(count("*").alias("titles"))
    )


def _count_page_transitions(events: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Count editors' direct transitions between pages, returned as ``(origin, goal, weight)`` edges."""
    order_columns = ["timestamp", *PAGE_KEY]
    human_saves = filter_valid_timestamps(
        filter_not_null(humans(filter_saves(events)), "user", *PAGE_KEY)
    ).select("user", *order_columns)
    source_page = struct("before.server_name", "before.title")
    target_page = struct(*PAGE_KEY)
    return (
        with_distinct_sequence_columns(
            human_saves, ["user"], order_columns, {"before": lag_struct(*order_columns)}
        )
        .filter(
            (source_page != target_page)
            & (col("timestamp") - col("before.timestamp") <= max_gap_seconds)
        )
        .groupBy(source_page.alias("origin"), target_page.alias("goal"))
        .agg(count("*").alias("weight"))
    )
