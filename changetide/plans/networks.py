"""Graph analyses of editors, pages and categories in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics import collaboration, navigation
from changetide.plans import sql
from changetide.sources.tables import Tables

_EDITOR_PAGES_SQL = f"""
    SELECT DISTINCT "user", server_name, title FROM wiki_changes
    WHERE {sql.IS_SAVE} AND {sql.IS_KNOWN_HUMAN} AND {sql.HAS_PAGE}
"""


def coediting_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of human editors linked by shared pages.

    Returns one row per editor with their ``component``, labeled by its minimum user name, and the
    component's user and page counts. Small components are isolated groups of editors.
    """
    return collaboration.coediting_components(Tables(spark, data_dir).archive())


def coediting_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2-core of the editor-page graph.

    In the core, every editor has at least two pages and every page has at least two editors.
    Returns one row per core editor with their ``core_pages`` and ``all_pages``.
    """
    return collaboration.coediting_core(Tables(spark, data_dir).archive())


def editing_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of editors who work on the same pages.

    Nearly all editors who share a page fall in one connected component; this splits it where edges
    are sparse. Returns one row per editor with their ``community``, labeled by its minimum user
    name, and the community's user and page counts.
    """
    return collaboration.editing_communities(Tables(spark, data_dir).archive())


def similar_editors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of human accounts with similar page sets, which may belong to the same person.

    Each account must have at least three pages, and the pair a Jaccard similarity of at least 0.5.
    There are no false negatives, and the reported metrics are exact.
    """
    return collaboration.similar_editors(Tables(spark, data_dir).archive())


SIMILAR_EDITORS_APPROX_SQL = f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY "user") AS pages FROM ({_EDITOR_PAGES_SQL}) QUALIFY pages >= 3)
    SELECT a."user" AS user_a, b."user" AS user_b, count(*) AS shared_pages,
           shared_pages / (a.pages + b.pages - shared_pages) AS jaccard
    FROM sized AS a JOIN sized AS b USING (server_name, title) WHERE a."user" < b."user"
    GROUP BY a."user", b."user", a.pages, b.pages HAVING jaccard >= 0.5
"""


def page_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by PageRank over editors' page-to-page transitions.

    A transition occurs when an editor saves a different page within 30 minutes. ``score`` is the
    PageRank after 20 iterations and sums to 1.
    """
    return navigation.page_attention_rank(Tables(spark, data_dir).archive())


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transitive closure of category membership.

    Membership is reconstructed from the comments of categorize events. Returns one row per category
    with its direct and total member counts, its maximum ``depth``, and ``in_loop``, which is true
    if the category is part of a cycle.
    """
    return navigation.category_reach(Tables(spark, data_dir).archive())


CATEGORY_REACH_SQL = rf"""
    WITH RECURSIVE members AS (
        SELECT server_name, title AS category,
               regexp_extract(comment, '(?s)^\[\[(.+)\]\] (put in|taken out)$', 1) AS member
        FROM wiki_changes
        WHERE type = 'categorize' AND {sql.HAS_PAGE} AND {sql.HAS_VALID_TIMESTAMP} AND member NOT IN ('', title)
        GROUP BY ALL HAVING ends_with(last(comment ORDER BY "timestamp", comment), 'put in')
    ), reached(server_name, category, member, steps) USING KEY (server_name, category, member) AS (
        SELECT *, 1 FROM members
        UNION ALL (
            SELECT DISTINCT path.server_name, path.category, step.member, path.steps + 1
            FROM reached AS path
            JOIN members AS step ON step.server_name = path.server_name AND step.category = path.member
            ANTI JOIN recurring.reached AS known
              ON (known.server_name, known.category, known.member) = (path.server_name, path.category, step.member)
        )
    )
    SELECT server_name, category, count(*) FILTER (steps = 1) AS direct_members,
           count(*) FILTER (member <> category) AS all_members, max(steps) FILTER (member <> category) AS depth,
           bool_or(member = category) AS in_loop
    FROM reached GROUP BY ALL
"""
