"""Batch queries on editor activity in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics import abuse, editors
from changetide.plans import sql
from changetide.sources.tables import Tables


def editor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's event counts, home server, sessions and time between events.

    The home server is the one where the user has the most events. A gap of more than 30 minutes starts
    a new session, and ``active_seconds`` is the sum of the gaps within sessions.
    """
    return editors.editor_profiles(Tables(spark, data_dir).archive())


EDITOR_PROFILES_SQL = f"""
    WITH kept AS (SELECT *, "timestamp" AS made FROM wiki_changes WHERE "user" IS NOT NULL AND {sql.HAS_VALID_TIMESTAMP}),
    volumes AS (
        SELECT "user", count(*) AS events, count(*) FILTER (bot) AS bot_events, count(DISTINCT server_name) AS servers,
               {sql.to_timestamp("min(made)")} AS first_seen, {sql.to_timestamp("max(made)")} AS last_seen
        FROM kept GROUP BY ALL
    ), homes AS (
        SELECT "user", first(server_name ORDER BY events DESC, server_name) AS home_server
        FROM (SELECT "user", server_name, count(*) AS events FROM kept WHERE server_name IS NOT NULL GROUP BY ALL)
        GROUP BY ALL
    ), paces AS (
        SELECT "user", 1 + count(*) FILTER (pause > 1800) AS sessions,
               sum(if(pause <= 1800, pause, 0))::BIGINT AS active_seconds,
               list_sort(list(pause) FILTER (pause IS NOT NULL)) AS pauses
        FROM (
            SELECT "user", made - lag(made) OVER (PARTITION BY "user" ORDER BY made) AS pause
            FROM (SELECT DISTINCT "user", made FROM kept)
        )
        GROUP BY "user"
    )
    SELECT "user", events, bot_events, servers, home_server, first_seen, last_seen, sessions, active_seconds,
           {sql.percentile("pauses", 50)} AS median_pause
    FROM volumes LEFT JOIN homes USING ("user") JOIN paces USING ("user")
"""


def fast_unflagged_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who edit at bot-like rates without the bot flag.

    The threshold is ten revisions in any 60-second window, across all servers. Returns one row per
    user, with their ``edits``, their ``peak_rate`` and the time they first reached it.
    """
    return editors.fast_unflagged_editors(Tables(spark, data_dir).archive())


FAST_UNFLAGGED_EDITORS_SQL = f"""
    SELECT "user", count(*) AS edits, max(rate) AS peak_rate,
           {sql.to_timestamp("first(made ORDER BY rate DESC, made)")} AS peak_at
    FROM (
        SELECT *, count(*) OVER (PARTITION BY "user" ORDER BY made RANGE 59 PRECEDING) AS rate
        FROM (
            SELECT DISTINCT "user", meta.id, "timestamp" AS made FROM wiki_changes
            WHERE {sql.IS_SAVE} AND {sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP} AND meta.id IS NOT NULL
        )
    )
    GROUP BY "user" HAVING peak_rate >= 10
"""


def server_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in human editors between each pair of servers.

    Returns one row per pair with at least one editor in common, with each server's editor count, the
    ``shared`` count and the Jaccard index.
    """
    return editors.server_editor_overlap(Tables(spark, data_dir).archive())


SERVER_EDITOR_OVERLAP_SQL = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY server_name) AS editors
        FROM (SELECT DISTINCT server_name, "user" FROM wiki_changes WHERE {sql.IS_KNOWN_HUMAN})
    )
    SELECT a.server_name AS server_a, b.server_name AS server_b, a.editors AS editors_a, b.editors AS editors_b,
           count(*) AS shared, shared / (editors_a + editors_b - shared) AS jaccard
    FROM members AS a JOIN members AS b ON a."user" = b."user" AND a.server_name < b.server_name
    GROUP BY 1, 2, 3, 4
"""


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly cohort retention for human editors.

    A user's cohort is the hour of their first event. Returns one row per cohort and hour with any
    activity, where ``retention`` is the fraction of the cohort that was active.
    """
    return editors.editor_retention(Tables(spark, data_dir).archive())


EDITOR_RETENTION_SQL = f"""
    WITH hours AS (
        SELECT DISTINCT "user", {sql.period_start(3600)} AS hour FROM wiki_changes WHERE {sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP}
    ), cohorts AS (
        SELECT "user", min(hour) AS cohort, count(*) OVER (PARTITION BY min(hour)) AS cohort_size
        FROM hours GROUP BY "user"
    )
    SELECT {sql.to_timestamp("cohort")} AS cohort_hour, ((hour - cohort) // 3600)::INTEGER AS hours_later, cohort_size,
           count(*) AS active_users, active_users / cohort_size AS retention
    FROM hours JOIN cohorts USING ("user") GROUP BY cohort, hour, cohort_size
"""


def editor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each server's activity is among its human editors.

    Returns one row per server, with the top user's share of events, the minimum number of users who
    account for half of the events, and the Gini coefficient (0 when all users are equally active).
    """
    return editors.editor_concentration(Tables(spark, data_dir).archive())


EDITOR_CONCENTRATION_SQL = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER from_top AS place, sum(made) OVER from_top - made AS above,
               count(*) OVER whole AS n, sum(made) OVER whole AS total
        FROM (
            SELECT server_name, "user", count(*) AS made
            FROM wiki_changes WHERE {sql.IS_KNOWN_HUMAN} AND server_name IS NOT NULL GROUP BY ALL
        )
        WINDOW whole AS (PARTITION BY server_name), from_top AS (PARTITION BY server_name ORDER BY made DESC, "user")
    )
    SELECT server_name, n AS editors, total::BIGINT AS events, max(made) / total AS top_share,
           count(*) FILTER (2 * above < total) AS editors_for_half,
           sum(made * (n + 1 - 2 * place)) / (n * total) AS gini
    FROM ranked GROUP BY server_name, n, total
"""


def cross_wiki_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible spammers: users without the bot flag who edit on four or more servers within ten minutes.

    Windows slide every five minutes. Returns one row per user, with the number of qualifying windows,
    the peak server count and the start of the first window that reached that peak.
    """
    return abuse.cross_wiki_sprees(Tables(spark, data_dir).archive())


CROSS_WIKI_SPREES_SQL = f"""
    SELECT "user", count(*) AS windows, max(servers) AS peak_servers,
           {sql.to_timestamp("first(start ORDER BY servers DESC, start)")} AS peak_start
    FROM (
        SELECT "user", start, count(DISTINCT server_name) AS servers
        FROM (
            SELECT *, {sql.window_starts(600, 300)} AS start FROM wiki_changes
            WHERE {sql.IS_SAVE} AND {sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP}
        )
        GROUP BY ALL HAVING servers >= 4
    )
    GROUP BY "user"
"""


def lookalike_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible impersonators: accounts whose normalized name matches a more active account's.

    Names match if they differ only in case, surrounding whitespace, invisible characters or Unicode
    normalization form. Returns one row per lookalike, paired with the most active matching account.
    """
    return abuse.lookalike_accounts(Tables(spark, data_dir).archive())
