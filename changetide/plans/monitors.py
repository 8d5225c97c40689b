"""Stateful streaming monitors, run over the topic's stored records as a backlog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changetide.plans import sql
from changetide.sources.tables import Tables
from changetide.storage.scratch import scratch_path
from changetide.streaming import editors, pages, servers, undeclared
from changetide.streaming.jobs import StreamJob


def closed_minutes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each server's per-minute counts once the window closes.

    A window closes when the two-minute watermark reaches its end, so the last minutes of a backlog are
    not yet emitted. Rows are never updated, which suits append-only consumers.
    """
    return _run_monitor(spark, data_dir, servers.closed_minutes_job)


CLOSED_MINUTES_STREAM_SQL = f"""
    SELECT {sql.to_timestamp(sql.period_start(60))} AS minute_start, server_name, count(*) AS events,
           count(*) FILTER (NOT bot) AS human_events
    FROM (SELECT *, max("timestamp") OVER () AS newest FROM {sql.TOPIC_EVENTS} WHERE {sql.HAS_VALID_TIMESTAMP})
    WHERE {sql.period_start(60)} + 60 <= newest - 120 GROUP BY ALL
"""


def server_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect servers that were inactive for more than ten minutes, and when they resumed.

    Event time advances with events from all servers, so ongoing gaps are also reported, with a null
    ``resumed_at``.
    """
    return _run_monitor(spark, data_dir, servers.silence_job)


SERVER_SILENCE_STREAM_SQL = f"""
    SELECT server_name, {sql.to_timestamp("made")} AS silent_since, {sql.to_timestamp("resumed")} AS resumed_at
    FROM (
        SELECT *, lead(made) OVER (PARTITION BY server_name ORDER BY made) AS resumed, max(made) OVER () AS newest
        FROM (
            SELECT DISTINCT server_name, "timestamp" AS made
            FROM {sql.TOPIC_EVENTS} WHERE server_name IS NOT NULL AND {sql.HAS_VALID_TIMESTAMP}
        )
    )
    WHERE coalesce(resumed - made > 600, newest - made > 720)
"""


def page_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current state of each page, handling late and duplicate events.

    Returns one row per page, with the time, id, user and size of its latest revision, its creation
    time if observed, and its number of ``changes``.
    """
    return _run_monitor(spark, data_dir, pages.page_state_job)


PAGE_STATE_UPSERT_STREAM_SQL = f"""
    SELECT server_name, title, {sql.to_timestamp("made")} AS last_changed, id AS last_id, "user" AS last_user,
           length.new AS size, {sql.to_timestamp("min(made) FILTER (type = 'new') OVER page")} AS created_at,
           count(*) OVER page AS changes
    FROM (SELECT *, "timestamp" AS made FROM {sql.TOPIC_EVENTS} WHERE {sql.IS_SAVE} AND {sql.HAS_PAGE} AND {sql.HAS_VALID_TIMESTAMP})
    WINDOW page AS (PARTITION BY server_name, title)
    QUALIFY row_number() OVER (
        page ORDER BY made DESC, id DESC NULLS LAST, "user" DESC NULLS LAST, length.new DESC NULLS LAST
    ) = 1
"""


def hot_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pages edited by at least three human users within ten minutes.

    These spikes are often an early sign of breaking news. Windows slide every five minutes. Returns
    one row per page and window, with exact ``editors`` and ``edits`` counts.
    """
    return _run_monitor(spark, data_dir, pages.hot_pages_job)


HOT_PAGES_STREAM_SQL = f"""
    SELECT {sql.to_timestamp("start")} AS window_start, {sql.to_timestamp("start + 600")} AS window_end, server_name, title,
           count(DISTINCT "user") AS editors, count(*) AS edits
    FROM (
        SELECT *, {sql.window_starts(600, 300)} AS start FROM {sql.TOPIC_EVENTS}
        WHERE {sql.IS_SAVE} AND {sql.HAS_PAGE} AND {sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP}
    )
    GROUP BY start, server_name, title HAVING editors >= 3
"""


def new_page_followups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join page creations to edits by other users within the next 30 minutes.

    Each match is emitted once, regardless of arrival order. Matches show which new pages quickly
    attracted contributions or cleanup.
    """
    return _run_monitor(spark, data_dir, pages.followups_job)


NEW_PAGE_FOLLOWUPS_STREAM_SQL = f"""
    WITH saves AS (
        SELECT type, server_name, title, "user", "timestamp" AS made FROM {sql.TOPIC_EVENTS} WHERE {sql.HAS_VALID_TIMESTAMP}
    )
    SELECT DISTINCT server_name, title, creation."user" AS creator, {sql.to_timestamp("creation.made")} AS created_at,
           edit."user" AS editor, {sql.to_timestamp("edit.made")} AS edited_at
    FROM saves AS creation JOIN saves AS edit USING (server_name, title)
    WHERE creation.type = 'new' AND edit.type = 'edit' AND creation."user" <> edit."user"
      AND edit.made - creation.made BETWEEN 0 AND 1800
"""


def editor_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize human users' events and emit each session once it closes.

    A gap of more than 30 minutes ends a session. Returns one row per closed session, with its first
    and last event times and its ``events`` and ``edits`` counts.
    """
    return _run_monitor(spark, data_dir, editors.sessions_job)


EDITOR_SESSIONS_STREAM_SQL = f"""
    WITH paused AS (
        SELECT "user", type, "timestamp" AS made,
               "timestamp" - lag("timestamp") OVER (PARTITION BY "user" ORDER BY "timestamp") AS pause
        FROM {sql.TOPIC_EVENTS} WHERE {sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP}
    )
    SELECT "user", {sql.to_timestamp("min(made)")} AS first_event, {sql.to_timestamp("max(made)")} AS last_event,
           count(*) AS events, count(*) FILTER (type = 'edit') AS edits
    FROM (SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY "user" ORDER BY made) AS session_no FROM paused)
    GROUP BY "user", session_no HAVING max(made) + 1800 <= (SELECT max(made) - 120 FROM paused)
"""


def active_editors_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct human editors per one-hour sliding window, using bounded memory.

    Windows slide every ten minutes. ``events`` is exact, and ``editors`` has a standard error
    below 1%.
    """
    return _run_monitor(spark, data_dir, editors.active_editors_job)


def newcomers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect human users active on a server where they have no archived events.

    Returns one row per server and user, for onboarding or moderation, with the time first seen, the
    ``events`` count since then, and whether they are ``known_elsewhere``.
    """
    return _run_monitor(
        spark, data_dir, editors.newcomers_job, Tables(spark, data_dir).archive()
    )


NEWCOMERS_STREAM_SQL = f"""
    SELECT *, "user" IN (SELECT "user" FROM wiki_changes WHERE "user" IS NOT NULL) AS known_elsewhere
    FROM (
        SELECT server_name, "user", {sql.to_timestamp('min("timestamp")')} AS first_seen, count(*) AS events
        FROM {sql.TOPIC_EVENTS} WHERE {sql.IS_KNOWN_HUMAN} AND server_name IS NOT NULL AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL
    )
    ANTI JOIN wiki_changes USING (server_name, "user")
"""


def large_removal_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for human edits that remove nearly all of a page, enriched with the user's past activity.

    An edit triggers an alert if it removes at least 90% of a page of 500 bytes or more. A low
    ``archived_events`` count suggests vandalism, while a high count suggests cleanup.
    """
    return _run_monitor(
        spark, data_dir, editors.removal_alerts_job, Tables(spark, data_dir).archive()
    )


LARGE_REMOVAL_ALERTS_STREAM_SQL = f"""
    SELECT "partition", "offset", server_name, title, "user", -{sql.LENGTH_DELTA} AS bytes_removed,
           (SELECT count(*) FROM wiki_changes AS past WHERE past."user" = alert."user") AS archived_events
    FROM {sql.TOPIC_EVENTS} AS alert
    WHERE type = 'edit' AND NOT bot AND length.old >= 500 AND 10 * length.new::BIGINT <= length.old
"""


def schema_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect event fields missing from the declared schema as soon as they appear.

    Returns one row per schema version and undeclared top-level field, with the number of records
    containing it and their first and last record timestamps.
    """
    return _run_monitor(spark, data_dir, undeclared.schema_drift_job)


SCHEMA_DRIFT_STREAM_SQL = f"""
    SELECT schema_uri, member, count(*) AS records, min(record_time) AS first_seen, max(record_time) AS last_seen
    FROM (SELECT schema_uri, record_time, unnest(list_distinct(json_keys(doc))) AS member FROM {sql.TOPIC_EVENTS})
    WHERE member NOT IN {sql.DECLARED_MEMBERS} GROUP BY ALL
"""


def log_actions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocks, deletions, moves, uploads and other log actions per server and ten-minute window.

    The archive does not store the log type or action, so this breakdown is only available here.
    Returns the latest counts from the changelog, including how many actions were by bots.
    """
    return _run_monitor(spark, data_dir, undeclared.log_actions_job)


LOG_ACTIONS_STREAM_SQL = f"""
    SELECT {sql.to_timestamp(sql.period_start(600))} AS window_start, {sql.to_timestamp(sql.period_start(600) + " + 600")} AS window_end,
           server_name, log_type, log_action, count(*) AS actions, count(*) FILTER (bot) AS bot_actions
    FROM {sql.TOPIC_EVENTS} WHERE type = 'log' AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL
"""


def _run_monitor(
    spark: SparkSession,
    data_dir: str,
    job_of: Callable[..., StreamJob],
    *tables: DataFrame,
) -> DataFrame:
    records = Tables(spark, data_dir).topic(streaming=True)
    return job_of(records, *tables, scratch_path(spark, "monitor")).catch_up()
