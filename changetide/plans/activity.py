"""Activity dashboard queries over the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics import activity
from changetide.plans import sql
from changetide.sources.tables import Tables

_HUMAN_MINUTES_SQL = f"""
    SELECT server_name, {sql.period_start(60)} AS minute, count(*) AS events
    FROM wiki_changes WHERE NOT bot AND server_name IS NOT NULL AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL
"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bot and human activity by hour, server and change type, with subtotals.

    ``level`` is the number of dimensions a row is grouped by, which distinguishes a subtotal from
    a null server or type. ``users`` is an exact distinct count at every level.
    """
    return activity.activity_rollup(Tables(spark, data_dir).archive())


ACTIVITY_ROLLUP_SQL = f"""
    SELECT (3 - grouping(hour_start) - grouping(server_name) - grouping(type))::INTEGER AS level,
           hour_start, server_name, type, count(*) AS events, count(*) FILTER (bot) AS bot_events,
           count(*) FILTER (NOT bot) AS human_events, count(DISTINCT "user") AS users
    FROM (SELECT *, {sql.to_timestamp(sql.period_start(3600))} AS hour_start FROM wiki_changes WHERE {sql.HAS_VALID_TIMESTAMP})
    GROUP BY ROLLUP (hour_start, server_name, type) HAVING count(*) > 0
"""


def top_users_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active human users per minute.

    ``share`` is the user's fraction of all human events in that minute. Ties are broken by username.
    """
    return activity.top_users_per_minute(Tables(spark, data_dir).archive())


TOP_USERS_PER_MINUTE_SQL = f"""
    SELECT window_start,
           (row_number() OVER (PARTITION BY window_start ORDER BY activity_count DESC, "user"))::INTEGER AS place,
           "user", activity_count, activity_count / sum(activity_count) OVER (PARTITION BY window_start) AS share
    FROM ({sql.user_counts_per_minute("wiki_changes")}) QUALIFY place <= 3
"""


def edit_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a per-minute time series of human activity for each server.

    Every hour in which a server was active is zero-filled to sixty minutes, so that charts show
    idle periods. Includes a five-minute ``moving_avg`` and a ``running_total``.
    """
    return activity.edit_rate_series(Tables(spark, data_dir).archive())


EDIT_RATE_SERIES_SQL = f"""
    WITH counts AS ({_HUMAN_MINUTES_SQL}), ticks AS (
        SELECT server_name, unnest(range(hour, hour + 3600, 60)) AS tick
        FROM (SELECT DISTINCT server_name, {sql.period_start(3600, "minute")} AS hour FROM counts)
    )
    SELECT server_name, {sql.to_timestamp("tick")} AS minute_start, sum(if(minute = tick, events, 0))::BIGINT AS events,
           sum(if(minute BETWEEN tick - 240 AND tick, events, 0)) / 5 AS moving_avg,
           sum(if(minute <= tick, events, 0))::BIGINT AS running_total
    FROM ticks JOIN counts USING (server_name) GROUP BY server_name, tick
"""


def edit_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect minutes in which a server's human activity spikes above its trailing 30-minute baseline.

    A spike has at least five events and is more than three standard deviations above the mean of
    the preceding thirty minutes.
    """
    return activity.edit_rate_spikes(Tables(spark, data_dir).archive())


EDIT_RATE_SPIKES_SQL = f"""
    WITH counts AS ({_HUMAN_MINUTES_SQL}), judged AS (
        SELECT here.*, coalesce(sum(past.events), 0) AS total, coalesce(sum(past.events * past.events), 0) AS squares
        FROM counts AS here LEFT JOIN counts AS past
          ON past.server_name = here.server_name AND past.minute BETWEEN here.minute - 1800 AND here.minute - 60
        GROUP BY ALL
    )
    SELECT server_name, {sql.to_timestamp("minute")} AS minute_start, events, total / 30 AS baseline_mean,
           sqrt((30 * squares - total * total) / 900) AS baseline_sd
    FROM judged
    WHERE events >= 5 AND 30 * events > total
      AND (30 * events - total) * (30 * events - total) > 9 * (30 * squares - total * total)
"""


def comment_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment hashtags to track editing campaigns and tools.

    Returns one row per lowercased tag, with counts of events, bot events, distinct users and
    distinct servers.
    """
    return activity.comment_hashtags(Tables(spark, data_dir).archive())


COMMENT_HASHTAGS_SQL = r"""
    SELECT tag, count(*) AS events, count(*) FILTER (bot) AS bot_events, count(DISTINCT "user") AS users,
           count(DISTINCT server_name) AS servers
    FROM (
        SELECT *, unnest(list_distinct([lower(found) FOR found IN matches])) AS tag
        FROM (SELECT *, regexp_extract_all(' ' || comment, '[ \t\r\n]#([A-Za-z]\w*)', 1) AS matches FROM wiki_changes)
    )
    GROUP BY tag
"""


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users who account for at least 0.5% of events.

    Returns one row per such user, with their ``events`` and the ``total_events`` of all users.
    Memory usage does not grow with the number of users.
    """
    return activity.heavy_users(Tables(spark, data_dir).archive())


HEAVY_USERS_APPROX_SQL = """
    SELECT "user", count(*) AS events, (sum(count(*)) OVER ())::BIGINT AS total_events
    FROM wiki_changes WHERE "user" IS NOT NULL GROUP BY "user" QUALIFY 200 * events >= total_events
"""
