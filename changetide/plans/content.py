"""Batch queries on page activity, size and revision history in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics import content, patrol, revisions
from changetide.maintenance.sketches import PageSketches
from changetide.plans import sql
from changetide.sources.tables import Tables
from changetide.storage.scratch import scratch_path

REVISIONS_SQL = f"""(
    SELECT *, row_number() OVER page AS revision_no, lag(revision) OVER page AS earlier,
           lead(revision) OVER page AS later
    FROM (
        SELECT DISTINCT server_name, title, "timestamp" AS made, id, "user" AS author,
               length.old AS old_size, length.new AS new_size
        FROM wiki_changes
        WHERE {sql.IS_SAVE} AND {sql.HAS_PAGE} AND {sql.HAS_VALID_TIMESTAMP}
          AND id IS NOT NULL AND "user" IS NOT NULL AND length.new IS NOT NULL
    ) AS revision
    WINDOW page AS (PARTITION BY server_name, title ORDER BY made, id, author, old_size NULLS FIRST, new_size)
)"""

REVERTS_SQL = f"""(
    SELECT * FROM {REVISIONS_SQL}
    WHERE author <> earlier.author AND earlier.old_size <> earlier.new_size
      AND old_size = earlier.new_size AND new_size = earlier.old_size
)"""


def top_pages_per_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most edited pages on each server.

    Includes page creations and bot edits. ``editors`` is the distinct user count, used to break ties.
    """
    return content.top_pages_per_server(Tables(spark, data_dir).archive())


TOP_PAGES_PER_SERVER_SQL = f"""
    SELECT server_name,
           (row_number() OVER (PARTITION BY server_name ORDER BY edits DESC, editors DESC, title))::INTEGER AS place,
           title, edits, editors
    FROM (
        SELECT server_name, title, count(*) AS edits, count(DISTINCT "user") AS editors
        FROM wiki_changes WHERE {sql.IS_SAVE} AND {sql.HAS_PAGE} GROUP BY ALL
    )
    QUALIFY place <= 10
"""


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pages with the largest increase in human editors for each hour.

    ``gain`` is the change in a page's distinct editor count from the previous hour. Only pages with
    a positive gain are included.
    """
    return content.trending_pages(Tables(spark, data_dir).archive())


TRENDING_PAGES_SQL = f"""
    WITH hours AS (
        SELECT server_name, title, {sql.period_start(3600)} AS hour, count(DISTINCT "user") AS editors
        FROM wiki_changes WHERE {sql.IS_SAVE} AND {sql.HAS_PAGE} AND {sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL
    ), gains AS (
        SELECT hours.*, coalesce(earlier, 0) AS editors_before, editors - editors_before AS gain
        FROM hours LEFT JOIN (SELECT server_name, title, hour + 3600 AS hour, editors AS earlier FROM hours)
        USING (server_name, title, hour)
    )
    SELECT {sql.to_timestamp("hour")} AS hour_start,
           (row_number() OVER (PARTITION BY hour ORDER BY gain DESC, server_name, title))::INTEGER AS place,
           server_name, title, editors, editors_before, gain
    FROM gains WHERE gain > 0 QUALIFY place <= 10
"""


def content_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pages created and bytes added and removed by day, server and namespace.

    ``unknown_size`` counts revisions with a missing size, which are excluded from the byte totals.
    """
    return content.content_growth(Tables(spark, data_dir).archive())


CONTENT_GROWTH_SQL = f"""
    SELECT {sql.EVENT_DATE} AS event_date, server_name, namespace, count(*) FILTER (type = 'new') AS pages_created,
           count(*) FILTER (type = 'edit') AS edits, count(*) - count(change) AS unknown_size,
           sum(if(change > 0, change, 0))::BIGINT AS bytes_added,
           sum(if(change < 0, -change, 0))::BIGINT AS bytes_removed, coalesce(sum(change), 0)::BIGINT AS net_bytes
    FROM (SELECT *, if(type = 'new', length.new, {sql.LENGTH_DELTA}) AS change FROM wiki_changes)
    WHERE {sql.IS_SAVE} AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL
"""


def edit_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact edit size percentiles for bots and humans on each server.

    A single blanked page can skew the mean, so this returns the 5th, 50th and 95th percentiles of the
    size change, plus a ``trimmed_mean`` of the values between the 5th and 95th.
    """
    return content.edit_size_percentiles(Tables(spark, data_dir).archive())


EDIT_SIZE_PERCENTILES_SQL = f"""
    SELECT * EXCLUDE (changes), list_avg([change FOR change IN changes IF change BETWEEN p05 AND p95]) AS trimmed_mean
    FROM (
        SELECT *, len(changes) AS edits, {sql.percentile("changes", 5)} AS p05,
               {sql.percentile("changes", 50)} AS p50, {sql.percentile("changes", 95)} AS p95
        FROM (
            SELECT server_name, bot, list_sort(list({sql.LENGTH_DELTA})) AS changes
            FROM wiki_changes WHERE type = 'edit' AND {sql.LENGTH_DELTA} IS NOT NULL GROUP BY ALL
        )
    )
"""


def edit_size_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate edit size quantiles over sliding windows.

    Uses the same windows as the mean size change, but is robust to outliers. Each quantile is an
    observed value, with a relative rank error of at most 0.001.
    """
    return content.edit_size_quantiles(Tables(spark, data_dir).archive())


def distinct_pages_rollup_approx(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Store page sketches per server and hour, and roll them up into approximate distinct counts.

    ``scope`` is server_hour, server, hour or all. ``events`` is exact, and ``pages`` is an estimate
    with a standard error below 1%. Pass ``path`` to persist the sketches for use with ``PageSketches``.
    """
    sketches = PageSketches(spark, path or scratch_path(spark, "page-sketches"))
    sketches.add(Tables(spark, data_dir).archive())
    return sketches.distinct_pages()


def page_size_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write each page's size history to a Parquet table and read it back.

    Returns one row per revision, with its ``size`` and validity interval. ``chain_break`` flags a
    revision whose old size differs from the previous revision's new size, which indicates missing
    revisions. Pass a ``path`` that does not yet exist to persist the table.
    """
    path = path or scratch_path(spark, "page-size-history")
    revisions.page_size_history(Tables(spark, data_dir).archive()).write.parquet(path)
    return spark.read.parquet(path)


PAGE_SIZE_HISTORY_SQL = f"""
    SELECT server_name, title, revision_no, id, author AS "user", new_size AS size,
           {sql.to_timestamp("made")} AS valid_from, {sql.to_timestamp("later.made")} AS valid_to,
           coalesce(old_size <> earlier.new_size, false) AS chain_break
    FROM {REVISIONS_SQL}
"""


def size_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely reverts from page sizes.

    A revision counts as a revert if it exactly undoes the size change of the previous revision and has a
    different author. Returns one row per revert, with both users, the time to revert and the bytes undone.
    """
    return revisions.size_reverts(Tables(spark, data_dir).archive())


SIZE_REVERTS_SQL = f"""
    SELECT server_name, title, revision_no, author AS reverter, earlier.author AS reverted_user,
           made - earlier.made AS seconds_to_revert, old_size::BIGINT - new_size AS bytes_undone
    FROM {REVERTS_SQL}
"""


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who repeatedly revert each other on a page.

    An episode has at least three reverts, at least one by each user, and no gap longer than an hour.
    Returns one row per episode, with its start and end times and each user's revert count.
    """
    return revisions.edit_wars(Tables(spark, data_dir).archive())


EDIT_WARS_SQL = f"""
    WITH blows AS (
        SELECT server_name, title, least(author, earlier.author) AS user_a,
               greatest(author, earlier.author) AS user_b, author, made
        FROM {REVERTS_SQL}
    ), paused AS (
        SELECT *, made - lag(made) OVER (PARTITION BY server_name, title, user_a, user_b ORDER BY made) AS pause
        FROM blows
    ), episodes AS (
        SELECT *, sum(if(pause > 3600, 1, 0)) OVER (PARTITION BY server_name, title, user_a, user_b ORDER BY made)
               AS episode
        FROM paused
    )
    SELECT server_name, title, user_a, user_b, {sql.to_timestamp("min(made)")} AS started,
           {sql.to_timestamp("max(made)")} AS ended, count(*) FILTER (author = user_a) AS reverts_by_a,
           count(*) FILTER (author = user_b) AS reverts_by_b
    FROM episodes GROUP BY server_name, title, user_a, user_b, episode
    HAVING count(*) >= 3 AND reverts_by_a > 0 AND reverts_by_b > 0
"""


def first_save_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare human editors' return rates by whether their first revision was reverted.

    An editor has returned if they save on any server more than 30 minutes after their earliest archived
    revision. Results are grouped by that revision's server and ``reverted``.
    """
    return revisions.first_save_outcomes(Tables(spark, data_dir).archive())


FIRST_SAVE_OUTCOMES_SQL = f"""
    WITH human AS (
        SELECT (server_name, title, "timestamp", id, "user", length.old, length.new) AS revision
        FROM wiki_changes WHERE {sql.IS_SAVE} GROUP BY ALL HAVING NOT bool_or(bot)
    ), firsts AS (
        SELECT server_name, max(made) OVER (PARTITION BY author) - made > 1800 AS came_back,
               (server_name, title, revision_no + 1) IN (SELECT (server_name, title, revision_no) FROM {REVERTS_SQL})
               AS reverted
        FROM {REVISIONS_SQL}
        SEMI JOIN human ON revision IS NOT DISTINCT FROM (server_name, title, made, id, author, old_size, new_size)
        QUALIFY row_number() OVER (PARTITION BY author ORDER BY made, server_name, title, revision_no) = 1
    )
    SELECT server_name, reverted, count(*) AS editors, count(*) FILTER (came_back) AS returned,
           returned / editors AS return_rate
    FROM firsts GROUP BY server_name, reverted
"""


def patrol_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog of unpatrolled changes on each server.

    Returns one row per server that uses patrolling, with its total ``changes``, the count and share
    still ``waiting``, and the timestamp of the oldest unpatrolled change.
    """
    return patrol.patrol_backlog(Tables(spark, data_dir).archive())


PATROL_BACKLOG_SQL = f"""
    SELECT server_name, count(*) AS changes, count(*) FILTER (NOT done) AS waiting, waiting / changes AS waiting_share,
           {sql.to_timestamp("min(made) FILTER (NOT done)")} AS oldest_waiting
    FROM (
        SELECT server_name, meta.id, bool_or(patrolled) AS done, min("timestamp") AS made FROM wiki_changes
        WHERE {sql.IS_SAVE} AND {sql.HAS_VALID_TIMESTAMP} AND server_name IS NOT NULL AND meta.id IS NOT NULL AND patrolled IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY server_name
"""


def patrol_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long changes wait to be patrolled on each server.

    An event is re-emitted once patrolled, so the delay is the time between the two emissions. Returns
    one row per server, with the patrol count and the median, 90th percentile and maximum delay in seconds.
    """
    return patrol.patrol_delay(Tables(spark, data_dir).archive())


PATROL_DELAY_SQL = f"""
    WITH waits AS (
        SELECT server_name, min(sent) FILTER (patrolled) - min(sent) FILTER (NOT patrolled) AS wait
        FROM (SELECT *, epoch_us(TRY_CAST(meta.dt AS TIMESTAMP)) // 1000000 AS sent FROM wiki_changes)
        WHERE {sql.IS_SAVE} AND server_name IS NOT NULL AND meta.id IS NOT NULL AND meta.dt LIKE '____-__-__T__:__:__%Z'
        GROUP BY server_name, meta.id
    )
    SELECT server_name, len(sorted) AS patrols, {sql.percentile("sorted", 50)} AS wait_p50,
           {sql.percentile("sorted", 90)} AS wait_p90, sorted[-1] AS wait_max
    FROM (SELECT server_name, list_sort(list(wait)) AS sorted FROM waits WHERE wait >= 0 GROUP BY ALL)
"""


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample twenty human revisions per server for manual review.

    The sample is deterministic for a given ``seed``. Servers with fewer revisions are included in full.
    Multiply a sampled result by its ``weight`` to extrapolate to the server's ``population``.
    """
    return patrol.review_sample(Tables(spark, data_dir).archive(), seed=seed)
