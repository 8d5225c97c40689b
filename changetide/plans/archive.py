"""Maintenance queries for the event archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.maintenance import totals
from changetide.maintenance.compaction import compact
from changetide.maintenance.merge import VERSION_ORDER, MergedArchive
from changetide.operators.codec import decode_changes, decode_envelope, decode_records
from changetide.operators.joins import null_safe_join
from changetide.plans import sql
from changetide.sources.tables import Tables
from changetide.sources.topic import FolderTopic
from changetide.storage.scratch import materialize, scratch_path
from changetide.streaming.relay import republish


def archive_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive to a new topic and return the events decoded from it.

    A new consumer can replay history from this topic as if it were live. The round trip is
    lossless, and preserves the difference between a null struct and an empty one.
    """
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    republish(Tables(spark, data_dir).archive(), topic)
    return decode_changes(decode_envelope(topic.read()), keep=["event_type"])


ARCHIVE_REPUBLISH_SQL = (
    f"SELECT 'message' AS event_type, {sql.EVENT_SELECT_LIST} FROM wiki_changes"
)


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic events into the archive, keeping the latest version of each event.

    Returns one row per event ID, with the version ordering columns and the merge ``action``:
    inserted, updated or kept. Events without an ID are stored separately.
    """
    tables = Tables(spark, data_dir)
    archive = MergedArchive(spark, scratch_path(spark, "merged-archive"))
    archive.merge(tables.archive(), number=0)
    archive.merge(materialize(decode_records(tables.topic()), "topic-events"), number=1)
    return archive.outcome(merge=1).select("event_id", *VERSION_ORDER, "action")


ARCHIVE_MERGE_SQL = f"""
    SELECT meta.id AS event_id, meta.dt AS dt, "timestamp", server_name, "user", comment, patrolled, CASE
        WHEN archived THEN 'kept'
        WHEN bool_or(archived) OVER (PARTITION BY meta.id) THEN 'updated'
        ELSE 'inserted' END AS action
    FROM (
        SELECT {sql.EVENT_SELECT_LIST}, true AS archived FROM wiki_changes
        UNION ALL SELECT {sql.EVENT_SELECT_LIST}, false FROM {sql.TOPIC_EVENTS}
    )
    WHERE meta.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meta.id
        ORDER BY meta.dt DESC NULLS LAST, "timestamp" DESC NULLS LAST, server_name DESC NULLS LAST,
                 "user" DESC NULLS LAST, comment DESC NULLS LAST, patrolled DESC NULLS LAST, archived DESC
    ) = 1
"""


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive by removing duplicate and all-null rows, and reconcile the row counts.

    Returns one row per day and server, where ``rows_in`` is the sum of ``empty_rows``, ``repeats``
    and ``rows_out``.
    """
    return compact(
        Tables(spark, data_dir).archive(), scratch_path(spark, "compacted-archive")
    )


ARCHIVE_COMPACTION_SQL = f"""
    SELECT {sql.EVENT_DATE} AS event_date, server_name, sum(copies)::BIGINT AS rows_in,
           sum(if(is_empty, copies, 0))::BIGINT AS empty_rows, sum(if(is_empty, 0, copies - 1))::BIGINT AS repeats,
           count(*) FILTER (NOT is_empty) AS rows_out
    FROM (SELECT {sql.EVENT_SELECT_LIST}, {sql.ALL_NULL} AS is_empty, count(*) AS copies FROM wiki_changes GROUP BY ALL)
    GROUP BY ALL
"""


def hourly_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's hourly totals per server, before and after a refresh from the overlapping topic.

    Totals count distinct event IDs, so an event present in both sources is counted once.
    Late-arriving events are added to the hour of their event time.
    """
    tables = Tables(spark, data_dir)
    totals_table = totals.HourlyTotals(spark, scratch_path(spark, "hourly-totals"))
    totals_table.refresh(tables.archive())
    before_df = totals_table.read().withColumnRenamed("events", "events_before")
    totals_table.refresh(
        materialize(decode_records(tables.topic(), totals.FIELDS), "topic-events")
    )
    return (
        null_safe_join(totals_table.read(), before_df, totals.KEY, "left")
        .fillna(0)
        .select(*totals.KEY, "events_before", "events")
    )


HOURLY_TOTALS_REFRESH_SQL = f"""
    SELECT {sql.to_timestamp(sql.period_start(3600))} AS hour_start, server_name,
           count(DISTINCT event_id) FILTER (archived) AS events_before, count(DISTINCT event_id) AS events
    FROM (
        SELECT meta.id AS event_id, "timestamp", server_name, true AS archived FROM wiki_changes
        UNION ALL SELECT meta.id, "timestamp", server_name, false FROM {sql.TOPIC_EVENTS}
    )
    WHERE event_id IS NOT NULL AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL
"""
