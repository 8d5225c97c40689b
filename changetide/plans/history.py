"""History of the standard reports as the topic is replayed in 30-minute batches (deliveries)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics.reports import get_standard_reports
from changetide.consumer import build_report_job
from changetide.plans import sql
from changetide.sources.tables import Tables
from changetide.storage.scratch import scratch_path
from changetide.streaming import deliveries
from changetide.streaming.jobs import StreamJob
from changetide.streaming.replay import Replay


def _with_cutoff_sql(predicate: str, lateness: int) -> str:
    """Build a subquery of topic events matching ``predicate``, with their ``delivery`` and ``cutoff``.

    ``cutoff`` is the watermark: an event is too late unless its window ends after it.
    """
    return f"""(
        WITH events AS (SELECT *, {sql.period_start(1800, "arrived")} AS delivery FROM {sql.TOPIC_EVENTS}),
        cutoffs AS (
            SELECT delivery, coalesce(max(newest) OVER earlier - {lateness}, -1) AS cutoff
            FROM (SELECT delivery, max("timestamp") FILTER ({predicate}) AS newest FROM events GROUP BY ALL)
            WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
        )
        SELECT * FROM events JOIN cutoffs USING (delivery) WHERE {predicate}
    )"""


def edits_per_minute_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and dropped events per minute under a two-minute watermark.

    ``edits_per_minute`` is the streaming job's final count. ``dropped`` counts the late events it
    misses because state is evicted for closed windows.
    """
    report = get_standard_reports(Tables(spark, data_dir).server_suffix)[
        "edits_per_minute"
    ]
    replay = _build_replay(spark, data_dir, "edits_per_minute")
    job = build_report_job(report, replay.stream(), scratch_path(spark, "late-minutes"))
    replay.run([job])
    return deliveries.count_late_events(job.result(), report.build(replay.read()))


EDITS_PER_MINUTE_LATE_DATA_SQL = f"""
    SELECT {sql.to_timestamp(sql.period_start(60))} AS minute_start,
           count(*) FILTER ({sql.period_start(60)} + 60 > cutoff) AS edits_per_minute,
           count(*) FILTER ({sql.period_start(60)} + 60 <= cutoff) AS dropped
    FROM {_with_cutoff_sql(sql.IS_HUMAN_ENCYCLOPEDIA_EVENT, 120)} GROUP BY ALL
"""


def user_counts_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update to the per-user minute counts, labelled with the delivery that wrote it.

    Each delivery writes only the counts it increases, so the changelog shows what a reader would have
    seen at any point in time.
    """
    return _run_replay_job(
        spark, data_dir, "user_counts_per_minute", deliveries.labelled_user_counts_job
    )


USER_COUNTS_CHANGELOG_SQL = f"""
    SELECT {sql.to_timestamp("delivery")} AS delivery_start, {sql.to_timestamp("minute")} AS window_start, "user",
           (sum(added) OVER (PARTITION BY minute, "user" ORDER BY delivery))::BIGINT AS activity_count
    FROM (
        SELECT delivery, {sql.period_start(60)} AS minute, "user", count(*) AS added
        FROM {_with_cutoff_sql(f"{sql.IS_KNOWN_HUMAN} AND {sql.HAS_VALID_TIMESTAMP}", 60)}
        WHERE minute + 60 > cutoff GROUP BY ALL
    )
"""


def avg_edit_length_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the mean size changes after each delivery and return the final table.

    Returns one row per sliding window, for consumers that need current values instead of a changelog.
    ``last_delivery`` is the most recent delivery that added an edit to the window.
    """
    return _run_replay_job(
        spark, data_dir, "avg_edit_length_change", deliveries.current_means_job
    )


AVG_EDIT_LENGTH_UPSERT_SQL = f"""
    SELECT {sql.to_timestamp("start")} AS window_start, {sql.to_timestamp("start + 120")} AS window_end,
           avg({sql.LENGTH_DELTA}) AS avg_delta_length, {sql.to_timestamp("max(delivery)")} AS last_delivery
    FROM (SELECT *, {sql.window_starts(120, 30)} AS start FROM {_with_cutoff_sql(sql.IS_EDIT_WITH_LENGTH, 120)})
    WHERE start + 120 > cutoff GROUP BY start
"""


def server_counts_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ranked snapshot of cumulative server counts after each delivery.

    Has one row per delivery and server seen so far, to track rank changes over time. Servers with
    equal counts share a ``place``.
    """
    return _run_replay_job(
        spark, data_dir, "server_counts", deliveries.snapshot_history_job
    )


SERVER_COUNTS_SNAPSHOT_HISTORY_SQL = f"""
    WITH added AS (
        SELECT {sql.period_start(1800, "arrived")} AS delivery, server_name, count(*) AS records
        FROM {sql.TOPIC_EVENTS} GROUP BY ALL
    ), snapshots AS (
        SELECT {sql.to_timestamp("snapshot.delivery")} AS delivery_start, server_name, sum(records)::BIGINT AS count
        FROM (SELECT DISTINCT delivery FROM added) AS snapshot JOIN added ON added.delivery <= snapshot.delivery
        GROUP BY ALL
    )
    SELECT *, (rank() OVER (PARTITION BY delivery_start ORDER BY count DESC))::INTEGER AS place FROM snapshots
"""


def _build_replay(spark: SparkSession, data_dir: str, report: str) -> Replay:
    records = Tables(spark, data_dir).topic()
    fields = get_standard_reports()[report].fields
    return deliveries.half_hourly_replay(
        records, fields, scratch_path(spark, "deliveries")
    )


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    report: str,
    job_of: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    replay = _build_replay(spark, data_dir, report)
    job = job_of(replay.stream(), scratch_path(spark, "report-history"))
    replay.run([job])
    return job.result()
