"""The relay and the six streaming jobs, run over the stored feed and topic as a backlog."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from changetide.analytics.reports import get_standard_reports
from changetide.consumer import CAPTURE_ALL_JOB, JOB_NAMES, consume, build_report_job
from changetide.operators.aggregates import count_by
from changetide.operators.codec import decode_envelope, decode_records
from changetide.operators.joins import null_safe_join
from changetide.plans import sql
from changetide.sources.files import batch_limit_options
from changetide.sources.tables import Tables
from changetide.sources.topic import FolderTopic
from changetide.storage.scratch import materialize, scratch_path
from changetide.storage.versions import VersionedFolder
from changetide.streaming.jobs import Pace
from changetide.streaming.parity import check_parity
from changetide.streaming.relay import relay_job
from changetide.streaming.replay import replay_in_halves


def feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the captured feed into a new topic, and read the envelopes back.

    Returns one row per published frame, with its ``data`` and ``event_type``. Comments and pings are
    dropped; everything else is forwarded unparsed, so malformed payloads remain visible downstream.
    """
    return decode_envelope(_relay_feed(spark, data_dir).read())


FEED_RELAY_SQL = f"SELECT * FROM {sql.FEED_PAYLOADS}"


def capture_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into a JSON archive, and read the archive back.

    The archive has one row per topic record: duplicates are kept, and a malformed record becomes an
    all-null row.
    """
    return _run_live_report(spark, data_dir, CAPTURE_ALL_JOB)


CAPTURE_ALL_SQL = f"SELECT {sql.EVENT_SELECT_LIST} FROM {sql.TOPIC_EVENTS}"


def server_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming snapshot of event counts per server, in descending order.

    Includes late records and all users, so the counts sum to the topic's record count. Malformed
    records are counted under a null server.
    """
    return _run_live_report(spark, data_dir, "server_counts")


SERVER_COUNTS_STREAM_SQL = sql.server_counts(sql.TOPIC_EVENTS)


def edits_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest per-minute counts of human changes on encyclopedia servers from the changelog.

    Has one row per minute with activity, and includes all change types, not only edits. Each window
    accepts updates until the two-minute watermark passes its end.
    """
    return _run_live_report(spark, data_dir, "edits_per_minute")


EDITS_PER_MINUTE_STREAM_SQL = sql.edits_per_minute(sql.TOPIC_EVENTS)


def edits_by_type_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming snapshot of human event counts per change type, in descending order.

    Unrecognized and null types each get their own row.
    """
    return _run_live_report(spark, data_dir, "edits_by_type")


EDITS_BY_TYPE_STREAM_SQL = sql.edits_by_type(sql.TOPIC_EVENTS)


def user_counts_per_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event counts per human user and minute from the changelog.

    Rows are sorted by descending count across all minutes, so the largest bursts come first. Each
    window accepts updates until the one-minute watermark passes its end.
    """
    return _run_live_report(spark, data_dir, "user_counts_per_minute")


USER_COUNTS_PER_MINUTE_STREAM_SQL = sql.user_counts_per_minute(sql.TOPIC_EVENTS)


def avg_edit_length_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mean size change per sliding window from the changelog.

    Windows are two minutes long and slide every 30 seconds. Includes bot edits. A negative mean
    indicates that more bytes were removed than added.
    """
    return _run_live_report(spark, data_dir, "avg_edit_length_change")


AVG_EDIT_LENGTH_CHANGE_STREAM_SQL = sql.avg_edit_length_change(sql.TOPIC_EVENTS)

# Aggregate expression used to summarize each job's output.
JOB_TOTALS = {
    "capture_all": "count(id)",
    "server_counts": "sum(count)",
    "edits_per_minute": "sum(edits_per_minute)",
    "edits_by_type": "sum(count)",
    "user_counts_per_minute": "sum(activity_count)",
    "avg_edit_length_change": "count(avg_delta_length)",
}


def consumer_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six streaming jobs concurrently and summarize their output.

    Returns one row per job, with its ``result_rows`` count and an aggregate ``total``, to validate a
    deployment against the jobs run individually.
    """
    summaries = (
        result_df.select(
            lit(name if name == CAPTURE_ALL_JOB else f"{name}_stream").alias("job"),
            count("*").alias("result_rows"),
            zeroifnull(expr(JOB_TOTALS[name])).alias("total"),
        )
        for name, result_df in _consume_topic(spark, data_dir, *JOB_NAMES).items()
    )
    return reduce(DataFrame.union, summaries)


CONSUMER_FAN_OUT_SQL = f"""
    SELECT job, result_rows, coalesce(total, 0)::BIGINT AS total FROM (
        SELECT 'capture_all' AS job, count(*) AS result_rows, count(id) AS total FROM ({CAPTURE_ALL_SQL})
        UNION ALL SELECT 'server_counts_stream', count(*), sum(count) FROM ({SERVER_COUNTS_STREAM_SQL})
        UNION ALL SELECT 'edits_per_minute_stream', count(*), sum(edits_per_minute) FROM ({EDITS_PER_MINUTE_STREAM_SQL})
        UNION ALL SELECT 'edits_by_type_stream', count(*), sum(count) FROM ({EDITS_BY_TYPE_STREAM_SQL})
        UNION ALL SELECT 'user_counts_per_minute_stream', count(*), sum(activity_count)
                  FROM ({USER_COUNTS_PER_MINUTE_STREAM_SQL})
        UNION ALL SELECT 'avg_edit_length_change_stream', count(*), count(avg_delta_length)
                  FROM ({AVG_EDIT_LENGTH_CHANGE_STREAM_SQL})
    )
"""


def timed_run_resume(
    spark: SparkSession, data_dir: str, limit: float | None = None
) -> DataFrame:
    """Archive and count half the topic, stop, and resume once the rest has arrived.

    Each run lasts at most ``limit`` seconds and commits in bounded batches. Returns one row per server,
    with the count after each run and the archived row count, which equals the final count.
    """
    path = scratch_path(spark, "resumed-run")
    topic = replay_in_halves(Tables(spark, data_dir).topic(), f"{path}/topic")

    def consume_next_delivery() -> dict[str, DataFrame]:
        topic.deliver_next()
        payloads = decode_envelope(topic.stream(batch_limit_options(spark)))
        return consume(
            payloads, [CAPTURE_ALL_JOB, "server_counts"], path, Pace(limit=limit)
        )

    first_counts = materialize(
        consume_next_delivery()["server_counts"].toDF("server_name", "first_count"),
        "first-snapshot",
    )
    final_results = consume_next_delivery()
    archived_counts = count_by(final_results[CAPTURE_ALL_JOB], "server_name").toDF(
        "server_name", "archived"
    )
    counts = null_safe_join(
        null_safe_join(
            final_results["server_counts"], first_counts, ["server_name"], "left"
        ),
        archived_counts,
        ["server_name"],
        "left",
    )
    return counts.select(
        "server_name", "first_count", col("count").alias("final_count"), "archived"
    ).fillna(0)


TIMED_RUN_RESUME_SQL = f"""
    SELECT server_name, count(*) FILTER (in_first_half) AS first_count, count(*) AS final_count, count(*) AS archived
    FROM {sql.EVENTS_WITH_OFFSET_SPLIT} GROUP BY ALL
"""


def feed_to_server_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: raw feed, relay, topic, decoding and server count snapshot.

    The consumer reads only the new topic, so this exercises every stage boundary in a deployment.
    """
    payloads = decode_envelope(_relay_feed(spark, data_dir).stream())
    return consume(payloads, ["server_counts"], scratch_path(spark, "consumer"))[
        "server_counts"
    ]


FEED_TO_SERVER_COUNTS_SQL = sql.server_counts(sql.FEED_EVENTS)


def live_trigger_revisions(
    spark: SparkSession, data_dir: str, interval: int = 30, limit: float = 3600
) -> DataFrame:
    """Consume a growing topic with a processing-time trigger and return every update to the minute counts.

    The second half of the topic arrives while the job is running and waits up to ``interval`` seconds
    for the next trigger. The job stops after ``limit`` seconds or once the input is exhausted.
    """
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "live-minutes")
    report = get_standard_reports(tables.server_suffix)["edits_per_minute"]
    topic = replay_in_halves(tables.topic(), f"{path}/topic")
    job = build_report_job(
        report, decode_records(topic.stream(), report.fields), path
    ).every(interval)
    topic.run_on_the_clock(job, limit)
    revisions = VersionedFolder(
        spark, job.folder.path, job.result().schema, "json"
    ).read()
    is_latest = col("batch_id") == F.max("batch_id").over(
        Window.partitionBy("minute_start")
    )
    return revisions.withColumn("is_latest", is_latest)


LIVE_TRIGGER_REVISIONS_SQL = f"""
    SELECT {sql.to_timestamp("minute")} AS minute_start, {sql.to_timestamp("minute + 60")} AS minute_end,
           (sum(added) OVER (PARTITION BY minute ORDER BY batch_id))::BIGINT AS edits_per_minute,
           batch_id, batch_id = max(batch_id) OVER (PARTITION BY minute) AS is_latest
    FROM (
        SELECT {sql.period_start(60)} AS minute, (NOT in_first_half)::INTEGER AS batch_id, count(*) AS added
        FROM {sql.EVENTS_WITH_OFFSET_SPLIT} WHERE {sql.IS_HUMAN_ENCYCLOPEDIA_EVENT} GROUP BY ALL
    )
"""


def batch_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive as a stream, and compare each standard report with its batch result.

    Returns one row per report, with both row counts and ``differing_rows``. Any difference means
    that a backfill would not match the streaming job's output.
    """
    tables = Tables(spark, data_dir)
    return check_parity(
        tables.archive(),
        get_standard_reports(tables.server_suffix),
        scratch_path(spark, "parity"),
    )


BATCH_STREAM_PARITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{report.__name__}' AS job, count(*) AS batch_rows, count(*) AS stream_rows, 0::BIGINT AS differing_rows
    FROM ({report("wiki_changes")})
    """
    for report in (
        sql.server_counts,
        sql.edits_per_minute,
        sql.edits_by_type,
        sql.user_counts_per_minute,
        sql.avg_edit_length_change,
    )
)


def _relay_feed(spark: SparkSession, data_dir: str) -> FolderTopic:
    topic = FolderTopic(spark, scratch_path(spark, "topic"))
    with Tables(spark, data_dir).feed(streaming=True) as feed_stream:
        relay_job(feed_stream, topic).catch_up()
    return topic


def _consume_topic(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    tables = Tables(spark, data_dir)
    payloads = decode_envelope(tables.topic(streaming=True))
    return consume(
        payloads,
        names,
        scratch_path(spark, "consumer"),
        server_suffix=tables.server_suffix,
    )


def _run_live_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _consume_topic(spark, data_dir, name)[name]
