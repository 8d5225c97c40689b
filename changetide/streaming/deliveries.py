"""Streaming jobs that track a report's history while replaying the topic in 30-minute micro-batches.

A delivery covers one UTC half-hour of record time and runs as one micro-batch. Spark filters late
data using the previous batch's watermark, so a delivery drops events whose window ends at or before
the maximum event time as of two deliveries earlier, minus the report's watermark delay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_seconds

from changetide.analytics import reports
from changetide.functions.clock import MINUTE, period_start
from changetide.operators.codec import decode_records
from changetide.operators.joins import null_safe_join
from changetide.operators.percentiles import cumulative_histogram
from changetide.schema import POSITION_COLUMNS
from changetide.storage.versions import VersionedFolder
from changetide.streaming.jobs import LARGE_STATE_CONF, SMALL_STATE_CONF, StreamJob
from changetide.streaming.replay import Replay
from changetide.streaming.sinks import batch_sink, changelog_sink, upsert_sink

DELIVERY_SECONDS = 30 * MINUTE


def half_hourly_replay(records: DataFrame, fields: Sequence[str], path: str) -> Replay:
    """Decode ``fields`` from topic records and build a replay batched by an added ``delivery_start`` column."""
    events = (
        decode_records(records, fields)
        .withColumn(
            "delivery_start",
            period_start(DELIVERY_SECONDS, unix_seconds("record_time")),
        )
        .drop(*POSITION_COLUMNS, "record_time")
    )
    return Replay(events, unix_seconds("delivery_start"), path)


def count_late_events(stream_counts: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Return the number of events the stream counted and the number it dropped as late, per minute.

    Spark only reports the total number of late rows, so the per-minute breakdown comes from comparing
    the streaming result with the same report run over the stored events.
    """
    processed_count = coalesce("edits_per_minute", lit(0))
    return (
        batch_counts.select("minute_start", col("edits_per_minute").alias("arrived"))
        .join(stream_counts, "minute_start", "left")
        .select(
            "minute_start",
            processed_count.alias("edits_per_minute"),
            (col("arrived") - processed_count).alias("dropped"),
        )
    )


def labelled_user_counts_job(events: DataFrame, path: str) -> StreamJob:
    """Write a changelog of counts per user and minute, labelling each update with the delivery that produced it."""
    counts = reports.user_counts_per_minute(
        events, extra=[F.max("delivery_start").alias("delivery_start")]
    )
    updates = counts.select("delivery_start", "window_start", "user", "activity_count")
    return changelog_sink(
        updates, path, ["delivery_start", "window_start", "user"]
    ).with_settings(LARGE_STATE_CONF)


def current_means_job(events: DataFrame, path: str) -> StreamJob:
    """Upsert each window's mean edit length change and the latest delivery that contributed to it."""
    means = reports.avg_edit_length_change(
        events, extra=[F.max("delivery_start").alias("last_delivery")]
    )
    return upsert_sink(means, path, ["window_start"]).with_settings(SMALL_STATE_CONF)


def snapshot_history_job(events: DataFrame, path: str) -> StreamJob:
    """Snapshot the running server counts after each delivery. All snapshots are retained and ranked on read."""
    counts = events.groupBy("server_name").agg(
        count("*").alias("count"), F.max("delivery_start").alias("last_seen")
    )
    history = VersionedFolder(events.sparkSession, path, counts.schema, "json")
    job = batch_sink(
        counts,
        path,
        "complete",
        history.publish,
        history.has,
        lambda: _rank_snapshots(history),
    )
    return job.with_settings(SMALL_STATE_CONF)


def _rank_snapshots(history: VersionedFolder) -> DataFrame:
    """Rank servers in each delivery's snapshot. Only distinct counts are sorted: at most sqrt(2T) for T events."""
    snapshots = history.read()
    version_col = history.label
    deliveries = snapshots.groupBy(version_col).agg(
        F.max("last_seen").alias("delivery_start")
    )
    rank = (col("rows_in_all") - col("rows_up_to") + 1).cast("int")
    ranks = (
        cumulative_histogram(snapshots, [version_col], col("count"), few_values=True)
        .join(deliveries, version_col)
        .select(
            version_col,
            col("value").alias("count"),
            "delivery_start",
            rank.alias("place"),
        )
    )
    return null_safe_join(snapshots, ranks, [version_col, "count"]).select(
        "delivery_start", "server_name", "count", "place"
    )
