"""Streaming jobs for server activity. Each takes a stream of topic records and an output folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    timestamp_seconds,
)

from changetide.functions.clock import MINUTE
from changetide.functions.events import is_human
from changetide.operators.aggregates import (
    aggregate_by_window,
    time_window,
    with_watermark,
)
from changetide.operators.codec import decode_records
from changetide.operators.events import filter_not_null
from changetide.operators.timelines import merge_intervals
from changetide.storage.folders import Folder
from changetide.storage.scratch import cached
from changetide.storage.versions import SnapshotFolder, VersionedFolder
from changetide.streaming.backlog import WatermarkClock, with_lateness_limit
from changetide.streaming.jobs import StreamJob
from changetide.streaming.sinks import archive_sink, batch_sink

ACTIVITY_INTERVAL_SCHEMA = (
    "server_name string, first bigint, last bigint, resumed bigint"
)


def closed_minutes_job(
    records: DataFrame, path: str, lateness: int = 2 * MINUTE
) -> StreamJob:
    """Append per-server counts once each one-minute window is final, for consumers that cannot handle updates."""
    events = decode_records(records, ["server_name", "bot", "timestamp"])
    aggregations = [
        count("*").alias("events"),
        count_if(is_human()).alias("human_events"),
    ]

    def count_per_minute(watermark_delay: int) -> DataFrame:
        watermarked = with_watermark(events, watermark_delay)
        counts = aggregate_by_window(
            watermarked,
            time_window(MINUTE),
            aggregations,
            ["server_name"],
            prefix="minute",
        )
        return counts.drop("minute_end")

    return with_lateness_limit(
        count_per_minute, lateness, path, partial(archive_sink, file_format="parquet")
    )


def silence_job(
    records: DataFrame, path: str, quiet: int = 10 * MINUTE, lateness: int = 2 * MINUTE
) -> StreamJob:
    """Report servers with no events for more than ``quiet`` seconds, and when their activity resumed."""
    events = with_watermark(
        filter_not_null(
            decode_records(records, ["server_name", "timestamp"]), "server_name"
        ),
        lateness,
    )
    silence_log = SilenceLog(events, path, quiet, lateness)
    clock = WatermarkClock(Folder(records.sparkSession, path), lateness)

    def build_job(held_at: int | None = None) -> StreamJob:
        process_batch = partial(silence_log.advance, held_at=held_at)
        return batch_sink(
            events.select("server_name", "timestamp"),
            path,
            "append",
            process_batch,
            silence_log.has,
            silence_log.read,
        )

    return clock.holding(build_job(), events, lambda: build_job(held_at=clock.time()))


class SilenceLog:
    """Persisted activity intervals per server, used to detect inactivity gaps.

    ``ended`` accumulates finalized gaps. ``recent`` is replaced on each batch and holds each server's
    latest one or two intervals, so a gap is detected as soon as other servers advance event time.
    Per-key state would route all events for the busiest server through one task; here they are
    merged into a few intervals before any shuffle.
    """

    def __init__(self, events: DataFrame, path: str, quiet: int, lateness: int):
        self.quiet, self.lateness = quiet, lateness
        self._ended = VersionedFolder(
            events.sparkSession, f"{path}/ended", ACTIVITY_INTERVAL_SCHEMA
        )
        recent_schema = (
            f"{ACTIVITY_INTERVAL_SCHEMA}, is_silent boolean, watermark bigint"
        )
        self._recent = SnapshotFolder(
            events.sparkSession, f"{path}/recent", recent_schema
        )

    def has(self, batch_id: int) -> bool:
        return self._recent.has(batch_id)

    def advance(
        self, events: DataFrame, batch_id: int, held_at: int | None = None
    ) -> None:
        """Merge a batch into the activity intervals, dropping events older than the watermark from earlier batches.

        The watermark trails their maximum event time by ``lateness``, but is pinned to ``held_at`` during catch-up.
        """
        previous_state = self._recent.read_latest()
        watermark = max(_max_or_zero(previous_state, "watermark"), held_at or 0)
        intervals = events.select(
            "server_name",
            col("timestamp").alias("first"),
            col("timestamp").alias("last"),
        )
        intervals = intervals.filter(col("first") >= watermark).union(
            previous_state.select(*intervals.columns)
        )
        next_start = lead("first").over(
            Window.partitionBy("server_name").orderBy("first")
        )
        with cached(
            merge_intervals(intervals, ["server_name"], self.quiet).withColumn(
                "resumed", next_start
            )
        ) as merged_intervals:
            candidate_watermark = _max_or_zero(merged_intervals, "last") - self.lateness
            watermark = candidate_watermark if held_at is None else watermark
            is_final = coalesce(col("resumed") <= watermark, lit(False))
            is_silent = col("resumed").isNotNull() | (
                col("last") + self.quiet < candidate_watermark
            )
            if not self._ended.has(batch_id):
                self._ended.publish(merged_intervals.filter(is_final), batch_id)
            state_columns = {
                "is_silent": is_silent,
                "watermark": lit(watermark).cast("bigint"),
            }
            self._recent.publish(
                merged_intervals.filter(~is_final).withColumns(state_columns), batch_id
            )

    def read(self) -> DataFrame:
        """Return all inactivity gaps detected so far. ``resumed_at`` is null for ongoing gaps."""
        gaps = self._ended.read().unionByName(
            self._recent.read_latest().filter("is_silent"), True
        )
        return gaps.select(
            "server_name",
            timestamp_seconds("last").alias("silent_since"),
            timestamp_seconds("resumed").alias("resumed_at"),
        )


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0
