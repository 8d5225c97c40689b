"""Watermark handling that suspends the lateness limit while a job processes a backlog.

A backlog is processed in bounded micro-batches so that an interrupted run keeps its progress.
These batches are not ordered by event time, so advancing the watermark between them would drop
events that simply had not been read yet. A job therefore catches up with effectively unbounded
lateness, then advances its watermark to where it would be had the backlog been a single batch.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from changetide.functions.clock import YEAR_2100, interval_string
from changetide.sources.files import file_stream
from changetide.storage.folders import Folder
from changetide.streaming.jobs import CatchUpStrategy, StreamJob

UNBOUNDED_LATENESS = YEAR_2100

# Use the later of the event watermark and the clock watermark as the job's global watermark.
_MAX_WATERMARK_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}


def with_lateness_limit(
    build_stream: Callable[[int], DataFrame],
    lateness: int,
    path: str,
    sink: Callable[[DataFrame, str], StreamJob],
) -> StreamJob:
    """Build a job that writes ``build_stream(lateness)`` to ``sink`` without dropping backlog events as late."""
    df = build_stream(lateness)
    clock = WatermarkClock(Folder(df.sparkSession, path), lateness)
    job = sink(clock.attached_to(df), path).with_settings(_MAX_WATERMARK_CONF)
    return clock.holding(
        job, df, lambda: sink(clock.attached_to(build_stream(UNBOUNDED_LATENESS)), path)
    )


class WatermarkClock:
    """An auxiliary source whose ticks advance a job's watermark. It is stored next to the job's checkpoint."""

    def __init__(self, job_dir: Folder, lateness: int):
        self._folder = job_dir / "_clock"
        self._ticks = self._folder / "ticks"
        self._lateness = lateness

    def attached_to(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the tick source, adding no rows. The time filter is not pushed below the watermark."""
        self._ticks.create()
        ticks_df = file_stream(df.sparkSession).text(self._ticks.path)
        timestamps_df = ticks_df.select(
            timestamp_seconds(col("value").cast("long")).alias("tick")
        )
        watermark_df = timestamps_df.withWatermark("tick", interval_string(0)).filter(
            unix_seconds("tick") < 0
        )
        return df.union(
            watermark_df.select(
                *(lit(None).cast(field.dataType) for field in df.schema)
            )
        )

    def holding(
        self,
        job: StreamJob,
        source_df: DataFrame,
        build_catch_up_job: Callable[[], StreamJob],
    ) -> StreamJob:
        """Add a catch-up strategy to ``job``, unless its source delivers the backlog as a single batch."""
        return (
            replace(
                job, hold=CatchUpStrategy(build_catch_up_job, self._note, self._tick)
            )
            if has_bounded_batches(source_df)
            else job
        )

    def time(self) -> int:
        """Return the latest tick in epoch seconds."""
        return max(self._ticks.numbered("time"), default=0)

    def _note(self, query: StreamingQuery) -> None:
        """Persist the target watermark from this run's max event time, since a backlog may span several runs."""
        max_event_times = (
            progress.eventTime["max"]
            for progress in query.recentProgress
            if "max" in progress.eventTime
        )
        target_watermark = max(
            (
                int(datetime.fromisoformat(ts).timestamp()) - self._lateness
                for ts in max_event_times
            ),
            default=0,
        )
        if target_watermark > self._due():
            (self._folder / f"due={target_watermark}").write_bytes(
                b"%d" % target_watermark
            )

    def _tick(self) -> bool:
        target_watermark = self._due()
        if target_watermark <= self.time():
            return False
        (self._folder / f"due={target_watermark}").move_to(
            self._ticks / f"time={target_watermark}"
        )
        return True

    def _due(self) -> int:
        return max([self.time(), *self._folder.numbered("due")])


def has_bounded_batches(df: DataFrame) -> bool:
    """Return whether any source of the stream limits the files, bytes or offsets per trigger."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    descriptions = (
        sources.apply(index).simpleString(2**20) for index in range(sources.size())
    )
    return any(
        re.search(r"(?i)max\w+PerTrigger", description) for description in descriptions
    )
