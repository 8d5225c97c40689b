"""Start, monitor and stop streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from changetide.functions.clock import interval_string
from changetide.session import is_local, scheduler_pool, session_settings
from changetide.storage.folders import Folder

CHECKPOINT_DIR = "_checkpoint"
POLL_SECONDS = 0.02

# For state that grows with the number of users, pages or events: use RocksDB with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# For large state across many stores, where almost every event inserts a key. Tracking row counts for progress metrics
# costs a lookup before each write, and by default each store preallocates megabytes of disk even when empty.
WRITE_HEAVY_STATE = {
    **LARGE_STATE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# For state that does not grow with input volume. Decoding and partial aggregation still use the whole cluster;
# only partial aggregates reach the shuffle partitions, each of which writes files every batch even when empty.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}

# No-data micro-batches only apply the watermark. Jobs that emit nothing from them can defer that to the next batch.
SKIP_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
RUN_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

# On a local filesystem, Spark's default checkpoint file manager spawns several shell commands per file.
LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# A catch-up job reads its backlog's maximum event time from the progress updates that Spark retains.
PROGRESS_RETENTION_CONF = {"spark.sql.streaming.numRecentProgressUpdates": "10000"}


class JobFailedError(RuntimeError):
    """Raised when a streaming query terminates with an error."""


@dataclass(frozen=True)
class Pace:
    """Run mode for jobs: process the backlog, or run ``live`` until interrupted. ``limit`` is a timeout in seconds.

    ``every`` is a trigger interval in seconds that, if set, overrides a live job's own interval.
    """

    live: bool = False
    limit: float | None = None
    every: int | None = None


BACKLOG_POLICY = Pace()


class CatchUpStrategy(NamedTuple):
    """Hooks for catching up without advancing the watermark (see ``streaming.backlog``), or without publishing.

    ``note`` is called after each run of the catch-up ``job``. ``release`` publishes deferred output or lets
    the next batch advance the watermark, and returns whether that extra batch is needed.
    """

    job: Callable[[], StreamJob]
    note: Callable[[StreamingQuery], None]
    release: Callable[[], bool]


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output.

    The checkpoint is stored inside the output ``folder`` to keep the two consistent: restarting a
    job on the same folder resumes it.
    """

    folder: Folder
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    live_interval: int = 0
    settings: Mapping[str, str] = field(default_factory=dict)
    hold: CatchUpStrategy | None = None

    def every(self, seconds: int) -> StreamJob:
        """Return a copy with the given trigger interval for live runs."""
        return replace(self, live_interval=seconds)

    def with_settings(self, settings: Mapping[str, str]) -> StreamJob:
        """Return a copy with additional job-specific Spark settings."""
        return replace(self, settings={**self.settings, **settings})

    def with_result(self, read_result: Callable[[], DataFrame]) -> StreamJob:
        """Return a copy that reads its output with ``read_result``."""
        return replace(self, result=read_result)

    def start(self, pace: Pace = BACKLOG_POLICY) -> StreamingQuery:
        """Start the query with a ``processingTime`` trigger if ``pace`` is live, or ``availableNow`` otherwise."""
        interval = self.live_interval if pace.every is None else pace.every
        trigger = (
            {"processingTime": interval_string(interval)}
            if pace.live
            else {"availableNow": True}
        )
        writer = self.writer.trigger(**trigger).option(
            "checkpointLocation", (self.folder / CHECKPOINT_DIR).path
        )
        spark = self.folder.spark
        query_name = self.folder.path
        # Use a dedicated scheduler pool so a job with a large backlog does not starve concurrent jobs.
        with session_settings(
            spark, {**self._local_defaults(), **self.settings}
        ), scheduler_pool(spark, query_name):
            return writer.start(queryName=query_name)

    def phases(self, pace: Pace) -> Generator[StreamingQuery]:
        """Lazily start and yield each query of a run. Advance only after the previous query has finished."""
        if self.hold:
            catch_up_job = replace(self, writer=self.hold.job().writer).with_settings(
                {**PROGRESS_RETENTION_CONF, **RUN_NO_DATA_BATCHES_CONF}
            )
            # A new backlog can accumulate while a large one is being processed.
            while (yield from catch_up_job._held_phase()) > 1 and pace.live:
                pass
            if self.hold.release() and not pace.live:
                yield from catch_up_job._held_phase()
        if pace.live or not self.hold:
            with running([self], pace) as queries:
                yield queries[self.folder.path]

    def catch_up(self) -> DataFrame:
        """Process the backlog and return the job's output."""
        run_jobs([self])
        return self.result()

    def _held_phase(self) -> Generator[StreamingQuery, None, int]:
        """Yield a catch-up query over the available data, then return the number of batches it ran."""
        query = self.start()
        try:
            yield query
        finally:
            query.stop()
            self.hold.note(query)
        return len(query.recentProgress)

    def _local_defaults(self) -> dict[str, str]:
        """Return single-machine defaults for settings not already configured on the session."""
        spark = self.folder.spark
        defaults = dict(LOCAL_CHECKPOINT_CONF) if self.folder.is_on_local_disk() else {}
        if is_local(spark):
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        return {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }


@contextmanager
def running(
    jobs: Iterable[StreamJob], pace: Pace
) -> Iterator[dict[str, StreamingQuery]]:
    """Run jobs concurrently, yield their queries keyed by output path, and stop them all on exit."""
    with ExitStack() as stack:
        queries = {}
        for job in jobs:
            queries[job.folder.path] = query = job.start(pace)
            stack.callback(query.stop)
        yield queries


def run_jobs(
    jobs: Iterable[StreamJob],
    pace: Pace = BACKLOG_POLICY,
    is_done: Callable[[StreamingQuery], bool] = lambda query: False,
) -> bool:
    """Run jobs concurrently until all terminate or satisfy ``is_done``, one fails, or the timeout expires.

    An interrupted batch is reprocessed on the next run. Returns whether all jobs finished in time.
    """
    deadline = float("inf") if pace.limit is None else time.monotonic() + pace.limit
    with ExitStack() as stack:
        phases_by_path = {
            job.folder.path: stack.enter_context(closing(job.phases(pace)))
            for job in jobs
        }
        queries = {path: next(phases) for path, phases in phases_by_path.items()}
        while queries and time.monotonic() < deadline:
            # Unlike a blocking JVM call, a sleep can be interrupted cleanly.
            time.sleep(POLL_SECONDS)
            for path, query in queries.items():
                is_finished = not query.isActive or is_done(query)
                if error := query.exception():
                    raise JobFailedError(f"the job writing to {path} failed") from error
                if is_finished:
                    queries[path] = next(phases_by_path[path], None)
            queries = {path: query for path, query in queries.items() if query}
        return not queries


def run_with_upstream(
    upstream_job: StreamJob,
    downstream_jobs: Iterable[StreamJob],
    pace: Pace = BACKLOG_POLICY,
) -> None:
    """Run a job and its consumers. The upstream job catches up first so its full backlog is available to them."""
    start_time = time.monotonic()
    if run_jobs([upstream_job], Pace(limit=pace.limit)):
        remaining_seconds = pace.limit and pace.limit - (time.monotonic() - start_time)
        run_jobs(
            [upstream_job, *downstream_jobs] if pace.live else downstream_jobs,
            replace(pace, limit=remaining_seconds),
        )
