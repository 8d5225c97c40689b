"""Replay stored rows as a stream with deterministic micro-batch boundaries.

Which rows a watermark drops depends on the batch boundaries. Fixing them makes a run over
historical data reproducible and shows the intermediate output the live job would have published.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from changetide.operators.joins import null_safe_join
from changetide.sources.files import UNBOUNDED, stream_parquet
from changetide.storage.folders import Folder
from changetide.storage.scratch import materialize
from changetide.storage.versions import stage
from changetide.streaming.jobs import (
    SKIP_NO_DATA_BATCHES_CONF,
    Pace,
    StreamJob,
    run_jobs,
    running,
)

DELIVERY = "delivery"


class Replay:
    """A file-based streaming source that releases rows in numbered deliveries, in ascending order.

    Each delivery is a partition directory with any number of files, moved from ``waiting`` to ``arrived``.
    Reopening a replay on the same path resumes from the next pending delivery.
    """

    def __init__(self, rows: DataFrame, delivery_number: Column, path: str):
        root = Folder(rows.sparkSession, path)
        self._schema = rows.schema
        self._waiting = root / "waiting"
        self._arrived = root / "arrived"
        self._arrived.create()
        if not self._waiting.exists():
            stage(
                rows.withColumn(DELIVERY, delivery_number), root, "parquet", [DELIVERY]
            ).move_to(self._waiting)
        self._numbers = deque(self._waiting.numbered(DELIVERY))

    def stream(self, rate_limits: Mapping[str, int] = UNBOUNDED) -> DataFrame:
        """Stream past and future deliveries. Without rate limits, a delivery is never split across batches."""
        return stream_parquet(
            self._arrived.spark, self._arrived.path, self._schema, rate_limits
        )

    def read(self) -> DataFrame:
        """Read the rows delivered so far as a batch DataFrame."""
        return self._arrived.spark.read.schema(self._schema).parquet(
            self._arrived.path, recursiveFileLookup=True
        )

    def deliver_next(self) -> bool:
        """Release the next delivery to the stream. Returns False if none remain."""
        if not self._numbers:
            return False
        partition_dir = f"{DELIVERY}={self._numbers.popleft()}"
        (self._waiting / partition_dir).move_to(self._arrived / partition_dir)
        return True

    def run(self, jobs: Iterable[StreamJob]) -> None:
        """Run jobs that read ``stream()`` over all remaining deliveries, with exactly one batch per delivery."""
        with running(
            [job.with_settings(SKIP_NO_DATA_BATCHES_CONF) for job in jobs],
            Pace(live=True, every=0),
        ) as queries:
            while True:
                for query in queries.values():
                    query.processAllAvailable()
                if not self.deliver_next():
                    return

    def run_on_the_clock(self, job: StreamJob, timeout_seconds: float) -> None:
        """Run a job at its live trigger interval for up to ``timeout_seconds``, releasing a delivery after each batch."""
        committed_offsets: set[str] = set()

        def advance_and_check_done(query: StreamingQuery) -> bool:
            # Track offsets rather than row counts: a pushed-down filter may remove every row in a delivery.
            completed_batches = (
                progress
                for progress in query.recentProgress
                if "addBatch" in progress.durationMs
            )
            new_offsets = {
                progress.sources[0].endOffset for progress in completed_batches
            } - committed_offsets
            committed_offsets.update(new_offsets)
            return bool(new_offsets) and not self.deliver_next()

        if self.deliver_next():
            run_jobs(
                [job.with_settings(SKIP_NO_DATA_BATCHES_CONF)],
                Pace(live=True, limit=timeout_seconds),
                advance_and_check_done,
            )


def replay_in_halves(records: DataFrame, path: str) -> Replay:
    """Build a two-delivery replay of topic records, split at the midpoint of each partition's offset range."""
    offset = col("offset")
    offset_bounds = records.groupBy("partition").agg(
        F.min(offset).alias("least"), F.max(offset).alias("greatest")
    )
    records_with_bounds = null_safe_join(
        records, materialize(offset_bounds, "offset-bounds"), ["partition"]
    )
    return Replay(
        records_with_bounds,
        (offset - col("least") > col("greatest") - offset).cast("int"),
        path,
    )
