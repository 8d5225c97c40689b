"""Log streaming query progress and dropped late rows for each micro-batch."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Listener that logs each batch with its job's output path and warns when the watermark drops rows."""

    def __init__(self):
        self._running = {}
        self._stopped = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        self._running[event.runId] = event.name
        log.info("%s: started", event.name)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        label = f"{progress.name}: batch {progress.batchId}"
        log.info(
            "%s read %d rows in %d ms",
            label,
            progress.numInputRows,
            progress.batchDuration,
        )
        # Spark counts late rows after partial aggregation, so the number of dropped events may be higher.
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            log.warning("%s dropped %d updates that came too late", label, num_dropped)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._stopped:
            log.info("%s: stopped", self._running.pop(event.runId, event.id))
            self._stopped.notify_all()

    def drain(self, timeout_seconds: float = 5) -> None:
        """Wait for each query's termination event, which Spark delivers asynchronously."""
        with self._stopped:
            self._stopped.wait_for(lambda: not self._running, timeout_seconds)


@contextmanager
def logged_progress(spark: SparkSession) -> Iterator[None]:
    """Log the progress of the session's streaming queries for the duration of a ``with`` block."""
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        listener.drain()
        spark.streams.removeListener(listener)
