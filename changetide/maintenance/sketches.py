"""Hourly page sketches that support approximate distinct counts without retaining the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics.content import distinct_pages_rollup, page_sketches
from changetide.storage.versions import VersionedFolder


class PageSketches:
    """One bounded-size sketch per server and hour, stored under ``load=<n>``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "server_name string, hour_start timestamp, events bigint, sketch binary"
        )
        self._loads = VersionedFolder(spark, path, schema, label="load")

    def add(self, events: DataFrame) -> None:
        """Append sketches for ``events``. Duplicates increase the event count but not the distinct page count."""
        self._loads.publish(page_sketches(events), self._loads.next_version())

    def distinct_pages(self) -> DataFrame:
        """Roll up the sketches into event counts and page estimates per server and hour, per server, per hour and overall."""
        return distinct_pages_rollup(self._loads.read())
