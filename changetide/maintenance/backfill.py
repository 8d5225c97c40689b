"""Idempotent backfill of recordings into the typed archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changetide.functions.clock import event_date
from changetide.operators.codec import decode_changes, extract_line_payloads
from changetide.schema import event_schema
from changetide.storage.scratch import materialize
from changetide.storage.versions import VersionedFolder


class RecordedArchive:
    """Decoded recordings stored as Parquet under ``load=<n>/event_date=<day>``.

    Events without a valid timestamp go to the null date partition. Loads are atomic and each row
    stores its recording ID, so the archive itself tracks which recordings have been loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"recording_id string, {event_schema()}, event_date date"
        self._loads = VersionedFolder(spark, path, schema, label="load")

    def load(self, lines: DataFrame) -> bool:
        """Append the completed recordings in ``lines``, skipping those already loaded. Return whether any were added."""
        lines = lines.withColumn("recording_id", col("recording_id").cast("string"))
        if self._loads.versions():
            loaded_ids = materialize(
                self._loads.read().select("recording_id").distinct(),
                "loaded-recordings",
            )
            lines = lines.join(loaded_ids, "recording_id", "left_anti")
        events = decode_changes(
            extract_line_payloads(lines, ["recording_id"]), keep=["recording_id"]
        )
        dated_events = events.withColumn("event_date", event_date())
        return self._loads.publish(
            dated_events, self._loads.next_version(), ["event_date"]
        )

    def read(self) -> DataFrame:
        """Return the event columns and ``event_date``."""
        return self._loads.read().drop("recording_id", self._loads.label)
