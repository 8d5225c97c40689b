"""Hourly event totals per server, deduplicated across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, zeroifnull

from changetide.functions.clock import HOUR, event_date, period_start
from changetide.operators.events import filter_not_null, filter_valid_timestamps
from changetide.operators.joins import null_safe_join, prefilter_by_keys
from changetide.storage.keyed_table import KeyedTable
from changetide.storage.versions import VersionedFolder

FIELDS = ("meta.id", "timestamp", "server_name")
KEY = ("hour_start", "server_name")


class HourlyTotals:
    """A ``totals`` table backed by a date-partitioned ledger of ``counted`` event IDs.

    A refresh appends new IDs to the ledger and then applies pending ledger versions to the totals.
    If it is interrupted between the two steps, the next refresh completes the update.
    """

    def __init__(self, spark: SparkSession, path: str):
        ledger_schema = (
            "hour_start timestamp, server_name string, event_id string, event_date date"
        )
        totals_schema = "hour_start timestamp, server_name string, events bigint"
        self._counted = VersionedFolder(
            spark, f"{path}/counted", ledger_schema, label="refresh"
        )
        self._totals = KeyedTable(spark, f"{path}/totals", totals_schema, KEY)

    def refresh(self, events: DataFrame) -> None:
        """Add stored, decoded events that have not been counted yet. Only the affected hours are read and written."""
        incoming_ids = filter_valid_timestamps(
            filter_not_null(events, "meta.id")
        ).select(
            period_start(HOUR).alias("hour_start"),
            "server_name",
            col("meta.id").alias("event_id"),
            event_date().alias("event_date"),
        )
        new_ids = incoming_ids.distinct()
        if self._counted.versions():
            # There are fewer than 50,000 valid dates; broadcasting them enables partition pruning on the ledger.
            dates = broadcast(incoming_ids.select("event_date").distinct())
            counted_ids = (
                self._counted.read()
                .join(dates, "event_date", "left_semi")
                .select(*incoming_ids.columns)
            )
            new_ids = null_safe_join(
                new_ids,
                prefilter_by_keys(counted_ids, incoming_ids, ["event_id"]),
                incoming_ids.columns,
                "left_anti",
            )
        # Without rebalancing, every task would write a file for every day.
        self._counted.publish(
            new_ids.hint("rebalance", "hour_start"),
            self._counted.next_version(),
            ["event_date"],
        )
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the totals as ``hour_start``, ``server_name`` and ``events``."""
        return self._totals.read()

    def _catch_up(self) -> None:
        applied_version = self._totals.version()
        pending_versions = [
            version for version in self._counted.versions() if version > applied_version
        ]
        if pending_versions:
            increments = null_safe_join(
                self._counted.read(pending_versions).groupBy(*KEY).count(),
                self.read(),
                KEY,
                "left",
            )
            totals = increments.select(
                *KEY, (zeroifnull("events") + col("count")).alias("events")
            )
            self._totals.upsert(totals, pending_versions[-1])
