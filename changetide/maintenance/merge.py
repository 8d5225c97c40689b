"""An archive that keeps the latest version of each event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, to_json, when, xxhash64

from changetide.functions.columns import to_decimal
from changetide.operators.ranking import first_per_key
from changetide.operators.repeats import RepeatedKeys
from changetide.schema import EVENT_COLUMNS, event_schema
from changetide.storage.keyed_table import KeyedTable
from changetide.storage.scratch import cached, tidy_scratch
from changetide.storage.versions import VersionedFolder

# An event is resent when it changes. These fields are compared in order to determine the latest version.
VERSION_ORDER = ("meta.dt", "timestamp", "server_name", "user", "comment", "patrolled")


class MergedArchive:
    """Events keyed by ``meta.id`` in the ``events`` table, plus events with no ID in the ``without_id`` folder.

    The latest version of an event replaces the whole row, so duplicates and merge order do not
    affect the result. Each row records the ``action`` and ``merge`` number that last wrote it.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"event_id string, {event_schema()}, action string, merge int"
        self._events = KeyedTable(spark, f"{path}/events", schema, ["event_id"])
        self.without_id = VersionedFolder(
            spark,
            f"{path}/without_id",
            f"{event_schema()}, input string",
            label="merge",
        )

    def merge(self, events: DataFrame, number: int) -> None:
        """Upsert stored, decoded events. Merge numbers must increase; a retry only completes unfinished work."""
        events = events.select(col("meta.id").alias("event_id"), *EVENT_COLUMNS)
        has_id = col("event_id").isNotNull()
        with tidy_scratch(), cached(_build_merge_index(events)) as merge_index:
            stored_versions = self._events.read(for_keys_of=merge_index).select(
                "event_id", _version_struct().alias("stored")
            )
            changes = _detect_changes(
                events.filter(has_id),
                merge_index.filter(has_id).select("event_id"),
                stored_versions,
            )
            is_update = col("action") == "updated"
            self._events.upsert(
                changes.withColumn("merge", lit(number)), number, is_update
            )
            if not self.without_id.has(number):
                self._set_aside(merge_index, number)

    def next_merge(self) -> int:
        """Return the next unused merge number."""
        return max(self._events.version() + 1, self.without_id.next_version())

    def read(self) -> DataFrame:
        """Return the current version of every event."""
        return self._events.read()

    def all_events(self) -> DataFrame:
        """Return the event columns of all current events, including those without an ID."""
        return (
            self.read()
            .select(*EVENT_COLUMNS)
            .union(self.without_id.read().select(*EVENT_COLUMNS))
        )

    def outcome(self, merge: int) -> DataFrame:
        """Return the current events with the latest merge's action for each: inserted, updated or kept."""
        action = when(col("merge") == merge, col("action")).otherwise("kept")
        return self.read().withColumn("action", action).drop("merge")

    def _set_aside(self, merge_index: DataFrame, number: int) -> None:
        """Store events with no ID. They cannot be matched by key, so deduplicate by a checksum of the whole ``input``."""
        total_count, id_count, digest = merge_index.select(
            count("*"), count("event_id"), F.sum(to_decimal("digest"))
        ).first()
        checksum = f"{total_count}_{digest}"
        if (
            id_count < total_count
            and self.without_id.read().filter(col("input") == checksum).isEmpty()
        ):
            without_id = merge_index.filter(col("event_id").isNull()).select(
                "without_id.*"
            )
            self.without_id.publish(
                without_id.withColumn("input", lit(checksum)), number, ["input"]
            )


def _build_merge_index(events: DataFrame) -> DataFrame:
    """Select each event's ID and ``digest``, keeping the full payload only for events with no ID."""
    has_no_id = col("event_id").isNull()
    identity = when(has_no_id, to_json(struct("*"))).otherwise(col("event_id"))
    return events.select(
        "event_id",
        xxhash64(identity, _version_struct()).alias("digest"),
        when(has_no_id, struct(*EVENT_COLUMNS)).alias("without_id"),
    )


def _detect_changes(
    events: DataFrame, incoming_ids: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Return the events to upsert, each with its ``action``. Only events whose ID has multiple versions are shuffled."""
    duplicate_keys = RepeatedKeys(
        incoming_ids.union(stored_versions.select("event_id")), xxhash64("event_id")
    )
    latest_events = first_per_key(
        duplicate_keys.contested(events),
        ["event_id"],
        [desc(field) for field in VERSION_ORDER],
    )
    action = when(col("stored").isNull(), "inserted").when(
        _version_struct() > col("stored"), "updated"
    )
    return (
        latest_events.join(
            duplicate_keys.contested(stored_versions), "event_id", "left"
        )
        .select(*latest_events.columns, action.alias("action"))
        .filter(col("action").isNotNull())
        .unionByName(
            duplicate_keys.single(events).withColumn("action", lit("inserted"))
        )
    )


def _version_struct() -> Column:
    return struct(*VERSION_ORDER)
