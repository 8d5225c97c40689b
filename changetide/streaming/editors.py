"""Streaming jobs for editor activity. Each takes a stream of topic records and an output folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    session_window,
    timestamp_seconds,
)

from changetide.functions.clock import HOUR, MINUTE, interval_string
from changetide.functions.events import length_delta
from changetide.functions.sketches import distinct_estimate, distinct_sketch
from changetide.operators.aggregates import (
    aggregate_by_window,
    time_window,
    with_watermark,
)
from changetide.operators.codec import decode_records
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_by_type,
    filter_valid_timestamps,
)
from changetide.operators.joins import null_safe_join
from changetide.schema import PAGE_KEY, POSITION_COLUMNS
from changetide.storage.lookups import prune_by_keys, load_or_create_lookup
from changetide.streaming.backlog import with_lateness_limit
from changetide.streaming.jobs import LARGE_STATE_CONF, StreamJob
from changetide.streaming.sinks import (
    archive_sink,
    changelog_sink,
    enriching_sink,
    upsert_sink,
)

# Merge sessions before the shuffle; otherwise all events for the most active user go to a single task.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def sessions_job(
    records: DataFrame,
    path: str,
    max_pause: int = 30 * MINUTE,
    lateness: int = 2 * MINUTE,
) -> StreamJob:
    """Append each human user's session once it is closed by an inactivity gap longer than ``max_pause``."""
    events = decode_records(records, ["user", "bot", "type", "timestamp"])

    def sessionize(watermark_delay: int) -> DataFrame:
        return (
            with_watermark(filter_not_null(humans(events), "user"), watermark_delay)
            .groupBy("user", session_window("event_time", interval_string(max_pause)))
            .agg(
                timestamp_seconds(F.min("timestamp")).alias("first_event"),
                timestamp_seconds(F.max("timestamp")).alias("last_event"),
                count("*").alias("events"),
                count_if(col("type") == "edit").alias("edits"),
            )
            .drop("session_window")
        )

    job = with_lateness_limit(
        sessionize, lateness, path, partial(archive_sink, file_format="parquet")
    )
    return job.with_settings({**LARGE_STATE_CONF, **LOCAL_SESSION_MERGE_CONF})


def active_editors_job(
    records: DataFrame,
    path: str,
    size: int = HOUR,
    slide: int = 10 * MINUTE,
    lateness: int = 2 * MINUTE,
) -> StreamJob:
    """Estimate distinct human editors per sliding window, using a fixed 16 KiB of state per window."""
    events = filter_not_null(
        humans(decode_records(records, ["user", "bot", "timestamp"])), "user"
    )
    aggregations = [
        count("*").alias("events"),
        distinct_estimate(distinct_sketch("user")).alias("editors"),
    ]

    def count_active_editors(watermark_delay: int) -> DataFrame:
        return aggregate_by_window(
            with_watermark(events, watermark_delay),
            time_window(size, slide),
            aggregations,
        )

    sink = partial(changelog_sink, keys=["window_start"], single_file=True)
    return with_lateness_limit(count_active_editors, lateness, path, sink)


def newcomers_job(records: DataFrame, archive: DataFrame, path: str) -> StreamJob:
    """Upsert human users who are active on a server where they have no archived events.

    The stream is aggregated to one row per server and user before being joined to a lookup of
    archived pairs, which is persisted on the job's first run.
    """
    join_keys = ["server_name", "user"]
    archived_pairs = load_or_create_lookup(
        filter_not_null(archive, "user").select(*join_keys).distinct(), ["user"], path
    )
    user_activity = (
        filter_valid_timestamps(
            filter_not_null(
                humans(decode_records(records, [*join_keys, "bot", "timestamp"])),
                *join_keys,
            )
        )
        .groupBy(*join_keys)
        .agg(
            timestamp_seconds(F.min("timestamp")).alias("first_seen"),
            count("*").alias("events"),
        )
    )

    def find_newcomers(batch_df: DataFrame) -> DataFrame:
        known_pairs = prune_by_keys(archived_pairs, batch_df, ["user"])
        known_users = known_pairs.groupBy("user").agg(
            lit(True).alias("known_elsewhere")
        )
        newcomers = null_safe_join(
            batch_df.join(known_pairs, join_keys, "left_anti"),
            known_users,
            ["user"],
            "left",
        )
        return newcomers.select(
            *user_activity.columns,
            col("known_elsewhere").isNotNull().alias("known_elsewhere"),
        )

    return upsert_sink(user_activity, path, join_keys, find_newcomers).with_settings(
        LARGE_STATE_CONF
    )


def removal_alerts_job(
    records: DataFrame,
    archive: DataFrame,
    path: str,
    min_size: int = 500,
    shrink_factor: int = 10,
) -> StreamJob:
    """Append an alert when a human edit shrinks a page of at least ``min_size`` bytes by ``shrink_factor`` or more.

    Each alert is enriched with the user's archived event count as of the job's first run, to
    distinguish new users from established ones.
    """
    counts = (
        filter_not_null(archive, "user")
        .groupBy("user")
        .agg(count("*").alias("archived_events"))
    )
    user_history = load_or_create_lookup(counts, ["user"], path)
    edits = filter_by_type(
        humans(decode_records(records, [*PAGE_KEY, "user", "type", "bot", "length"])),
        "edit",
    )
    old_length = col("length.old")
    new_length = col("length.new").cast("bigint")
    removals = edits.filter(
        (old_length >= min_size) & (new_length * shrink_factor <= old_length)
    ).select(
        *POSITION_COLUMNS, *PAGE_KEY, "user", (-length_delta()).alias("bytes_removed")
    )

    def enrich_with_history(batch_df: DataFrame) -> DataFrame:
        return null_safe_join(
            batch_df, prune_by_keys(user_history, batch_df, ["user"]), ["user"], "left"
        ).fillna({"archived_events": 0})

    return enriching_sink(removals, path, enrich_with_history)
