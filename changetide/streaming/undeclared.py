"""Streaming jobs for event fields that are outside the declared schema and dropped from the archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    count,
    count_if,
    explode,
    json_object_keys,
    lit,
)

from changetide.functions.clock import MINUTE
from changetide.functions.json_text import is_object
from changetide.operators.aggregates import (
    aggregate_by_window,
    time_window,
    with_watermark,
)
from changetide.operators.codec import decode_changes, decode_envelope, decode_records
from changetide.operators.events import filter_by_type
from changetide.schema import EVENT_COLUMNS, JSON_NAMES, LOG_MEMBERS
from changetide.streaming.backlog import with_lateness_limit
from changetide.streaming.jobs import StreamJob
from changetide.streaming.sinks import changelog_sink, upsert_sink


def schema_drift_job(records: DataFrame, path: str) -> StreamJob:
    """Track undeclared top-level fields per schema version, with their first and last arrival times."""
    payloads_df = decode_envelope(records, ["timestamp"]).filter(is_object("data"))
    declared_fields = lit([JSON_NAMES.get(name, name) for name in EVENT_COLUMNS])
    drift_df = (
        decode_changes(payloads_df, ["schema_uri"], keep=["timestamp", "data"])
        .withColumn(
            "member", explode(array_except(json_object_keys("data"), declared_fields))
        )
        .groupBy("schema_uri", "member")
        .agg(
            count("*").alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return upsert_sink(drift_df, path, ["schema_uri", "member"])


def log_actions_job(
    records: DataFrame, path: str, size: int = 10 * MINUTE, lateness: int = 2 * MINUTE
) -> StreamJob:
    """Count log actions (blocks, deletions, moves, etc.) per window and server, and write to a changelog."""
    keys = ["server_name", *LOG_MEMBERS]
    actions_df = filter_by_type(
        decode_records(records, [*keys, "type", "bot", "timestamp"]), "log"
    )
    aggregations = [count("*").alias("actions"), count_if("bot").alias("bot_actions")]

    def count_by_window(watermark_delay: int) -> DataFrame:
        return aggregate_by_window(
            with_watermark(actions_df, watermark_delay),
            time_window(size),
            aggregations,
            keys,
        )

    return with_lateness_limit(
        count_by_window,
        lateness,
        path,
        partial(changelog_sink, keys=["window_start", *keys]),
    )
