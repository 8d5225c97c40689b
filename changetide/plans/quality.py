"""Topic cleaning jobs, delivery audits and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from changetide.analytics import profiling, transport
from changetide.maintenance.repair import repair
from changetide.plans import sql
from changetide.schema import CHANGE_EVENT, JSON_NAMES, POSITION_COLUMNS, leaf_fields
from changetide.sources.tables import SERVER_SUFFIX, Tables
from changetide.storage.scratch import materialize, scratch_path
from changetide.streaming import cleaning


def decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid topic records and return the malformed ones quarantined for repair.

    Returns one row per malformed record: its partition, offset, value size, and the first matching
    ``reason`` of no_value, bad_envelope, no_data, bad_payload, wrong_kind and no_known_field.
    """
    return _run_quarantine_job(spark, data_dir).select(
        *POSITION_COLUMNS, "reason", octet_length("value").alias("value_bytes")
    )


_MISFIT_SQL = " OR ".join(
    f"(json_type(doc, '$.{path}') <> 'NULL' AND {sql.quote_path(path)} IS NULL)"
    for path in [
        "meta",
        "length",
        *(path for path, data_type in leaf_fields().items() if data_type != "string"),
    ]
)
DECODE_QUARANTINE_SQL = f"""
    SELECT * FROM (
        SELECT "partition", "offset", CASE
            WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_value'
            WHEN envelope IS NULL THEN 'bad_envelope'
            WHEN coalesce(data, '') = '' THEN 'no_data'
            WHEN doc IS NULL THEN 'bad_payload'
            WHEN {_MISFIT_SQL} THEN 'wrong_kind'
            WHEN {sql.ALL_NULL} THEN 'no_known_field'
        END AS reason, octet_length(value)::INTEGER AS value_bytes
        FROM {sql.TOPIC_EVENTS}
    ) WHERE reason IS NOT NULL
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from quarantined records that have only formatting errors.

    Tolerates a missing envelope, field names in the wrong case, and quoted numbers or booleans.
    Returns one row per recovered record with its partition, offset, quarantine reason and event.
    """
    return repair(_run_quarantine_job(spark, data_dir))


def _lenient_member_sql(doc: str, column: str, kind: str | Mapping) -> str:
    """Build SQL that extracts a column's JSON field, ignoring key case and accepting quoted values."""
    key_expr = f"[key FOR key IN json_keys({doc}) IF lower(key) = '{JSON_NAMES.get(column, column)}'][-1]"
    value_expr = f"json_extract_string({doc}, '/' || {key_expr})"
    if isinstance(kind, Mapping):
        nested_doc = f"({sql.json_object(value_expr)})"
        fields = ", ".join(
            f"'{field}': {_lenient_member_sql(nested_doc, field, child_type)}"
            for field, child_type in kind.items()
        )
        return f"CASE WHEN {nested_doc} IS NOT NULL THEN {{{fields}}} END"
    pattern = {"string": "(?s).*", "boolean": "true|false"}.get(kind, "-?[0-9]+")
    return f"CASE WHEN regexp_full_match({value_expr}, '{pattern}') THEN TRY_CAST({value_expr} AS {kind}) END"


_LENIENT_EVENT_SQL = ", ".join(
    f'{_lenient_member_sql("doc", name, data_type)} AS "{name}"'
    for name, data_type in CHANGE_EVENT.items()
)
QUARANTINE_REPAIR_SQL = f"""
    WITH damaged AS MATERIALIZED (
        SELECT "partition", "offset", reason, {sql.json_object("coalesce(data, envelope)")} AS doc
        FROM ({DECODE_QUARANTINE_SQL}) JOIN {sql.TOPIC_PAYLOADS} USING ("partition", "offset")
    ), recovered AS MATERIALIZED (SELECT "partition", "offset", reason, {_LENIENT_EVENT_SQL} FROM damaged)
    SELECT * FROM recovered WHERE NOT ({sql.ALL_NULL})
"""


def event_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the event time of every topic record.

    The ``verdict`` is missing, out_of_range, future (over a minute ahead of the broker timestamp),
    stale (over a day behind it) or ok. Only ok events are sent downstream, since a future timestamp
    would advance the watermark and make windowed jobs drop other events as late.
    """
    records = Tables(spark, data_dir).topic(streaming=True)
    validated_df = cleaning.time_validation_job(
        records, scratch_path(spark, "event-times")
    ).catch_up()
    return validated_df.select(*POSITION_COLUMNS, "event_time", "verdict")


EVENT_TIME_VALIDATION_SQL = f"""
    SELECT "partition", "offset", {sql.EVENT_TIME} AS event_time, CASE
        WHEN "timestamp" IS NULL THEN 'missing'
        WHEN NOT ({sql.HAS_VALID_TIMESTAMP}) THEN 'out_of_range'
        WHEN "timestamp" > arrived + 60 THEN 'future'
        WHEN "timestamp" < arrived - 86400 THEN 'stale'
        ELSE 'ok' END AS verdict
    FROM {sql.TOPIC_EVENTS}
"""


def dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic events into the clean archive.

    For each ``meta.id``, keeps the record with the earliest broker timestamp. Returns its
    partition, offset and a subset of its fields.
    """
    deduped_df = cleaning.dedup_job(
        Tables(spark, data_dir).topic(streaming=True), scratch_path(spark, "dedup")
    ).catch_up()
    return deduped_df.select(
        col("meta.id").alias("event_id"),
        *POSITION_COLUMNS,
        "server_name",
        "user",
        "comment",
    )


DEDUP_STREAM_SQL = f"""
    SELECT meta.id AS event_id, "partition", "offset", server_name, "user", comment
    FROM {sql.TOPIC_EVENTS} WHERE meta.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meta.id ORDER BY record_time, "partition", "offset") = 1
"""


def feed_frame_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed connection's relayed and skipped frames, truncation status and resume point.

    ``resume_id`` is the id of the last complete frame that has one. A new connection should resume
    the feed from this id.
    """
    with Tables(spark, data_dir).feed() as captures:
        return materialize(transport.feed_frame_audit(captures), "frame-audit")


FEED_FRAME_AUDIT_SQL = f"""
    SELECT capture_id, count(frame) AS frames, count(*) FILTER (data <> '') AS relayed,
           count(*) FILTER (data <> '' AND event_type <> 'message') AS other_events,
           coalesce(NOT max_by(finished, frame), false) AS broke_off,
           max_by(frame_id, frame) FILTER (finished AND frame_id IS NOT NULL) AS resume_id
    FROM feed_captures LEFT JOIN {sql.FEED_FRAMES} USING (capture_id) GROUP BY capture_id
"""


def relay_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw feed with the topic to find lost or duplicated events.

    Returns one row per feed event: its counts of feed ``frames`` and topic ``records``, and a
    ``status`` of delivered, doubled, lost, or pending (newer than the latest topic event).
    """
    tables = Tables(spark, data_dir)
    with tables.feed() as captures:
        return transport.relay_loss_audit(captures, tables.topic())


RELAY_LOSS_AUDIT_SQL = f"""
    WITH feed AS (
        SELECT meta.id AS event_id, count(*) AS frames, min(meta.dt) AS sent
        FROM {sql.FEED_EVENTS} WHERE meta.id IS NOT NULL GROUP BY ALL
    ), topic AS (
        SELECT meta.id AS event_id, count(*) AS copies, max(meta.dt) AS newest
        FROM {sql.TOPIC_EVENTS} WHERE meta.id IS NOT NULL GROUP BY ALL
    )
    SELECT event_id, frames, coalesce(copies, 0) AS records, CASE
        WHEN copies > frames THEN 'doubled'
        WHEN copies > 0 THEN 'delivered'
        WHEN sent > (SELECT max(newest) FROM topic) THEN 'pending'
        ELSE 'lost' END AS status
    FROM feed LEFT JOIN topic USING (event_id)
"""


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source offset ranges missing from the archive.

    Returns one row per gap in a source partition: its bounds, its size, and ``resumed_dt``, the
    send time of the first event after the gap. These are the ranges to backfill.
    """
    return transport.feed_offset_gaps(Tables(spark, data_dir).archive())


FEED_OFFSET_GAPS_SQL = """
    SELECT source_topic, source_partition,
           lag(place) OVER (PARTITION BY source_topic, source_partition ORDER BY place) + 1 AS first_missing,
           place - 1 AS last_missing, place - first_missing AS missing, resumed_dt
    FROM (
        SELECT meta.topic AS source_topic, meta."partition" AS source_partition, meta."offset" AS place,
               min(meta.dt) AS resumed_dt
        FROM wiki_changes GROUP BY ALL
    )
    WHERE source_topic IS NOT NULL AND source_partition IS NOT NULL AND place IS NOT NULL
    QUALIFY missing > 0
"""


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from event time to topic arrival per ten-minute window.

    Percentiles are exact and in seconds. ``over_two_minutes`` counts the records at risk of being
    dropped under the standard reports' watermark delay.
    """
    return transport.delivery_lag(Tables(spark, data_dir).topic())


DELIVERY_LAG_SQL = f"""
    SELECT window_start, len(lags) AS records, {sql.percentile("lags", 50)} AS lag_p50,
           {sql.percentile("lags", 95)} AS lag_p95, {sql.percentile("lags", 99)} AS lag_p99,
           lags[-1] AS lag_max, over_two_minutes
    FROM (
        SELECT {sql.to_timestamp(sql.period_start(600, "arrived"))} AS window_start,
               list_sort(list(arrived - "timestamp")) AS lags,
               count(*) FILTER (arrived - "timestamp" > 120) AS over_two_minutes
        FROM {sql.TOPIC_EVENTS} WHERE {sql.HAS_VALID_TIMESTAMP} GROUP BY 1
    )
"""


def lateness_limit_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic events that each candidate watermark delay would drop.

    Returns one row per delay, from zero to one hour, with the ``too_late`` event count and the
    ``minutes_affected``. Weigh these against the extra state and latency of a longer delay.
    """
    return transport.lateness_limit_tradeoff(Tables(spark, data_dir).topic())


LATENESS_LIMIT_TRADEOFF_SQL = f"""
    WITH marked AS (
        SELECT {sql.period_start(60)} + 60 AS minute_end, max("timestamp") OVER earlier AS high_mark
        FROM {sql.TOPIC_EVENTS} WHERE {sql.HAS_VALID_TIMESTAMP}
        WINDOW earlier AS (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    SELECT limit_seconds, (SELECT count(*) FROM marked) AS events, count(minute_end) AS too_late,
           count(DISTINCT minute_end) AS minutes_affected
    FROM (SELECT unnest([0, 30, 60, 120, 300, 900, 3600]) AS limit_seconds)
    LEFT JOIN marked ON high_mark - minute_end >= limit_seconds GROUP BY limit_seconds
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of archived event fields by change type.

    Returns one row per change type and field, including nested fields, with null, empty and exact
    distinct counts.
    """
    return profiling.field_profile(Tables(spark, data_dir).archive())


FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT type, '{path}' AS field, count(*) AS events, count(*) - count(value) AS nulls,
           count(*) FILTER (value::VARCHAR = '') AS empties, count(DISTINCT value) AS distinct_values
    FROM (SELECT type, {sql.quote_path(path)} AS value FROM wiki_changes) GROUP BY type
    """ for path in leaf_fields())


def misspelt_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server names that differ from their normalized host only by case or surrounding dots or spaces.

    Reports match names exactly, so these variants split a host's count. Returns one row per variant
    with its normalized host, its event count, and the human changes that the per-minute counts miss.
    """
    tables = Tables(spark, data_dir)
    return profiling.misspelt_servers(tables.archive(), tables.server_suffix)


MISSPELT_SERVERS_SQL = f"""
    SELECT spelling AS server_name, host, count(*) AS events,
           count(*) FILTER (counts AND NOT ends_with(spelling, '{SERVER_SUFFIX}')) AS uncounted_changes
    FROM (
        SELECT spelling, server_name AS host, {sql.IS_HUMAN_ENCYCLOPEDIA_EVENT} AS counts
        FROM (
            SELECT bot, "timestamp", server_name AS spelling, lower(trim(server_name, '. ')) AS server_name
            FROM wiki_changes
        )
    )
    WHERE spelling <> host GROUP BY spelling, host
"""


def _run_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = Tables(spark, data_dir).topic(streaming=True)
    return cleaning.quarantine_job(
        records, scratch_path(spark, "quarantine")
    ).catch_up()
