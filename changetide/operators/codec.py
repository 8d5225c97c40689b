"""Conversions between SSE feed text, topic envelopes and typed events, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    ltrim,
    posexplode,
    split,
    struct,
    to_json,
)

from changetide.functions import sse
from changetide.functions.columns import expand_once
from changetide.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    null_if_incomplete,
    to_json_bytes,
    parse_object,
    decode_utf8,
)
from changetide.schema import (
    COLUMN_NAMES,
    ENVELOPE_SCHEMA,
    EVENT_COLUMNS,
    JSON_NAMES,
    POSITION_COLUMNS,
    event_schema,
)


def parse_sse_frames(captures: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse ``body`` into one row per SSE frame.

    Each row has an increasing ``frame_no``, ``data``, ``event_type``, ``frame_id`` and ``finished``.
    Comments and pings are returned as frames with empty ``data``. A frame is ``finished`` if it is
    terminated by a blank line; one truncated by a dropped connection is not.
    """
    frame = col("frame")
    fields = struct(
        array_join(sse.field_values("lines", "data"), "\n").alias("data"),
        sse.event_type_or_default(sse.last_value("lines", "event")).alias("event_type"),
        sse.last_value("lines", "id").alias("frame_id"),
    )
    return (
        captures.select(
            *keep, posexplode(sse.split_frames("body")).alias("frame_no", "frame")
        )
        .filter(~frame.isin("", "\n", sse.FRAME_END))
        .withColumns(
            {"lines": split(frame, "\n"), "finished": frame.endswith(sse.FRAME_END)}
        )
        .select(*keep, "frame_no", expand_once(fields), "finished")
    )


def has_payload() -> Column:
    """Return whether a frame has non-empty ``data`` and should be relayed."""
    return col("data") != ""


def extract_feed_payloads(captures: DataFrame) -> DataFrame:
    """Extract ``data`` and ``event_type`` from every frame with data. Payloads are not parsed or repaired."""
    return parse_sse_frames(captures).filter(has_payload()).select("data", "event_type")


def encode_envelope(payloads: DataFrame) -> DataFrame:
    """Serialize ``data`` and ``event_type`` into the binary ``value`` of a keyless topic record."""
    return payloads.select(to_json_bytes(struct("data", "event_type")).alias("value"))


def decode_envelope(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deserialize ``value`` into ``data`` and ``event_type``; both are null if it is malformed."""
    return _parse(records, decode_utf8("value"), ENVELOPE_SCHEMA, keep)


def encode_changes(events: DataFrame) -> DataFrame:
    """Serialize typed events to JSON payloads that round-trip losslessly through ``decode_changes``."""
    json_fields = [
        col(name).alias(JSON_NAMES.get(name, name)) for name in EVENT_COLUMNS
    ]
    return events.select(
        to_json(struct(*json_fields)).alias("data"),
        lit(sse.DEFAULT_EVENT_TYPE).alias("event_type"),
    )


def decode_changes(
    payloads: DataFrame, fields: Sequence[str] = EVENT_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``data`` into event columns, one row per payload.

    A type mismatch nulls only the affected field; a malformed payload produces an all-null row.
    Pass only the required ``fields`` so the parser skips the rest, as Spark does not prune this
    schema automatically.
    """
    parsed = _parse(payloads, col("data"), event_schema(fields, json_names=True), keep)
    return parsed.withColumnsRenamed(COLUMN_NAMES)


def decode_records(
    records: DataFrame, fields: Sequence[str] = EVENT_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode topic records into events, keeping each record's ``partition``, ``offset`` and ``record_time``.

    Records already decoded by a cleaning job are only projected to the requested fields.
    """
    keep = [*keep, *POSITION_COLUMNS, "record_time"]
    if "record_time" in records.columns:
        return records.select(
            *keep, *dict.fromkeys(field.partition(".")[0] for field in fields)
        )
    return decode_changes(
        decode_envelope(records.withColumnRenamed("timestamp", "record_time"), keep),
        fields,
        keep,
    )


def extract_line_payloads(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract one payload per ``line`` of a recording, skipping lines that are empty or only spaces and tabs."""
    return lines.filter(ltrim("line", lit(" \t")) != "").select(
        *keep, col("line").alias("data")
    )


def _parse(
    df: DataFrame, json_col: Column, schema: str, keep: Sequence[str]
) -> DataFrame:
    parsed = df.select(*keep, parse_object(json_col, schema).alias("parsed"))
    return parsed.select(*keep, expand_once(null_if_incomplete(col("parsed")))).drop(
        CORRUPT_RECORD_COLUMN
    )
