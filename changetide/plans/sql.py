"""DuckDB SQL fragments shared by the query definitions."""

from __future__ import annotations

from collections.abc import Mapping

from changetide.schema import CHANGE_EVENT, JSON_NAMES, LOG_MEMBERS
from changetide.sources.tables import SERVER_SUFFIX

HAS_VALID_TIMESTAMP = '"timestamp" BETWEEN 0 AND 4102444799'
IS_SAVE = "type IN ('edit', 'new')"
HAS_PAGE = "server_name IS NOT NULL AND title IS NOT NULL"
IS_KNOWN_HUMAN = 'NOT bot AND "user" IS NOT NULL'
LENGTH_DELTA = "(length.new::BIGINT - length.old)"
EVENT_DATE = f"""CASE WHEN {HAS_VALID_TIMESTAMP} THEN DATE '1970-01-01' + ("timestamp" // 86400)::INTEGER END"""
EVENT_SELECT_LIST = ", ".join(f'"{name}"' for name in CHANGE_EVENT)
DECLARED_MEMBERS = tuple(JSON_NAMES.get(name, name) for name in CHANGE_EVENT)
ALL_NULL = " AND ".join(f'"{name}" IS NULL' for name in CHANGE_EVENT)


def quote_path(path: str) -> str:
    """Quote each part of a dotted field path as a SQL identifier."""
    return ".".join(f'"{name}"' for name in path.split("."))


def percentile(sorted_list: str, percent: int) -> str:
    """Build SQL for the nearest-rank percentile: the element at position ``ceiling(percent * n / 100)``."""
    return f"{sorted_list}[({percent} * len({sorted_list}) + 99) // 100]"


def to_timestamp(seconds: str) -> str:
    """Build SQL that converts epoch seconds to a UTC timestamp."""
    return f"make_timestamp((({seconds}) * 1000000)::BIGINT)"


def period_start(interval: int, seconds: str = '"timestamp"') -> str:
    """Build SQL that floors non-negative epoch seconds to a multiple of ``interval``."""
    return f"({seconds} // {interval} * {interval})"


def window_starts(size: int, slide: int) -> str:
    """Build SQL that explodes an event into the start times of its sliding windows, in epoch seconds."""
    return f"unnest(range({period_start(slide)}, {period_start(slide)} - {size}, -{slide}))"


def json_object(text: str) -> str:
    """Build SQL that returns ``text`` if it is a valid JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def typed_member(path: str, data_type: str | Mapping) -> str:
    """Build SQL that extracts a JSON path from ``doc`` as ``data_type``, or null if the type is incompatible."""
    type_expr = f"json_type(doc, '{path}')"
    value_expr = f"json_extract_string(doc, '{path}')"
    if isinstance(data_type, Mapping):
        fields = ", ".join(
            f"'{name}': {typed_member(f'{path}.{name}', child_type)}"
            for name, child_type in data_type.items()
        )
        return f"CASE WHEN {type_expr} = 'OBJECT' THEN {{{fields}}} END"
    if data_type == "string":
        return value_expr
    allowed_types = "'BOOLEAN'" if data_type == "boolean" else "'BIGINT', 'UBIGINT'"
    return f"CASE WHEN {type_expr} IN ({allowed_types}) THEN TRY_CAST({value_expr} AS {data_type}) END"


def decode_payloads(payloads: str) -> str:
    """Build a subquery that adds event columns parsed from the JSON ``data`` column."""
    columns = ", ".join(
        typed_member(f'$."{JSON_NAMES.get(name, name)}"', data_type) + f' AS "{name}"'
        for name, data_type in (CHANGE_EVENT | LOG_MEMBERS).items()
    )
    return f"(SELECT *, {columns} FROM (SELECT *, {json_object('data')} AS doc FROM {payloads}))"


TOPIC_PAYLOADS = f"""(
    SELECT topic, "partition", "offset", value, envelope, "timestamp" AS record_time,
           epoch_us("timestamp") // 1000000 AS arrived,
           json_extract_string(envelope, '$.data') AS data,
           json_extract_string(envelope, '$.event_type') AS event_type
    FROM (SELECT *, {json_object("text")} AS envelope FROM (SELECT *, try(decode(value)) AS text FROM topic_records))
)"""

# Non-empty feed lines with their field, value and frame index (the number of preceding empty lines).
FEED_LINES = r"""(
    SELECT *, split_part(line, ':', 1) AS field, regexp_replace(line, '^[^:]*(: ?)?', '') AS value
    FROM (
        SELECT *, count_if(line = '') OVER (PARTITION BY capture_id ORDER BY line_no) AS frame,
               count_if(line = '') OVER (PARTITION BY capture_id) AS empty_lines
        FROM (
            SELECT capture_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT capture_id,
                       regexp_split_to_array(regexp_replace(body, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
                FROM feed_captures
            )
        )
    )
    WHERE line <> ''
)"""

FEED_FRAMES = f"""(
    SELECT capture_id, frame, bool_or(frame < empty_lines) AS finished,
           coalesce(string_agg(value, chr(10) ORDER BY line_no) FILTER (field = 'data'), '') AS data,
           coalesce(nullif(max_by(value, line_no) FILTER (field = 'event'), ''), 'message') AS event_type,
           max_by(value, line_no) FILTER (field = 'id') AS frame_id
    FROM {FEED_LINES} GROUP BY capture_id, frame
)"""

FEED_PAYLOADS = f"(SELECT data, event_type FROM {FEED_FRAMES} WHERE data <> '')"

TOPIC_EVENTS = decode_payloads(TOPIC_PAYLOADS)
FEED_EVENTS = decode_payloads(FEED_PAYLOADS)
RECORDED_EVENTS = decode_payloads(
    r"(SELECT line AS data FROM recorded_lines WHERE regexp_matches(line, '[^ \t]'))"
)

# Topic events with a flag for those in the first half of their partition's offset range.
EVENTS_WITH_OFFSET_SPLIT = f"""(
    SELECT *, 2 * "offset"::HUGEINT <= min("offset"::HUGEINT) OVER log + max("offset") OVER log AS in_first_half
    FROM {TOPIC_EVENTS} WINDOW log AS (PARTITION BY "partition")
)"""

EVENT_TIME = (
    f"CASE WHEN {HAS_VALID_TIMESTAMP} THEN {to_timestamp(quote_path('timestamp'))} END"
)
IS_HUMAN_ENCYCLOPEDIA_EVENT = (
    f"NOT bot AND {HAS_VALID_TIMESTAMP} AND ends_with(server_name, '{SERVER_SUFFIX}')"
)
IS_EDIT_WITH_LENGTH = f"type = 'edit' AND length IS NOT NULL AND {HAS_VALID_TIMESTAMP}"


def server_counts(events: str) -> str:
    return f"SELECT server_name, count(*) AS count FROM {events} GROUP BY ALL ORDER BY count DESC"


def edits_by_type(events: str) -> str:
    return f"SELECT type, count(*) AS count FROM {events} WHERE NOT bot GROUP BY ALL ORDER BY count DESC"


def edits_per_minute(events: str) -> str:
    return f"""
        SELECT {to_timestamp(period_start(60))} AS minute_start, {to_timestamp(period_start(60) + " + 60")} AS minute_end,
               count(*) AS edits_per_minute
        FROM {events} WHERE {IS_HUMAN_ENCYCLOPEDIA_EVENT} GROUP BY ALL
    """


def user_counts_per_minute(events: str) -> str:
    return f"""
        SELECT {to_timestamp(period_start(60))} AS window_start, {to_timestamp(period_start(60) + " + 60")} AS window_end,
               "user", count(*) AS activity_count
        FROM {events} WHERE {IS_KNOWN_HUMAN} AND {HAS_VALID_TIMESTAMP} GROUP BY ALL ORDER BY activity_count DESC
    """


def avg_edit_length_change(events: str) -> str:
    return f"""
        SELECT {to_timestamp("start")} AS window_start, {to_timestamp("start + 120")} AS window_end,
               avg(delta) AS avg_delta_length
        FROM (SELECT {window_starts(120, 30)} AS start, {LENGTH_DELTA} AS delta FROM {events} WHERE {IS_EDIT_WITH_LENGTH})
        GROUP BY ALL
    """
