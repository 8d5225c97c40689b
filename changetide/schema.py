"""Change event schemas for each pipeline stage, from the feed to the archive."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Columns of a decoded change event with their Spark types. All are nullable.
CHANGE_EVENT = {
    "schema_uri": "string",
    "meta": {
        "uri": "string",
        "request_id": "string",
        "id": "string",
        "domain": "string",
        "stream": "string",
        "dt": "string",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    },
    "id": "bigint",
    "type": "string",
    "namespace": "int",
    "title": "string",
    "title_url": "string",
    "comment": "string",
    "timestamp": "bigint",
    "user": "string",
    "bot": "boolean",
    "minor": "boolean",
    "patrolled": "boolean",
    "server_name": "string",
    "wiki": "string",
    "length": {"old": "int", "new": "int"},
}
EVENT_COLUMNS = tuple(CHANGE_EVENT)

# Maps column names to JSON field names where the two differ.
JSON_NAMES = {"schema_uri": "$schema"}
COLUMN_NAMES = {json_name: column for column, json_name in JSON_NAMES.items()}

# Log event fields that are present in the feed and the topic but are not archived.
LOG_MEMBERS = {"log_type": "string", "log_action": "string"}

# Composite key of a page, since titles are not unique across servers.
PAGE_KEY = ("server_name", "title")

# Composite key of a topic record.
POSITION_COLUMNS = ("partition", "offset")

# Topic record metadata retained on a decoded event.
RECORD_FIELDS = "partition int, offset bigint, record_time timestamp"

ENVELOPE_SCHEMA = "data string, event_type string"
TOPIC_RECORD_SCHEMA = "offset bigint, partition int, topic string, timestamp timestamp, key binary, value binary"
RECORDED_LINE_SCHEMA = "recording_id bigint, line_no bigint, line string"
FEED_CAPTURE_SCHEMA = "capture_id bigint, opened_at timestamp, body string"


def leaf_fields() -> dict[str, str]:
    """Return the type of every non-struct field, keyed by dotted path."""
    leaf_types = {}
    for name, data_type in CHANGE_EVENT.items():
        if isinstance(data_type, Mapping):
            leaf_types.update(
                {
                    f"{name}.{child}": child_type
                    for child, child_type in data_type.items()
                }
            )
        else:
            leaf_types[name] = data_type
    return leaf_types


def event_schema(
    fields: Iterable[str] = EVENT_COLUMNS, json_names: bool = False
) -> str:
    """Build a DDL schema for the given columns or dotted struct fields, such as ``["meta.id", "user"]``."""
    selected_fields: dict = {}
    for path in fields:
        name, _, child = path.partition(".")
        data_type = LOG_MEMBERS.get(name) or CHANGE_EVENT[name]
        output_name = JSON_NAMES.get(name, name) if json_names else name
        selected_fields[output_name] = (
            {**selected_fields.get(output_name, {}), child: data_type[child]}
            if child
            else data_type
        )
    return _to_ddl(selected_fields)


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` if a column is missing. Spark would resolve a missing ``user`` to ``current_user()``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def _to_ddl(fields: Mapping) -> str:
    return ", ".join(
        (
            f"`{name}` struct<{_to_ddl(data_type)}>"
            if isinstance(data_type, Mapping)
            else f"`{name}` {data_type}"
        )
        for name, data_type in fields.items()
    )
