"""Parsing for server-sent events (SSE), whose frames consist of ``field:value`` lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from changetide.functions.columns import ColumnOrName, as_column

DEFAULT_EVENT_TYPE = "message"
FRAME_END = "\n\n"


def split_frames(body: ColumnOrName) -> Column:
    """Normalize line endings to LF and split after each blank line. Frames keep their terminators."""
    body = as_column(body)
    text = when(body.contains("\r"), regexp_replace(body, "\r\n?", "\n")).otherwise(
        body
    )
    # No CR remains, so it is a safe delimiter; splitting on a single character bypasses the regex engine.
    return split(replace(text, lit(FRAME_END), lit(FRAME_END + "\r")), "\r")


def field_values(lines: ColumnOrName, name: str) -> Column:
    """Return a frame's values for the named field in order, stripping at most one leading space from each."""

    def extract_value(line: Column) -> Column:
        return substr(
            line,
            when(line.startswith(f"{name}: "), len(name) + 3).otherwise(len(name) + 2),
        )

    return transform(
        F.filter(lines, lambda line: line.startswith(f"{name}:") | (line == name)),
        extract_value,
    )


def last_value(lines: ColumnOrName, name: str) -> Column:
    """Return a frame's last value for the named field, or null if the field is absent."""
    return try_element_at(field_values(lines, name), lit(-1))


def event_type_or_default(name: Column) -> Column:
    """Return the event type, defaulting to ``message`` if it is null or empty."""
    return coalesce(nullif(name, lit("")), lit(DEFAULT_EVENT_TYPE))
