"""Recover events from quarantined records that only have formatting errors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    struct,
    transform,
    try_element_at,
    when,
)

from changetide.functions.columns import all_of, expand_once
from changetide.functions.json_text import is_object, members, decode_utf8
from changetide.operators.codec import decode_envelope
from changetide.schema import CHANGE_EVENT, EVENT_COLUMNS, JSON_NAMES, POSITION_COLUMNS

INTEGER_PATTERN = r"\A-?[0-9]+\z"


def repair(quarantined: DataFrame) -> DataFrame:
    """Return the position, ``reason`` and event for each quarantined record with at least one recoverable field.

    Tolerates a missing envelope, JSON keys in any case, and quoted numbers and booleans. Values are
    never inferred: out-of-range numbers stay null, and records with truncated JSON are dropped.
    """
    passthrough_columns = [*POSITION_COLUMNS, "reason"]
    payload = coalesce("data", decode_utf8("value"))
    return (
        decode_envelope(quarantined, [*passthrough_columns, "value"])
        .select(
            *passthrough_columns, expand_once(_parse_leniently(payload, CHANGE_EVENT))
        )
        .filter(~all_of(col(name).isNull() for name in EVENT_COLUMNS))
    )


def _parse_leniently(text: Column, data_type: str | Mapping) -> Column:
    if data_type == "string":
        return text
    if data_type == "boolean":
        return when(text.isin("true", "false"), text == "true")
    if not isinstance(data_type, Mapping):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))

    def parse_fields(entries: Column) -> Column:
        return struct(
            *(
                _parse_leniently(
                    _get_member_ignore_case(entries, name), field_type
                ).alias(name)
                for name, field_type in data_type.items()
            )
        )

    # Bind the members to a lambda variable so they are parsed only once.
    return when(is_object(text), transform(array(members(text)), parse_fields)[0])


def _get_member_ignore_case(entries: Column, column: str) -> Column:
    """Return the last value whose key matches the column's JSON name, ignoring case."""
    json_name = JSON_NAMES.get(column, column)
    return try_element_at(
        F.filter(entries, lambda entry: lower(entry["key"]) == json_name), lit(-1)
    )["value"]
