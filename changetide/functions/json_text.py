"""Strict JSON parsing that handles malformed records without failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    from_json,
    is_valid_utf8,
    lit,
    map_entries,
    regexp_replace,
    size,
    split,
    to_json,
    transform,
    when,
)

from changetide.functions.columns import ColumnOrName, as_column

# Holds the raw text of a record that is malformed or does not match the schema.
CORRUPT_RECORD_COLUMN = "_unparsed"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'


def decode_utf8(binary: ColumnOrName) -> Column:
    """Decode bytes to a string, or null if they are not valid UTF-8.

    Byte-by-byte validation costs as much as parsing. ``split`` uses the much faster JVM decoder, which
    emits a replacement character for each invalid sequence, so only strings containing one are validated.
    """
    text = as_column(binary).cast("string")
    decodes_cleanly = size(split(text, "\N{REPLACEMENT CHARACTER}", 2)) == 1
    return when(decodes_cleanly | is_valid_utf8(text), text)


def to_json_bytes(struct: Column) -> Column:
    """Serialize a struct as UTF-8 JSON, omitting null fields."""
    return to_json(struct).cast("binary")


def parse_object(text: ColumnOrName, schema: str = "") -> Column:
    """Parse JSON with the DDL ``schema`` plus ``CORRUPT_RECORD_COLUMN``, which is set on a syntax or type error."""
    fields = ", ".join(filter(None, [schema, f"{CORRUPT_RECORD_COLUMN} string"]))
    return from_json(
        text,
        fields,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN},
    )


def is_object(text: ColumnOrName) -> Column:
    """Check whether the text starts with a complete JSON object. Never returns null."""
    valid_result = F.struct(lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    return parse_object(text).eqNullSafe(valid_result)


def null_if_incomplete(parsed: Column) -> Column:
    """Return the ``parse_object`` result, or null if the input was not a complete JSON object.

    Spark returns partial results on a type mismatch, which is intended, but also on some syntax
    errors. Only the few records flagged as corrupt are reparsed to distinguish the two cases.
    """
    corrupt_record = parsed[CORRUPT_RECORD_COLUMN]
    return when(corrupt_record.isNull() | is_object(corrupt_record), parsed)


def members(text: ColumnOrName) -> Column:
    """Return a JSON object's ``(key, value)`` entries as strings, keeping the last value of a duplicate key."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~array_contains(
                F.slice(keys, i + 2, size(keys)), entry["key"]
            ),
        )
        return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
            deduplicated
        )

    # Bind the parsed entries to a lambda variable so the JSON is parsed only once.
    return transform(
        array(map_entries(from_json(text, "map<string,string>"))), deduplicate_keys
    )[0]


def json_skeleton(text: ColumnOrName) -> Column:
    """Replace most strings in valid JSON with ``"0"`` and most integers with ``0``, preserving keys and types."""
    # A quote between a word character and a colon can only be the end of a key.
    scalar_pattern = (
        rf'"(?<=\w"):\s*+(?:(?<quote>"){STRING_CONTENT}"|-?\d{{1,18}}+(?![\d.eE]))'
    )
    return regexp_replace(text, scalar_pattern, '":${quote}0${quote}')


def blank_string_values(text: ColumnOrName) -> Column:
    """Replace every string value in valid JSON with an empty string, preserving keys."""
    return regexp_replace(
        text, rf'("{STRING_CONTENT}"\s*:)|("){STRING_CONTENT}(")', "$1$2$3"
    )


def value_kind(value: ColumnOrName) -> Column:
    """Infer the type of a value from ``members(blank_string_values(...))``. Returns null for a JSON null."""
    value = as_column(value)
    return (
        when(value == "", "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.try_cast("bigint").isNotNull(), "long")
        .when(value.isNotNull(), "double")
    )
