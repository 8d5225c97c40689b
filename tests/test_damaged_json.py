"""Fuzz-test decoding against Python's JSON parser using randomly corrupted synthetic events."""

from __future__ import annotations

import json
import random
from collections import defaultdict

import pytest

from changetide.analytics.profiling import infer_schema
from changetide.operators.codec import decode_changes
from changetide.schema import CHANGE_EVENT, EVENT_COLUMNS, JSON_NAMES
from changetide.streaming.cleaning import validate_records
from tests.builders import envelope, create_df
from tests.compare import rows

STRING_VALUES = [
    "",
    "7",
    "true",
    "NaN",
    'a":1,"b',
    'x":"y',
    "\\",
    "é\n\U0001f600",
    "{}",
    "\N{REPLACEMENT CHARACTER}",
]
NUMERIC_VALUES = [
    0,
    -1,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    2**63 - 1,
    2**63,
    -(2**63),
    10**18 - 1,
    1.0,
    0.5,
    1e22,
]
OTHER_VALUES = [None, True, False, [], [1], [{"old": 1}], {}, {"id": {"id": []}}]
NOISE_CHARS = ["", *"{}[]\",:\\ 0-.ex'\t\n\x00/"]
INTEGER_BITS = {"int": 31, "bigint": 63}


class AnyJsonText:
    """Match any string, since the JSON serialization of a non-string value is parser-dependent."""

    def __eq__(self, other) -> bool:
        return isinstance(other, str)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(7)
    return sorted(
        {
            corrupt_text(
                rng, json.dumps(generate_value(rng, CHANGE_EVENT), ensure_ascii=False)
            )
            for _ in range(6000)
        }
    )


def generate_value(rng: random.Random, data_type: str | dict):
    if rng.random() < 0.1:
        return rng.choice(STRING_VALUES + NUMERIC_VALUES + OTHER_VALUES)
    if isinstance(data_type, dict):
        field_names = rng.sample(
            list(data_type), rng.randint(0, min(len(data_type), 6))
        )
        return {
            JSON_NAMES.get(name, name): generate_value(rng, data_type[name])
            for name in field_names
        }
    return rng.choice(
        {"string": STRING_VALUES, "boolean": [True, False]}.get(
            data_type, NUMERIC_VALUES[:3]
        )
    )


def corrupt_text(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    noise = rng.choice(NOISE_CHARS)
    return rng.choice(
        [
            text,
            text[:pos],
            text[:pos] + noise + text[pos:],
            text[:pos] + noise + text[pos + 1 :],
            text * 2,
        ]
    )


def leading_object(text: str) -> dict | None:
    try:
        value, _ = json.JSONDecoder(parse_constant=int).raw_decode(
            text.lstrip(" \t\r\n")
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def matches_type(value, data_type: str | dict) -> bool:
    if isinstance(data_type, dict):
        return isinstance(value, dict)
    if data_type in INTEGER_BITS:
        return (
            type(value) is int
            and -(2 ** INTEGER_BITS[data_type]) <= value < 2 ** INTEGER_BITS[data_type]
        )
    return data_type == "string" or isinstance(value, bool)


def get_child_fields(value: dict, schema: dict) -> list[tuple]:
    return [
        (value.get(JSON_NAMES.get(name, name)), field_type)
        for name, field_type in schema.items()
    ]


def cast_value(value, data_type: str | dict):
    if value is None or not matches_type(value, data_type):
        return None
    if isinstance(data_type, dict):
        return tuple(cast_value(*child) for child in get_child_fields(value, data_type))
    return (
        AnyJsonText() if data_type == "string" and not isinstance(value, str) else value
    )


def has_type_mismatch(value, data_type: str | dict) -> bool:
    if value is None or not matches_type(value, data_type):
        return value is not None
    return isinstance(data_type, dict) and any(
        has_type_mismatch(*child) for child in get_child_fields(value, data_type)
    )


def infer_type(values: list) -> str:
    type_names = {
        bool: "boolean",
        dict: "struct",
        list: "array",
        str: "string",
        int: "double",
        float: "double",
    }
    data_types = {
        "long" if matches_type(value, "bigint") else type_names[type(value)]
        for value in values
        if value is not None
    }
    return (
        min(data_types)
        if len(data_types) == 1 or data_types == {"double", "long"}
        else "string"
    )


def test_every_field_is_decoded_or_null(spark, texts):
    payloads_df = create_df(spark, zip(texts, texts), "given string, data string")
    for text, *actual in rows(decode_changes(payloads_df, keep=["given"])):
        assert cast_value(leading_object(text) or {}, CHANGE_EVENT) == tuple(
            actual
        ), text


@pytest.mark.parametrize("name", ["server_name", "bot", "length"])
def test_single_field_decoding_matches_full_schema_decoding(spark, texts, name):
    payloads_df = create_df(spark, zip(texts, texts), "given string, data string")
    for text, actual in rows(decode_changes(payloads_df, [name], keep=["given"])):
        assert (
            cast_value(leading_object(text) or {}, CHANGE_EVENT)[
                EVENT_COLUMNS.index(name)
            ]
            == actual
        ), text


def test_validation_reports_reason_for_each_invalid_payload(spark, texts):
    def get_expected_reason(text: str) -> str | None:
        if (value := leading_object(text)) is None:
            return "bad_payload" if text else "no_data"
        if has_type_mismatch(value, CHANGE_EVENT):
            return "wrong_kind"
        return (
            "no_known_field"
            if all(field is None for field in cast_value(value, CHANGE_EVENT))
            else None
        )

    records = [(0, offset, envelope(text)) for offset, text in enumerate(texts)]
    validated_df = validate_records(
        create_df(spark, records, "partition int, offset long, value binary")
    )
    for offset, actual in rows(validated_df.select("offset", "reason")):
        assert actual == get_expected_reason(texts[offset]), texts[offset]


def test_inferred_schema_includes_every_field(spark, texts):
    values_by_path = defaultdict(list)
    for event in filter(None, map(leading_object, texts)):
        for name, value in event.items():
            values_by_path[name].append(value)
    for parent in [
        name for name in values_by_path if infer_type(values_by_path[name]) == "struct"
    ]:
        for struct in filter(None, values_by_path[parent]):
            for name, value in struct.items():
                values_by_path[f"{parent}.{name}"].append(value)
    expected = {
        path: (infer_type(values), len(values) - values.count(None))
        for path, values in values_by_path.items()
    }
    schema_df = infer_schema(create_df(spark, zip(texts), "line string"))
    assert {
        path: (data_type, non_null_count)
        for path, data_type, non_null_count, _ in rows(schema_df)
    } == expected
