"""Tests for encoding and decoding SSE frames, envelopes and events. All malformed inputs are synthetic."""

from __future__ import annotations

import json

import pytest

from changetide.operators import codec
from changetide.plans import stages
from changetide.schema import EVENT_COLUMNS
from changetide.streaming.cleaning import validate_records
from tests.builders import envelope, event, create_events_df, create_df
from tests.compare import assert_same_rows, connect_duckdb, rows

NULL_ROW = (None, None, None, None)
PAYLOADS = {
    '{"id":1,"extra":5}': (1, None, None, None),
    ' \t{"id":1} and then some': (1, None, None, None),
    '{"ID":1}': NULL_ROW,
    '{"id":"7","bot":false}': (None, None, False, None),
    '{"id":1.0,"bot":"false","user":"u"}': (None, "u", None, None),
    '{"id":99999999999999999999,"user":true}': (None, "true", None, None),
    '{"user":{"a":[1]}}': (None, '{"a":[1]}', None, None),
    '{"length":{"old":3000000000,"new":2}}': (None, None, None, (None, 2)),
    '{"length":{}}': (None, None, None, (None, None)),
    '{"length":[{"old":1}],"id":2}': (2, None, None, None),
    '{"id":1,': NULL_ROW,
    '{"id":1,"length":{"old":1,"new":2}': NULL_ROW,
    '{"id":1,"length":{"old":1,}}': NULL_ROW,
    '{"id":1,"user":"a\n}': NULL_ROW,
    "{'id':1}": NULL_ROW,
    '[{"id":1}]': NULL_ROW,
    "nope": NULL_ROW,
    "": NULL_ROW,
    None: NULL_ROW,
}


def test_type_mismatch_nulls_field_and_malformed_json_nulls_row(spark):
    payloads_df = create_df(
        spark, [(text, text) for text in PAYLOADS], "given string, data string"
    )
    decoded_df = codec.decode_changes(
        payloads_df, ["id", "user", "bot", "length"], keep=["given"]
    )
    assert {payload: tuple(fields) for payload, *fields in rows(decoded_df)} == PAYLOADS


def test_decoding_field_subset_matches_full_decode(spark):
    payloads_df = create_df(spark, [(text,) for text in PAYLOADS], "data string")
    assert_same_rows(
        codec.decode_changes(payloads_df, ["id"]),
        codec.decode_changes(payloads_df).select("id"),
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_frames_with_data_are_relayed_unchanged(spark, line_end):
    frames = [
        ":ok",
        'event: message\nid: 1\ndata: {"a":1}',
        'data: {"a":\ndata:  2}',
        "event: ping\ndata:",
        "event: first\nevent:other\ndata:x:  y\u0085",
        "event: first\nevent\nData: no\ndata\ndata",
        "data: cut of",
    ]
    captures_df = create_df(
        spark, [("\n\n".join(frames).replace("\n", line_end),)], "body string"
    )
    assert rows(codec.extract_feed_payloads(captures_df)) == [
        ('{"a":1}', "message"),
        ('{"a":\n 2}', "message"),
        ("x:  y\u0085", "other"),
        ("\n", "message"),
        ("cut of", "message"),
    ]


def test_events_round_trip_through_codec(spark):
    events_df = create_events_df(
        spark,
        [
            event(
                comment='q"\\\n\r\x00 \U0001f600',
                schema_uri="/change/1",
                user="",
                uid="a",
            ),
            event(sizes=(None, -(2**31)), timestamp=2**63 - 1),
            {"meta": {}, "length": {}},
            {},
        ],
    )
    records_df = codec.encode_envelope(codec.encode_changes(events_df))
    decoded_df = codec.decode_changes(codec.decode_envelope(records_df))
    assert tuple(decoded_df.columns) == EVENT_COLUMNS
    assert_same_rows(decoded_df, events_df)


def test_envelopes_are_plain_utf8_json(spark, any_dir):
    messages = [
        json.loads(value.decode())
        for (value,) in rows(stages.encode_envelope(spark, any_dir))
    ]
    expected = (
        connect_duckdb(any_dir).sql(stages.FILTER_NONEMPTY_PAYLOAD_SQL).fetchall()
    )
    assert_same_rows([tuple(message.values()) for message in messages], expected)


def test_malformed_record_gets_first_matching_rejection_reason(spark):
    reasons = {
        None: "no_value",
        b"": "no_value",
        b" ": "bad_envelope",
        b'{"data": "{\\"user\\":\\"\xff\\"}"}': "bad_envelope",
        b'{"data": "{}"': "bad_envelope",
        b'{"DATA": "{}"}': "no_data",
        envelope(""): "no_data",
        envelope(" "): "bad_payload",
        envelope('{"id":"7"'): "bad_payload",
        envelope('{"id":1,"meta":{"id":}}'): "bad_payload",
        envelope('{"id":"7"}'): "wrong_kind",
        envelope('{"id":1,"meta":{"partition":3000000000}}'): "wrong_kind",
        envelope('{"id":null,"other":1}'): "no_known_field",
        envelope('{"meta":{}}'): None,
        '{"data": "{\\"user\\":\\"\N{REPLACEMENT CHARACTER}\\"}"}'.encode(): None,
        b'{"data": "{\\"id\\":1}", "other": "\xed\xa0\x80"}': "bad_envelope",
        envelope('{"user":5} more'): None,
    }
    records_df = create_df(
        spark,
        [(0, *entry) for entry in enumerate(reasons)],
        "partition int, offset long, value binary",
    )
    expected = [
        (reason, value if reason else None) for value, reason in reasons.items()
    ]
    assert (
        rows(validate_records(records_df).orderBy("offset").select("reason", "value"))
        == expected
    )
