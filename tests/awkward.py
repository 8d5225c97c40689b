"""Generate a small synthetic test dataset consisting mostly of edge cases.

Values are sampled from small sets so that ties, duplicates, nulls and boundary values occur together. The data is
skewed: one user, one page and one event id each cover about a third of the rows. Malformed records are intentional.
"""

from __future__ import annotations

import random
from pathlib import Path

from tests.builders import T0, envelope, payload, make_topic_record, write_tables

USERS = [
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "éva",
    "e\u0301va",
    "\uffff",
    "\U0001f600",
    "~guest-1",
    "192.0.2.7",
]
SERVERS = [
    None,
    "",
    "b.quorpedia.example",
    "notquorpedia.example",
    "A.QUORPEDIA.EXAMPLE",
    "a.quorpedia.example.",
]
TITLES = [None, "", "A", "a", "B\nb", 'C"\\', "D]] put in", "E\u2028", "F", "G", "H"]
COMMENTS = [
    None,
    "",
    " ",
    "#Tag #tag,x #t_2\n#z",
    "a#no #1no #é ##no\t#Yes",
    "/* Lead */ some words",
    "run 7: x",
]
SIZES = [None, 0, 50, 50, 500, 500, 500, 501, 2**31 - 1, -(2**31)]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    0,
    59,
    600,
    -1,
    4_102_444_800,
    T0 * 1000,
    2**63 - 1,
    -(2**63),
    T0 - 86_401,
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "plain text",
    "[]",
    '[{"id":1}]',
    "null",
    "{}",
    '{"ID":1,"USER":"x"}',
    '{"id":"7","bot":false,"server_name":"typed.example"}',
    '{"bot":"false","type":"edit"}',
    '{"length":{"old":3000000000,"new":2}}',
    '{"meta":[],"length":5,"user":17}',
    '{"server_name":"cut.example","user":"an',
    '{"server_name":"bad.example","length":{"old":x},"bot":false}',
]
MALFORMED_VALUES = [
    None,
    b"",
    b"\x80\xc1\xbf",
    b'{"data": "{\\"id\\":1}',
    b'{"id":1}',
    b'{"data":null}',
    b"[]",
]
EXTRA_MEMBERS = [
    '"tags":[]',
    '"rank":1',
    '"rank":1.0',
    '"params":{"a":1}',
    '"params":[]',
    '"rev":{"old":null,"n":"1"}',
]
EDGE_CASE_FRAMES = [
    ":ok",
    "retry: 5",
    "event: ping\ndata:",
    "data",
    "data\ndata",
    "id",
    "datum: x",
    "data:  pad\nevent:",
]


def write(folder: Path, seed: int = 0, num_events: int = 900) -> str:
    rng = random.Random(seed)
    archived_events = _events(rng, num_events)
    return write_tables(
        folder,
        wiki_changes=archived_events,
        topic_records=_generate_records(
            rng,
            rng.sample(archived_events, num_events // 10)
            + _events(rng, num_events // 2, newcomers=True),
        ),
        recorded_lines=_generate_lines(rng, _events(rng, num_events // 3)),
        feed_captures=_generate_captures(rng, _events(rng, num_events // 5)),
    )


def _events(rng: random.Random, count: int, newcomers: bool = False) -> list[dict]:
    events = [
        _generate_event(rng, USERS + ["new-1", "new-2"] * newcomers)
        for _ in range(count)
    ]
    return (
        events
        + rng.choices(events, k=count // 10)
        + [{}] * 3
        + [{"meta": {}, "length": {}}]
    )


def _generate_event(rng: random.Random, users: list) -> dict:
    def sample_skewed(hot_key, other_keys: list):
        return hot_key if rng.random() < 0.35 else rng.choice(other_keys)

    event_type = rng.choice(
        ["edit"] * 6 + ["new", "categorize", "categorize", "log", "Edit", None]
    )
    server, title = sample_skewed(
        ("a.quorpedia.example", "Hot"),
        [(sample_skewed("a.quorpedia.example", SERVERS), rng.choice(TITLES))],
    )
    near_boundary_ts = (
        T0
        + 600 * rng.randrange(-3, 16)
        + rng.choice([0, 0, 0, 1, -1, 30, 59, 60, 120, 121])
    )
    category_comment = f"[[{rng.choice(TITLES[1:] + ['Hot'])}]] {rng.choice(['put in', 'put in', 'taken out', 'put in '])}"
    meta = {
        "id": sample_skewed("same", [None, ""] + [f"e{rng.randrange(700)}"] * 30),
        "request_id": sample_skewed("same", [None, "", *(f"r{i}" for i in range(40))]),
        "dt": rng.choice(
            [
                None,
                "",
                *(f"2025-03-30T00:00:{second}Z" for second in ("01", "01.5", "02")),
            ]
        ),
        "topic": rng.choice(["north", "north", "", None]),
        "partition": rng.choice([0, 0, 1, None]),
        "offset": rng.choice(
            [None, rng.randrange(-5, 200), rng.randrange(200), 2**40 + rng.randrange(9)]
        ),
    }
    return {
        "schema_uri": rng.choice([None, "", "/change/1"]),
        "meta": meta if rng.random() < 0.95 else None,
        "id": rng.choice([None, 2**40, *range(12)]),
        "type": event_type,
        "namespace": rng.choice([None, 0, 0, 14]),
        "title": title,
        "comment": (
            category_comment if event_type == "categorize" else rng.choice(COMMENTS)
        ),
        "timestamp": (
            near_boundary_ts
            if rng.random() < 0.88
            else rng.choice(EDGE_CASE_TIMESTAMPS)
        ),
        "user": sample_skewed("busy", users),
        "bot": rng.choice([False] * 6 + [True, None]),
        "minor": rng.choice([False, True, None]),
        "patrolled": rng.choice([False, False, True, None]),
        "server_name": server,
        "length": (
            {"old": rng.choice(SIZES), "new": rng.choice(SIZES)}
            if rng.random() < 0.9
            else None
        ),
    }


def _generate_records(rng: random.Random, events: list[dict]) -> list[dict]:
    values = [*events, *map(envelope, MALFORMED_PAYLOADS), *MALFORMED_VALUES]
    rng.shuffle(values)
    # Leave the 30-minute window starting at 3,600 seconds empty.
    arrival_times = [0, 1799.999, 1800, 5400.5, 7200, 7200, 9000]
    return [
        make_topic_record(
            value, 3 * i, rng.choice([0, 0, 1, 7]), rng.choice(arrival_times)
        )
        for i, value in enumerate(values)
    ]


def _generate_lines(rng: random.Random, events: list[dict]) -> list[dict]:
    lines = [payload(change) for change in events]
    lines += [f"  {line[:-1]},{rng.choice(EXTRA_MEMBERS)}}}\t" for line in lines[:40]]
    lines += [*MALFORMED_PAYLOADS, "\t ", "\u00a0"]
    return [
        {"recording_id": rng.choice([1, 1, 2]), "line_no": i + 1, "line": line}
        for i, line in enumerate(lines)
    ]


def _generate_captures(rng: random.Random, events: list[dict]) -> list[dict]:
    headers = [
        "",
        "event: message\n",
        "event: a\nevent: other\n",
        "id: 1\nid:2\n",
        "id:\n",
    ]
    frames = [
        f"{rng.choice(headers)}data:{rng.choice(['', ' '])}{payload(change)}"
        for change in events
    ]
    frames += [frame.replace(', "type"', ',\ndata: "type"') for frame in frames[:10]]
    frames += [*EDGE_CASE_FRAMES * 3, *(f"data: {text}" for text in MALFORMED_PAYLOADS)]
    rng.shuffle(frames)
    bodies = ["", "\n", "\r\n\r\n\r\n", "data: x", "id: 9\n", "\n\nid: 9\n\n\n"]
    for start in range(0, len(frames), 12):
        text = "".join(
            frame + "\n" * rng.choice([2, 2, 3, 4])
            for frame in frames[start : start + 12]
        )
        bodies.append(
            text[: len(text) - rng.choice([0, 0, 1, 2, 9])].replace(
                "\n", rng.choice(["\n", "\r\n", "\r"])
            )
        )
    return [
        {"capture_id": i, "opened_at": T0 * 1_000_000, "body": body}
        for i, body in enumerate(bodies)
    ]
