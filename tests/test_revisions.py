"""Boundary tests for page histories and edit war detection. All users are fictional."""

from __future__ import annotations

import pytest

from changetide.analytics import revisions
from changetide.operators.sequences import SLICE_ROWS_SETTING
from changetide.session import session_settings
from tests.builders import T0, event, create_events_df
from tests.compare import assert_same_rows


@pytest.fixture(params=["2", "1000"], ids=["sliced", "whole"], autouse=True)
def slice_rows(spark, request):
    with session_settings(spark, {SLICE_ROWS_SETTING: request.param}):
        yield


def make_edit_war_events(title: str, *timestamps: int) -> list[dict]:
    """Build alternating edits in which Ann increases the page size and Bob reverts it."""
    edits = [("ann", (10, 20)), ("bob", (20, 10))]
    return [
        event(ts, edits[i % 2][1], user=edits[i % 2][0], title=title)
        for i, ts in enumerate(timestamps)
    ]


def test_edit_war_requires_three_reverts_with_max_gap_of_one_hour(spark):
    one_sided_events = [
        event(10 * i + offset, sizes, user=user, title="one-sided")
        for i in range(1, 5)
        for offset, sizes, user in [(0, (0, i), "ann"), (1, (i, 0), "bob")]
    ]
    events = [
        *make_edit_war_events("slow", 0, 1, 3601, 7201) * 3,
        *make_edit_war_events("too slow", 0, 1, 3601, 7202),
        *make_edit_war_events("twice", 0, 1, 2, 3, 4000, 4001, 4002, 4003),
        *one_sided_events,
    ]
    wars_df = revisions.edit_wars(create_events_df(spark, events)).drop("server_name")
    expected = [
        ("slow", 1, 7201, 1, 2),
        ("twice", 1, 3, 1, 2),
        ("twice", 4000, 4003, 2, 2),
    ]
    assert_same_rows(
        wars_df,
        [
            (title, "ann", "bob", T0 + start, T0 + end, a, b)
            for title, start, end, a, b in expected
        ],
    )


def test_size_history_breaks_ties_and_flags_missing_revisions(spark):
    events = [
        event(0, (None, 5), type="new"),
        *[event(9, (5, 6), id=2)] * 20,
        event(9, (7, 8), id=3),
        event(9, (None, 7), id=3),
        event(20, (99, 1)),
        event(30, (1, None)),
    ]
    history_df = revisions.page_size_history(create_events_df(spark, events))
    contiguous_revisions = [
        (1, 5, T0 + 9),
        (2, 6, T0 + 9),
        (3, 7, T0 + 9),
        (4, 8, T0 + 20),
    ]
    expected = [
        *((*revision, False) for revision in contiguous_revisions),
        (5, 1, None, True),
    ]
    assert_same_rows(
        history_df.select("revision_no", "size", "valid_to", "chain_break"), expected
    )
