"""Tests for abuse detection signals. All account names are fictional."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from changetide.analytics import abuse
from changetide.plans import editors
from tests.builders import T0, event, create_events_df
from tests.compare import assert_same_rows, connect_duckdb, rows


def test_spree_requires_four_servers_within_one_window(spark):
    def make_cross_wiki_events(user, times, **fields):
        return [
            event(event_time, user=user, server_name=f"server{i}", **fields)
            for i, event_time in enumerate(times)
        ]

    events = [
        *make_cross_wiki_events("quick", [0, 1, 2, 299, 300]),
        *make_cross_wiki_events("just in", [0, 1, 2, 599]),
        *make_cross_wiki_events("just out", [0, 1, 2, 600]),
        *make_cross_wiki_events("repeated", [0, 1, 2]) * 2,
        *make_cross_wiki_events("flagged", [0, 1, 2, 3], bot=True),
        *make_cross_wiki_events("logging", [0, 1, 2, 3], type="log"),
        *make_cross_wiki_events(None, [0, 1, 2, 3]),
    ]
    assert_same_rows(
        abuse.cross_wiki_sprees(create_events_df(spark, events)),
        [("quick", 2, 5, T0), ("just in", 1, 4, T0)],
    )


def test_lookalikes_map_to_most_active_name_variant(spark):
    original = "Éva"
    lookalikes = ["éva", "E\u0301va", " Éva ", "É\u200bva"]
    names = [original] * 2 + lookalikes + ["Eva", "É va", "bob", "Bob", None, ""]
    actual_df = abuse.lookalike_accounts(
        create_events_df(spark, [event(user=name) for name in names])
    )
    assert_same_rows(
        actual_df,
        [*((name, 1, original, 2) for name in lookalikes), ("bob", 1, "Bob", 1)],
    )


def test_lookalike_accounts(spark, any_dir):
    name_variants = defaultdict(list)
    counts_sql = 'SELECT "user", count(*) FROM wiki_changes WHERE "user" IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1'
    for user, event_count in connect_duckdb(any_dir).sql(counts_sql).fetchall():
        name_variants[unicodedata.normalize("NFKC", user.strip(" ")).casefold()].append(
            (user, event_count)
        )
    expected = [
        (*other, *most_active)
        for most_active, *others in name_variants.values()
        for other in others
    ]
    assert expected
    assert_same_rows(rows(editors.lookalike_accounts(spark, any_dir)), expected)
