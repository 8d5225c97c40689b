"""Test the standard reports and their acceptance checks on handwritten rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from changetide.analytics import acceptance, reports
from changetide.analytics.profiling import infer_schema
from changetide.consumer import consume
from changetide.operators.codec import encode_changes
from changetide.plans import live, recorded, stages
from changetide.session import session_settings
from changetide.sources.recordings import read_with_inferred_schema
from changetide.sources.tables import SERVER_SUFFIX_SETTING
from changetide.streaming.parity import compare_results
from tests.builders import T0, event, create_events_df, create_df, payload
from tests.compare import assert_matches_sql, assert_same_rows, rows

EDGE_CASE_EVENTS = [
    event(0, (100, 150), user="u1"),
    event(59, (150, 140), user="u1"),
    event(60, (None, 30), user="u2", type="new", server_name="de.wikipedia.org"),
    event(30, (10, 30), user="b1", bot=True, server_name="www.wikidata.org"),
    event(61, None, user=None, type="log", server_name="notwikipedia.org"),
    event(62, None, user="u3", type="categorize", bot=None),
    event(None, (1, 2), user="u2"),
    event(300, (None, 5), user="u2", server_name=None),
    event(63, None, user="", type=None, server_name="EN.WIKIPEDIA.ORG"),
    event(600, None, user="u1"),
]


@pytest.fixture
def events(spark):
    return create_events_df(spark, EDGE_CASE_EVENTS)


def test_server_counts_include_bots_and_null_server(events):
    single_event_servers = [
        "de.wikipedia.org",
        "www.wikidata.org",
        "notwikipedia.org",
        "EN.WIKIPEDIA.ORG",
        None,
    ]
    assert dict(rows(reports.server_counts(events))) == {
        "en.wikipedia.org": 5,
        **dict.fromkeys(single_event_servers, 1),
    }


def test_edits_per_minute_counts_all_human_events_matching_server_suffix(events):
    expected = [
        (T0 + start, T0 + start + 60, count)
        for start, count in [(0, 2), (60, 2), (600, 1)]
    ]
    assert_same_rows(reports.edits_per_minute(events), expected)


def test_edits_by_type_excludes_null_bot_flag(events):
    assert dict(rows(reports.edits_by_type(events))) == {
        "edit": 5,
        "log": 1,
        "new": 1,
        None: 1,
    }


def test_user_counts_include_empty_username(events):
    counts = {
        (start - T0, user): count
        for start, _, user, count in rows(reports.user_counts_per_minute(events))
    }
    assert counts == {
        (0, "u1"): 2,
        (60, ""): 1,
        (60, "u2"): 1,
        (300, "u2"): 1,
        (600, "u1"): 1,
    }


def test_window_with_only_null_length_changes_has_null_mean(events):
    means = {
        start - T0: mean
        for start, _, mean in rows(reports.avg_edit_length_change(events))
    }
    assert means == {
        -90: 50,
        -60: 20,
        -30: 20,
        0: 20,
        30: 5,
        210: None,
        240: None,
        270: None,
        300: None,
    }


def test_length_change_does_not_overflow(spark):
    extreme_df = create_events_df(spark, [event(0, (-(2**31), 2**31 - 1))])
    assert {mean for *_, mean in rows(reports.avg_edit_length_change(extreme_df))} == {
        2**32 - 1
    }


def test_missing_user_column_raises_error(events):
    with pytest.raises(ValueError, match="user"):
        reports.user_counts_per_minute(events.drop("user"))


def test_reports_run_on_recordings_with_inferred_schema(spark, events, tmp_path):
    (tmp_path / "night.jsonl").write_text("\n".join(map(payload, EDGE_CASE_EVENTS)))
    inferred_df = read_with_inferred_schema(spark, str(tmp_path))
    for report in reports.get_standard_reports().values():
        assert_same_rows(report.build(inferred_df), report.build(events))


def test_schema_inference_tolerates_field_names_differing_by_case(spark, tmp_path):
    lines = [
        '{"id":1,"meta":{"id":"a"},"tags":[{"n":1}]}',
        '{"ID":2,"meta":{"Id":"b"},"tags":[{"N":2}],"Other":3}',
    ]
    (tmp_path / "night.jsonl").write_text("\n".join(lines))
    actual = rows(read_with_inferred_schema(spark, str(tmp_path)))
    assert actual == [(None, 1, ("a",), [{"n": 1}]), (3, None, (None,), [{"n": None}])]


@pytest.mark.parametrize(
    "query",
    [
        recorded.server_counts,
        recorded.edits_by_type,
        recorded.user_counts_per_minute,
        live.server_counts_stream,
        live.edits_by_type_stream,
        live.user_counts_per_minute_stream,
        stages.sort_totals,
        stages.sort_activity,
    ],
)
def test_totals_are_sorted_descending(spark, data_dir, query):
    counts = [row[-1] for row in rows(query(spark, data_dir))]
    assert counts == sorted(counts, reverse=True) and counts[0] > counts[-1]


def test_server_suffix_is_configurable_per_session(spark, data_dir):
    with session_settings(spark, {SERVER_SUFFIX_SETTING: "quordata.example"}):
        counts_df = recorded.edits_per_minute(spark, data_dir)
    assert (
        assert_matches_sql(
            counts_df,
            recorded.EDITS_PER_MINUTE_SQL.replace("quorpedia", "quordata"),
            data_dir,
        )
        > 0
    )


def test_layout_checks_detect_wrong_columns_and_sort_order(events):
    results = consume(encode_changes(events), list(reports.get_standard_reports()))
    assert acceptance.find_layout_errors(results) == []
    results["server_counts"] = results["server_counts"].orderBy("count")
    results["edits_by_type"] = results["edits_by_type"].withColumnRenamed(
        "count", "total"
    )
    assert [error.split()[0] for error in acceptance.find_layout_errors(results)] == [
        "server_counts",
        "edits_by_type",
    ]


def test_comparison_counts_unmatched_rows(spark):
    schema = "key string, mean double"
    batch_df = create_df(
        spark, [(None, None), ("close", 1.0), ("apart", 1.0), ("missing", 1.0)], schema
    )
    stream_df = create_df(
        spark, [(None, None), ("close", 1 + 1e-12), ("apart", None)], schema
    )
    assert rows(compare_results(batch_df, stream_df, ["key"])) == [(4, 3, 3)]


def test_infers_field_types(spark):
    lines = [
        '{"n":1,"f":1,"e":1e3,"big":9223372036854775808,"q":"7","mix":1,"none":null,"s":{"a":true,"deep":{"x":1}}}',
        ' {"n":-9223372036854775808,"f":1.0,"mix":"1","s":null,"either":{"a":1},"text":"a\\":{\\"b\\\\"} trailing',
        '{"either":[],"twice":"x","twice":2,"user":"true","length":{"old":1,"unit":""}}',
        '{"cut":1',
        '[{"listed":1}]',
    ]
    inferred_df = infer_schema(
        create_df(spark, [(line,) for line in lines], "line string")
    )
    assert {
        path: (data_type, non_null_count)
        for path, data_type, non_null_count, _ in rows(inferred_df)
    } == {
        "n": ("long", 2),
        "f": ("double", 2),
        "e": ("double", 1),
        "big": ("double", 1),
        "q": ("string", 1),
        "mix": ("string", 2),
        "none": ("string", 0),
        "s": ("struct", 1),
        "s.a": ("boolean", 1),
        "s.deep": ("struct", 1),
        "either": ("string", 2),
        "text": ("string", 1),
        "twice": ("long", 1),
        "user": ("string", 1),
        "length": ("struct", 1),
        "length.old": ("long", 1),
        "length.unit": ("string", 1),
    }
    assert sorted(rows(inferred_df.filter(col("declared")).select("path"))) == [
        ("length",),
        ("length.old",),
        ("user",),
    ]
