"""Edge-case tests for named queries, using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import datetime

import pytest

from changetide.analytics.reports import get_standard_reports
from changetide.plans.catalog import build_catalog
from changetide.sources.tables import Tables
from changetide.streaming import deliveries
from tests.builders import (
    T0,
    event,
    delete_last_commit,
    payload,
    make_topic_record,
    write_tables,
)
from tests.compare import assert_same_rows, rows

EN_WIKI = "en.wikipedia.org"
HOUR = 3600


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query over archived events, or over other tables given by name."""

    def run_query(name: str, events=(), **tables):
        return build_catalog()[name].run(
            spark, write_tables(tmp_path, wiki_changes=list(events), **tables)
        )

    return run_query


def make_user_events(users, event_time: int = 0, **fields) -> list[dict]:
    return [event(event_time, user=user, **fields) for user in users]


def test_rollup_distinguishes_null_group_from_subtotal(run):
    result_df = run(
        "activity_rollup",
        [event(0), event(3599, server_name=None, bot=None), event(None)],
    )
    totals = (2, 0, 1, 1)
    human = (1, 0, 1, 1)
    null_bot = (1, 0, 0, 1)
    expected = [(0, None, None, None, *totals), (1, T0, None, None, *totals)]
    expected += [(2, T0, EN_WIKI, None, *human), (2, T0, None, None, *null_bot)]
    assert_same_rows(
        result_df,
        [*expected, (3, T0, EN_WIKI, "edit", *human), (3, T0, None, "edit", *null_bot)],
    )


def test_top_users_breaks_ties_by_code_point_and_counts_unranked_users_in_share(run):
    result_df = run(
        "top_users_per_minute",
        [*make_user_events("ccbaZ", 59), event(59, bot=None), event(60, user="")],
    )
    expected = [
        (T0, 1, "c", 2, 0.4),
        (T0, 2, "Z", 1, 0.2),
        (T0, 3, "a", 1, 0.2),
        (T0 + 60, 1, "", 1, 1.0),
    ]
    assert_same_rows(result_df, expected)


def test_top_pages_breaks_ties_by_editor_count_and_limits_to_ten(run):
    events = [
        *make_user_events("ab", title="z"),
        *make_user_events(["a", None], title="y"),
        *(event(None, title=title) for title in "abcdefghi"),
    ]
    single_edit_rows = [
        (EN_WIKI, rank, title, 1, 1) for rank, title in enumerate("abcdefgh", 3)
    ]
    assert_same_rows(
        run("top_pages_per_server", events),
        [(EN_WIKI, 1, "z", 2, 2), (EN_WIKI, 2, "y", 2, 1), *single_edit_rows],
    )


def test_trending_pages_compares_only_with_previous_clock_hour(run):
    result_df = run(
        "trending_pages",
        [
            *make_user_events("aab"),
            *make_user_events("cd", HOUR),
            *make_user_events("abc", 2 * HOUR),
            *make_user_events("a", 4 * HOUR),
        ],
    )
    expected = [(T0, 2, 0, 2), (T0 + 2 * HOUR, 3, 2, 1), (T0 + 4 * HOUR, 1, 0, 1)]
    assert_same_rows(
        result_df.select("hour_start", "editors", "editors_before", "gain"), expected
    )


def test_moving_average_spans_hour_boundary(run):
    result_df = run("edit_rate_series", [event(HOUR - 1), event(HOUR), event(3 * HOUR)])
    by_minute = {(start - T0) // 60: metrics for _, start, *metrics in rows(result_df)}
    assert by_minute.keys() == {*range(120), *range(180, 240)}
    expected = [[0, 0, 0], [1, 0.4, 2], [0, 0.4, 2], [0, 0.2, 2], [0, 0, 3]]
    assert [by_minute[minute] for minute in (58, 60, 63, 64, 239)] == expected


def test_spike_must_exceed_three_standard_deviations(run):
    # Two events every other minute give a mean and standard deviation of 1; with four events, both are 2.
    baselines = [
        event(120 * step, server_name=name) for step in range(15) for name in "aabbbb"
    ]
    result_df = run(
        "edit_rate_spikes",
        baselines
        + [event(1800, server_name=name) for name in 5 * "a" + 8 * "b" + 4 * "c"],
    )
    assert_same_rows(result_df, [("a", T0 + 1800, 5, 1.0, 1.0)])


def test_extracts_and_lowercases_valid_hashtags(run):
    events = [
        event(comment="#Wiki_1-x a#no #1no #wiki_1\t#caté"),
        event(comment="#WIKI_1", bot=True, user=None),
    ]
    assert_same_rows(
        run("comment_hashtags", events), [("wiki_1", 2, 1, 1, 1), ("cat", 1, 0, 1, 1)]
    )


def test_growth_does_not_overflow_and_counts_unknown_sizes(run):
    events = [
        event(0, (-(2**31), 2**31 - 1)),
        event(0, (9, 2)),
        event(0, (None, 5)),
        event(86_399, (3, 5), type="new"),
    ]
    expected = (
        datetime.date(2025, 3, 30),
        EN_WIKI,
        None,
        1,
        3,
        1,
        2**32 + 4,
        7,
        2**32 - 3,
    )
    assert_same_rows(run("content_growth", events), [expected])


def test_percentile_positions_round_up(run):
    events = [
        event(None, (0, size_delta)) for size_delta in [-1000, *range(1, 20), 1000]
    ]
    assert_same_rows(
        run("edit_size_percentiles", events), [(EN_WIKI, False, 21, 1, 10, 19, 10.0)]
    )


def test_backlog_excludes_change_if_any_duplicate_is_patrolled(run):
    event_specs = [
        (0, "a", False),
        (1, "a", True),
        (9, "b", False),
        (7, "b", False),
        (2, "c", None),
    ]
    result_df = run(
        "patrol_backlog",
        [event(ts, uid=uid, patrolled=flag) for ts, uid, flag in event_specs],
    )
    assert_same_rows(result_df, [(EN_WIKI, 2, 1, 0.5, T0 + 7)])


def test_thirty_minute_gap_does_not_end_session(run):
    event_specs = [(0, "b"), (0, "b"), (1800, "a"), (3601, "a"), (3611, None)]
    result_df = run(
        "editor_profiles", [event(ts, server_name=server) for ts, server in event_specs]
    )
    assert_same_rows(result_df, [("ann", 5, 0, 2, "a", T0, T0 + 3611, 2, 1810, 1800)])


def test_fast_editor_requires_ten_edits_within_sixty_seconds(run):
    edit_times = {"fast": [*range(9), 59, 60], "slow": [0, *range(9), 60]}
    events = [
        event(ts, uid=str(ts), user=user)
        for user in edit_times
        for ts in edit_times[user]
    ]
    assert_same_rows(run("fast_unflagged_editors", events), [("fast", 11, 10, T0 + 59)])


def test_retention_groups_cohorts_by_clock_hour(run):
    result_df = run(
        "editor_retention",
        [*make_user_events("ab", HOUR - 1), *make_user_events("aac", HOUR)],
    )
    assert_same_rows(
        result_df, [(T0, 0, 2, 2, 1.0), (T0, 1, 2, 1, 0.5), (T0 + HOUR, 0, 1, 1, 1.0)]
    )


def test_editor_concentration_half_share_threshold_is_inclusive(run):
    result_df = run(
        "editor_concentration",
        [*make_user_events("aaabbc"), *make_user_events("abcd", server_name="even")],
    )
    assert_same_rows(
        result_df, [(EN_WIKI, 3, 6, 0.5, 1, 4 / 18), ("even", 4, 4, 0.25, 2, 0.0)]
    )


def test_incomplete_frame_does_not_advance_resume_id(run):
    bodies = [":hi\r\n\r\nid: 1\r\nevent: error\r\ndata: x\r\n\r\nid: 2\r\n", ""]
    result_df = run(
        "feed_frame_audit",
        feed_captures=[
            {"capture_id": n, "body": body} for n, body in enumerate(bodies)
        ],
    )
    assert_same_rows(result_df, [(0, 3, 1, 1, True, "1"), (1, 0, 0, 0, False, None)])


def test_missing_event_at_latest_topic_event_time_is_lost_not_pending(run):
    a, b, c, d = (event(meta={"id": uid, "dt": dt}) for uid, dt in zip("abcd", "1223"))
    capture = {
        "capture_id": 1,
        "body": "".join(f"data: {payload(message)}\n\n" for message in (a, a, b, c, d)),
    }
    records = [
        make_topic_record(message, offset) for offset, message in enumerate((a, b, b))
    ]
    result_df = run("relay_loss_audit", feed_captures=[capture], topic_records=records)
    expected = [
        ("a", 2, 1, "delivered"),
        ("b", 1, 2, "doubled"),
        ("c", 1, 0, "lost"),
        ("d", 1, 0, "pending"),
    ]
    assert_same_rows(result_df, expected)


def test_lags_are_whole_seconds_and_may_be_negative(run):
    records = [
        make_topic_record(event(ts), offset, arrived=arrival_ts)
        for offset, (ts, arrival_ts) in enumerate([(0, 120.9), (0, 121), (605, 599.9)])
    ]
    assert_same_rows(
        run("delivery_lag", topic_records=records), [(T0, 3, 120, 121, 121, 121, 1)]
    )


def test_event_is_late_when_window_ends_at_partition_watermark(run):
    records = [
        make_topic_record(event(120), 0),
        make_topic_record(event(59), 1),
        make_topic_record(event(60), 2),
        make_topic_record(event(0), 3, partition=1),
    ]
    expected = [
        (0, 4, 2, 2),
        (30, 4, 1, 1),
        (60, 4, 1, 1),
        *((limit, 4, 0, 0) for limit in (120, 300, 900, 3600)),
    ]
    assert_same_rows(run("lateness_limit_tradeoff", topic_records=records), expected)


def test_field_profile_distinguishes_null_empty_and_whitespace(run):
    profiles = {
        field: metrics
        for _, field, *metrics in rows(
            run("field_profile", make_user_events([None, "", "", " "]))
        )
    }
    assert len(profiles) == 25 and (profiles["user"], profiles["meta.id"]) == (
        [4, 1, 2, 2],
        [4, 4, 0, 0],
    )


def test_tied_servers_share_rank_in_each_snapshot(run):
    arrivals = [("a", 0), ("b", 1799.9), ("b", 1800), (None, 1800)]
    records = [
        make_topic_record(event(server_name=name), offset, arrived=arrival_ts)
        for offset, (name, arrival_ts) in enumerate(arrivals)
    ]
    second_snapshot = [
        (T0 + 1800, "b", 2, 1),
        (T0 + 1800, "a", 1, 2),
        (T0 + 1800, None, 1, 2),
    ]
    result_df = run("server_counts_snapshot_history", topic_records=records)
    assert_same_rows(result_df, [(T0, "a", 1, 1), (T0, "b", 1, 1), *second_snapshot])


def test_changes_count_as_hidden_only_for_misspelt_host_suffix(run):
    host = "en.quorpedia.example"
    result_df = run(
        "misspelt_servers",
        [event(server_name=name) for name in (host, f"{host}.", host.capitalize())],
    )
    assert_same_rows(
        result_df, [(f"{host}.", host, 1, 1), (host.capitalize(), host, 1, 0)]
    )


def test_outage_requires_gap_over_one_minute_across_all_partitions(run):
    times = [(0, 0), (60, 60), (61, 121), (121, 122)]
    records = [
        make_topic_record(event(ts), 0, partition, arrival_ts)
        for partition, (ts, arrival_ts) in enumerate(times)
    ]
    assert_same_rows(
        run("topic_outages", topic_records=records),
        [("sse-topic", T0 + 60, T0 + 121, 61, 1)],
    )


def test_partition_skew_accounts_for_idle_partitions(run):
    records = [make_topic_record(b"x", 0, partition) for partition in range(4)] + [
        make_topic_record(None, 1, arrived=600)
    ]
    result_df = run("topic_partition_load", topic_records=records).drop("topic")
    assert_same_rows(
        result_df,
        [
            *((T0, partition, 1, 1, 1.0) for partition in range(4)),
            (T0 + 600, 0, 1, 0, 4.0),
        ],
    )


def test_fan_out_excludes_requests_without_save(run):
    event_specs = [
        ("r", "a", "edit"),
        ("r", "a", "edit"),
        ("r", "b", "categorize"),
        ("s", "c", "new"),
        ("t", "d", "log"),
    ]
    events = [
        event(type=event_type, meta={"request_id": request_id, "id": uid})
        for request_id, uid, event_type in event_specs
    ]
    assert_same_rows(run("save_fan_out", events), [(EN_WIKI, 2, 3, 1.5, 2)])


def test_returning_editor_requires_gap_over_thirty_minutes(run):
    first_saves = [event(0, (100, 150)), event(10, (150, 100), user="bob")]
    later_saves = [event(1801, title="Second"), event(1810, user="bob", title="Third")]
    assert_same_rows(
        run("first_save_outcomes", first_saves + later_saves),
        [(EN_WIKI, True, 1, 1, 1.0), (EN_WIKI, False, 1, 0, 0.0)],
    )


def test_patrol_delay_spans_first_unpatrolled_to_first_patrolled_event(run):
    event_specs = [
        ("a", 0, False),
        ("a", 3, False),
        ("a", 9, True),
        ("b", 1, False),
        ("b", 3, True),
        ("c", 5, True),
    ]
    events = [
        event(meta={"id": uid, "dt": f"2025-03-30T00:00:0{ts}Z"}, patrolled=flag)
        for uid, ts, flag in event_specs
    ]
    assert_same_rows(run("patrol_delay", events), [(EN_WIKI, 2, 2, 9, 9)])


@pytest.mark.parametrize(
    ("job_of", "report", "expected"),
    [
        (
            deliveries.labelled_user_counts_job,
            "user_counts_per_minute",
            [(T0, T0, "ann", 1), (T0 + 1800, T0, "ann", 2)],
        ),
        (
            deliveries.current_means_job,
            "avg_edit_length_change",
            [
                (T0 + start, T0 + start + 120, 15.0, T0 + 1800)
                for start in (-90, -60, -30, 0)
            ],
        ),
    ],
)
def test_delivery_job_resumes_after_mid_batch_crash(
    spark, tmp_path, out, job_of, report, expected
):
    records = [
        make_topic_record(event(0, (0, 10)), 0),
        make_topic_record(event(1, (0, 20)), 1, arrived=1800),
    ]
    topic = Tables(spark, write_tables(tmp_path, topic_records=records)).topic()
    for _ in records:
        replay = deliveries.half_hourly_replay(
            topic, get_standard_reports()[report].fields, f"{out}/replay"
        )
        replay.deliver_next()
        result_df = job_of(replay.stream(), f"{out}/job").catch_up()
        delete_last_commit(f"{out}/job")
    assert_same_rows(result_df, expected)
