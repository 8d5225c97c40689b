"""Multi-batch tests for stateful jobs. Each step stops the job, and the next resumes from its checkpoint."""

from __future__ import annotations

from contextlib import closing
from pathlib import Path

import pytest
from pyspark import SparkContext

from changetide.streaming import cleaning, editors, pages, servers, undeclared
from changetide.streaming.jobs import BACKLOG_POLICY
from tests.builders import T0, event, create_events_df, delete_last_commit
from tests.compare import rows


def since_t0(cell):
    return cell - T0 if isinstance(cell, int) and cell > T0 / 2 else cell


@pytest.fixture(params=["stopped", "crashed"])
def step(request, inbox, out):
    """Send records, run a job on them, and return its result with timestamps as seconds since ``T0``."""

    def run_step(job_factory, *records, columns=None, **send_options) -> list[tuple]:
        inbox.send(*records, **send_options)
        result_df = job_factory(inbox.stream(), out).catch_up()
        result_rows = rows(result_df.select(*columns.split()) if columns else result_df)
        if request.param == "crashed":
            delete_last_commit(out)
        relative_rows = [tuple(map(since_t0, row)) for row in result_rows]
        return sorted(
            relative_rows, key=lambda row: [(cell is None, cell) for cell in row]
        )

    return run_step


def test_each_record_is_archived_or_quarantined(spark, step, out):
    # The invalid bytes simulate a record corrupted in transit.
    step(cleaning.quarantine_job, event(id=1), b"\x80junk")
    quarantined = step(
        cleaning.quarantine_job, event(id=2), columns="offset reason value"
    )
    assert quarantined == [(1, "bad_envelope", b"\x80junk")]
    assert sorted(rows(spark.read.parquet(f"{out}/archive").select("id"))) == [
        (1,),
        (2,),
    ]


def test_only_valid_timestamps_reach_windowed_jobs(spark, step, out):
    events = [
        event(60),
        event(61),
        event(-86_400),
        event(-86_401),
        event(None),
        event(timestamp=T0 * 1000),
    ]
    verdicts = step(
        cleaning.time_validation_job, *events, arrived=0.999, columns="offset verdict"
    )
    assert [verdict for _, verdict in verdicts] == [
        "ok",
        "future",
        "ok",
        "stale",
        "missing",
        "out_of_range",
    ]
    assert sorted(rows(spark.read.parquet(f"{out}/valid").select("offset"))) == [
        (0,),
        (2,),
    ]


def test_dedup_removes_duplicates_after_restart(spark, step, out):
    step(
        cleaning.dedup_job,
        event(uid="a", comment="first"),
        event(uid="a", comment="second"),
        event(),
        arrived=9,
    )
    next_batch = event(uid="a", comment="stamped earlier"), event(
        uid="b", comment="new"
    )
    assert step(
        cleaning.dedup_job, *next_batch, partition=1, arrived=1, columns="comment"
    ) == [("first",), ("new",)]
    assert spark.read.parquet(f"{out}/without_id").count() == 1


def test_dedup_keeps_earliest_record_across_backlog_batches(spark, inbox, step, out):
    def create_per_file_job(_, path):
        return cleaning.dedup_job(inbox.stream_by_file(), path)

    inbox.send(event(uid="a", comment="second"), event(), arrived=9)
    assert step(
        create_per_file_job,
        event(uid="a", comment="first"),
        partition=1,
        arrived=5,
        columns="comment",
    ) == [("first",)]
    inbox.send(
        event(uid="a", comment="stamped earlier"),
        event(uid="b", comment="tied"),
        partition=1,
        arrived=1,
    )
    assert step(
        create_per_file_job, event(uid="b", comment="new"), arrived=1, columns="comment"
    ) == [("first",), ("new",)]
    assert spark.read.parquet(f"{out}/without_id").count() == 1
    assert not list(Path(out, "_waiting").rglob("*.parquet"))


def test_interrupted_backlog_is_finalized_by_next_run(inbox, step, out):
    inbox.send(
        event(uid="a", comment="second"), event(uid="b", comment="only"), arrived=9
    )
    job = cleaning.dedup_job(inbox.stream_by_file(), out)
    with closing(job.phases(BACKLOG_POLICY)) as phases:
        next(phases).awaitTermination()
    assert job.result().isEmpty()
    earliest_event = event(uid="a", comment="first")
    assert step(cleaning.dedup_job, earliest_event, arrived=1, columns="comment") == [
        ("first",),
        ("only",),
    ]
    assert step(cleaning.dedup_job, earliest_event, columns="comment") == [
        ("first",),
        ("only",),
    ]


def test_open_minute_window_is_emitted_by_later_run(step):
    columns = "minute_start events human_events"
    assert step(servers.closed_minutes_job, event(0), event(179), columns=columns) == []
    assert step(
        servers.closed_minutes_job, event(5, bot=True), event(180), columns=columns
    ) == [(0, 2, 1)]
    assert step(servers.closed_minutes_job, event(6), event(300), columns=columns) == [
        (0, 2, 1),
        (120, 1, 1),
    ]


def test_inactivity_is_reported_before_server_resumes(step):
    def server_event(server, timestamp):
        return event(timestamp, server_name=server)

    assert (
        step(
            servers.silence_job,
            server_event("quiet", 0),
            server_event("busy", 400),
            server_event("busy", 720),
        )
        == []
    )
    assert step(servers.silence_job, server_event("busy", 721)) == [("quiet", 0, None)]
    assert step(servers.silence_job, server_event("quiet", 900)) == [("quiet", 0, 900)]
    assert step(
        servers.silence_job, server_event("quiet", 800), server_event("quiet", 100)
    ) == [("quiet", 0, 800)]
    assert step(servers.silence_job, server_event("quiet", 1500)) == [
        ("busy", 721, None),
        ("quiet", 0, 800),
    ]
    assert step(servers.silence_job, server_event(None, 9000)) == [
        ("busy", 721, None),
        ("quiet", 0, 800),
    ]


def test_late_event_does_not_overwrite_newer_page_state(step):
    columns = "last_changed last_user size created_at changes"
    assert step(pages.page_state_job, event(9000, (1, 2)), columns=columns) == [
        (9000, "ann", 2, None, 1)
    ]
    creation = event(0, (None, 1), type="new", user="bob")
    assert step(pages.page_state_job, creation, creation, columns=columns) == [
        (9000, "ann", 2, 0, 3)
    ]
    assert step(
        pages.page_state_job, event(9001, None, user=None), columns=columns
    ) == [(9001, None, None, 0, 4)]


def test_hot_page_requires_three_distinct_editors(step):
    columns = "window_start editors edits"
    assert (
        step(
            pages.hot_pages_job,
            event(0),
            event(1),
            event(300, user="bob"),
            columns=columns,
        )
        == []
    )
    assert step(
        pages.hot_pages_job, event(301), event(302, user="eve"), columns=columns
    ) == [(0, 3, 5), (300, 3, 3)]
    assert step(pages.hot_pages_job, event(600, user="joe"), columns=columns) == [
        (0, 3, 5),
        (300, 4, 4),
    ]


def test_followup_is_matched_once_regardless_of_arrival_order(step):
    columns = "creator editor edited_at"
    creation = event(0, type="new")
    assert (
        step(pages.followups_job, event(50, user="bob"), event(51), columns=columns)
        == []
    )
    assert step(pages.followups_job, creation, columns=columns) == [("ann", "bob", 50)]
    next_batch = (
        creation,
        event(50, user="bob"),
        event(1800, user="eve"),
        event(1801, user="joe"),
    )
    assert step(pages.followups_job, *next_batch, columns=columns) == [
        ("ann", "bob", 50),
        ("ann", "eve", 1800),
    ]


def test_followup_is_matched_at_any_time_of_day(step):
    creation_times = range(0, 15_000, 499)
    creations = [event(ts, type="new", title=str(ts)) for ts in creation_times]
    edits = [
        event(ts + delay, user="bob", title=str(ts))
        for ts in creation_times
        for delay in (-1, 0, 1800, 1801)
    ]
    matches = step(
        pages.followups_job, *creations, *edits, columns="created_at edited_at"
    )
    assert matches == [(ts, ts + delay) for ts in creation_times for delay in (0, 1800)]


def test_expired_events_are_evicted_from_join_state(inbox, out):
    state_row_counts = []
    metrics_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    for ts in (0, 10_000, 20_000, 30_000):
        inbox.send(event(ts, type="new"), event(ts + 1, user="bob"))
        query = (
            pages.followups_job(inbox.stream(), out).with_settings(metrics_conf).start()
        )
        query.awaitTermination()
        state_row_counts.append(
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        )
    assert 0 < state_row_counts[1] == state_row_counts[2] == state_row_counts[3]


@pytest.mark.parametrize(("cores", "copies"), [(8, 8), (900, 60)])
def test_creation_event_replication_is_capped_on_large_clusters(
    spark, inbox, out, monkeypatch, cores, copies
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
    inbox.send(event(type="new"))
    pages.followups_job(inbox.stream(), out).catch_up()
    assert (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{out}/_checkpoint")
        .count()
        == copies
    )


def test_checkpoint_without_period_metadata_keeps_long_periods(step, out, monkeypatch):
    Path(out, "_lanes", "count=16").mkdir(parents=True)
    with monkeypatch.context() as first_run_patch:
        first_run_patch.setattr(pages, "_join_layout", lambda *_: (16, 4))
        first_run_patch.setattr(pages, "WRITE_HEAVY_STATE", pages.LARGE_STATE_CONF)
        assert step(pages.followups_job, event(0, type="new")) == []
    assert step(
        pages.followups_job, event(60, user="bob"), columns="editor edited_at"
    ) == [("bob", 60)]


def test_followups_ignore_duplicate_and_incomplete_events(step):
    pair = [event(0, type="new", title="", user=""), event(0, title="")]
    incomplete = [
        save | {field: None}
        for save in pair
        for field in ("server_name", "title", "user", "timestamp")
    ]
    # The invalid bytes are synthetic and simulate a record corrupted in transit.
    actual = step(pages.followups_job, *pair * 3, *incomplete, {}, None, b"\x80junk")
    assert actual == [("en.wikipedia.org", "", "", 0, "ann", 0)]


def test_open_session_survives_restart(step):
    assert step(editors.sessions_job, event(0), event(1800, type="log")) == []
    assert step(editors.sessions_job, event(3600), event(5519, user="bob")) == []
    assert step(editors.sessions_job, event(5520)) == [("ann", 0, 3600, 3, 2)]


def test_editors_are_counted_once_across_batches(step):
    step(editors.active_editors_job, event(0), event(1, user=""))
    assert set(
        step(
            editors.active_editors_job,
            event(2),
            event(3, user="bob"),
            columns="events editors",
        )
    ) == {(4, 3)}


def test_each_newcomer_has_one_current_row(spark, step):
    archive_df = create_events_df(
        spark, [event(user="old", bot=True), event(user="roamer", server_name=None)]
    )

    def create_job(records_df, path):
        return editors.newcomers_job(records_df, archive_df, path)

    step(create_job, event(9000, user="fresh"), event(1, user="old"))
    columns = "user first_seen events known_elsewhere"
    newcomers = step(
        create_job, event(5, user="fresh"), event(7, user="roamer"), columns=columns
    )
    assert newcomers == [("fresh", 5, 2, False), ("roamer", 7, 1, True)]


def test_each_large_removal_alerts_once(spark, step):
    archive_df = create_events_df(spark, [event(), event(), event(user=None)])

    def create_job(records_df, path):
        return editors.removal_alerts_job(records_df, archive_df, path)

    step(
        create_job,
        event(0, (500, 50)),
        event(0, (500, 51)),
        event(0, (499, 0)),
        event(0, (500, 0), bot=None),
    )
    alerts = step(
        create_job,
        event(0, (600, 0), user=None),
        columns="offset bytes_removed archived_events",
    )
    assert alerts == [(0, 450, 2), (4, 600, 0)]


def test_schema_drift_reports_new_field_from_first_arrival(step):
    step(undeclared.schema_drift_job, event(), event(tags=[]), arrived=5)
    fields = step(
        undeclared.schema_drift_job,
        event(tags=None, rank=1),
        event(schema_uri="/2", rank=1),
        arrived=9,
    )
    assert fields == [
        ("/2", "rank", 1, 9, 9),
        (None, "rank", 1, 9, 9),
        (None, "tags", 2, 5, 9),
    ]


def test_log_actions_update_existing_window(step):
    block_fields = {"type": "log", "log_type": "block", "log_action": "block"}
    step(
        undeclared.log_actions_job,
        event(0, **block_fields),
        event(1, log_type="not a log event"),
    )
    columns = "window_start log_type actions bot_actions"
    actions = step(
        undeclared.log_actions_job,
        event(599, bot=True, **block_fields),
        event(600, type="log"),
        columns=columns,
    )
    assert actions == [(0, "block", 2, 1), (600, None, 1, 0)]
