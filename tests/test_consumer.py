"""Test streaming jobs across micro-batches, restarts and crashes."""

from __future__ import annotations

import json
import time
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, to_timestamp, unix_seconds

from changetide.analytics.reports import get_standard_reports
from changetide.consumer import (
    JOB_NAMES,
    consume,
    read_current_report,
    build_report_job,
)
from changetide.functions.clock import event_date
from changetide.operators.codec import decode_envelope, decode_records, encode_changes
from changetide.sources.topic import FolderTopic, KafkaTopic
from changetide.streaming import sinks
from changetide.streaming.jobs import JobFailedError, Pace, run_jobs, running
from changetide.streaming.relay import republish
from changetide.streaming.replay import Replay
from changetide.streaming.servers import closed_minutes_job
from changetide.streaming.sinks import archive_sink, batch_sink
from tests.builders import T0, event, create_events_df, delete_last_commit
from tests.compare import assert_same_rows, rows

FIRST_BATCH = [
    event(0),
    event(10, user="bob"),
    event(20, user="bob", server_name="de.wikipedia.org"),
]
SECOND_BATCH = [event(30, (5, 1)), event(70, type="log", server_name=None), {}]


def read_json_output(folder: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in sorted(folder.glob("*.json"))
        for line in file.read_text().splitlines()
    ]


def list_batch_partitions(folder: str) -> list[str]:
    return sorted(entry.name for entry in Path(folder).glob("batch_id=*"))


def test_all_jobs_recover_from_crash_without_data_loss_or_duplicates(spark, inbox, out):
    inbox.send(*FIRST_BATCH)
    consume(decode_envelope(inbox.stream()), JOB_NAMES, out)
    for folder in Path(out).iterdir():
        delete_last_commit(folder)
    inbox.send(*SECOND_BATCH)
    stream_results = consume(decode_envelope(inbox.stream()), JOB_NAMES, out)
    batch_results = consume(
        encode_changes(create_events_df(spark, FIRST_BATCH + SECOND_BATCH)), JOB_NAMES
    )
    for name in JOB_NAMES:
        assert_same_rows(stream_results[name], batch_results[name])
    for name in get_standard_reports():
        assert_same_rows(read_current_report(spark, name, out), batch_results[name])


def test_archive_sink_writes_parquet_partitioned_by_day(inbox, out):
    inbox.send(event(-1), event(0), event(None))
    events_df = decode_records(inbox.stream(), ["timestamp"]).select(
        event_date().alias("day"), "timestamp"
    )
    archive_df = archive_sink(events_df, out, "parquet", ["day"]).catch_up()
    assert len(list(Path(out).glob("day=*"))) == 3
    assert rows(archive_df.filter("day = '2025-03-30'").select("timestamp")) == [(T0,)]


def test_only_latest_snapshot_is_retained_as_single_sorted_file(spark, inbox, out):
    for server in "abbccc":
        inbox.send(event(server_name=server))
    topic = FolderTopic(spark, inbox.topic.path, max_per_batch=2)
    consume(decode_envelope(topic.stream()), ["server_counts"], out)
    assert list_batch_partitions(f"{out}/server_counts") == ["batch_id=2"]
    snapshot_dir = Path(out, "server_counts", "batch_id=2")
    assert len(list(snapshot_dir.glob("*.json"))) == 1
    assert read_json_output(snapshot_dir) == [
        {"server_name": name, "count": count} for name, count in zip("cba", (3, 2, 1))
    ]


def test_direct_json_read_returns_latest_counts_after_multiple_runs(spark, inbox, out):
    for _ in range(4):
        inbox.send(event())
        consume(decode_envelope(inbox.stream()), ["server_counts"], out)
    assert rows(spark.read.json(f"{out}/server_counts").select("count")) == [(4,)]


def test_jobs_started_together_share_decoded_source_across_restarts(spark, inbox, out):
    for job_names in (["edits_by_type"], JOB_NAMES[:4], ["server_counts"]):
        inbox.send(event())
        results = consume(decode_envelope(inbox.stream()), job_names, out)
    assert rows(results["server_counts"]) == [("en.wikipedia.org", 3)]
    assert rows(read_current_report(spark, "edits_by_type", out)) == [("edit", 2)]
    source_logs = {
        file.parts[-5]: file.read_text()
        for file in Path(out).glob("*/_checkpoint/sources/0/0")
    }
    assert {name for name, log in source_logs.items() if inbox.topic.path in log} == {
        "decoded",
        "edits_by_type",
    }
    assert [day.name for day in Path(out, "archive").glob("event_date=*")] == [
        "event_date=2025-03-30"
    ]


def test_reading_compacted_changelog_skips_old_batches(inbox, out, monkeypatch):
    monkeypatch.setattr(sinks, "FOLD_EVERY", 2)
    for users in ("ab", "bc", "cd"):
        inbox.send(*(event(user=user) for user in users))
        counts_df = consume(
            decode_envelope(inbox.stream()), ["user_counts_per_minute"], out
        )["user_counts_per_minute"]
    assert [row[2:] for row in rows(counts_df)] == [
        ("b", 2),
        ("c", 2),
        ("a", 1),
        ("d", 1),
    ]
    assert {
        file.split("/")[-2] for file in counts_df.inputFiles() if file.endswith(".json")
    } == {"batch_id=2"}


def test_backlog_events_are_not_dropped_as_late_after_interruptions(inbox, out):
    def build_job():
        return build_report_job(
            get_standard_reports()["edits_per_minute"],
            decode_records(inbox.stream_by_file()),
            out,
        )

    for seconds in (9000, 600, 0, 1):
        inbox.send(event(seconds))
    for _ in range(2):
        with closing(build_job().phases(Pace())) as phases:
            query = next(phases)
            while query.isActive and not query.lastProgress:
                time.sleep(0.01)
    expected = [
        (T0 + start, T0 + start + 60, count)
        for start, count in ((0, 2), (600, 1), (9000, 1))
    ]
    assert_same_rows(build_job().catch_up(), expected)

    inbox.send(event(2), event(8879), event(8880))
    assert_same_rows(build_job().catch_up(), [*expected, (T0 + 8880, T0 + 8940, 1)])


def test_live_job_processes_backlog_before_applying_watermark(inbox, out):
    for seconds in (9000, 600, 0):
        inbox.send(event(seconds))
    job = closed_minutes_job(inbox.stream_by_file(), out)
    run_jobs(
        [job],
        Pace(live=True, limit=60),
        lambda query: query.lastProgress and not job.result().isEmpty(),
    )
    assert sorted(rows(job.result().select("minute_start"))) == [(T0,), (T0 + 600,)]


def test_changelog_batch_is_sorted_and_contains_only_changed_rows(spark, inbox, out):
    for events in (
        [event(user=user) for user in "abbccc"],
        [event(bot=True)],
        [event(user="a")],
    ):
        inbox.send(*events)
        consume(decode_envelope(inbox.stream()), ["user_counts_per_minute"], out)
    assert list_batch_partitions(f"{out}/user_counts") == ["batch_id=0", "batch_id=2"]
    first, last = (
        read_json_output(Path(out, "user_counts", name))
        for name in list_batch_partitions(f"{out}/user_counts")
    )
    assert [(row["user"], row["activity_count"]) for row in first + last] == [
        ("c", 3),
        ("b", 2),
        ("a", 1),
        ("a", 2),
    ]


def test_late_events_update_only_open_windows(spark, out):
    batch_times = [[10, 20], [30, 70], [400], [40], [50, 250, 410], [900]]
    events_df = create_events_df(
        spark,
        [
            event(seconds, id=batch_id)
            for batch_id, times in enumerate(batch_times)
            for seconds in times
        ],
    )

    def build_replay_and_job():
        replay = Replay(events_df, col("id"), f"{out}/replay")
        return replay, build_report_job(
            get_standard_reports()["edits_per_minute"], replay.stream(), out
        )

    replay, job = build_replay_and_job()
    for _ in range(3):
        replay.deliver_next()
        job.catch_up()
    replay, job = build_replay_and_job()
    replay.run([job])

    changelog_df = spark.read.json(job.folder.path)
    window_offset = unix_seconds(to_timestamp("minute_start")) - T0
    assert sorted(
        rows(changelog_df.select("batch_id", window_offset, "edits_per_minute"))
    ) == [
        (0, 0, 2),
        (1, 0, 3),
        (1, 60, 1),
        (2, 360, 1),
        (3, 0, 4),
        (4, 240, 1),
        (4, 360, 2),
        (5, 900, 1),
    ]
    assert (
        spark.read.format("statestore").load(f"{job.folder.path}/_checkpoint").count()
        == 3
    )


def test_millisecond_timestamp_does_not_advance_watermark(inbox, out):
    for record in (event(timestamp=T0 * 1000), event(0), event(1), event(2)):
        inbox.send(record)
        counts_df = consume(decode_envelope(inbox.stream()), ["edits_per_minute"], out)[
            "edits_per_minute"
        ]
    assert rows(counts_df) == [(T0, T0 + 60, 3)]


def test_live_run_stops_at_timeout_and_next_run_catches_up(spark, inbox, out):
    inbox.send(*FIRST_BATCH)
    start_time = time.monotonic()
    consume(decode_envelope(inbox.stream()), JOB_NAMES, out, Pace(live=True, limit=1.5))
    assert 1.5 <= time.monotonic() - start_time < 20
    assert spark.streams.active == []
    results = consume(decode_envelope(inbox.stream()), JOB_NAMES, out)
    assert (
        results["capture_all"].count()
        == sum(count for _, count in rows(results["server_counts"]))
        == len(FIRST_BATCH)
    )


def test_live_minute_counts_wait_for_next_trigger(inbox, out):
    job = build_report_job(
        get_standard_reports()["edits_per_minute"], decode_records(inbox.stream()), out
    )
    assert job.live_interval == 30
    inbox.send(event())
    with running([job], Pace(live=True, every=10**9)) as queries:
        (query,) = queries.values()
        while query.isActive and not query.lastProgress:
            time.sleep(0.05)
        inbox.send(event())
        time.sleep(1)
    assert rows(job.result()) == [(T0, T0 + 60, 1)]


@pytest.mark.parametrize(
    ("interval", "limit", "expected"), [(1, 60, [(T0, T0 + 60, 1)]), (10**9, 3, [])]
)
def test_processing_time_replay_continues_after_empty_batch_or_times_out(
    spark, out, interval, limit, expected
):
    replay = Replay(
        create_events_df(spark, [event(id=0, bot=True), event(id=1)]),
        col("id"),
        f"{out}/replay",
    )
    job = build_report_job(
        get_standard_reports()["edits_per_minute"], replay.stream(), out
    ).every(interval)
    start_time = time.monotonic()
    replay.run_on_the_clock(job, limit)
    assert (time.monotonic() - start_time < limit) == bool(expected)
    assert rows(job.result()) == expected


def test_job_failure_reports_job_name_and_stops_other_jobs(spark, inbox, out):
    inbox.send(event())
    healthy_job = archive_sink(inbox.stream(), f"{out}/healthy")
    failing_job = archive_sink(
        inbox.stream().filter(assert_true(col("offset") < 0).isNull()), f"{out}/broken"
    )
    with pytest.raises(JobFailedError, match="broken"):
        run_jobs([healthy_job, failing_job], Pace(live=True, limit=60))
    assert spark.streams.active == []


def test_jobs_preserve_session_config(spark, inbox, out):
    original_conf = spark.conf.getAll
    inbox.send(event())
    consume(decode_envelope(inbox.stream()), ["user_counts_per_minute"], out)
    assert spark.conf.getAll == original_conf


def test_job_runs_in_dedicated_scheduler_pool(spark, inbox, out):
    pools = []

    def record_pool(*_):
        pools.append(spark.sparkContext.getLocalProperty("spark.scheduler.pool"))

    inbox.send(event())
    run_jobs(
        [
            batch_sink(
                inbox.stream(),
                out,
                "append",
                record_pool,
                lambda batch_id: False,
                inbox.topic.read,
            )
        ]
    )
    record_pool()
    assert pools == [out, None]


@pytest.mark.parametrize(
    ("job", "folder"), [("server_counts", "server_counts"), ("capture_all", "archive")]
)
def test_rejects_existing_output_without_checkpoint(inbox, out, job, folder):
    Path(out, folder, "batch_id=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="no saved progress"):
        consume(decode_envelope(inbox.stream()), [job], out)


def test_batch_run_rejects_streaming_output_directory(spark, inbox, out):
    inbox.send(event())
    consume(decode_envelope(inbox.stream()), ["capture_all"], out)
    with pytest.raises(ValueError, match="belongs to a stream"):
        consume(create_events_df(spark, FIRST_BATCH), ["capture_all"], out)


def test_reading_missing_report_raises_file_not_found(spark, out):
    with pytest.raises(FileNotFoundError, match="server_counts"):
        read_current_report(spark, "server_counts", out)


def test_rejects_unknown_job_name(inbox, out):
    with pytest.raises(ValueError, match="page_counts"):
        consume(decode_envelope(inbox.stream()), ["page_counts"], out)


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, out):
    topic = FolderTopic(spark, out)
    for events in (FIRST_BATCH, SECOND_BATCH):
        republish(create_events_df(spark, events), topic)
    records = rows(topic.read().select("partition", "offset", "topic", "key"))
    assert len(set(records)) == 6 and {record[2:] for record in records} == {
        ("sse-topic", None)
    }


def test_kafka_topic_reads_from_earliest_offset(spark):
    topic = KafkaTopic(spark, "broker.example:9092", max_per_batch=500)
    expected_options = {
        "subscribe": "sse-topic",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert expected_options.items() <= topic.stream_options().items()
    assert "maxOffsetsPerTrigger" not in topic.read_options()
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "sse-topic",
    }
