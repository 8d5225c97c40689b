from __future__ import annotations

import logging
import signal
import subprocess
import sys
from pathlib import Path

import pytest

from changetide.cli import main
from changetide.cli.streams import MONITOR_NAMES
from changetide.maintenance.merge import MergedArchive
from changetide.maintenance.totals import HourlyTotals
from changetide.plans.catalog import build_catalog
from changetide.sources.archive import read_archive
from changetide.streaming.servers import silence_job
from tests.builders import T0, event, create_events_df, payload
from tests.compare import assert_same_rows, rows


def test_relay_and_consumer_stop_and_restart_independently(
    spark, tmp_path, out, capsys
):
    captures_dir = tmp_path / "captures"
    captures_dir.mkdir()
    common_args = [
        "--topic-folder",
        str(tmp_path / "topic"),
        "--output",
        out,
        "--backlog",
    ]

    def run_relay(filename: str, server: str) -> None:
        (captures_dir / filename).write_text(
            f":ok\n\ndata: {payload(event(server_name=server))}\n\n"
        )
        assert main(["relay", str(captures_dir), *common_args], spark) == 0

    run_relay("1.txt", "a")
    assert main(["consume", "--server-counts", *common_args], spark) == 0
    run_relay("2.txt", "b")
    run_relay("3.txt", "b")
    assert main(["consume", "-s", "-a", *common_args], spark) == 0
    snapshot_df = spark.read.json(f"{out}/server_counts/batch_id=1")
    assert rows(snapshot_df.select("server_name", "count")) == [("b", 2), ("a", 1)]
    assert spark.read.json(f"{out}/archive").count() == 3
    assert main(["show", "server_counts", out], spark) == 0
    assert "|b|2|\n|a|1|" in capsys.readouterr().out.replace(" ", "")


def test_recorded_mode_writes_all_selected_outputs(spark, tmp_path, out):
    recording = tmp_path / "night.jsonl"
    recording.write_text(payload(event()))
    assert (
        main(
            ["consume", "-asetud", "--recorded", str(recording), "--output", out], spark
        )
        == 0
    )
    row_counts = {
        folder.name: spark.read.json(str(folder)).count()
        for folder in Path(out).iterdir()
    }
    single_row_outputs = [
        "archive",
        "server_counts",
        "edits_per_minute",
        "edits_by_type",
        "user_counts",
    ]
    assert row_counts == {**dict.fromkeys(single_row_outputs, 1), "avg_edit_length": 4}


def test_validates_recording_and_infers_schema(spark, tmp_path, capsys):
    recording = tmp_path / "night.jsonl"
    recording.write_text(payload(event(type="external", rank=0.5)))
    for command in ("check", "infer-schema"):
        assert main([command, str(recording)], spark) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|edits_by_type|type_known|1|1|false|" in stdout
        and "|rank|double|1|false|" in stdout
    )


def test_monitors_run_concurrently(spark, inbox, tmp_path, out):
    archive_path = str(tmp_path / "archive")
    model_path = str(tmp_path / "model")
    create_events_df(spark, [event()]).write.parquet(archive_path)
    assert main(["train", model_path, "--archive", archive_path], spark) == 0
    inbox.send(event(0, (900, 0), uid="a"))
    options = [
        "--archive",
        archive_path,
        "--model",
        model_path,
        "--topic-folder",
        inbox.topic.path,
        "--output",
        out,
        "--backlog",
    ]
    assert main(["watch", *MONITOR_NAMES, *options], spark) == 0
    assert {
        commit.parents[2].name for commit in Path(out).glob("*/_checkpoint/commits/0")
    } == set(MONITOR_NAMES)
    assert (
        spark.read.parquet(f"{out}/dedup/clean").count()
        == spark.read.json(f"{out}/removal-alerts").count()
        == 1
    )


@pytest.mark.parametrize("request_to_end", [signal.SIGINT, signal.SIGTERM])
def test_streaming_jobs_stop_gracefully_on_signal(inbox, out, request_to_end):
    inbox.send(event())
    options = ["--topic-folder", inbox.topic.path, "--output", out, "--limit", "60"]
    command = [
        sys.executable,
        "-m",
        "changetide",
        "consume",
        "--server-counts",
        *options,
    ]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stderr=subprocess.PIPE, text=True
    ) as process:
        next(line for line in process.stderr if "batch 0 read 1 rows" in line)
        process.send_signal(request_to_end)
        assert "server_counts: stopped" in process.stderr.read()
    assert process.returncode == 130


def test_future_timestamp_does_not_advance_watermark_for_validated_reports(
    spark, inbox, out
):
    for event_time in (9000, 0, 1):
        inbox.send(event(event_time))
        assert (
            main(
                [
                    "watch",
                    "validate-times",
                    "--topic-folder",
                    inbox.topic.path,
                    "-o",
                    out,
                    "--backlog",
                ],
                spark,
            )
            == 0
        )
        assert (
            main(
                [
                    "consume",
                    "-e",
                    "--cleaned",
                    f"{out}/validate-times/valid",
                    "-o",
                    out,
                    "--backlog",
                ],
                spark,
            )
            == 0
        )
    assert sorted(
        rows(spark.read.json(f"{out}/edits_per_minute").select("edits_per_minute"))
    ) == [(1,), (2,)]


def test_late_events_are_logged(spark, inbox, out, caplog):
    for event_time in (1000, 1001, 0):
        inbox.send(event(event_time))
        assert (
            main(
                [
                    "consume",
                    "-e",
                    "--topic-folder",
                    inbox.topic.path,
                    "--output",
                    out,
                    "--backlog",
                ],
                spark,
            )
            == 0
        )
    warnings = {
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    }
    assert warnings == {
        f"{out}/edits_per_minute: batch 6 dropped 1 updates that came too late"
    }


def test_maintenance_commands_accept_consumer_archive(spark, inbox, out):
    events = [
        event(uid="a", schema_uri="/change/1"),
        event(uid="a", schema_uri="/change/1"),
        event(uid="b"),
        {},
    ]
    inbox.send(*events)
    assert (
        main(
            [
                "consume",
                "-a",
                "--topic-folder",
                inbox.topic.path,
                "--output",
                out,
                "--backlog",
            ],
            spark,
        )
        == 0
    )
    archive_args = ["--archive", f"{out}/archive", "--archive-format", "json"]
    for command in ("compact", "merge", "merge", "refresh-totals", "refresh-totals"):
        assert main([command, f"{out}/{command}", *archive_args], spark) == 0
    assert (
        main(["consume", "-t", "--recorded", f"{out}/archive", "--output", out], spark)
        == 0
    )
    assert (
        main(["republish", "--topic-folder", f"{out}/again", *archive_args], spark) == 0
    )
    assert (
        main(
            [
                "consume",
                "-a",
                "--topic-folder",
                f"{out}/again",
                "-o",
                f"{out}/second",
                "--backlog",
            ],
            spark,
        )
        == 0
    )

    assert_same_rows(
        read_archive(spark, f"{out}/compact/compaction=0"),
        create_events_df(spark, events[1:3]),
    )
    assert sorted(
        rows(MergedArchive(spark, f"{out}/merge").read().select("event_id"))
    ) == [("a",), ("b",)]
    assert rows(
        HourlyTotals(spark, f"{out}/refresh-totals").read().drop("server_name")
    ) == [(T0, 2)]
    assert rows(spark.read.json(f"{out}/edits_by_type").select("type", "count")) == [
        ("edit", 3)
    ]
    assert_same_rows(
        read_archive(spark, f"{out}/second/archive", "json"),
        create_events_df(spark, events),
    )


def test_quarantined_records_are_repaired(spark, inbox, out):
    # Synthetic malformed records: a quoted boolean, a missing envelope, and a truncated payload.
    inbox.send(
        event(id=1),
        event(id=2, bot="true"),
        payload(event(id=3)).encode(),
        payload(event(id=4)).encode()[:-1],
    )
    assert (
        main(
            [
                "watch",
                "quarantine",
                "--topic-folder",
                inbox.topic.path,
                "--output",
                out,
                "--backlog",
            ],
            spark,
        )
        == 0
    )
    assert (
        main(["repair", f"{out}/quarantine/quarantine", f"{out}/repaired"], spark) == 0
    )
    assert_same_rows(
        read_archive(spark, f"{out}/repaired"),
        create_events_df(spark, [event(id=2, bot=True), event(id=3)]),
    )


def test_backfilled_archive_can_be_queried(spark, tmp_path, out):
    recording = tmp_path / "night.jsonl"
    recording.write_text(payload(event()))
    for _ in range(2):
        assert (
            main(["backfill", str(recording), f"{out}/wiki_changes.parquet"], spark)
            == 0
        )
    assert (
        main(["query", "count_by_type", out, "--output", f"{out}/result"], spark) == 0
    )
    assert rows(spark.read.parquet(f"{out}/result")) == [("edit", 1)]


def test_named_query_writes_output_and_cleans_up_temp_dirs(spark, data_dir, out):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    assert (
        main(["query", "edits_by_type_stream", data_dir, "--output", out], spark) == 0
    )
    assert spark.read.parquet(out).columns == ["type", "count"]
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_list_prints_all_query_names(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        build_catalog()
    )


def test_list_prints_full_description_for_named_query(capsys):
    assert main(["list", "edit_wars"]) == 0
    assert "One row per episode" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "consume",
        "watch newcomers",
        "watch bot-scores --archive a",
        "compact b",
        "query no_such_query .",
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())


def test_merge_is_idempotent_and_output_is_readable_by_other_commands(spark, out):
    events_df = create_events_df(
        spark, [event(uid="a"), event(title="Other"), event(title="Other")]
    )
    events_df.write.parquet(f"{out}/events")
    for _ in range(2):
        assert (
            main(["merge", "--archive", f"{out}/events", f"{out}/merged"], spark) == 0
        )
    assert_same_rows(read_archive(spark, f"{out}/merged"), events_df)

    assert (
        main(["sketch-pages", "--archive", f"{out}/merged", f"{out}/sketches"], spark)
        == 0
    )
    assert (
        main(["distinct-pages", f"{out}/sketches", "--output", f"{out}/pages"], spark)
        == 0
    )
    assert rows(
        spark.read.parquet(f"{out}/pages")
        .filter("scope = 'all'")
        .select("events", "pages")
    ) == [(3, 2)]


def test_monitors_on_validated_events_tolerate_one_day_clock_skew(spark, inbox, out):
    watch_args = ["watch", "--output", out, "--backlog"]
    for arrival_time, event_times in ((0, [0, 86_400]), (900, range(60, 901, 60))):
        inbox.send(*map(event, event_times), arrived=arrival_time)
        assert (
            main(
                [*watch_args, "validate-times", "--topic-folder", inbox.topic.path],
                spark,
            )
            == 0
        )
        assert (
            main(
                [
                    *watch_args,
                    "silences",
                    "closed-minutes",
                    "--cleaned",
                    f"{out}/validate-times/valid",
                ],
                spark,
            )
            == 0
        )
    assert silence_job(inbox.stream(), f"{out}/silences").result().isEmpty()
    assert spark.read.parquet(f"{out}/closed-minutes").count() == 13
