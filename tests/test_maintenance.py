from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from changetide.maintenance import compaction
from changetide.maintenance.backfill import RecordedArchive
from changetide.maintenance.merge import MergedArchive
from changetide.maintenance.totals import HourlyTotals
from changetide.sources.recordings import read_recordings
from changetide.sources.tables import Tables
from tests.builders import T0, event, create_events_df, payload
from tests.compare import assert_same_rows, rows


def test_only_new_recordings_are_loaded(spark, tmp_path, out):
    recordings_dir = tmp_path / "recordings"
    recordings_dir.mkdir()
    (recordings_dir / "one.jsonl").write_text(
        "\n".join([payload(event()), payload(event()), " ", payload(event(None))])
    )
    assert RecordedArchive(spark, out).load(read_recordings(spark, str(recordings_dir)))
    assert not RecordedArchive(spark, out).load(
        read_recordings(spark, str(recordings_dir))
    )
    (recordings_dir / "two.jsonl").write_text(payload(event(-1)))
    assert RecordedArchive(spark, out).load(read_recordings(spark, str(recordings_dir)))

    assert RecordedArchive(spark, out).read().count() == 4
    partition_dates = {
        folder.name.removeprefix("event_date=")
        for folder in Path(out).glob("load=*/event_date=*")
    }
    assert partition_dates == {"2025-03-29", "2025-03-30", "__HIVE_DEFAULT_PARTITION__"}


def test_compaction_writes_one_file_per_day_and_is_idempotent(spark, any_dir, out):
    first_stats_df = compaction.compact(Tables(spark, any_dir).archive(), out)
    partitions = list(Path(out, "compaction=0").glob("event_date=*"))
    assert len(partitions) > 1 and all(
        len(list(partition.glob("*.parquet"))) == 1 for partition in partitions
    )
    second_stats_df = compaction.compact(spark.read.parquet(f"{out}/compaction=0"), out)
    non_empty_stats_df = first_stats_df.filter(col("rows_out") > 0)
    assert_same_rows(
        second_stats_df,
        [
            (day, server, count, 0, 0, count)
            for day, server, *_, count in rows(non_empty_stats_df)
        ],
    )


def test_compaction_is_not_published_on_row_count_mismatch(spark, out, monkeypatch):
    original_stage = compaction.stage
    monkeypatch.setattr(
        compaction,
        "stage",
        lambda df, *args: original_stage(df.filter("id = 1"), *args),
    )
    with pytest.raises(compaction.RowCountMismatchError):
        compaction.compact(create_events_df(spark, [event(id=1), event(id=2)]), out)
    assert not list(Path(out).glob("compaction=*"))


def test_merge_is_idempotent(spark, out):
    def build_event_version(event_id, dt, **fields):
        return event(meta={"id": event_id, "dt": dt}, **fields)

    archive = MergedArchive(spark, out)
    archive.merge(
        create_events_df(
            spark,
            [
                build_event_version("a", "1", comment="typed"),
                build_event_version("b", "2"),
                event(),
            ],
        ),
        0,
    )
    updates_df = create_events_df(
        spark,
        [
            build_event_version("a", "2", wiki="resent"),
            build_event_version("b", "1"),
            build_event_version("c", None),
            {},
        ],
    )
    for _ in range(2):
        archive.merge(updates_df, 1)
    actual = sorted(
        rows(archive.outcome(1).select("event_id", "comment", "wiki", "action"))
    )
    assert actual == [
        ("a", None, "resent", "updated"),
        ("b", None, None, "kept"),
        ("c", None, None, "inserted"),
    ]
    assert archive.without_id.read().count() == 2

    rows_before = rows(archive.read())
    archive.merge(updates_df, 2)
    assert_same_rows(archive.read(), rows_before)


def test_events_without_id_are_preserved_once_per_distinct_input(spark, out):
    without_id = [{}, {}, {"meta": {}, "length": {}}, event(comment="", user=None)]
    with_id = [event(uid=""), event(None, uid="a", server_name=None)]
    archive = MergedArchive(spark, out)
    for events in ([], with_id * 2):
        archive.merge(create_events_df(spark, events), archive.next_merge())
    assert archive.without_id.versions() == []

    for events in (without_id + with_id, with_id + without_id, without_id):
        archive.merge(create_events_df(spark, events), archive.next_merge())
    assert_same_rows(
        archive.all_events(), create_events_df(spark, with_id + without_id * 2)
    )


def test_refresh_writes_only_changed_hours(spark, out):
    totals = HourlyTotals(spark, out)
    totals.refresh(
        create_events_df(
            spark,
            [
                event(0, uid="a", server_name=None),
                event(3600, uid="b", server_name=None),
            ],
        )
    )
    updates_df = create_events_df(
        spark, [event(3600, uid=uid, server_name=None) for uid in ("b", "c", "c", None)]
    )
    for _ in range(2):
        totals.refresh(updates_df)
    assert sorted(rows(totals.read())) == [(T0, None, 1), (T0 + 3600, None, 2)]
    written_df = spark.read.parquet(f"{out}/totals/version=1").select(
        "hour_start", "server_name", "events"
    )
    assert rows(written_df) == [(T0 + 3600, None, 2)]


def test_interrupted_refresh_recovers_on_next_run(spark, out, monkeypatch):
    interrupted_totals = HourlyTotals(spark, out)
    monkeypatch.setattr(interrupted_totals, "_catch_up", lambda: None)
    interrupted_totals.refresh(create_events_df(spark, [event(uid="a")]))
    totals = HourlyTotals(spark, out)
    totals.refresh(create_events_df(spark, [event(uid="a"), event(uid="b")]))
    assert [count for *_, count in rows(totals.read())] == [2]
