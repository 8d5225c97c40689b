from __future__ import annotations

import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count

from changetide.operators import repeats
from changetide.storage import keyed_table, scratch
from changetide.storage.keyed_table import KeyedTable
from changetide.storage.versions import SnapshotFolder, VersionedFolder
from tests.builders import create_df
from tests.compare import assert_same_rows, rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_publish_skips_empty_dataframe(spark, out, file_format):
    folder = VersionedFolder(spark, out, KEY_VALUE_SCHEMA, file_format)
    assert not folder.publish(create_df(spark, [], KEY_VALUE_SCHEMA), 0)
    assert folder.versions() == [] and rows(folder.read()) == []
    assert folder.publish(create_df(spark, [(None, None)], KEY_VALUE_SCHEMA), 1)
    assert rows(folder.read()) == [(None, None, 1)]


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_publish_creates_version_for_all_null_row_in_any_partition(
    spark, out, partition_by
):
    folder = VersionedFolder(spark, out, KEY_VALUE_SCHEMA)
    for partition_id in range(4):
        filtered_df = spark.range(3, numPartitions=3).filter(col("id") == partition_id)
        folder.publish(
            filtered_df.selectExpr("string(null) AS key", "int(null) AS value"),
            partition_id,
            partition_by,
        )
    assert folder.versions() == [0, 1, 2]
    assert rows(folder.read().select("key", "value")) == [(None, None)] * 3


def test_failed_write_is_not_visible_to_readers(spark, out):
    folder = VersionedFolder(spark, out, "id long")
    folder.publish(spark.range(3), 0)
    with pytest.raises(PySparkException):
        folder.publish(spark.range(100).filter(assert_true(col("id") < 99).isNull()), 1)
    assert folder.versions() == [0]
    assert spark.read.parquet(out).count() == 3


def test_publish_raises_if_version_exists(spark, out):
    VersionedFolder(spark, out, "id long").publish(spark.range(1), 0)
    with pytest.raises(OSError):
        VersionedFolder(spark, out, "id long").publish(spark.range(1), 0)


def test_snapshot_folder_exposes_only_latest_and_deletes_only_own_snapshots(spark, out):
    SnapshotFolder(spark, out, "id long").publish(spark.range(1), 0)
    folder = SnapshotFolder(spark, out, "id long")
    for version in (1, 2, 3):
        folder.publish(spark.range(version), version)
    assert folder.versions() == [3] and spark.read.parquet(out).count() == 3
    assert [entry.name for entry in Path(out, "_replaced").iterdir()] == ["batch_id=0"]


def test_timestamps_round_trip_through_json(spark, out):
    timestamps = [
        datetime.datetime(1969, 12, 31, 23, 58, 30),
        datetime.datetime(2025, 10, 26, 0, 30, 0, 123456),
    ]
    input_df = create_df(
        spark, [(timestamp,) for timestamp in timestamps], "at timestamp"
    )
    folder = VersionedFolder(spark, out, input_df.schema, "json")
    folder.publish(input_df, 0)
    assert folder.read_latest().exceptAll(input_df).isEmpty()


def test_upsert_keeps_latest_row_per_key(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], buckets=2)
    expected = {}
    initial = {"a": 1, None: 1} | {str(number): number for number in range(40)}
    for version, changes in enumerate(
        [initial, {None: 2}, {"a": None, None: 3}, {}, initial | {"b": 4}, {"b": 5}]
    ):
        table.upsert(create_df(spark, changes.items(), KEY_VALUE_SCHEMA), version)
        expected |= changes
        assert sorted(rows(table.read()), key=str) == sorted(expected.items(), key=str)

    reopened = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    reopened.upsert(create_df(spark, [("a", 99)], KEY_VALUE_SCHEMA), 5)
    assert dict(rows(reopened.read())) == expected
    assert dict(
        rows(
            reopened.read(
                create_df(spark, [("b", 0), (None, 0), ("z", 0)], KEY_VALUE_SCHEMA)
            )
        )
    ) == {"b": 5, None: 1}


@pytest.mark.parametrize("filter_words", [1, repeats.FILTER_WORDS])
def test_compacting_large_and_small_segments_keeps_latest_rows(
    spark, out, monkeypatch, filter_words
):
    monkeypatch.setattr(keyed_table, "LARGE_SEGMENT_ROWS", 10)
    monkeypatch.setattr(repeats, "FILTER_WORDS", filter_words)
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], buckets=2)
    expected = {}
    for version, keys in enumerate(
        [range(400), range(380, 420), range(399, 401), range(415, 600)]
    ):
        changes = dict.fromkeys([None, *map(str, keys)], version)
        table.upsert(create_df(spark, changes.items(), KEY_VALUE_SCHEMA), version)
        expected |= changes
    assert all("version=3" in path for path in table.read().inputFiles())
    assert sorted(rows(table.read()), key=str) == sorted(expected.items(), key=str)
    assert not list(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("repeated-keys-*")
    )


@pytest.mark.parametrize("filter_words", [1, repeats.FILTER_WORDS])
def test_flagged_updates_replace_existing_rows_across_compactions(
    spark, out, monkeypatch, filter_words
):
    monkeypatch.setattr(keyed_table, "LARGE_SEGMENT_ROWS", 10)
    monkeypatch.setattr(repeats, "FILTER_WORDS", filter_words)
    table, expected = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], buckets=2), {}
    for version, keys in enumerate(
        [range(400), range(300, 500), range(480, 520), range(510, 800)], 1
    ):
        changes = {
            key: -version if key in expected else version
            for key in [None, *map(str, keys)]
        }
        table.upsert(
            create_df(spark, changes.items(), KEY_VALUE_SCHEMA),
            version,
            is_update=col("value") == -version,
        )
        expected |= changes
        assert_same_rows(table.read(), list(expected.items()))
    assert all("version=4" in path for path in table.read().inputFiles())


def test_empty_upsert_into_new_table_creates_no_version(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"])
    table.upsert(create_df(spark, [], KEY_VALUE_SCHEMA), 0)
    assert table.version() == -1 and not list(Path(out).glob("_staging/*"))
    table.upsert(create_df(spark, [(None, None)], KEY_VALUE_SCHEMA), 0)
    assert rows(table.read()) == [(None, None)]


def test_small_upserts_do_not_rewrite_base_files(spark, out):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], buckets=4)
    table.upsert(spark.range(1000).selectExpr("string(id) AS key", "0 AS value"), 0)
    base_files = set(Path(out).rglob("*.parquet"))
    for version in range(1, 9):
        table.upsert(create_df(spark, [("7", version)], KEY_VALUE_SCHEMA), version)
    new_files = set(Path(out).rglob("*.parquet")) - base_files
    assert all(file.exists() for file in base_files)
    assert len({file.parent.name for file in new_files}) == 1 and len(new_files) <= 3
    assert rows(table.read().agg(count("*"), F.sum("value"))) == [(1000, 8)]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_iteration_checkpointer_retains_only_last_two_checkpoints(spark):
    checkpointer = scratch.IterationCheckpointer("doubling")
    state_df = spark.range(1, 2)
    for _ in range(4):
        state_df = checkpointer.advance(state_df.select((col("id") * 2).alias("id")))
    assert rows(state_df) == [(16,)]
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("doubling-*"))) == 2
    )


def test_scratch_folder_raises_on_cluster_without_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.changetide.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.scratch_folder(spark, "anything")
