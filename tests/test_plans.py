"""Test physical plan properties that go unnoticed on small tables but determine performance at scale."""

from __future__ import annotations

import io
import re
import uuid
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, concat, count, count_if, lit, row_number, sha2

from changetide.maintenance.merge import MergedArchive
from changetide.operators import joins, sequences
from changetide.plans import content, recorded, stages
from changetide.session import session_settings
from changetide.sources import tables
from changetide.storage import keyed_table, lookups
from changetide.storage.keyed_table import KeyedTable
from changetide.storage.scratch import materialize
from changetide.storage.versions import VersionedFolder
from changetide.streaming import cleaning, pages
from tests.builders import event, create_events_df
from tests.compare import assert_same_rows, rows

SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


def get_physical_plan(query) -> str:
    """Return the physical plan of a DataFrame or streaming query, or the executed plan if it has run."""
    with redirect_stdout(io.StringIO()) as output:
        query.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def count_scanned_rows(spark, action) -> int:
    """Count the rows read by scans while ``action`` runs. A cached batch counts as one row."""
    jvm_context = spark.sparkContext._jsc.sc()
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in retained_stage_ids
    )


def create_events_with_ids(spark, start: int, end: int, dt: str):
    """Materialize events for the given ID range, with every hundredth ID set to null."""
    ids_df = spark.range(start, end).selectExpr(
        "if(id % 100 = 0, null, string(id)) AS uid"
    )
    events_df = ids_df.crossJoin(create_events_df(spark, [event(meta={"dt": dt})]))
    return materialize(
        events_df.withColumn("meta", col("meta").withField("id", col("uid"))), "events"
    )


def generate_incompressible_text(seed_col: str, num_bytes: int):
    """Return a column of synthetic text, ``num_bytes`` long, that shuffle compression cannot shrink."""
    return concat(
        *(
            sha2(concat(seed_col, lit(f"-{part}")), 256)
            for part in range(num_bytes // 64)
        )
    )


def test_merge_shuffles_new_events_only_once(spark, out):
    ids_df = spark.range(4000).select(col("id").cast("string").alias("uid"))
    events_df = ids_df.crossJoin(create_events_df(spark, [event(uid="")]))
    events_df = events_df.withColumns(
        {
            "meta": col("meta").withField("id", col("uid")),
            "title": generate_incompressible_text("uid", 2048),
        }
    )
    events_df = materialize(events_df, "events")
    archive = MergedArchive(spark, out)
    bytes_before = get_shuffle_write_bytes(spark)
    archive.merge(events_df, 0)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 1.5 * 4000 * 2048
    assert archive.read().count() == 4000


def test_merge_scans_source_three_times_and_target_four_times(spark, out, monkeypatch):
    monkeypatch.setattr(keyed_table, "LARGE_SEGMENT_ROWS", 1)
    num_rows = 20_000
    archive = MergedArchive(spark, out)
    first_df = create_events_with_ids(spark, 0, num_rows, "1")
    second_df = create_events_with_ids(spark, num_rows - 100, 2 * num_rows - 100, "2")
    assert (
        num_rows
        <= count_scanned_rows(spark, lambda: archive.merge(first_df, 0))
        < 3.1 * num_rows
    )
    assert (
        num_rows
        <= count_scanned_rows(spark, lambda: archive.merge(second_df, 1))
        < 7.1 * num_rows
    )
    action_counts = dict(rows(archive.outcome(1).groupBy("action").count()))
    assert action_counts == {"kept": 19_701, "updated": 99, "inserted": 19_701}
    assert archive.without_id.read().count() == 400


def test_initial_upsert_does_not_cache_rows(spark, out, monkeypatch):
    monkeypatch.setattr(
        keyed_table, "cached", lambda df: pytest.fail("the rows were cached")
    )
    table = KeyedTable(spark, out, "id bigint", ["id"], buckets=4)
    numbers_df = materialize(spark.range(1000), "numbers")
    scanned_rows = count_scanned_rows(spark, lambda: table.upsert(numbers_df, 0))
    assert (
        scanned_rows == 1000 + spark.read.parquet(f"{out}/version=0/bucket=0").count()
    )
    assert_same_rows(table.read(), numbers_df)


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_publish_does_not_reread_written_version(spark, out, partition_by):
    numbers_df = materialize(
        spark.range(1000, numPartitions=4).withColumn("day", lit(1)), "numbers"
    )
    folder = VersionedFolder(spark, out, numbers_df.schema)
    assert (
        count_scanned_rows(
            spark, lambda: folder.publish(numbers_df.repartition(4), 0, partition_by)
        )
        == 1000
    )
    assert_same_rows(folder.read_latest(), numbers_df)


def test_compacting_large_segment_does_not_shuffle_unchanged_rows(spark, out):
    table = KeyedTable(spark, out, "id bigint, value string", ["id"], buckets=1)
    table.upsert(
        spark.range(60_000).withColumn(
            "value", generate_incompressible_text("id", 256)
        ),
        0,
    )
    bytes_before = get_shuffle_write_bytes(spark)
    table.upsert(spark.range(59_000, 80_000).withColumn("value", lit("new")), 1)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 0.5 * 60_000 * 256
    assert all("version=1" in path for path in table.read().inputFiles())
    assert rows(table.read().agg(count("*"), count_if(col("value") == "new"))) == [
        (80_000, 21_000)
    ]


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        window_plan = get_physical_plan(stages.count_by_window(spark, data_dir))
        backlog_plan = get_physical_plan(content.patrol_backlog(spark, data_dir))
    assert (
        "StringEndsWith(server_name" in window_plan
        and "GreaterThanOrEqual(timestamp,0)" in window_plan
    )
    assert (
        "ReadSchema: struct<timestamp:bigint,bot:boolean,server_name:string>"
        in window_plan
    )
    assert "meta:struct<id:string>" in backlog_plan


def test_json_is_parsed_once_with_only_required_fields(spark, data_dir):
    plan = get_physical_plan(recorded.edits_per_minute(spark, data_dir))
    assert re.findall(r"StructField\(([a-z]\w+)", plan) == [
        "bot",
        "server_name",
        "timestamp",
    ]


@pytest.mark.parametrize(
    "job_of", [pages.hot_pages_job, pages.followups_job, cleaning.dedup_job]
)
def test_stream_with_two_branches_scans_topic_once(inbox, out, job_of):
    inbox.send(event())
    query = job_of(inbox.stream(), out).start()
    query.awaitTermination()
    assert get_physical_plan(query).count("FileScan parquet") == 1


@pytest.mark.parametrize(
    ("copied", "shuffled_by"),
    [("id % 100 = 0", ["key"]), ("id % 3 = 0", ["key", "step", "_slice"])],
)
def test_sequence_is_shuffled_by_key_unless_dedup_must_run_first(
    spark, copied, shuffled_by
):
    steps_df = spark.range(30_000).selectExpr(
        f"if({copied}, 0, id % 1000) AS key", f"if({copied}, 0, id) AS step"
    )
    with session_settings(spark, {sequences.SLICE_ROWS_SETTING: "2000"}):
        numbered_df = sequences.with_distinct_sequence_columns(
            steps_df, ["key"], ["step"], {"number": sequences.position()}
        )
    last_exchange = re.findall(
        r"Exchange hashpartitioning\((.*)\)", get_physical_plan(numbered_df)
    )[-1]
    assert re.findall(r"(\w+)#", last_exchange) == shuffled_by
    expected_row_number = row_number().over(Window.partitionBy("key").orderBy("step"))
    assert_same_rows(
        numbered_df, steps_df.distinct().withColumn("number", expected_row_number)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(content.top_pages_per_server(spark, data_dir)),
    )


def test_join_with_aggregate_splits_skewed_partition(spark):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with session_settings(spark, SKEW_JOIN_SETTINGS):
        joined_df = joins.null_safe_join(
            facts_df, facts_df.groupBy("key").count(), ["key"]
        )
        assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("limit", "kept"), [(3, 3), (2, 100)])
def test_prefilter_broadcasts_keys_only_within_limit(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    filtered_df = joins.prefilter_by_keys(spark.range(100), spark.range(3), ["id"])
    assert sorted(rows(filtered_df)) == [(i,) for i in range(kept)]
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (kept == 3)


def test_stored_table_is_read_without_shuffle(spark, larger_dir):
    assert "Exchange" not in get_physical_plan(
        tables.Tables(spark, larger_dir).recordings()
    )


def test_lookup_table_is_built_once_and_key_filter_is_pushed_down(
    spark, out, monkeypatch
):
    lookups.load_or_create_lookup(spark.range(1000), ["id"], out)
    lookup_df = lookups.load_or_create_lookup(spark.range(0), ["id"], out)
    pruned_df = lookups.prune_by_keys(lookup_df, spark.range(990, 1020), ["id"])
    assert_same_rows(pruned_df, spark.range(990, 1000))
    assert "PushedFilters: [In(key_hash" in get_physical_plan(pruned_df)
    monkeypatch.setattr(lookups, "MAX_PUSHED_KEYS", 5)
    assert_same_rows(
        lookups.prune_by_keys(lookup_df, spark.range(990, 1020), ["id"]), pruned_df
    )
