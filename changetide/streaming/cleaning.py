"""Streaming validation and deduplication of topic records. Invalid records go to a separate output, never dropped."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    struct,
    unix_seconds,
    when,
)

from changetide.functions.clock import DAY, MINUTE, event_time, is_valid_epoch
from changetide.functions.columns import all_of, expand_once
from changetide.functions.json_text import (
    CORRUPT_RECORD_COLUMN,
    null_if_incomplete,
    is_object,
    parse_object,
    decode_utf8,
)
from changetide.operators.codec import decode_records
from changetide.schema import (
    COLUMN_NAMES,
    ENVELOPE_SCHEMA,
    EVENT_COLUMNS,
    POSITION_COLUMNS,
    event_schema,
)
from changetide.storage.scratch import cached
from changetide.storage.versions import ROUTE, StagingFolder, VersionedFolder
from changetide.streaming.jobs import LARGE_STATE_CONF, CatchUpStrategy, StreamJob
from changetide.streaming.shuffles import with_exchange_reuse
from changetide.streaming.sinks import batch_sink, routed_sink

QUARANTINE_SCHEMA = "partition int, offset bigint, reason string, value binary"


def validate_records(records: DataFrame) -> DataFrame:
    """Decode and validate records. Invalid ones keep their raw ``value``, with the first failed check as ``reason``."""
    parsed_df = (
        records.select(
            *POSITION_COLUMNS,
            "value",
            parse_object(decode_utf8("value"), ENVELOPE_SCHEMA).alias("envelope"),
        )
        .withColumn("envelope", null_if_incomplete(col("envelope")))
        .select(
            "*",
            expand_once(parse_object("envelope.data", event_schema(json_names=True))),
        )
        .withColumnsRenamed(COLUMN_NAMES)
    )
    is_corrupt = col(CORRUPT_RECORD_COLUMN).isNotNull()
    all_fields_null = all_of(col(name).isNull() for name in EVENT_COLUMNS)
    reason = (
        when(_is_empty("value"), "no_value")
        .when(col("envelope").isNull(), "bad_envelope")
        .when(_is_empty("envelope.data"), "no_data")
        .when(
            (is_corrupt | all_fields_null) & ~is_object("envelope.data"), "bad_payload"
        )
        .when(is_corrupt, "wrong_kind")
        .when(all_fields_null, "no_known_field")
    )
    validated_df = parsed_df.select(
        *POSITION_COLUMNS, reason.alias("reason"), "value", *EVENT_COLUMNS
    )
    return validated_df.withColumn(
        "value", when(col("reason").isNotNull(), col("value"))
    )


def quarantine_job(records: DataFrame, path: str) -> StreamJob:
    """Build a job that routes decoded events to ``archive`` and raw invalid records to ``quarantine`` (its result)."""
    spark = records.sparkSession
    outputs = {
        "archive": VersionedFolder(spark, f"{path}/archive", event_schema()),
        "quarantine": VersionedFolder(spark, f"{path}/quarantine", QUARANTINE_SCHEMA),
    }

    def route_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(
            ROUTE, when(col("reason").isNull(), "archive").otherwise("quarantine")
        )

    return routed_sink(
        validate_records(records),
        path,
        route_batch,
        outputs,
        outputs["quarantine"].read,
    )


def with_time_verdict(
    events_df: DataFrame, max_ahead: int = MINUTE, max_behind: int = DAY
) -> DataFrame:
    """Add ``event_time`` and a ``verdict`` from validating it against the broker's ``record_time``."""
    event_seconds = col("timestamp")
    broker_seconds = unix_seconds("record_time")
    verdict = (
        when(event_seconds.isNull(), "missing")
        .when(~is_valid_epoch(), "out_of_range")
        .when(event_seconds > broker_seconds + max_ahead, "future")
        .when(event_seconds < broker_seconds - max_behind, "stale")
        .otherwise("ok")
    )
    return events_df.withColumns({"event_time": event_time(), "verdict": verdict})


def time_validation_job(records: DataFrame, path: str) -> StreamJob:
    """Build a job that routes events to ``valid`` (read by windowed jobs) or ``set_aside`` by timestamp validity."""
    validated_df = with_time_verdict(decode_records(records))
    outputs = _build_outputs(validated_df, path, "valid", "set_aside")

    def route_batch(batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn(
            ROUTE, when(col("verdict") == "ok", "valid").otherwise("set_aside")
        )

    return routed_sink(
        validated_df,
        path,
        route_batch,
        outputs,
        lambda: outputs["valid"].read().union(outputs["set_aside"].read()),
    )


def dedup_job(records: DataFrame, path: str) -> StreamJob:
    """Build a job that writes the first record for each ``meta.id`` to ``clean`` (its result).

    Records with a null id go to ``without_id``.

    ``dropDuplicates`` would keep an arbitrary record and shuffle all duplicates of an id to one task.
    Instead, an aggregation tracks the partition and offset where each id was first seen, and only records
    at those positions are kept. The state is a few numbers per id, and a batch never rereads earlier output.

    Backlog batches can arrive in any order, so their records are buffered until the backlog is fully read.
    The record with the lowest record time, partition and offset is kept. Emitted events are never replaced.
    """
    events_df = with_exchange_reuse(decode_records(records))
    # Order by batch timestamp first, so a later batch can never replace the first occurrence.
    arrival_order = struct(current_timestamp(), "record_time", *POSITION_COLUMNS)
    first_positions_df = (
        events_df.filter(col("meta.id").isNotNull())
        .withColumn("arrival", arrival_order)
        .groupBy("meta.id")
        .agg(F.min("arrival").alias("first"))
        .select("first.partition", "first.offset")
    )
    outputs = _build_outputs(events_df, path, "clean", "without_id")

    def route_batch(batch_df: DataFrame) -> DataFrame:
        route = when(col("meta.id").isNull(), "without_id").when(col("is_new"), "clean")
        return (
            _with_is_new(batch_df)
            .withColumn(ROUTE, route)
            .filter(col(ROUTE).isNotNull())
            .drop("is_new")
        )

    marked_df = events_df.unionByName(first_positions_df, allowMissingColumns=True)
    job = routed_sink(
        marked_df, path, route_batch, outputs, outputs["clean"].read, "update"
    ).with_settings(LARGE_STATE_CONF)
    return replace(job, hold=_defer_deduplication(marked_df, path, **outputs))


def _with_is_new(marked_df: DataFrame) -> DataFrame:
    """Set ``is_new`` on records whose position matches a first-occurrence marker, then drop the marker rows."""
    is_marker = col("record_time").isNull()
    return marked_df.withColumn(
        "is_new", F.max(is_marker).over(Window.partitionBy(*POSITION_COLUMNS))
    ).filter(~is_marker)


def _defer_deduplication(
    marked_df: DataFrame, path: str, clean: VersionedFolder, without_id: VersionedFolder
) -> CatchUpStrategy:
    """Return a strategy that buffers backlog batches and, once caught up, publishes the first record per new id."""
    buffer = StagingFolder(
        marked_df.sparkSession,
        f"{path}/_waiting/copies",
        _with_is_new(marked_df).schema,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        clean.root.create()
        without_id.root.create()
        with cached(_with_is_new(batch_df)) as records:
            for output, condition in (
                (buffer, isnotnull("meta.id")),
                (without_id, isnull("meta.id")),
            ):
                if not output.has(batch_id):
                    output.publish(records.filter(condition), batch_id)

    def is_committed(batch_id: int) -> bool:
        return buffer.has(batch_id) and without_id.has(batch_id)

    def flush_buffer() -> bool:
        # A backlog is published under its last batch id, so the same rename also marks it as processed.
        first_pending_id = clean.next_version()
        if batch_ids := [
            batch_id for batch_id in buffer.versions() if batch_id >= first_pending_id
        ]:
            first_record = min_by(
                struct(*clean.schema.names), struct("record_time", *POSITION_COLUMNS)
            ).alias("first")
            deduplicated_df = (
                buffer.read(batch_ids)
                .groupBy("meta.id")
                .agg(first_record, F.max("is_new").alias("is_new"))
            )
            clean.publish(
                deduplicated_df.filter("is_new").select("first.*"), batch_ids[-1]
            )
        buffer.delete_own()
        return False

    return CatchUpStrategy(
        lambda: batch_sink(
            marked_df, path, "update", write_batch, is_committed, clean.read
        ),
        lambda query: None,
        flush_buffer,
    )


def _build_outputs(df: DataFrame, path: str, *names: str) -> dict[str, VersionedFolder]:
    return {
        name: VersionedFolder(df.sparkSession, f"{path}/{name}", df.schema)
        for name in names
    }


def _is_empty(column: str) -> Column:
    return coalesce(octet_length(column), lit(0)) == 0
