"""Streaming sinks with exactly-once output across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from changetide.operators.joins import null_safe_join
from changetide.operators.ranking import first_per_key
from changetide.storage.folders import Folder
from changetide.storage.keyed_table import KeyedTable
from changetide.storage.scratch import cached
from changetide.storage.versions import (
    WRITE_OPTIONS,
    SnapshotFolder,
    VersionedFolder,
    publish_routed,
)
from changetide.streaming.jobs import (
    RUN_NO_DATA_BATCHES_CONF,
    CHECKPOINT_DIR,
    SKIP_NO_DATA_BATCHES_CONF,
    StreamJob,
)

Transform = Callable[[DataFrame], DataFrame]

# Number of batches between compactions of a changelog into a table of current rows.
FOLD_EVERY = 64


def archive_sink(
    rows: DataFrame,
    path: str,
    file_format: str = "json",
    partition_by: Sequence[str] = (),
) -> StreamJob:
    """Append each row exactly once using Spark's built-in file sink."""
    spark = rows.sparkSession
    writer = (
        rows.writeStream.format(file_format)
        .options(path=path, **WRITE_OPTIONS)
        .partitionBy(*partition_by)
    )

    def read_output() -> DataFrame:
        archive_df = spark.read.format(file_format).schema(rows.schema).load(path)
        return archive_df.select(*rows.columns)

    return StreamJob(
        _require_resumable_folder(rows, path),
        writer,
        read_output,
        settings=RUN_NO_DATA_BATCHES_CONF,
    )


def snapshot_sink(
    rows: DataFrame, path: str, order: Sequence[Column] = (), single_file: bool = False
) -> StreamJob:
    """Write a JSON snapshot of the full result after each batch, retaining only the latest ``batch_id=<n>``."""
    snapshots = SnapshotFolder(rows.sparkSession, path, rows.schema, "json")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_ordered(snapshots, batch, batch_id, order, single_file)

    return batch_sink(
        rows,
        path,
        "complete",
        write_batch,
        snapshots.has,
        lambda: sort_if_requested(snapshots.read_latest(), order),
    )


def changelog_sink(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    order: Sequence[Column] = (),
    single_file: bool = False,
) -> StreamJob:
    """Append each batch's changed rows as JSON under ``batch_id=<n>``. The result is the latest row per key."""
    changelog = VersionedFolder(rows.sparkSession, path, rows.schema, "json")
    compacted_table = _folded(changelog, keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_ordered(changelog, batch, batch_id, order, single_file)
        if (batch_id + 1) % FOLD_EVERY == 0:
            compacted_table.upsert(
                _latest_since(changelog, keys, compacted_table.version()), batch_id
            )

    job = batch_sink(
        rows,
        path,
        "update",
        write_batch,
        changelog.has,
        lambda: sort_if_requested(latest(changelog, keys), order),
    )
    return job.with_settings(SKIP_NO_DATA_BATCHES_CONF)


def upsert_sink(
    rows: DataFrame, path: str, keys: Sequence[str], finish: Transform | None = None
) -> StreamJob:
    """Upsert changed rows into a keyed table, applying the optional ``finish`` transform first."""
    table = KeyedTable(
        rows.sparkSession, path, (finish(rows) if finish else rows).schema, keys
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _transform_cached_batch(batch, finish) as changes_df:
            table.upsert(changes_df, batch_id)

    return batch_sink(
        rows, path, "update", write_batch, table.has, table.read
    ).with_settings(SKIP_NO_DATA_BATCHES_CONF)


def enriching_sink(
    rows: DataFrame, path: str, finish: Transform, file_format: str = "json"
) -> StreamJob:
    """Append ``finish(batch)`` under ``batch_id=<n>``. Unlike a streaming join, this can adapt to the batch size."""
    output = VersionedFolder(rows.sparkSession, path, finish(rows).schema, file_format)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with _transform_cached_batch(batch, finish) as enriched_df:
            output.publish(enriched_df, batch_id)

    return batch_sink(
        rows,
        path,
        "append",
        write_batch,
        output.has,
        lambda: output.read().drop(output.label),
    )


def routed_sink(
    rows: DataFrame,
    path: str,
    assign_route: Transform,
    outputs: Mapping[str, VersionedFolder],
    result: Callable[[], DataFrame],
    mode: str = "append",
) -> StreamJob:
    """Append each row of ``assign_route(batch)`` to the single output named by its ``route`` column."""
    root = Folder(rows.sparkSession, path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        publish_routed(assign_route(batch), root, outputs, batch_id)

    def is_written(batch_id: int) -> bool:
        return all(output.has(batch_id) for output in outputs.values())

    # Allow a concurrent file writer per output so that tasks do not need to sort by route.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(len(outputs) + 1)}
    return batch_sink(rows, path, mode, write_batch, is_written, result).with_settings(
        writer_conf
    )


def batch_sink(
    rows: DataFrame,
    path: str,
    mode: str,
    write_batch: Callable[[DataFrame, int], object],
    is_written: Callable[[int], bool],
    result: Callable[[], DataFrame],
) -> StreamJob:
    """Call ``write_batch`` for each micro-batch, skipping already written batches replayed after a restart."""

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        if is_written(batch_id):
            # A replayed batch must still be evaluated for Spark to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, batch_id)

    return StreamJob(
        _require_resumable_folder(rows, path),
        rows.writeStream.outputMode(mode).foreachBatch(write_idempotently),
        result,
    )


def latest(changelog: VersionedFolder, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, reading only the compacted table and the batches written after it."""
    compacted_table = _folded(changelog, keys)
    compacted_version = compacted_table.version()
    updates_df = _latest_since(changelog, keys, compacted_version)
    return (
        updates_df
        if compacted_version < 0
        else null_safe_join(
            compacted_table.read(), updates_df, keys, "left_anti"
        ).unionByName(updates_df)
    )


def sort_if_requested(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    return rows.orderBy(*order) if order else rows


def publish_ordered(
    output: VersionedFolder,
    rows: DataFrame,
    version: int,
    order: Sequence[Column],
    single_file: bool,
) -> bool:
    """Publish rows as a single sorted file, or as multiple files whose names follow the sort order."""
    if single_file:
        # Use repartition rather than coalesce to keep the upstream aggregation parallel.
        rows = rows.repartition(1)
        return output.publish(
            rows.sortWithinPartitions(*order) if order else rows, version
        )
    if not order:
        return output.publish(rows, version)
    with _transform_cached_batch(
        rows, lambda batch: batch.orderBy(*order)
    ) as sorted_df:
        return output.publish(sorted_df, version)


def _folded(changelog: VersionedFolder, keys: Sequence[str]) -> KeyedTable:
    return KeyedTable(
        changelog.spark,
        (changelog.root / "_folded" / "rows").path,
        changelog.schema,
        keys,
    )


def _latest_since(
    changelog: VersionedFolder, keys: Sequence[str], after_version: int
) -> DataFrame:
    versions = [version for version in changelog.versions() if version > after_version]
    changes_df = changelog.read(versions)
    if len(versions) > 1:
        changes_df = first_per_key(changes_df, keys, [desc(changelog.label)])
    return changes_df.drop(changelog.label)


def _require_resumable_folder(rows: DataFrame, path: str) -> Folder:
    """Return the stream's output folder, raising ``ValueError`` if it contains output but no checkpoint."""
    folder = Folder(rows.sparkSession, path)
    if not (folder / CHECKPOINT_DIR).exists() and any(
        not entry.startswith(("_", ".")) for entry in folder.names()
    ):
        raise ValueError(
            f"{path} holds output but no saved progress; its batches would be taken for this job's"
        )
    return folder


@contextmanager
def _transform_cached_batch(
    batch: DataFrame, finish: Transform | None
) -> Iterator[DataFrame]:
    """Yield ``finish(batch)``, caching the batch: sorts and size checks read it twice, but state must update once."""
    if finish is None:
        yield batch
    else:
        with cached(batch):
            yield finish(batch)
