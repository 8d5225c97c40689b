"""Entry point for running the archive job and the five standard reports in streaming or batch mode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from changetide.analytics.reports import (
    ENCYCLOPEDIA_SUFFIX,
    Report,
    get_required_fields,
    get_standard_reports,
)
from changetide.functions.clock import event_date
from changetide.operators.codec import decode_changes
from changetide.schema import (
    COLUMN_NAMES,
    EVENT_COLUMNS,
    JSON_NAMES,
    event_schema,
    require_columns,
)
from changetide.sources.files import UNBOUNDED, batch_limit_options, stream_parquet
from changetide.storage.folders import Folder
from changetide.storage.scratch import materialize
from changetide.storage.versions import SnapshotFolder, VersionedFolder, empty_dataframe
from changetide.streaming.backlog import has_bounded_batches, with_lateness_limit
from changetide.streaming.jobs import (
    BACKLOG_POLICY,
    CHECKPOINT_DIR,
    LARGE_STATE_CONF,
    SMALL_STATE_CONF,
    Pace,
    StreamJob,
    run_with_upstream,
    run_jobs,
)
from changetide.streaming.sinks import (
    archive_sink,
    batch_sink,
    changelog_sink,
    sort_if_requested,
    latest,
    publish_ordered,
    snapshot_sink,
)

CAPTURE_ALL_JOB = "capture_all"
ARCHIVE_FOLDER = "archive"
JOB_NAMES = (CAPTURE_ALL_JOB, *get_standard_reports())

EVENT_DATE = "event_date"
# A batch spans only a few date partitions. Keeping a writer open for each avoids a sort in every task.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}

# With at least this many jobs, storing the decoded events is cheaper than decoding them in each job.
SHARED_DECODING_MIN_JOBS = 3
DECODED_FOLDER = "decoded"
SHARED_DECODING_MARKER = "_follows_decoded"


def consume(
    source: DataFrame,
    job_names: Sequence[str],
    output: str | None = None,
    policy: Pace = BACKLOG_POLICY,
    server_suffix: str = ENCYCLOPEDIA_SUFFIX,
) -> dict[str, DataFrame]:
    """Run the named jobs over payloads (a ``data`` column) or decoded events, and return each job's result.

    For a streaming source the jobs run concurrently, each with its own folder and checkpoint under
    ``output``. If three or more start together, the payloads are decoded once into the ``decoded``
    folder, which they all read. For a batch source the results are written only if ``output`` is given.
    """
    if unknown := sorted(set(job_names) - set(JOB_NAMES)):
        raise ValueError(
            f"unknown jobs: {', '.join(unknown)}; choose from {', '.join(JOB_NAMES)}"
        )
    reports = {
        name: report
        for name, report in get_standard_reports(server_suffix).items()
        if name in job_names
    }
    if not source.isStreaming:
        return _consume_batch(source, reports, CAPTURE_ALL_JOB in job_names, output)
    if output is None:
        raise ValueError("a stream needs an output folder")

    folders = {
        name: ARCHIVE_FOLDER if name == CAPTURE_ALL_JOB else reports[name].folder
        for name in job_names
    }
    shared_consumers = (
        _get_shared_decoding_consumers(Folder(source.sparkSession, output), folders)
        if "data" in source.columns
        else set()
    )
    decoder, decoded = (
        _build_shared_decoding(source, output) if shared_consumers else (None, None)
    )
    jobs = {}
    for name in folders:
        events = decoded if name in shared_consumers else source
        if name == CAPTURE_ALL_JOB:
            jobs[name] = build_archive_job(_events(events), output)
        else:
            jobs[name] = build_report_job(
                reports[name], _events(events, reports[name].fields), output
            )
    if decoder:
        run_with_upstream(decoder, jobs.values(), policy)
    else:
        run_jobs(jobs.values(), policy)
    return {name: job.result() for name, job in jobs.items()}


def build_archive_job(events: DataFrame, output: str) -> StreamJob:
    """Build a job that appends events as JSON Lines, using the feed's field names so the archive can be replayed.

    Output is partitioned by ``event_date``; events without a valid timestamp go to the null partition.
    """
    archive_df = events.withColumn(EVENT_DATE, event_date()).withColumnsRenamed(
        JSON_NAMES
    )
    job = archive_sink(
        archive_df, f"{output}/{ARCHIVE_FOLDER}", partition_by=[EVENT_DATE]
    ).with_settings(CONCURRENT_WRITERS_CONF)
    return job.with_result(
        lambda: job.result().drop(EVENT_DATE).withColumnsRenamed(COLUMN_NAMES)
    )


def build_report_job(report: Report, events: DataFrame, output: str) -> StreamJob:
    """Build a streaming report job that writes running totals as a snapshot or windowed aggregates as a changelog."""
    path = f"{output}/{report.folder}"
    sink_options = {"order": report.order(), "single_file": report.single_file}
    if report.windowed:
        sink = partial(changelog_sink, keys=report.keys, **sink_options)
        job = with_lateness_limit(
            lambda limit: report.build(events, lateness=limit),
            report.lateness,
            path,
            sink,
        )
    else:
        job = snapshot_sink(report.build(events), path, **sink_options)
    return job.every(report.live_interval).with_settings(
        LARGE_STATE_CONF if report.grows_with_traffic else SMALL_STATE_CONF
    )


def read_current_report(spark: SparkSession, name: str, output: str) -> DataFrame:
    """Read a streaming report's latest results from ``output``. The job may still be running."""
    report = get_standard_reports()[name]
    path = f"{output}/{report.folder}"
    schema = report.build(empty_dataframe(spark, event_schema())).schema
    if not (Folder(spark, path) / CHECKPOINT_DIR).exists():
        raise FileNotFoundError(f"no stream has written to {path}")
    if report.windowed:
        return sort_if_requested(
            latest(VersionedFolder(spark, path, schema, "json"), report.keys),
            report.order(),
        )
    return sort_if_requested(
        _copy_current_snapshot(SnapshotFolder(spark, path, schema, "json")),
        report.order(),
    )


def _copy_current_snapshot(snapshots: SnapshotFolder) -> DataFrame:
    """Copy the current snapshot to scratch storage, retrying if a running job replaces it during the read."""
    while True:
        versions_before = snapshots.versions()
        try:
            snapshot = materialize(snapshots.read_latest(), "snapshot")
            if snapshots.versions() == versions_before:
                return snapshot
        except (PySparkException, Py4JJavaError):
            if snapshots.versions() == versions_before:
                raise


def _get_shared_decoding_consumers(output: Folder, folders: dict[str, str]) -> set[str]:
    """Mark and return the jobs that use shared decoding. Checkpoints are tied to a source, so existing jobs never switch."""
    markers = {
        name: output / folder / SHARED_DECODING_MARKER
        for name, folder in folders.items()
    }
    if len(folders) >= SHARED_DECODING_MIN_JOBS or any(
        marker.exists() for marker in markers.values()
    ):
        for name, folder in folders.items():
            if not (output / folder).names():
                markers[name].write_bytes(b"")
    return {name for name, marker in markers.items() if marker.exists()}


def _build_shared_decoding(
    payloads: DataFrame, output: str
) -> tuple[StreamJob, DataFrame]:
    """Return a job that decodes payloads to Parquet and a stream of its output, rate-limited if the input is."""
    spark = payloads.sparkSession
    log = VersionedFolder(spark, f"{output}/{DECODED_FOLDER}", event_schema())
    log.root.create()
    job = batch_sink(
        decode_changes(payloads),
        log.root.path,
        "append",
        log.publish,
        log.has,
        log.read,
    )
    read_options = (
        batch_limit_options(spark) if has_bounded_batches(payloads) else UNBOUNDED
    )
    return job, stream_parquet(spark, log.root.path, log.schema, read_options)


def _events(source: DataFrame, fields: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    if "data" in source.columns:
        return decode_changes(source, fields)
    require_columns(source, *fields)
    return source.select(*fields)


def _consume_batch(
    source: DataFrame, reports: dict[str, Report], capture_all: bool, output: str | None
) -> dict[str, DataFrame]:
    results = {}
    if capture_all:
        results[CAPTURE_ALL_JOB] = events = _events(source)
        if output:
            archive = _write_and_read_back(
                events.withColumnsRenamed(JSON_NAMES), f"{output}/{ARCHIVE_FOLDER}"
            )
            results[CAPTURE_ALL_JOB] = archive.withColumnsRenamed(COLUMN_NAMES)
    if reports:
        events = _events(source, get_required_fields(reports.values()))
        if len(reports) > 1 and "data" in source.columns:
            # Parsing dominates the cost, so do it once for all reports.
            events = materialize(events, "recorded-events")
    for name, report in reports.items():
        report_df = report.build(events)
        if output:
            report_df = _write_and_read_back(
                report_df,
                f"{output}/{report.folder}",
                report.order(),
                report.single_file,
            )
        results[name] = sort_if_requested(report_df, report.order())
    return results


def _write_and_read_back(
    df: DataFrame, path: str, order: Sequence[Column] = (), single_file: bool = False
) -> DataFrame:
    """Write a batch result as JSON under ``run=<n>`` and read it back."""
    runs = VersionedFolder(df.sparkSession, path, df.schema, "json", label="run")
    if (runs.root / CHECKPOINT_DIR).exists():
        raise ValueError(
            f"{path} belongs to a stream; give a recorded run an output folder of its own"
        )
    version = runs.next_version()
    written = publish_ordered(runs, df, version, order, single_file)
    return runs.read([version] if written else []).drop(runs.label)
