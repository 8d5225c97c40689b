"""Streaming commands that read from the feed or the topic."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from changetide.cli.options import (
    add_archive_options,
    add_command,
    add_suffix_option,
    add_topic_options,
    read_archive_from_options,
    topic_from_options,
)
from changetide.consumer import consume
from changetide.models.bots import event_scores_job
from changetide.operators.codec import decode_envelope, extract_line_payloads
from changetide.sources.archive import stream_archive
from changetide.sources.feed import stream_captures
from changetide.sources.recordings import read_recordings
from changetide.streaming import cleaning, editors, pages, servers, undeclared
from changetide.streaming.jobs import Pace, StreamJob, run_jobs
from changetide.streaming.progress import logged_progress
from changetide.streaming.relay import relay_job

# Maps each consumer job to its short flag, long flag and help text.
JOB_FLAGS = {
    "capture_all": ("-a", "--capture-all", "archive every decoded event"),
    "server_counts": ("-s", "--server-counts", "count events per server"),
    "edits_per_minute": (
        "-e",
        "--edits-per-minute",
        "count human changes per minute on the encyclopedias",
    ),
    "edits_by_type": ("-t", "--edits-by-type", "count human events per change type"),
    "user_counts_per_minute": (
        "-u",
        "--user-counts",
        "count each human user's events per minute",
    ),
    "avg_edit_length_change": (
        "-d",
        "--avg-edit-length-change",
        "average size changes over sliding windows",
    ),
}

MONITORS = {
    "quarantine": cleaning.quarantine_job,
    "validate-times": cleaning.time_validation_job,
    "dedup": cleaning.dedup_job,
    "schema-drift": undeclared.schema_drift_job,
    "log-actions": undeclared.log_actions_job,
    "closed-minutes": servers.closed_minutes_job,
    "silences": servers.silence_job,
    "page-state": pages.page_state_job,
    "hot-pages": pages.hot_pages_job,
    "followups": pages.followups_job,
    "sessions": editors.sessions_job,
    "active-editors": editors.active_editors_job,
}
MONITORS_WITH_ARCHIVE = {
    "newcomers": editors.newcomers_job,
    "removal-alerts": editors.removal_alerts_job,
}
BOT_SCORES = "bot-scores"
MONITOR_NAMES = (*MONITORS, *MONITORS_WITH_ARCHIVE, BOT_SCORES)
# These monitors need raw bytes or JSON fields that are dropped during decoding.
MONITORS_OF_RAW_RECORDS = ("quarantine", "schema-drift", "log-actions")


def add_commands(subparsers) -> None:
    relay_parser = add_command(subparsers, "relay", _relay)
    relay_parser.add_argument(
        "captures", help="folder into which finished capture files are moved"
    )

    consume_parser = add_command(subparsers, "consume", _consume)
    for job, (short_flag, long_flag, help_text) in JOB_FLAGS.items():
        consume_parser.add_argument(
            short_flag,
            long_flag,
            dest="jobs",
            action="append_const",
            const=job,
            help=help_text,
        )
    source_group = consume_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--recorded",
        metavar="PATH",
        help="read JSON Lines recordings instead of the topic",
    )
    add_suffix_option(consume_parser)

    watch_parser = add_command(subparsers, "watch", _watch)
    watch_parser.add_argument(
        "monitors",
        nargs="+",
        choices=MONITOR_NAMES,
        metavar="monitor",
        help="any of: %(choices)s",
    )
    watch_parser.add_argument(
        "--model", metavar="PATH", help=f"what 'train' has saved, for {BOT_SCORES}"
    )
    add_archive_options(watch_parser, required=False)

    for parser in (source_group, watch_parser):
        parser.add_argument(
            "--cleaned",
            metavar="PATH",
            help="follow what a cleaning job passes on, not the topic",
        )
    for parser in (relay_parser, consume_parser, watch_parser):
        add_topic_options(parser)
        _add_run_options(parser)


def find_missing_option(options: Namespace) -> str | None:
    """Check the option requirements that argparse cannot enforce, and return an error message or None."""
    if options.command == "consume" and not options.jobs:
        return "choose at least one job"
    for monitor in getattr(options, "monitors", ()):
        if monitor not in MONITORS and not options.archive:
            return f"{monitor} needs --archive"
        if monitor in MONITORS_OF_RAW_RECORDS and options.cleaned:
            return f"{monitor} needs the topic itself, not --cleaned"
        if monitor == BOT_SCORES and not options.model:
            return f"{monitor} needs --model"
    return None


def _add_run_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("run")
    group.add_argument(
        "-o",
        "--output",
        default="output",
        help="folder for results and progress (default: %(default)s)",
    )
    group.add_argument(
        "-l",
        "--limit",
        type=float,
        metavar="SECONDS",
        help="stop after this long; 0 means no limit",
    )
    group.add_argument(
        "--backlog",
        action="store_true",
        help="stop once what is there now has been processed",
    )
    group.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="time between the batches of every live job",
    )
    group.add_argument(
        "--max-per-batch",
        type=int,
        metavar="N",
        help="most Kafka records, or files, in one batch",
    )


def _relay(spark: SparkSession, options: Namespace) -> None:
    """Publish captured feed text to the topic.

    Every frame that has data becomes one keyless JSON envelope. Payloads are forwarded without parsing.
    """
    captures = stream_captures(spark, options.captures, options.max_per_batch)
    _run(
        spark,
        [
            relay_job(
                captures, topic_from_options(spark, options), f"{options.output}/relay"
            )
        ],
        options,
    )


def _consume(spark: SparkSession, options: Namespace) -> None:
    """Run the archive job and the standard reports.

    The selected jobs run concurrently, each with its own folder and checkpoint under the output folder.
    """
    if options.recorded:
        source = extract_line_payloads(read_recordings(spark, options.recorded))
    elif options.cleaned:
        source = stream_archive(spark, options.cleaned, options.max_per_batch)
    else:
        source = decode_envelope(_read_topic_stream(spark, options))
    with logged_progress(spark):
        consume(
            source,
            options.jobs,
            options.output,
            _build_run_config(options),
            options.server_suffix,
        )


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Run cleaning jobs and monitors over the topic.

    Each job writes to an output subfolder named after it and resumes from its checkpoint. Point
    --cleaned at the output of validate-times to stop future timestamps from closing windows early.
    """
    if options.cleaned:
        records = stream_archive(spark, options.cleaned, options.max_per_batch)
    else:
        records = _read_topic_stream(spark, options)
    _run(
        spark,
        [
            _build_monitor_job(name, records, options)
            for name in dict.fromkeys(options.monitors)
        ],
        options,
    )


def _build_monitor_job(name: str, records: DataFrame, options: Namespace) -> StreamJob:
    output_path = f"{options.output}/{name}"
    if name in MONITORS:
        return MONITORS[name](records, output_path)
    archive = read_archive_from_options(records.sparkSession, options)
    if name == BOT_SCORES:
        return event_scores_job(records, options.model, archive, output_path)
    return MONITORS_WITH_ARCHIVE[name](records, archive, output_path)


def _read_topic_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return topic_from_options(spark, options, options.max_per_batch).stream()


def _build_run_config(options: Namespace) -> Pace:
    return Pace(
        live=not options.backlog, limit=options.limit or None, every=options.every
    )


def _run(spark: SparkSession, jobs: Iterable[StreamJob], options: Namespace) -> None:
    with logged_progress(spark):
        run_jobs(jobs, _build_run_config(options))
