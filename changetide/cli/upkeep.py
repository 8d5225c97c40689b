"""Batch commands that maintain the archive, its totals and its model. None of them modifies its input."""

from __future__ import annotations

import logging
from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from changetide.cli.options import (
    add_archive_options,
    add_command,
    add_topic_options,
    read_archive_from_options,
    topic_from_options,
)
from changetide.maintenance.backfill import RecordedArchive
from changetide.maintenance.compaction import FIGURES, compact
from changetide.maintenance.merge import MergedArchive
from changetide.maintenance.repair import repair
from changetide.maintenance.sketches import PageSketches
from changetide.maintenance.totals import HourlyTotals
from changetide.models.bots import train_event_scorer
from changetide.sources.recordings import read_recordings
from changetide.streaming.cleaning import QUARANTINE_SCHEMA
from changetide.streaming.relay import republish

log = logging.getLogger(__name__)


def add_commands(subparsers) -> None:
    backfill_parser = add_command(subparsers, "backfill", _backfill)
    backfill_parser.add_argument(
        "recordings", help="finished JSON Lines files: a file, a folder or a pattern"
    )
    backfill_parser.add_argument("target", help="archive to add them to")

    repair_parser = add_command(subparsers, "repair", _repair)
    repair_parser.add_argument(
        "quarantine",
        help="folder of damaged records that 'watch quarantine' has set aside",
    )
    repair_parser.add_argument(
        "target", help="new folder for the recovered events, which 'merge' can take in"
    )

    for name, handler, target_help in (
        ("compact", _compact, "folder that gets the result as compaction=<n>"),
        ("merge", _merge, "folder of the merged archive"),
        ("refresh-totals", _refresh_totals, "folder of the totals"),
        ("sketch-pages", _sketch_pages, "folder of the sketches"),
        ("train", _train, "new folder for the model"),
    ):
        parser = add_command(subparsers, name, handler)
        parser.add_argument("target", help=target_help)
        add_archive_options(parser)

    republish_parser = add_command(subparsers, "republish", _republish)
    add_archive_options(republish_parser)
    add_topic_options(republish_parser)


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load recordings into a Parquet archive partitioned by day, skipping those already loaded."""
    if not RecordedArchive(spark, options.target).load(
        read_recordings(spark, options.recordings)
    ):
        log.info("no new recordings")


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Recover events from quarantined records that have only formatting errors."""
    repair(
        spark.read.schema(QUARANTINE_SCHEMA).parquet(options.quarantine)
    ).write.parquet(options.target)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact an archive into a few files per day, dropping exact duplicates and all-null rows."""
    compaction_stats = compact(
        read_archive_from_options(spark, options), options.target
    )
    totals = compaction_stats.agg(
        *(zeroifnull(F.sum(name)) for name in FIGURES)
    ).first()
    log.info("%d rows read: %d empty, %d repeats, %d written", *totals)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert events into an archive that keeps one current version of each event."""
    archive = MergedArchive(spark, options.target)
    archive.merge(read_archive_from_options(spark, options), archive.next_merge())


def _refresh_totals(spark: SparkSession, options: Namespace) -> None:
    """Add events to the hourly totals per server, skipping those already counted."""
    HourlyTotals(spark, options.target).refresh(
        read_archive_from_options(spark, options)
    )


def _sketch_pages(spark: SparkSession, options: Namespace) -> None:
    """Add events to the hourly sketches from which 'distinct-pages' answers."""
    PageSketches(spark, options.target).add(read_archive_from_options(spark, options))


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the bot-scoring model used by 'watch bot-scores' on archived events."""
    train_event_scorer(read_archive_from_options(spark, options), options.target)


def _republish(spark: SparkSession, options: Namespace) -> None:
    """Republish archived events to a topic so that consumers can replay history."""
    republish(
        read_archive_from_options(spark, options), topic_from_options(spark, options)
    )
