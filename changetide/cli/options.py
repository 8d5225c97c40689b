"""Shared CLI options and helpers that resolve them to topics and archives."""

from __future__ import annotations

import inspect
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics.reports import ENCYCLOPEDIA_SUFFIX
from changetide.sources.archive import read_archive
from changetide.sources.topic import (
    DEFAULT_BROKERS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)


def add_command(
    subparsers, name: str, handler: Callable[[SparkSession, Namespace], None]
) -> ArgumentParser:
    """Register a subcommand that calls ``handler`` and uses its docstring as the help text."""
    description = inspect.getdoc(handler)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(run=handler)
    return parser


def add_suffix_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--server-suffix",
        default=ENCYCLOPEDIA_SUFFIX,
        help="how the encyclopedias' names end (default: %(default)s)",
    )


def add_topic_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topic")
    brokers = os.environ.get("KAFKA_SERVERS", DEFAULT_BROKERS)
    group.add_argument(
        "--brokers",
        default=brokers,
        help="Kafka brokers; $KAFKA_SERVERS sets the default, %(default)s",
    )
    group.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="topic name (default: %(default)s)"
    )
    group.add_argument(
        "--topic-folder",
        metavar="PATH",
        help="folder of Parquet records to use instead of Kafka",
    )


def topic_from_options(
    spark: SparkSession, options: Namespace, max_per_batch: int | None = None
) -> Topic:
    if options.topic_folder:
        return FolderTopic(spark, options.topic_folder, options.topic, max_per_batch)
    return KafkaTopic(spark, options.brokers, options.topic, max_per_batch)


def add_archive_options(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_argument_group("archive to read")
    group.add_argument(
        "--archive", required=required, metavar="PATH", help="folder of decoded events"
    )
    group.add_argument(
        "--archive-format",
        default="parquet",
        choices=["parquet", "json"],
        help="json for what 'consume --capture-all' writes (default: %(default)s)",
    )


def read_archive_from_options(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_archive(spark, options.archive, options.archive_format)
