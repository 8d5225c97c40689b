"""Relay a feed of wiki changes, process it as a stream, maintain its archive and analyse the stored events."""

from __future__ import annotations

import argparse
import logging
import signal
from collections.abc import Sequence

from pyspark.sql import SparkSession

from changetide.cli import queries, streams, upkeep
from changetide.session import build_session
from changetide.storage.scratch import tidy_scratch
from changetide.streaming.jobs import JobFailedError

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    options = _parse_args(argv)
    if options.command == "list":
        print(queries.describe(options.name))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changetide").setLevel(logging.INFO)
    try:
        with tidy_scratch():
            options.run(spark or _create_spark_session(), options)
    except JobFailedError:
        log.exception("a job failed, and the others were stopped")
        return 1
    except KeyboardInterrupt:
        log.warning("interrupted; the same command carries on from what has been saved")
        return 130
    return 0


def _create_spark_session() -> SparkSession:
    """Create a Spark session and install SIGINT and SIGTERM handlers so that jobs shut down gracefully."""
    spark = build_session()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    return spark


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="changetide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for module in (streams, upkeep, queries):
        module.add_commands(subparsers)
    options = parser.parse_args(argv)
    if error_message := streams.find_missing_option(options):
        subparsers.choices[options.command].error(error_message)
    return options
