"""Read-only query commands."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from changetide.analytics.acceptance import check_results
from changetide.analytics.profiling import infer_schema
from changetide.analytics.reports import get_standard_reports
from changetide.cli.options import add_command, add_suffix_option
from changetide.consumer import consume, read_current_report
from changetide.maintenance.sketches import PageSketches
from changetide.operators.codec import extract_line_payloads
from changetide.plans.catalog import build_catalog
from changetide.sources.recordings import read_recordings


def add_commands(subparsers) -> None:
    show_parser = add_command(subparsers, "show", _show)
    show_parser.add_argument(
        "report",
        choices=list(get_standard_reports()),
        metavar="report",
        help="one of: %(choices)s",
    )
    show_parser.add_argument("folder", help="what was given to 'consume' as its output")

    check_parser = add_command(subparsers, "check", _check)
    infer_parser = add_command(subparsers, "infer-schema", _infer_schema)
    for parser in (check_parser, infer_parser):
        parser.add_argument(
            "recordings", help="JSON Lines files: a file, a folder or a pattern"
        )
    add_suffix_option(check_parser)

    query_parser = add_command(subparsers, "query", _query)
    query_parser.add_argument(
        "name",
        choices=list(build_catalog()),
        metavar="name",
        help="one of those that 'list' shows",
    )
    query_parser.add_argument(
        "data", help="folder with the Parquet tables that the query reads"
    )

    pages_parser = add_command(subparsers, "distinct-pages", _distinct_pages)
    pages_parser.add_argument("sketches", help="folder that 'sketch-pages' has filled")

    for parser in (show_parser, check_parser, infer_parser, query_parser, pages_parser):
        parser.add_argument(
            "-o", "--output", help="new folder for the whole result as Parquet"
        )
        parser.add_argument(
            "--rows",
            type=int,
            default=50,
            help="rows to show otherwise (default: %(default)s)",
        )

    list_parser = subparsers.add_parser(
        "list", help="Show the named queries, or what one of them returns."
    )
    list_parser.add_argument(
        "name",
        nargs="?",
        choices=list(build_catalog()),
        metavar="name",
        help="a query to describe in full",
    )


def describe(name: str | None) -> str:
    """Return the named query's full description, or a one-line summary of each query if no name is given."""
    if name:
        return inspect.getdoc(build_catalog()[name].run)
    return "\n".join(
        f"{name:32} {query.purpose}" for name, query in build_catalog().items()
    )


def _show(spark: SparkSession, options: Namespace) -> None:
    """Show the current state of a streaming report: its last snapshot or the latest updates in its changelog."""
    _write_or_show(read_current_report(spark, options.report, options.folder), options)


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run the standard reports over recordings and count the rows that violate their acceptance rules."""
    payloads = extract_line_payloads(read_recordings(spark, options.recordings))
    results = consume(
        payloads, list(get_standard_reports()), server_suffix=options.server_suffix
    )
    _write_or_show(check_results(results), options)


def _infer_schema(spark: SparkSession, options: Namespace) -> None:
    """Infer the schema of recorded events. Undeclared fields, which decoding drops, are listed first."""
    _write_or_show(
        infer_schema(read_recordings(spark, options.recordings)).orderBy(
            "declared", "path"
        ),
        options,
    )


def _distinct_pages(spark: SparkSession, options: Namespace) -> None:
    """Estimate distinct page counts per server and hour from stored sketches, without reading events."""
    _write_or_show(PageSketches(spark, options.sketches).distinct_pages(), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a data folder."""
    _write_or_show(build_catalog()[options.name].run(spark, options.data), options)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)
