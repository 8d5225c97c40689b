"""The five standard reports, each defined once for both batch and streaming input.

Events are not deduplicated. Sorting is left to the code that writes or displays a result, because
a stream of updates cannot be sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

from changetide.functions.clock import MINUTE
from changetide.operators.aggregates import (
    aggregate_by_window,
    count_by,
    descending_order,
    time_window,
    with_watermark,
)
from changetide.operators.events import (
    filter_not_null,
    humans,
    filter_by_type,
    filter_by_server_suffix,
    with_length_delta,
)

# Default server name suffix that identifies the encyclopedia servers.
ENCYCLOPEDIA_SUFFIX = "wikipedia.org"

# Edit sizes are aggregated over two-minute windows that slide every thirty seconds.
SIZE_WINDOW, SIZE_SLIDE = 2 * MINUTE, 30

# Watermark delays. Per-user counts hold far more state, so their windows close sooner.
LATENESS, USER_LATENESS = 2 * MINUTE, MINUTE


def server_counts(events: DataFrame) -> DataFrame:
    """Count events per server, including bots. Unparseable events are counted under a null server name."""
    return count_by(events, "server_name")


def edits_by_type(events: DataFrame) -> DataFrame:
    """Count human events per change type."""
    return count_by(humans(events), "type")


def edits_per_minute(
    events: DataFrame,
    server_suffix: str = ENCYCLOPEDIA_SUFFIX,
    lateness: int = LATENESS,
) -> DataFrame:
    """Count human changes of any type per minute on servers whose names end in ``server_suffix``."""
    human_events = with_watermark(
        filter_by_server_suffix(humans(events), server_suffix), lateness
    )
    return aggregate_by_window(
        human_events,
        time_window(MINUTE),
        [count("*").alias("edits_per_minute")],
        prefix="minute",
    )


def user_counts_per_minute(
    events: DataFrame, lateness: int = USER_LATENESS, extra: Sequence[Column] = ()
) -> DataFrame:
    """Count events per minute for each non-null human user, with any ``extra`` aggregates."""
    user_events = with_watermark(filter_not_null(humans(events), "user"), lateness)
    return aggregate_by_window(
        user_events,
        time_window(MINUTE),
        [count("*").alias("activity_count"), *extra],
        ["user"],
    )


def avg_edit_length_change(
    events: DataFrame, lateness: int = LATENESS, extra: Sequence[Column] = ()
) -> DataFrame:
    """Average the signed size change of edits per sliding window, with any ``extra`` aggregates.

    Bot edits are included. The average is null if no edit in the window has both an old and a new size.
    """
    edits = with_watermark(
        with_length_delta(filter_not_null(filter_by_type(events, "edit"), "length")),
        lateness,
    )
    aggregates = [avg("delta_length").alias("avg_delta_length"), *extra]
    return aggregate_by_window(edits, time_window(SIZE_WINDOW, SIZE_SLIDE), aggregates)


@dataclass(frozen=True)
class Report:
    """A report definition: its transformation, required event fields and output settings."""

    build: Callable[..., DataFrame]
    fields: tuple[str, ...]
    keys: tuple[str, ...]
    folder: str
    lateness: int | None = None
    grows_with_traffic: bool = False
    sorted_by: str | None = None
    single_file: bool = False
    live_interval: int = 0

    @property
    def windowed(self) -> bool:
        return self.lateness is not None

    def order(self) -> list[Column]:
        return descending_order(self.sorted_by, self.keys) if self.sorted_by else []


def get_standard_reports(server_suffix: str = ENCYCLOPEDIA_SUFFIX) -> dict[str, Report]:
    """Return the five reports by name. Only results that do not grow with traffic are written to a single file."""
    return {
        "server_counts": Report(
            server_counts,
            fields=("server_name",),
            keys=("server_name",),
            folder="server_counts",
            sorted_by="count",
            single_file=True,
        ),
        "edits_per_minute": Report(
            partial(edits_per_minute, server_suffix=server_suffix),
            fields=("bot", "server_name", "timestamp"),
            keys=("minute_start",),
            folder="edits_per_minute",
            lateness=LATENESS,
            live_interval=30,
        ),
        "edits_by_type": Report(
            edits_by_type,
            fields=("bot", "type"),
            keys=("type",),
            folder="edits_by_type",
            sorted_by="count",
            single_file=True,
        ),
        "user_counts_per_minute": Report(
            user_counts_per_minute,
            fields=("bot", "user", "timestamp"),
            keys=("window_start", "user"),
            folder="user_counts",
            lateness=USER_LATENESS,
            grows_with_traffic=True,
            sorted_by="activity_count",
        ),
        "avg_edit_length_change": Report(
            avg_edit_length_change,
            fields=("type", "length", "timestamp"),
            keys=("window_start",),
            folder="avg_edit_length",
            lateness=LATENESS,
            single_file=True,
        ),
    }


def get_required_fields(reports: Iterable[Report]) -> list[str]:
    """Return the distinct event fields required by the given reports."""
    return list(dict.fromkeys(field for report in reports for field in report.fields))
