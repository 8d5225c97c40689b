"""Event-time expressions. All arithmetic uses epoch seconds, so results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

from changetide.functions.columns import ColumnOrName, as_column, int_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400
YEAR_2100 = 4_102_444_800

ISO_UTC_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"


def is_valid_epoch(seconds: ColumnOrName = "timestamp") -> Column:
    """Check that epoch seconds fall within 1970-2099, which rejects timestamps sent in milliseconds."""
    return as_column(seconds).between(0, YEAR_2100 - 1)


def event_time(seconds: ColumnOrName = "timestamp") -> Column:
    """Convert epoch seconds to a timestamp. Out-of-range values return null instead of overflowing."""
    return when(is_valid_epoch(seconds), timestamp_seconds(seconds))


def event_date(seconds: ColumnOrName = "timestamp") -> Column:
    """Convert epoch seconds to a UTC date, or null if they are out of range."""
    return when(
        is_valid_epoch(seconds), date_from_unix_date(int_div(seconds, DAY).cast("int"))
    )


def sent_at() -> Column:
    """Return this delivery's send time (``meta.dt``) in whole epoch seconds, or null if it is not an ISO UTC timestamp."""
    return when(
        col("meta.dt").rlike(ISO_UTC_TIME),
        unix_seconds(col("meta.dt").try_cast("timestamp")),
    )


def floor_to(interval: int, seconds: ColumnOrName = "timestamp") -> Column:
    """Round epoch seconds down to a multiple of ``interval`` seconds."""
    seconds = as_column(seconds)
    return seconds - pmod(seconds, lit(interval))


def period_start(interval: int, seconds: ColumnOrName = "timestamp") -> Column:
    """Return the start timestamp of the enclosing ``interval``-second window. Expects valid epoch seconds."""
    return timestamp_seconds(floor_to(interval, seconds))


def interval_string(seconds: int) -> str:
    """Format seconds as an interval string for Spark windows, watermarks and triggers."""
    return f"{seconds} seconds"
