"""Keyed and windowed aggregations shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc

from changetide.functions.clock import interval_string
from changetide.operators.events import filter_valid_timestamps, with_event_time


def count_by(events: DataFrame, key: str) -> DataFrame:
    """Return the row ``count`` per key. Null keys form their own group."""
    return events.groupBy(key).agg(count("*").alias("count"))


def with_watermark(events: DataFrame, delay_seconds: int) -> DataFrame:
    """Drop events with invalid timestamps, add ``event_time`` and, if streaming, set a ``delay_seconds`` watermark.

    Apply a job's filters first, so that only the events it counts advance the watermark.
    """
    events = with_event_time(filter_valid_timestamps(events))
    return (
        events.withWatermark("event_time", interval_string(delay_seconds))
        if events.isStreaming
        else events
    )


def time_window(size: int, slide: int | None = None) -> Column:
    """Build epoch-aligned ``event_time`` windows of ``size`` seconds: sliding if ``slide`` is set, else tumbling."""
    return F.window("event_time", interval_string(size), interval_string(slide or size))


def with_window_bounds(df: DataFrame, prefix: str = "window") -> DataFrame:
    """Flatten the ``window`` struct into leading ``<prefix>_start`` and ``<prefix>_end`` columns."""
    bounds = [
        col(f"window.{bound}").alias(f"{prefix}_{bound}") for bound in ("start", "end")
    ]
    return df.select(*bounds, *(name for name in df.columns if name != "window"))


def aggregate_by_window(
    events: DataFrame,
    window: Column,
    agg_exprs: Sequence[Column],
    keys: Sequence[str] = (),
    prefix: str = "window",
) -> DataFrame:
    """Aggregate events by time window and keys. Empty windows produce no rows."""
    return with_window_bounds(events.groupBy(window, *keys).agg(*agg_exprs), prefix)


def descending_order(metric: str, keys: Sequence[str]) -> list[Column]:
    """Return a descending sort order on ``metric``, breaking ties by the keys for deterministic output."""
    return [desc(metric), *(asc(key) for key in keys)]
