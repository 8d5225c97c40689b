"""Filters and derived columns shared across reports. All support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changetide.functions.clock import event_time, is_valid_epoch
from changetide.functions.columns import all_of
from changetide.functions.events import is_human, is_save, length_delta
from changetide.schema import require_columns


def humans(events: DataFrame) -> DataFrame:
    """Keep events whose bot flag is false. Events with a null flag are dropped."""
    return events.filter(is_human())


def filter_saves(events: DataFrame) -> DataFrame:
    """Keep edits and page creations."""
    return events.filter(is_save())


def filter_by_type(events: DataFrame, change_type: str) -> DataFrame:
    """Keep events whose type equals ``change_type``."""
    return events.filter(col("type") == change_type)


def filter_by_server_suffix(events: DataFrame, suffix: str) -> DataFrame:
    """Keep events whose server name ends with ``suffix``. The match is case-sensitive and needs no preceding dot."""
    return events.filter(col("server_name").endswith(suffix))


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Keep events with a timestamp in 1970-2099.

    A timestamp in milliseconds would advance the watermark past every open window.
    """
    return events.filter(is_valid_epoch())


def filter_not_null(events: DataFrame, *fields: str) -> DataFrame:
    """Keep events where all ``fields`` are non-null. Empty strings and structs of nulls count as non-null."""
    require_columns(events, *(field.partition(".")[0] for field in fields))
    return events.filter(all_of(col(field).isNotNull() for field in fields))


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, converted from the epoch ``timestamp`` where it is valid."""
    return events.withColumn("event_time", event_time())


def with_length_delta(events: DataFrame) -> DataFrame:
    """Add ``delta_length``, the new page size minus the old."""
    return events.withColumn("delta_length", length_delta())
