"""Batch and streaming readers for archives of decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.maintenance.merge import MergedArchive
from changetide.schema import COLUMN_NAMES, EVENT_COLUMNS, RECORD_FIELDS, event_schema
from changetide.sources.files import batch_limit_options, stream_parquet


def read_archive(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the event columns from a Parquet archive, a merged archive or the consumer's JSON archive."""
    if (merged_archive := MergedArchive(spark, path)).next_merge():
        return merged_archive.all_events()
    schema = event_schema(json_names=file_format == "json")
    archive_df = spark.read.format(file_format).schema(schema).load(path)
    return archive_df.withColumnsRenamed(COLUMN_NAMES).select(*EVENT_COLUMNS)


def stream_archive(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream events with their partitions and offsets from a Parquet directory, such as a cleaning job's output.

    Downstream jobs reuse the already decoded events and read only the columns they need.
    """
    return stream_parquet(
        spark,
        path,
        f"{RECORD_FIELDS}, {event_schema()}",
        batch_limit_options(spark, max_files),
    )
