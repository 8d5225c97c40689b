"""Streaming file sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from changetide.storage.folders import Folder

# By default, the file source silently skips files more than a week older than the newest file seen.
MAX_FILE_AGE = "36500d"

BATCH_BYTES_PER_CORE = 256 * 2**20
UNBOUNDED: Mapping[str, int] = {}


def file_stream(
    spark: SparkSession, limit_options: Mapping[str, int] = UNBOUNDED
) -> DataStreamReader:
    """Return a stream reader that picks up files of any age, with optional ``batch_limit_options``."""
    return spark.readStream.options(maxFileAge=MAX_FILE_AGE, **limit_options)


def batch_limit_options(
    spark: SparkSession, max_files: int | None = None
) -> dict[str, int]:
    """Return options that limit a micro-batch to ``max_files`` if given, otherwise to ``max_batch_bytes``."""
    return (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_batch_bytes(spark)}
    )


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch size limit in bytes, roughly one minute of work per core."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    limit_options: Mapping[str, int] = UNBOUNDED,
) -> DataFrame:
    """Stream Parquet data from a directory (recursively) or from a single file."""
    reader = (
        file_stream(spark, limit_options)
        .schema(schema)
        .option("recursiveFileLookup", True)
    )
    if Folder(spark, path).is_file():
        # The file source rejects a plain file path, but accepts a glob that matches only that file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.parquet(path)
