"""Streaming reader for text file captures of the server-sent events (SSE) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changetide.sources.files import batch_limit_options, file_stream


def stream_captures(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream each file in a directory as one ``body`` row, reading at most ``max_files`` per micro-batch.

    The feed listener should move completed files into the directory and rotate files every few
    megabytes, since a file is the unit of parallelism.
    """
    reader = file_stream(spark, batch_limit_options(spark, max_files))
    return reader.text(path, wholetext=True).withColumnRenamed("value", "body")
