"""Readers for JSON Lines recordings, which hold one event per line without an envelope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from changetide.session import session_settings


def read_recordings(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one row per ``line``, with the file path as ``recording_id``."""
    return (
        spark.read.text(path)
        .select("_metadata.file_path", "value")
        .toDF("recording_id", "line")
    )


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read recorded events, including undeclared fields. Schema inference costs an extra pass over the data.

    Spark rejects column names that differ only in case, so the lowercase variant is the one that is read.
    """
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        schema = spark.read.json(path).schema
    return spark.read.schema(_deduplicate_field_names(schema)).json(path)


def _deduplicate_field_names(dtype: DataType) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_deduplicate_field_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    names = {name.lower(): name for name in sorted(dtype.names)}.values()
    return StructType(
        [
            StructField(name, _deduplicate_field_names(dtype[name].dataType))
            for name in sorted(names)
        ]
    )
