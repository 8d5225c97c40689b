"""Run NumPy and Arrow code inside Spark tasks, in batches of a few megabytes of text."""

from __future__ import annotations

import contextvars
import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changetide.storage.scratch import scratch_folder

BATCH_BYTES = 2 * 2**20


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], output_ddl: str
) -> DataFrame:
    """Replace ``column`` with the columns declared in ``output_ddl``, computed by applying ``func`` to it in batches."""
    ship_package(df.sparkSession)
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column):
            yield pa.record_batch(
                [*batch.drop_columns([column]).columns, *func(batch[column])],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding up to about ``BATCH_BYTES`` of ``column``.

    A value that exceeds the limit gets its own slice.
    """
    for batch in batches:
        for start, end in _batch_ranges(batch[column]):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def split_array(values: pa.Array) -> Iterator[pa.Array]:
    """Split a single array using the same size limit as ``split_batches``."""
    return (values.slice(start, end - start) for start, end in _batch_ranges(values))


def _batch_ranges(values: pa.Array) -> Iterator[tuple[int, int]]:
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(
            values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + BATCH_BYTES,
                    side="right",
                )
            ),
        )
        yield start, end
        start = end


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without having it installed."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files("changetide"), "changetide"
        ):
            zip_file.writestr(name, source)
    # Executors that start later also fetch the zip, so use a fresh context to exempt it from ``tidy_scratch`` cleanup.
    folder = contextvars.Context().run(scratch_folder, spark, "changetide")
    file = folder / f"{folder.path.rpartition('/')[2]}.zip"
    file.write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(file.path)


def _iter_source_files(package: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
