"""Compact the append-only archive into a few files per day and reconcile row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from changetide.functions.clock import event_date
from changetide.functions.columns import all_of
from changetide.schema import EVENT_COLUMNS
from changetide.storage.folders import Folder
from changetide.storage.scratch import materialize
from changetide.storage.versions import VersionedFolder, stage

GROUP = ("event_date", "server_name")
FIGURES = ("rows_in", "empty_rows", "repeats", "rows_out")


class RowCountMismatchError(RuntimeError):
    """The compacted archive failed row count reconciliation and was not published."""


def compact(events: DataFrame, path: str) -> DataFrame:
    """Publish ``events`` without all-null rows or exact duplicates, and return row counts per day and server.

    Output is written to ``<path>/compaction=<n>/event_date=<day>``; the input is not modified. The
    ``copies`` column records how many input rows each output row represents, so the staged files
    can be reconciled with the input before they are published.
    """
    source = events.select(*EVENT_COLUMNS, event_date().alias("event_date"))
    source = source.withColumn(
        "is_empty", all_of(col(name).isNull() for name in EVENT_COLUMNS)
    )
    deduplicated = (
        source.filter(~col("is_empty"))
        .groupBy(*EVENT_COLUMNS, "event_date")
        .agg(count("*").alias("copies"))
    )
    compactions = VersionedFolder(
        events.sparkSession, path, deduplicated.schema, label="compaction"
    )

    # Rebalancing writes one file for a small date partition and splits a large one into evenly sized files.
    staged = stage(
        deduplicated.hint("rebalance", "event_date"),
        compactions.root,
        "parquet",
        ["event_date"],
    )
    row_counts = materialize(
        _reconcile_row_counts(source, _read(staged, deduplicated)),
        "compaction-accounts",
    )
    if not row_counts.filter(
        col("rows_in") != col("empty_rows") + col("repeats") + col("rows_out")
    ).isEmpty():
        raise RowCountMismatchError(
            f"the files in {staged.path} do not add up to the input"
        )
    staged.move_to(compactions.folder(compactions.next_version()))
    return row_counts


def _read(folder: Folder, schema_source: DataFrame) -> DataFrame:
    return folder.spark.read.schema(schema_source.schema).parquet(folder.path)


def _reconcile_row_counts(source: DataFrame, compacted: DataFrame) -> DataFrame:
    counts = source.select(
        *GROUP, lit(1).alias("rows_in"), col("is_empty").cast("int").alias("empty_rows")
    )
    counts = counts.unionByName(
        compacted.select(
            *GROUP, (col("copies") - 1).alias("repeats"), lit(1).alias("rows_out")
        ),
        allowMissingColumns=True,
    )
    return counts.groupBy(*GROUP).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in FIGURES)
    )
