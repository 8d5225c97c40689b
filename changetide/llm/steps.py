"""Materialization helpers that limit the disk usage of multi-step jobs by cleaning up intermediate data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changetide.session import session_settings
from changetide.storage.folders import Folder, OwnFolder
from changetide.storage.scratch import materialize, scratch_folder, tidy_scratch

_LOW_RESOURCE_CONF = {
    # Without this, shuffle files remain until the JVM garbage-collects the plan that produced them.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default, the JVM and Python each buffer 64 MiB of rows off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared scratch folder and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _LOW_RESOURCE_CONF):
        return materialize(df, purpose)


def materialize_result(
    spark: SparkSession, purpose: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` in the shared scratch folder using ``write_result``."""
    output_folder = scratch_folder(spark, purpose)
    write_result(output_folder, build_df)
    return spark.read.parquet(output_folder.path)


def write_result(output_folder: Folder, build_df: Callable[[], DataFrame]) -> None:
    """Atomically write the result of ``build_df`` as a new table and delete its intermediate scratch data."""
    staging = OwnFolder(
        Folder(output_folder.spark, output_folder.path.rpartition("/")[0]), "_staging"
    )
    with tidy_scratch():
        result_df = build_df()
        with session_settings(output_folder.spark, _LOW_RESOURCE_CONF):
            result_df.write.parquet(staging.path)
    staging.move_to(output_folder)
