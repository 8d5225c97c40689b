"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from changetide.session import is_local
from changetide.storage.folders import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("tidying", default=None)


def scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A new folder under the cluster's ``spark.checkpoint.dir``. Only a session in one JVM may lack that."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    folder = OwnFolder(Folder(spark, root or _local_scratch_root()), purpose)
    if exit_stack := _cleanup_stack.get():
        exit_stack.callback(folder.delete)
    return folder


@contextmanager
def tidy_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Results are read from those directories lazily, so write or display them before the block ends.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return the path of a new ``scratch_folder``."""
    return scratch_folder(spark, purpose).path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage and gives Spark accurate size statistics for deciding whether the
    result can be broadcast.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the last two iterations on disk."""

    def __init__(self, purpose: str):
        self.purpose = purpose
        self._folders: list[OwnFolder] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state."""
        self._folders.append(scratch_folder(rows.sparkSession, self.purpose))
        checkpointed_df = _write_and_reload(rows, self._folders[-1])
        if len(self._folders) > 2:
            self._folders.pop(0).delete()
        return checkpointed_df


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="changetide-")


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
