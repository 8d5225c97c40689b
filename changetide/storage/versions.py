"""Versioned output, with each version committed atomically as a numbered subdirectory.

Rows are written to a staging directory and published with a single rename. Like a streaming
checkpoint, this requires a file system with atomic renames and one writer at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import StructType

from changetide.storage.folders import Folder, OwnFolder

# Write JSON timestamps in UTC with microsecond precision, regardless of the session time zone.
WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# The column that ``publish_routed`` uses to select each row's output.
ROUTE = "route"


class VersionedFolder:
    """Immutable versions under ``<path>/<label>=<number>``, which any Spark job can read as partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
        label: str = "batch_id",
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.schema = schema
        self.file_format = file_format
        self.label = label

    def versions(self) -> list[int]:
        return self.root.numbered(self.label)

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def folder(self, version: int) -> Folder:
        return self.root / f"{self.label}={version}"

    def has(self, version: int) -> bool:
        return self.folder(version).exists()

    def publish(
        self, rows: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> bool:
        """Commit a new version unless ``rows`` is empty. Return whether a version was committed."""
        staging_dir = stage(rows, self.root, self.file_format, partition_by)
        if self._is_empty(staging_dir):
            staging_dir.delete()
            return False
        self._expose(staging_dir, version)
        return True

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), with the version number in the column named by ``label``."""
        versions = self.versions() if versions is None else versions
        if not versions:
            return empty_dataframe(self.spark, self.schema).withColumn(
                self.label, lit(0)
            )
        return (
            self._reader()
            .option("basePath", self.root.path)
            .load([self.folder(version).path for version in versions])
        )

    def read_latest(self) -> DataFrame:
        """Read the latest version."""
        return self.read(self.versions()[-1:]).drop(self.label)

    def _expose(self, staging_dir: OwnFolder, version: int) -> None:
        staging_dir.move_to(self.folder(version))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).schema(self.schema)

    def _is_empty(self, staging_dir: Folder) -> bool:
        """Check for empty output using the staged files, to avoid recomputing the DataFrame."""
        if self.file_format == "json":
            return staging_dir.size() == 0
        # Only the first task writes a file when it has no rows. Any other data file or partition directory has rows.
        may_be_empty = all(
            name.startswith(("_", ".", "part-00000-")) for name in staging_dir.names()
        )
        return may_be_empty and self._reader().load(staging_dir.path).isEmpty()


class SnapshotFolder(VersionedFolder):
    """A versioned directory that exposes only its latest version, so a full read returns the current snapshot.

    A superseded version is moved to ``_replaced``, which Spark readers ignore, and is then deleted by the
    instance that published it. The last version of a previous run is retained, as this run does not own it.
    """

    _own: OwnFolder | None = None

    def read_latest(self) -> DataFrame:
        """Read the latest version, even between the two renames that swap snapshots."""
        return (
            super().read_latest() if self.versions() else self._replaced().read_latest()
        )

    def _expose(self, staging_dir: OwnFolder, version: int) -> None:
        for old_version in self.versions():
            (self._own or self.folder(old_version)).move_to(
                self._replaced().folder(old_version)
            )
        super()._expose(staging_dir, version)
        if self._own:
            self._own.delete()
        self._own = staging_dir

    def _replaced(self) -> VersionedFolder:
        return VersionedFolder(
            self.spark,
            (self.root / "_replaced").path,
            self.schema,
            self.file_format,
            self.label,
        )


class StagingFolder(VersionedFolder):
    """A directory of temporary versions. Versions from previous runs are retained, as this run does not own them."""

    _own: tuple[OwnFolder, ...] = ()

    def delete_own(self) -> None:
        """Delete the versions published by this instance."""
        for folder in self._own:
            folder.delete()
        self._own = ()

    def _expose(self, staging_dir: OwnFolder, version: int) -> None:
        super()._expose(staging_dir, version)
        self._own += (staging_dir,)


def stage(
    rows: DataFrame, root: Folder, file_format: str, partition_by: Sequence[str] = ()
) -> OwnFolder:
    """Write ``rows`` to a new staging directory under ``root`` that readers of ``root`` ignore."""
    staging_dir = OwnFolder(root / "_staging", "write")
    rows.write.format(file_format).options(**WRITE_OPTIONS).partitionBy(
        *partition_by
    ).save(staging_dir.path)
    return staging_dir


def publish_routed(
    rows: DataFrame, root: Folder, outputs: Mapping[str, VersionedFolder], version: int
) -> None:
    """Write each row to the output named in its ``route`` column, evaluating ``rows`` only once.

    All outputs must use the same file format. Outputs that already have the version are skipped,
    so an interrupted call can be completed by retrying it.
    """
    (file_format,) = {output.file_format for output in outputs.values()}
    staging_dir = stage(rows, root, file_format, [ROUTE])
    for route, output in outputs.items():
        output.root.create()
        partition_dir = staging_dir / f"{ROUTE}={route}"
        if partition_dir.exists() and not output.has(version):
            partition_dir.move_to(output.folder(version))
    staging_dir.delete()


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(from_json(lit("{}"), schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
