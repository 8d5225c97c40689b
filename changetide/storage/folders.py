"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path with the file system operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def is_on_local_disk(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """List the entry names, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid two Py4J calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._location)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return f",{listing}".split(f",{paths[0].getParent()}/")[1:] if listing else []

    def numbered(self, label: str) -> list[int]:
        """Return the numbers of the entries named ``<label>=<number>``, in ascending order."""
        prefix = f"{label}="
        return sorted(
            int(name.removeprefix(prefix))
            for name in self.names()
            if name.startswith(prefix)
        )

    def size(self) -> int:
        """Return the total size of the file or directory tree in bytes."""
        return self._file_system.getContentSummary(self._location).getLength()

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path. Fails if the file already exists."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write(content)

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        with closing(self._file_system.open(self._location)) as stream:
            return bytes(stream.readAllBytes())

    def move_to(self, target: Folder) -> None:
        """Move to ``target`` with a single rename. Fails if the target already exists."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _java(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnFolder(Folder):
    """A uniquely named directory owned by the current run. Only these directories can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        """Rename the directory and point this object at the new path."""
        super().move_to(target)
        self.path, self._location = target.path, target._location

    def delete(self) -> None:
        self._file_system.delete(self._location, True)
