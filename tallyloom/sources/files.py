"""File operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

Location = str | os.PathLike[str]

# Spark's placeholder for a null or empty value in a partition directory name.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class StoragePath:
    """A file or directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        location = os.fspath(location)
        self.location = location.rstrip("/")
        self.name = self.location.rpartition("/")[2]
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_millis(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory, which must not exist, and mark it for deletion on exit."""
        if self.exists():
            raise FileExistsError(self.location)
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete a scratch directory created by this application."""
        self._system.delete(self._path, True)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 text file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a single small UTF-8 text file, overwriting any existing file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
