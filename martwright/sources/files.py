"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from datetime import datetime, timedelta
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import SparkSession

from martwright.functions.times import EPOCH


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the path's URI scheme, falling back to the scheme of ``fs.defaultFS``."""
    return (
        urlparse(str(path)).scheme
        or urlparse(spark._jsc.hadoopConfiguration().get("fs.defaultFS")).scheme
    )


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm_path = spark._jvm.org.apache.hadoop.fs.Path
        unqualified_path = self._jvm_path(str(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(unqualified_path).toString()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._fs.isFile(self._jvm_path(self.path))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )

    def modified_at(self, name: str) -> datetime:
        return EPOCH + timedelta(
            milliseconds=self._fs.getFileStatus(self._child(name)).getModificationTime()
        )

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        return self._fs.rename(self._child(name), self._child(new_name))

    def _child(self, name: str):
        return self._jvm_path(self.path_of(name))


class ManagedFolder(Folder):
    """A folder with a unique, randomly generated name. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._jvm_path(self.path), True)

    def remove_when_spark_ends(self) -> None:
        self.make(".")
        self._fs.deleteOnExit(self._jvm_path(self.path))
