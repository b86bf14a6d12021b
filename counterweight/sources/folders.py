"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or object stores."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder identified by a Hadoop URI. ``folder / "name"`` returns a subfolder."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last component of the folder's path."""
        return self.uri.rstrip("/").rpartition("/")[2]

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def count_files(self) -> int:
        """Count the files in the folder recursively, excluding top-level marker files."""
        fs, path = self._open()
        markers = fs.globStatus((self / "_*")._open()[1])
        return fs.getContentSummary(path).getFileCount() - len(markers)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        fs, path = (self / name)._open()
        return fs.exists(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the folder, creating the folder if needed."""
        fs, path = (self / name)._open()
        fs.createNewFile(path)

    def create_until_exit(self) -> None:
        """Create the folder, which must not exist yet, and register it for deletion on exit."""
        fs, path = self._open()
        if fs.exists(path):
            raise FileExistsError(self.uri)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders that the caller created."""
        fs, path = self._open()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def _open(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path``, for which PySpark has no public API."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path
