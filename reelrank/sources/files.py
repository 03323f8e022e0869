"""Path utilities for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder path that supports inspection and creation, but not deletion."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for comparing locations."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of the files at or below this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Return a short hash that changes when the data at this path is overwritten or appended to."""
        mtime = self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
        return hashlib.sha256(
            f"{self.uri()} {self.size()} {mtime}".encode()
        ).hexdigest()[:16]

    def folders_matching(self, pattern: str) -> list[str]:
        """Return the parent folder name of each file matching a relative glob such as ``*/name``."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        return [status.getPath().getParent().getName() for status in statuses or []]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty file. It becomes visible atomically on every file system."""
        self._file_system.createNewFile(self._hadoop_path)


class ManagedFolder(Location):
    """A new, uniquely named folder owned by this process. Only managed folders may be deleted."""

    def __init__(self, parent: Location, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def rename_to(self, target: Location) -> None:
        """Rename the folder to its final path, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")
