"""Metadata operations on any Hadoop-compatible file system. This module never reads or writes table rows."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """A Hadoop file system wrapper that resolves paths relative to `root`.

    Each instance tracks the paths it creates and deletes nothing outside them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created: set[str] = set()

    def url(self, relative_path: str) -> str:
        """Return the full path for use with Spark readers and writers."""
        return f"{self.root}/{relative_path}".rstrip("/")

    def _path(self, relative_path: str):
        return self._hadoop_path(self.url(relative_path))

    def make_root(self) -> None:
        self._fs.mkdirs(self._path(""))

    def exists(self, relative_path: str) -> bool:
        return self._fs.exists(self._path(relative_path))

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def usage(self, folder: str) -> tuple[int, int]:
        """Return a directory's recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def modified_ms(self, relative_path: str) -> int:
        return self._fs.getFileStatus(self._path(relative_path)).getModificationTime()

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> bool:
        """Write a small file atomically. Return False if the path already exists."""
        if self.exists(relative_path):
            return False
        temp_path = self._path(f"{relative_path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = self._fs.rename(temp_path, self._path(relative_path))
        if published:
            self._created.add(relative_path)
        return published

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"can't move {self.url(source)} to {self.url(target)}")

    def new_folder(self, prefix: str) -> str:
        """Generate and track a unique directory path for Spark to write to."""
        folder = f"{prefix}{uuid.uuid4().hex}"
        self._created.add(folder)
        return folder

    def delete_own(self, relative_path: str) -> bool:
        """Delete a path if this instance created it or one of its ancestors. Return whether it was deleted."""
        parts = relative_path.split("/")
        path_prefixes = {"/".join(parts[:depth]) for depth in range(1, len(parts) + 1)}
        if ".." in parts or not path_prefixes & self._created:
            return False
        return self._fs.delete(self._path(relative_path), True)
