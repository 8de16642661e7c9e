"""File operations used by tables and topics, on any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across writers."""
    return f"{prefix}-{uuid.uuid4().hex}"


class StorageUsage(NamedTuple):
    """File count and total size in bytes."""

    files: int
    size: int


class FileSystem:
    """Wrapper around the Hadoop file system for a location, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._temporary: list[str] = []

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def usage(self, path: str) -> StorageUsage:
        """Return the storage usage of a file, or of all files under a directory."""
        summary = self._fs.getContentSummary(self._path(path))
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent_dir: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent_dir}/{unique_name(prefix)}"
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        self._temporary.append(temp_dir)
        return temp_dir

    def remove_older_temporary_folders(self) -> None:
        """Delete all but the most recent temporary directory created by this instance."""
        while len(self._temporary) > 1:
            self._fs.delete(self._path(self._temporary.pop(0)), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def claim(self, staging_path: str, target_path: str) -> bool:
        """Rename ``staging_path`` to ``target_path`` unless the target exists. Return whether it was renamed."""
        return not self.exists(target_path) and self._fs.rename(
            self._path(staging_path), self._path(target_path)
        )


class NumberedEntries:
    """Directory entries numbered from 0 without gaps, such as commits or published batches."""

    def __init__(self, files: FileSystem, folder: str, suffix: str = ""):
        self._files = files
        self._folder = folder
        self._suffix = suffix
        self._known = -1

    def path(self, sequence_number: int) -> str:
        return f"{self._folder}/{sequence_number:012d}{self._suffix}"

    def last(self) -> int:
        """Return the highest sequence number, or -1. Uses exponential search, as listing a long history is slow."""
        latest, step = self._known, 1
        while step:
            if self._files.exists(self.path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._known = latest
        return latest
