"""File utilities for any file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def arrow_location(self, path: str) -> tuple[str, str]:
        """Return the URI that Arrow uses to open this file system in a task, and the path within it."""
        scheme, authority, uri_path = re.fullmatch(
            r"(?s)(\w+):(?://([^/]*))?(.*)", self.qualify(path)
        ).groups("")
        return f"{'s3' if scheme == 's3a' else scheme}://{authority}/", uri_path.rstrip(
            "/"
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def pattern_for(self, prefix: str) -> str | None:
        """Return a glob for the paths that start with ``prefix``, or None if nothing matches."""
        pattern = escape_glob(prefix) + "*"
        matches = self._fs.globStatus(self._path(pattern))
        if not matches:
            return None
        # Spark logs a stack trace for every wildcard path, so use the literal path in the common single-match case.
        return (
            escape_glob(matches[0].getPath().toString())
            if len(matches) == 1
            else pattern
        )

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        if not self.exists(path):
            raise FileNotFoundError(f"no file {path}")
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically by renaming a temporary file. Raises if the path already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Never overwrites an existing target."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot move {source} to {target}")


class ManagedFolder:
    """A new, empty directory with a random name under ``parent``.

    The library only deletes managed directories, so it never removes a user-supplied path.
    """

    def __init__(self, filesystem: FileSystem, parent: str, name_prefix: str):
        self.name = f"{name_prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._fs, self._handle = filesystem._fs, filesystem._path(self.path)
        self._fs.mkdirs(self._handle)

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the directory, or only the given ``subpath``, such as ``/a/b``."""
        self._fs.delete(self._handle.suffix(subpath) if subpath else self._handle, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._fs.deleteOnExit(self._handle)
