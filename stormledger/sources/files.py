"""File operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in every session."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._system.isFile(self._path(path))

    def stamp(self, path: str) -> str:
        """Return a fingerprint that changes when a file is rewritten or a directory has files added or removed."""
        if not self.exists(path):
            raise FileNotFoundError(path)
        status = self._system.getFileStatus(self._path(path))
        size = self._system.getContentSummary(status.getPath()).getLength()
        return f"{status.getPath()} {size} {status.getModificationTime()}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` instead of overwriting."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def create_session_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        directory = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))
        return directory

    def remove_session_folder(self, directory: str) -> None:
        """Delete a directory from ``create_session_folder`` before exit. No-op for any other directory."""
        if self._system.cancelDeleteOnExit(self._path(directory)):
            self._system.delete(self._path(directory), True)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []
