"""Directory and marker file operations on any file system Spark is configured for."""

from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

from mixfacts.errors import StorageError


class Folder:
    """A directory on local disk, HDFS or an object store, accessed via Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.full_path: str = self._files.makeQualified(self._root).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path, percent-encoded for non-Hadoop clients."""
        return quote(self.full_path, safe="/:@")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._root)

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob relative to the directory."""
        entries = self._files.globStatus(self._path(pattern)) or ()
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in the directory."""
        return self._files.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing one."""
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise StorageError(
                f"another writer created {self._path(name).toString()} first"
            )

    def move_to(self, path: str) -> None:
        """Move the directory to ``path``, which must not already exist."""
        target = self._new_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise StorageError(f"cannot move {self.full_path} to {path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._files.delete(self._root, True)

    def _path(self, name: str):
        return self._new_path(self._root, name)
