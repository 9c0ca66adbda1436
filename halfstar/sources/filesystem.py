"""Small-file operations using the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._hadoop_path(self._root, name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file. Raise FileExistsError rather than overwrite an existing one."""
        temp_path = self._hadoop_path(self._root, f".{uuid.uuid4().hex}.draft")
        target_path = self._hadoop_path(self._root, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def _new_child(self, prefix: str) -> JavaObject:
        child = self._hadoop_path(self._root, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)
