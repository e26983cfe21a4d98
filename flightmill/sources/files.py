"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    @property
    def address(self) -> str:
        """The folder's fully qualified URI, for use by other libraries."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._at(""))
        return self

    def create_temporary(self, name: str) -> str:
        """Create a new subfolder that is deleted on application exit, and return its path."""
        if self._files.exists(self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def working_subfolder(self, name: str) -> Iterator[str]:
        """Create a temporary subfolder, yield its path and delete it when the block exits."""
        path = self.create_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._at(name), True)

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or [] if it is missing."""
        if not self._files.exists(self._at(subfolder)):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._at(subfolder))
        )
        # Concatenate the paths in the JVM to avoid a Py4J call per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self._files.exists(self._at(new_name)):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
