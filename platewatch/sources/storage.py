"""Folder listings and marker files on any Hadoop-compatible file system (local, HDFS, object storage)."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# URIs of the entries created by this run. Only these may be deleted.
_made_in_this_run: set[str] = set()


class Folder:
    """Metadata operations on a single folder. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str) -> JavaObject:
        return self._hadoop_path(self._folder, name)

    def uri(self) -> str:
        """Return the fully qualified URI, so equivalent paths to the same folder compare equal."""
        return self._files.makeQualified(self._folder).toString()

    def exists(self) -> bool:
        return self._files.exists(self._folder)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._folder)

    def children(self) -> dict[str, int]:
        """Map entry names to modification times in epoch milliseconds. Empty if the folder does not exist."""
        entries = self._files.listStatus(self._folder) if self.exists() else ()
        return {
            entry.getPath().getName(): entry.getModificationTime() for entry in entries
        }

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, overwriting any existing content."""
        with closing(self._files.create(self._entry(name), True)) as stream:
            stream.write(content)

    def write_marker(self, name: str, text: str = "") -> None:
        """Write a marker file, overwriting any existing content."""
        self.write_bytes(name, text.encode())

    def write_new_marker(self, name: str, text: str) -> None:
        """Create a marker file, or raise ``FileExistsError`` if it already exists."""
        try:
            stream = self._files.create(self._entry(name), False)
        except Py4JJavaError as error:
            if self.has(name):
                raise FileExistsError(name) from error
            raise
        with closing(stream):
            stream.write(text.encode())

    def first_line(self, name: str) -> str:
        """Read a UTF-8 file up to its first line feed, keeping any trailing carriage return."""
        with closing(
            getattr(self._jvm, "java.util.Scanner")(
                self._files.open(self._entry(name)), "UTF-8"
            )
        ) as scanner:
            line = scanner.findWithinHorizon(r"\A[^\n]*+", 0)
            if io_error := scanner.ioException():
                raise OSError(io_error.toString())
            return line or ""

    def has_text(self, name: str) -> bool:
        """Return whether the marker exists and is not empty."""
        return (
            self.has(name) and self._files.getFileStatus(self._entry(name)).getLen() > 0
        )

    def claim(self, name: str) -> None:
        """Register the entry as owned by this run if it does not exist yet. Only owned entries can be deleted."""
        if not self.has(name):
            _made_in_this_run.add(f"{self.uri()}/{name}")

    def remove_own(self, name: str) -> bool:
        """Delete the entry only if this run created it, and return whether it was deleted."""
        uri = f"{self.uri()}/{name}"
        if uri not in _made_in_this_run:
            return False
        _made_in_this_run.discard(uri)
        return self._files.delete(self._entry(name), True)
