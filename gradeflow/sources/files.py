"""Lightweight metadata operations on any file system Spark is configured for."""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Only HDFS rejects an existing rename target atomically. On other file systems, this lock at
# least prevents races between threads.
_RENAME_LOCK = threading.Lock()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat a path like ``notes [1]`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class StoragePath:
    """A file or folder on a local disk, HDFS or an object store. ``str()`` returns its full URI."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        raw_path = self._hadoop.fs.Path(str(path))
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def entries(self) -> list[str]:
        """Return the sorted URIs of a folder's non-hidden entries, or a file's own URI."""
        return sorted(status.getPath().toString() for status in self._visible())

    def extent(self) -> list[int]:
        """Return the folder, file and byte counts from the file system's content summary."""
        summary = self._system.getContentSummary(self._path)
        return [
            summary.getDirectoryCount(),
            summary.getFileCount(),
            summary.getLength(),
        ]

    def all_files(self) -> Iterator[str]:
        """Recursively yield the relative path of every file in this folder, even hidden files."""
        if self.exists():
            statuses = self._system.listFiles(self._path, True)
            prefix = f"{self}/"
            while statuses.hasNext():
                yield statuses.next().getPath().toString().removeprefix(prefix)

    def move_to(self, target: StoragePath) -> None:
        """Move this file or folder to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern."""
        matches = self._system.globStatus(
            self._hadoop.fs.Path(literal_path(str(self)), pattern)
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def fingerprint(self) -> str:
        """Return a digest that changes when a file at this path is added, removed or modified."""
        file_metadata = sorted(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in self._visible()
        )
        return hashlib.sha256(repr(file_metadata).encode()).hexdigest()

    def first_line(self, max_bytes: int = (1 << 31) - 1) -> str:
        """Read a UTF-8 file up to its first line feed or ``max_bytes``, stripping any BOM."""
        line = self._hadoop.io.Text()
        stream = self._system.open(self._path)
        with closing(self._hadoop.util.LineReader(stream, bytearray(b"\n"))) as reader:
            reader.readLine(line, max_bytes, max_bytes)
        return line.toString().removeprefix("\N{BYTE ORDER MARK}")

    def create(self, text: str) -> None:
        """Create this file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop.fs.Path(self._path.getParent(), f".{uuid.uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(text.encode()))
        context = self._hadoop.fs.FileContext.getFileContext(
            self._path.toUri(), self._system.getConf()
        )
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            self._hadoop.fs.Options.Rename, 0
        )
        try:
            with _RENAME_LOCK:
                context.rename(temp_path, self._path, no_overwrite)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(str(self)) from error
            raise

    def _visible(self) -> list[JavaObject]:
        if not self.exists():
            return []
        return [
            status
            for status in self._system.listStatus(self._path)
            if not status.getPath().getName().startswith(("_", "."))
        ]


class UniqueFolder(StoragePath):
    """A new, uniquely named folder inside ``parent``. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def remove_entry(self, name: str) -> None:
        """Delete the named subfolder and its contents."""
        self._system.delete((self / name)._path, True)


class TemporaryFolder(UniqueFolder):
    """A `UniqueFolder` that is created immediately and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, parent, prefix)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
