"""File system operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Session config: set to true only if no other process publishes to the same warehouse.
SINGLE_WRITER_KEY = "spark.nightledger.singleWriter"

# Skip the _SUCCESS marker when completion is tracked elsewhere, saving one file per write.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# File systems where a rename is atomic and fails if the target exists.
_EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")


@dataclass(frozen=True)
class FileInfo:
    path: str
    size: int
    modified: datetime


def literal_path(path: str) -> str:
    """Escape a path so that Spark does not interpret it as a glob pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def file_name(uri: Column) -> Column:
    """Extract the decoded file name from a URI in Spark's file metadata."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def names(self, folder: str, pattern: str) -> list[str]:
        """List the names in a folder that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(folder, pattern)]

    def last_name(self, folder: str, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        statuses = self._matches(folder, pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def walk(self, folder: str) -> Iterator[FileInfo]:
        """Recursively yield the files in a folder, skipping names that start with ``.`` or ``_``."""
        for status in self._matches(folder, "[^._]*"):
            if status.isDirectory():
                yield from self.walk(status.getPath().toString())
            else:
                yield _to_file_info(status)

    def info(self, path: str) -> FileInfo:
        return _to_file_info(self._fs.getFileStatus(self._path(path)))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file. Fail if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fail if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def claim(self, path: str, text: str) -> bool:
        """Atomically write a file if it does not exist. Return whether this call created it."""
        temp_path = f"{path}.{uuid4().hex}.pending"
        self.write_text(temp_path, text)
        temp_uri = self._fs.resolvePath(self._path(temp_path)).toUri()
        try:
            if temp_uri.getScheme() == "file":
                # A local rename overwrites an existing target, whereas creating a hard link fails.
                source = self._spark._jvm.java.io.File(temp_uri).toPath()
                target = source.resolveSibling(self._path(path).getName())
                self._spark._jvm.java.nio.file.Files.createLink(target, source)
            elif (
                temp_uri.getScheme() in _EXCLUSIVE_RENAME_SCHEMES
                or self._is_single_writer()
            ):
                self.move(temp_path, path)
            else:
                raise RuntimeError(
                    f"{path} cannot be claimed exclusively; see {SINGLE_WRITER_KEY}"
                )
        except (OSError, Py4JJavaError):
            if self.exists(path):
                return False
            raise
        finally:
            self._fs.delete(self._path(temp_path), False)
        return True

    def _is_single_writer(self) -> bool:
        return self._spark.conf.get(SINGLE_WRITER_KEY, "false") == "true"

    def _matches(self, folder: str, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._path(f"{literal_path(folder)}/{pattern}")) or []
        )


def _to_file_info(status) -> FileInfo:
    modified = datetime.fromtimestamp(status.getModificationTime() / 1000)
    return FileInfo(status.getPath().toString(), status.getLen(), modified)


class TemporaryFolder:
    """A randomly named folder that is deleted by ``remove`` or on application exit."""

    def __init__(self, file_system: FileSystem, prefix: str):
        self.path = f"{prefix}-{uuid4().hex}"
        self._fs, self._folder = file_system._fs, file_system._path(self.path)
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._folder)
        self._fs.delete(self._folder, True)
