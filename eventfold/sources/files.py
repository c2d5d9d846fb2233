"""File system utilities for any Hadoop-compatible storage, and working directories for jobs."""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

from eventfold.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths created by this process. These are the only paths the library may delete.
_OWN_PATHS: set[str] = set()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Storage:
    """Metadata operations on the file system that holds `path`. Not used to read or write row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern))
        if statuses is None:
            return []
        return sorted(
            self.strings(
                self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
            )
        )

    def children(self, path: str) -> list[str]:
        """List the paths of a directory's files and subdirectories, non-recursively."""
        statuses = self._fs.listStatus(self._path(path))
        return self.strings(
            self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return (
            sorted(map(posixpath.basename, self.children(folder)))
            if self.exists(folder)
            else []
        )

    def strings(self, java_array) -> list[str]:
        """Convert a Java array to a list of strings without a Py4J round trip per element."""
        joined = self._class("scala.Predef").genericWrapArray(java_array).mkString("\0")
        return joined.split("\0") if joined else []

    def size(self, path: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._fs.createNewFile(self._path(path))

    def claim(self, path: str) -> str:
        """Return `path`, registering it as owned by this process if it does not exist yet."""
        if not self.exists(path):
            _OWN_PATHS.add(self.qualified(path))
        return path

    def is_own(self, path: str) -> bool:
        return self.qualified(path) in _OWN_PATHS

    def remove_own(self, path: str) -> bool:
        """Delete a file or directory only if this process owns it. Return whether it was owned."""
        qualified_path = self.qualified(path)
        if qualified_path not in _OWN_PATHS:
            return False
        self._fs.delete(self._path(qualified_path), True)
        _OWN_PATHS.discard(qualified_path)
        return True

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        copy = self._class("org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._fs,
            self._path(source),
            self._fs,
            self._path(target),
            False,
            self._fs.getConf(),
        )

    def modified(self, path: str) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def set_modified(self, path: str, epoch_millis: int) -> None:
        """Set the modification time. Object stores ignore this."""
        self._fs.setTimes(self._path(path), epoch_millis, -1)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.pending"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, path)

    def _class(self, name: str):
        return _get_java_class(self._jvm, name)


@cache
def _get_java_class(jvm, name: str):
    return getattr(jvm, name)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as the cluster names it in `spark.checkpoint.dir`."""
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _create_local_fallback_dir()


@cache
def _create_local_fallback_dir() -> str:
    return tempfile.mkdtemp(prefix="eventfold-")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{shared_folder(spark)}/eventfold/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory for intermediate files and delete it on exit."""
    scratch_dir = new_work_folder(spark, purpose)
    storage = Storage(spark, scratch_dir)
    storage.make_folder(storage.claim(scratch_dir))
    try:
        yield scratch_dir
    finally:
        storage.remove_own(scratch_dir)
