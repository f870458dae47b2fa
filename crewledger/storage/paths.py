"""Path utilities for small metadata files and listings on any Spark-supported file system."""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: StoragePath | str | os.PathLike):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __repr__(self) -> str:
        return f"StoragePath({self._text!r})"

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self._file_system.isDirectory(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def stamp(self) -> tuple[int, int]:
        """Return the modification time and size, used to detect a rewritten file."""
        if not self.exists():
            raise FileNotFoundError(self._text)
        status = self._file_system.getFileStatus(self._path)
        return status.getModificationTime(), status.getLen()

    def names(self) -> list[str]:
        """List the file and subfolder names in this folder, non-recursively."""
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def move_into(self, folder: StoragePath) -> None:
        """Move this path into ``folder``, keeping its name. Raise if the target exists."""
        target = folder / self.name
        self._file_system.mkdirs(folder._path)
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. Raise if it already exists."""
        self.create(text.encode("utf-8"))

    def create(self, content: bytes) -> None:
        """Atomically create a small file. Raise if it already exists."""
        temp_path = StoragePath(self.spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        temp_path._write(content)
        if self.exists() or not self._file_system.rename(temp_path._path, self._path):
            raise FileExistsError(self._text)

    def fill_if_empty(self, text: str) -> None:
        """Write ``text`` to this file if it is empty."""
        if self.size() == 0:
            self._write(text.encode("utf-8"))

    def _write(self, content: bytes) -> None:
        stream = self._file_system.create(self._path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class TemporaryFolder(StoragePath):
    """A new, uniquely named folder under ``parent`` that is deleted on application exit."""

    def __init__(self, parent: StoragePath):
        super().__init__(parent.spark, parent / f"intermediate-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)


Location = StoragePath | str | os.PathLike
