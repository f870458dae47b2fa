"""Direct binary file I/O from Spark tasks, in a folder shared by all executors.

I/O goes through PyArrow, so the folder can be on a shared mount, HDFS or an object store.
"""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crewledger.storage.paths import Location, StoragePath


def create_output_folder(spark: SparkSession, folder: Location) -> str:
    """Create an output folder and return its URI for use in tasks. Raise if it is not empty."""
    path = StoragePath(spark, folder)
    if path.exists() and path.names():
        raise FileExistsError(f"{path} is not empty")
    file_system, fs_path = _resolve_filesystem(path.qualified())
    file_system.create_dir(fs_path)
    return path.qualified()


def task_file_names(suffix: str) -> Iterator[str]:
    """Generate this task's file names, which sort by partition and are stable across retries."""
    partition_id = TaskContext.get().partitionId()
    return (
        f"part-{partition_id:07d}-{file_index:07d}{suffix}" for file_index in count()
    )


@contextmanager
def created(address: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, renamed to ``address`` on success."""
    file_system, fs_path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def open_input_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_filesystem(address)
    return file_system.open_input_file(fs_path)


def list_files(spark: SparkSession, folder: Location, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each matching file, packed into partitions by file size."""
    reader = spark.read.format("binaryFile")
    return reader.load(
        str(folder), pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    scheme, _, rest = address.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
