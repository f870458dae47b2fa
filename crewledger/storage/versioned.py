"""Versioned output tables that support full or per-partition overwrites."""

import logging
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructType

from crewledger.sources.formats import PARQUET, FileFormat
from crewledger.storage.log import RecordLog
from crewledger.storage.paths import StoragePath

logger = logging.getLogger(__name__)

# Spark's folder name for an empty-string partition value, and its success marker file.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS = "_SUCCESS"


class LoggedTable:
    """A table written to ``version=N`` folders, with a log that tracks the committed versions."""

    def __init__(self, folder: StoragePath, file_format: FileFormat = PARQUET):
        self.folder = folder
        self._format = file_format
        self._log = RecordLog(folder / "_log")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return len(self._log) > 0

    def _version_folder(self, version: int) -> StoragePath:
        return self.folder / f"version={version}"

    def _write_version(
        self, rows: DataFrame, last_version: int, partition_by: Sequence[str] = ()
    ) -> int:
        """Write to the next unused version, skipping any orphaned by an interrupted job."""
        version = last_version + 1
        while (path := self._version_folder(version)).exists():
            version += 1
        self._format.writer(rows).save(
            str(path), partitionBy=list(partition_by) or None
        )
        logger.info("wrote version %d of %s", version, self.folder)
        return version

    def _read_folders(
        self, folders: Iterable[StoragePath], schema: StructType
    ) -> DataFrame:
        reader = self._format.reader(self.folder.spark, schema)
        paths = list(map(str, folders))
        if not paths:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.folder.spark.range(1).select(null_columns).limit(0)
        return (
            reader.option("basePath", str(self.folder)).load(paths).select(schema.names)
        )


class _PublishedTable(LoggedTable):
    """A table whose folder exposes only current files, so external tools can read it directly.

    Writes are staged in the hidden ``_history`` folder and committed to the log. The new files are
    then swapped in, and the replaced files are archived in ``_history``. If a swap is interrupted,
    the next write completes it.
    """

    def _version_folder(self, version: int) -> StoragePath:
        return self.folder / "_history" / f"version={version}"

    def _hand_over(self) -> dict:
        """Publish any staged files from the latest commit and return its log record."""
        commit = self._log.latest()
        if not commit or not (
            staged_names := self._version_folder(commit["version"]).names()
        ):
            return commit
        archive_folder = self.folder / "_history" / f"replaced-by={commit['version']}"
        if commit["replaces"] and not (archive_folder / "_COMPLETE").exists():
            for name in sorted(commit["replaces"], key=_SUCCESS.__ne__):
                if (self.folder / name).exists():
                    (self.folder / name).move_into(archive_folder)
            (archive_folder / "_COMPLETE").create(b"")
        for name in sorted(staged_names, key=_SUCCESS.__eq__):
            (self._version_folder(commit["version"]) / name).move_into(self.folder)
        return commit

    def _publish(
        self, version: int, rows: DataFrame, replaced_names: Iterable[str], **metadata
    ) -> None:
        version_info = {"version": version, "schema": rows.schema.jsonValue()}
        self._log.append({**version_info, "replaces": list(replaced_names), **metadata})
        self._hand_over()

    def _current(self) -> dict:
        if not (commit := self._log.latest()):
            raise FileNotFoundError(f"nothing has been written to {self.folder}")
        if self._version_folder(commit["version"]).names():
            raise RuntimeError(
                f"a write to {self.folder} is unfinished; run its job again"
            )
        return commit


class SnapshotTable(_PublishedTable):
    """A table that is fully overwritten by each write."""

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``, preserving row order in the output files."""
        commit = self._hand_over()
        version = self._write_version(rows, commit.get("version", 0), partition_by)
        names = self._version_folder(version).names()
        self._publish(version, rows, commit.get("names", []), names=names)

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        return self._read_folders(
            [self.folder], StructType.fromJson(self._current()["schema"])
        )


class PartitionedTable(_PublishedTable):
    """A table partitioned by one non-null column. Each write overwrites selected partitions."""

    def __init__(
        self, folder: StoragePath, column: str, file_format: FileFormat = PARQUET
    ):
        super().__init__(folder, file_format)
        self.column = column

    def replace(self, rows: DataFrame, partitions: Sequence) -> None:
        """Replace the named partitions together. One without rows is finished and empty."""
        commit = self._hand_over()
        version = self._write_version(rows, commit.get("version", 0), [self.column])
        folders = dict.fromkeys(map(str, partitions))
        for name in self._version_folder(version).names():
            column, _, encoded_value = name.partition("=")
            if column != self.column:
                continue
            value = (
                ""
                if encoded_value == _HIVE_DEFAULT_PARTITION
                else unquote(encoded_value)
            )
            if value not in folders:
                raise ValueError(
                    f"rows with {column} {value!r} lie outside the named partitions"
                )
            folders[value] = name
        existing_folders = commit.get("partitions", {})
        replaced_names = filter(
            None, [commit and _SUCCESS, *map(existing_folders.get, folders)]
        )
        self._publish(
            version, rows, replaced_names, partitions=existing_folders | folders
        )

    def backfill(
        self,
        partitions: Sequence,
        build_batch: Callable[[Sequence], DataFrame],
        per_pass: int,
    ) -> None:
        """Backfill uncommitted partitions in batches of ``per_pass``.

        Each batch scans the sources once and commits separately, so larger batches need fewer
        scans and smaller ones lose less work if the job is interrupted.
        """
        committed = self._hand_over().get("partitions", {})
        missing = [value for value in partitions if str(value) not in committed]
        for start in range(0, len(missing), per_pass):
            batch_partitions = missing[start : start + per_pass]
            self.replace(build_batch(batch_partitions), batch_partitions)
        if not self.exists():
            self.replace(build_batch([]), [])

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """The rows of the named partitions, or of all."""
        commit = self._current()
        folders = commit["partitions"]
        schema = StructType.fromJson(commit["schema"])
        values = folders if partitions is None else dict.fromkeys(map(str, partitions))
        names = filter(None, (folders[value] for value in values))
        df = self._read_folders((self.folder / name for name in names), schema)
        if "" in folders and schema[self.column].dataType == StringType():
            return df.fillna("", [self.column])
        return df
