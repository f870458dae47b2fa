"""Incremental output tables, where write cost is proportional to batch size."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Mapping, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from crewledger.operators.changes import CHANGE_TYPE, CHANGED, REMOVED, changes_only
from crewledger.operators.ranking import greatest_per_key
from crewledger.storage.paths import StoragePath
from crewledger.storage.versioned import LoggedTable
from crewledger.storage.workspace import materialized

# Spark config key for the number of buckets in a new keyed table.
NUM_BUCKETS_SETTING = "spark.crewledger.keyedTable.parts"

_BUCKET_COLUMN = "key_part"


class IncrementalTable(LoggedTable):
    """A table stored as multiple versions, which are compacted after ``compact_after`` writes.

    A streaming batch ID is committed atomically with its rows, so replays can be detected.
    """

    def __init__(
        self, folder: StoragePath, storage_schema: StructType, compact_after: int = 16
    ):
        super().__init__(folder)
        self._stored = storage_schema
        self._compact_after = compact_after

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the streaming batch has already been committed."""
        last_batch_id = self._log.latest().get("batch_id")
        return last_batch_id is not None and batch_id <= last_batch_id

    def _read_versions(self, folders: Iterable[StoragePath]) -> DataFrame:
        schema = StructType([StructField("version", IntegerType()), *self._stored])
        return self._read_folders(folders, schema)


class AppendTable(IncrementalTable):
    """An append-only table. Compaction rewrites each row at most once."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it has already been committed."""
        if self.has_batch(batch_id):
            return
        commit = self._log.latest()
        compacted = commit.get("folded", [])
        uncompacted = commit.get("recent", [])
        last_version = max([*compacted, *uncompacted], default=0)
        uncompacted.append(
            self._write_version(df.select(self._stored.names), last_version)
        )
        if len(uncompacted) > self._compact_after:
            compacted.append(
                self._write_version(self._rows_of(uncompacted), uncompacted[-1])
            )
            uncompacted = []
        self._log.append(
            {"folded": compacted, "recent": uncompacted, "batch_id": batch_id}
        )

    def read(self) -> DataFrame:
        """Return all committed rows."""
        commit = self._log.latest()
        return self._rows_of([*commit.get("folded", []), *commit.get("recent", [])])

    def _rows_of(self, versions: Sequence[int]) -> DataFrame:
        return self._read_versions(map(self._version_folder, versions)).drop("version")


class KeyedTable(IncrementalTable):
    """A table with one row per non-null key, stored as a change feed and merged on read.

    Rows are bucketed by a hash of the first key column, and a batch reads and compacts only the
    affected buckets. The first write fixes the bucket count from ``NUM_BUCKETS_SETTING``, falling
    back to the cluster's default parallelism.
    """

    def __init__(
        self,
        folder: StoragePath,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        storage_schema = StructType([StructField(CHANGE_TYPE, StringType()), *schema])
        super().__init__(folder, storage_schema, compact_after)
        self.schema = schema
        self.keys = list(keys)

    def read(self, scope: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by the leading key columns in ``scope``."""
        commit = self._log.latest()
        bucket_versions = commit.get("live", {})
        if scope is not None and bucket_versions:
            bucket_ids = scope.select(self._part(commit["parts"])).distinct().collect()
            bucket_versions = {
                name: bucket_versions.get(name, [])
                for name in (f"{_BUCKET_COLUMN}={n}" for [n] in bucket_ids)
            }
        changes_df = self._read_parts(bucket_versions)
        if scope is not None:
            changes_df = changes_df.join(scope, scope.columns, "semi")
        needs_dedup = any(len(versions) > 1 for versions in bucket_versions.values())
        current_df = (
            self._fold(changes_df) if needs_dedup else _drop_deletes(changes_df)
        )
        return current_df.select(self.schema.names)

    def changes(self, since: int = 0) -> DataFrame:
        """Return changes after version ``since``, with ``change_type`` and increasing ``version``.

        Earlier versions are not read, so this still works if they have been expired.
        """
        start_index = bisect_right(self._log, since, key=itemgetter("added"))
        versions = (
            self._log[index]["added"] for index in range(start_index, len(self._log))
        )
        return self._read_versions(map(self._version_folder, versions))

    def apply(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Atomically commit changes. Expects ``change_type`` and at most one row per key."""
        commit = self._log.latest() or {
            "parts": self._configured_parts(),
            "live": {},
            "last": 0,
        }
        bucket_versions = commit["live"]
        added_version, buckets = self._write_parts(
            changes_df, commit["parts"], commit["last"]
        )
        bucket_versions |= {
            name: [*bucket_versions.get(name, []), added_version] for name in buckets
        }
        last_version = added_version
        if to_compact := [
            name for name in buckets if len(bucket_versions[name]) > self._compact_after
        ]:
            compacted_df = self._fold(
                self._read_parts(
                    {name: bucket_versions.pop(name) for name in to_compact}
                )
            )
            last_version, buckets = self._write_parts(
                compacted_df, commit["parts"], added_version
            )
            bucket_versions |= dict.fromkeys(buckets, [last_version])
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        self._log.append(
            {**commit, **batch_metadata, "added": added_version, "last": last_version}
        )

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows without comparing them with the existing data."""
        self.apply(df.withColumn(CHANGE_TYPE, lit(CHANGED)), batch_id)

    def accumulate(
        self,
        df: DataFrame,
        aggregations: Mapping[str, Callable[[str], Column]],
        batch_id: int,
    ) -> None:
        """Aggregate rows into the existing row for each key, using per-column ``aggregations``.

        The functions must be safe to reapply to partial results, such as ``F.sum`` or ``F.max``.
        """
        agg_exprs = [
            agg_fn(name).cast(self.schema[name].dataType).alias(name)
            for name, agg_fn in aggregations.items()
        ]
        with materialized(
            df.groupBy(*self.keys).agg(*agg_exprs), self.folder.spark
        ) as batch_df:
            combined_df = batch_df.unionByName(self.read(batch_df.select(self.keys)))
            self.upsert(combined_df.groupBy(*self.keys).agg(*agg_exprs), batch_id)

    def merge(
        self, df: DataFrame, scope: DataFrame | None = None, batch_id: int | None = None
    ) -> None:
        """Insert, update and delete rows to match ``df``, optionally only within ``scope``."""
        self.apply(changes_only(df, self.read(scope), self.keys), batch_id)

    def _configured_parts(self) -> int:
        spark = self.folder.spark
        return int(
            spark.conf.get(NUM_BUCKETS_SETTING, None)
            or spark.sparkContext.defaultParallelism
        )

    def _part(self, num_buckets: int) -> Column:
        key = col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)
        return pmod(xxhash64(key), lit(num_buckets)).alias(_BUCKET_COLUMN)

    def _write_parts(
        self, df: DataFrame, num_buckets: int, last_version: int
    ) -> tuple[int, list[str]]:
        bucketed_df = df.select(*self._stored.names, self._part(num_buckets)).hint(
            "rebalance", _BUCKET_COLUMN
        )
        version = self._write_version(bucketed_df, last_version, [_BUCKET_COLUMN])
        names = self._version_folder(version).names()
        return version, [name for name in names if name.startswith(_BUCKET_COLUMN)]

    def _read_parts(self, bucket_versions: Mapping[str, Sequence[int]]) -> DataFrame:
        return self._read_versions(
            self._version_folder(version) / name
            for name in bucket_versions
            for version in bucket_versions[name]
        )

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        return _drop_deletes(greatest_per_key(changes_df, self.keys, ["version"]))


def _drop_deletes(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(col(CHANGE_TYPE) != REMOVED)
