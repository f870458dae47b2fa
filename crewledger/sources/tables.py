"""Load the source tables with their declared schemas."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from crewledger.sites import Site
from crewledger.sources.conformance import check_files, check_schema
from crewledger.sources.schemas import SCHEMAS, SETUP_TABLES, TIME
from crewledger.storage.paths import StoragePath

# Setup tables larger than this on disk do not get a broadcast hint.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024


class Tables:
    """Lazily loaded source tables, exposed as attributes such as ``tables.people``.

    ``paths`` holds the locations of tables read directly from Parquet files. ``site`` holds the
    settings that reports use to interpret the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        load: Callable[[str], DataFrame],
        paths: Mapping[str, StoragePath] | None = None,
        site: Site = Site(),
    ):
        self.spark = spark
        self.site = site
        self.paths = dict(paths or {})
        self._load = load
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str | os.PathLike) -> Tables:
        """Load tables from ``<folder>/<name>.parquet``, each a single file or a folder."""
        paths = {
            name: StoragePath(spark, folder) / f"{name}.parquet" for name in SCHEMAS
        }
        return cls(spark, lambda name: _read_parquet(name, paths[name]), paths)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str | None = None) -> Tables:
        """Load tables or views from the session catalog, optionally qualified by a namespace."""

        def load_table(name: str) -> DataFrame:
            df = spark.table(f"{namespace}.{name}" if namespace else name)
            check_schema(name, df.schema)
            return df.select(SCHEMAS[name].names)

        return cls(spark, load_table)

    def replace(self, **overrides: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        remaining_paths = {
            name: path for name, path in self.paths.items() if name not in overrides
        }

        def load_table(name: str) -> DataFrame:
            return overrides[name] if name in overrides else self[name]

        return Tables(self.spark, load_table, remaining_paths, self.site)

    def for_site(self, site: Site) -> Tables:
        """Return a copy that uses the given site's settings."""
        return Tables(self.spark, self.__getitem__, self.paths, site)

    def open_all(self) -> None:
        """Open all tables eagerly so that an invalid one fails the job before it writes output."""
        self._opened = {name: self[name] for name in SCHEMAS}

    def as_entered_by(self, day: date) -> Tables:
        """Filter out rows created after ``day`` to reproduce an earlier run."""
        created_by_cutoff = col("creation_date") < lit(day + timedelta(1)).cast(TIME)

        def load_table(name: str) -> DataFrame:
            df = self[name]
            return (
                df.where(created_by_cutoff)
                if "creation_date" in SCHEMAS[name].names
                else df
            )

        return Tables(self.spark, load_table, site=self.site)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._load(name)
        return self._opened[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(f"there is no source table {name!r}")
        return self[name]


Source = Tables | str | os.PathLike


def open_tables(spark: SparkSession, source: Source, **settings: object) -> Tables:
    """Resolve a report's ``source`` argument, either a folder of Parquet tables or ``Tables``.

    Any ``settings`` that are not None override the site's settings.
    """
    tables = source if isinstance(source, Tables) else Tables.from_folder(spark, source)
    return tables.for_site(tables.site.overridden(**settings)) if settings else tables


def _read_parquet(name: str, path: StoragePath) -> DataFrame:
    check_files(name, path)
    df = path.spark.read.schema(SCHEMAS[name]).parquet(str(path))
    if name in SETUP_TABLES and path.size() <= MAX_BROADCAST_BYTES:
        return broadcast(df)
    return df
