"""Persist intermediate results to the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from crewledger.storage.paths import Location, StoragePath, TemporaryFolder


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="crewledger-"))
        folder = sc.getCheckpointDir()
    return StoragePath(spark, folder)


def resolve_output_folder(
    spark: SparkSession, output: Location | None, prefix: str
) -> StoragePath:
    """Resolve a job's ``output`` argument, defaulting to a unique path in the shared folder."""
    if output is None:
        return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    return StoragePath(spark, output)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and persist the result as Parquet until the application exits.

    This truncates lineage like ``checkpoint()``, and also gives downstream steps column pruning
    and accurate size statistics for choosing a join strategy.
    """
    return _write_and_reload(
        rows, TemporaryFolder(get_shared_folder(rows.sparkSession))
    )


@contextmanager
def materialized(
    rows: DataFrame, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but scoped to a ``with`` block and optionally in another session."""
    folder = TemporaryFolder(get_shared_folder(spark or rows.sparkSession))
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.remove()


class IterationCheckpointer:
    """Checkpoints an iterative job to the shared folder, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._newest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` and delete the previous checkpoint, invalidating its DataFrame."""
        previous_folder, self._newest = self._newest, TemporaryFolder(
            get_shared_folder(rows.sparkSession)
        )
        checkpoint_df = _write_and_reload(rows, self._newest)
        if previous_folder:
            previous_folder.remove()
        return checkpoint_df


def _write_and_reload(rows: DataFrame, folder: StoragePath) -> DataFrame:
    path = str(folder / "rows")
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)
