"""Helpers for running this library's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from crewledger.storage.paths import TemporaryFolder
from crewledger.storage.workspace import get_shared_folder

Batches = Iterator[pa.RecordBatch]

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()
_SHIP_LIBRARY_LOCK = Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
) -> Column:
    """Ship this library to the executors and apply ``func`` to a column as an Arrow UDF."""

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    _ship_library(spark)
    return arrow_udf(apply, from_arrow_type(return_type))(column)


def _ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors without installing it there."""
    with _SHIP_LIBRARY_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = TemporaryFolder(get_shared_folder(spark))
        zip_path = folder / f"{package_dir.name}-{folder.name}.zip"
        zip_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.qualified())
        _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)
