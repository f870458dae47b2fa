"""Validate stored tables against their declared schemas.

Spark reads a column missing from a file as nulls, so amounts in a renamed column would be silently
lost. To catch this, the executors validate every file's footer against the declared schema.
"""

from functools import lru_cache, partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType, TimestampType

from crewledger.sources.schemas import SCHEMAS, TIME
from crewledger.storage import files
from crewledger.storage.paths import StoragePath
from crewledger.tasks import map_column


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise if a declared column is missing or has the wrong type. Extra columns are allowed."""
    if error := _get_schema_error(name, actual_schema):
        raise SchemaMismatch(error)


def check_files(name: str, path: StoragePath) -> None:
    """Validate the schema of a Parquet file, or of every file under a folder."""
    if not path.is_folder():
        check_schema(name, _read_file_schema(path.spark, str(path), path.stamp()))
        return
    errors = map_column(
        path.spark, col("path"), partial(_get_file_schema_errors, name), pa.string()
    )
    [error] = files.list_files(path.spark, path, "*").select(F.min(errors)).first()
    if error:
        raise SchemaMismatch(error)


def with_file_schema_check(name: str, scan_df: DataFrame) -> DataFrame:
    """Validate each Parquet file's schema at scan time, so late-arriving files are checked too."""

    def validate_files(addresses: pa.Array) -> pa.Array:
        for uri in addresses.unique().to_pylist():
            if error := _get_file_schema_error(name, unquote(uri)):
                raise SchemaMismatch(error)
        return addresses.is_valid()

    file_path = col("_metadata.file_path")
    return scan_df.where(
        map_column(scan_df.sparkSession, file_path, validate_files, pa.bool_())
    )


def _get_schema_error(name: str, actual_schema: StructType) -> str | None:
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    return f"table {name}: {'; '.join(errors)}" if errors else None


def _get_file_schema_errors(name: str, addresses: pa.Array) -> pa.Array:
    return pa.array(
        [_get_file_schema_error(name, uri) for uri in addresses.to_pylist()],
        pa.string(),
    )


def _get_file_schema_error(name: str, uri: str) -> str | None:
    declared = SCHEMAS[name]
    with files.open_input_file(uri) as stream:
        arrow_fields = [
            field
            for field in pq.read_schema(stream)
            if field.name.lower() in declared.names
        ]
    partition_fields = [field for field in declared if f"/{field.name}=" in uri]
    data_fields = [
        StructField(field.name, from_arrow_type(field.type)) for field in arrow_fields
    ]
    error = _get_schema_error(
        name, _strip_time_zones(StructType([*partition_fields, *data_fields]))
    )
    return error and f"{error} in {uri}"


@lru_cache(maxsize=256)
def _read_file_schema(
    spark: SparkSession, path: str, stamp: tuple[int, int]
) -> StructType:
    """Read the footer schema. This runs a Spark job, so it is cached until ``stamp`` changes."""
    return _strip_time_zones(spark.read.parquet(path).schema)


def _strip_time_zones(schema: StructType) -> StructType:
    """Normalise timestamps to NTZ, as the inferred type depends on both the reader and the file."""
    return StructType(
        [
            (
                StructField(field.name, TIME)
                if field.dataType == TimestampType()
                else field
            )
            for field in schema
        ]
    )
