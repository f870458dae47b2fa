"""Read source tables as file streams. Files must be immutable once written."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crewledger.sources.conformance import check_files, with_file_schema_check
from crewledger.sources.schemas import SCHEMAS
from crewledger.sources.tables import Tables
from crewledger.storage.paths import Location

BATCH_BYTES = 16 << 30

# Maximum bytes read per table per micro-batch: a single limit, or limits keyed by table name.
BatchBytes = int | Mapping[str, int]


def read_file_stream(
    spark: SparkSession,
    table_name: str,
    folder: Location,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema.

    Each micro-batch reads up to ``batch_bytes``, but always at least one whole file. A file with
    a mismatched schema fails the stream.
    """
    # By default, Spark ignores new files more than a week older than the latest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    stream_df = (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**options)
        .parquet(str(folder))
    )
    return with_file_schema_check(table_name, stream_df).select(
        SCHEMAS[table_name].names
    )


def read_table_stream(
    tables: Tables, table_name: str, batch_bytes: BatchBytes = BATCH_BYTES
) -> DataFrame:
    """Stream a table directly from its source path, so a restarted job picks up new files."""
    if table_name not in tables.paths:
        raise ValueError(
            f"{table_name} cannot be followed: it is not read from Parquet files"
        )
    path = tables.paths[table_name]
    # Validate up front: a bad file can be removed now, but must be repaired once the stream sees it.
    check_files(table_name, path)
    # The streaming file source only accepts a single file as a glob pattern.
    location = path if path.is_folder() else re.sub(r"(.)$", r"[\1]", str(path))
    max_bytes = (
        batch_bytes[table_name] if isinstance(batch_bytes, Mapping) else batch_bytes
    )
    return read_file_stream(tables.spark, table_name, location, max_bytes)
