"""File formats with the read and write options needed to round-trip values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options. ``read_options`` override ``options`` on read."""

    name: str
    options: Mapping[str, str | bool] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that fails if the output path already exists."""
        return df.write.format(self.name).options(**self.options)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        """Return a reader with an explicit schema."""
        options = {**self.options, **self.read_options}
        return spark.read.format(self.name).schema(schema).options(**options)

    def reading_with(self, **options: str | bool) -> FileFormat:
        """Return a copy with the given read options overridden."""
        return replace(self, read_options={**self.read_options, **options})


_ISO_DATE_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

PARQUET = FileFormat("parquet")

# RFC 4180 quoting, preserving surrounding whitespace. Empty fields and empty strings read as null.
CSV = FileFormat(
    "csv",
    options={
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "emptyValue": "",
        **_ISO_DATE_OPTIONS,
    },
    read_options={
        "multiLine": True,
        "enforceSchema": False,
        "enableDateTimeParsingFallback": False,
        "mode": "FAILFAST",
    },
)

# Like CSV, but empty strings are written as "" and preserved on read. Spark reads any value equal
# to nullValue as null, so it is set to a Unicode noncharacter that does not occur in real text.
CSV_PRESERVING_EMPTY_STRINGS = FileFormat(
    "csv",
    options={**CSV.options, "emptyValue": '""'},
    read_options={**CSV.read_options, "emptyValue": "", "nullValue": "\uffff"},
)


def xml_format(root_tag: str, row_tag: str) -> FileFormat:
    """Return an XML format with one ``row_tag`` element per row. Null fields are omitted."""
    return FileFormat(
        "xml",
        options={
            "rootTag": root_tag,
            "rowTag": row_tag,
            "indent": "",
            **_ISO_DATE_OPTIONS,
        },
        read_options={"ignoreSurroundingSpaces": False, "mode": "FAILFAST"},
    )
