"""Output formats for delivering person documents to downstream consumers.

Each delivery writes a folder of files, named with the delivery name and the run timestamp.
"""

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    flatten,
    lit,
    pmod,
    struct,
    to_xml,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType, StructType

from crewledger.functions import alias_columns
from crewledger.functions.text import empty_to_null
from crewledger.operators.changes import CHANGE_TYPE, UNCHANGED
from crewledger.plans.extract import shapes
from crewledger.plans.extract.fields import FIELD_CHANGE_SCHEMA, field_changes
from crewledger.plans.extract.layout import PERSON_ID
from crewledger.sources.formats import (
    CSV,
    CSV_PRESERVING_EMPTY_STRINGS,
    PARQUET,
    xml_format,
)
from crewledger.sources.schemas import ID, TEXT, make_struct
from crewledger.storage.paths import StoragePath

_TIMESTAMP_FORMAT = "%d_%m_%Y_%H_%M_%S"
_ROOT_TAG = "People"
_XML_FORMAT = xml_format(_ROOT_TAG, row_tag="Person")
_PERSON_DOCUMENT_SCHEMA = make_struct(Person_Id=ID, document=TEXT, bucket=IntegerType())


class Delivery(Protocol):
    """Interface for delivering the extract to one downstream consumer."""

    name: str
    output_type: str

    def write(
        self, documents: DataFrame, folder: StoragePath, run_time: datetime
    ) -> StoragePath:
        """Write the documents under ``folder`` and return the output path.

        In a changes-only run the documents also have ``change_type`` and ``previous`` columns.
        """

    def read(self, path: StoragePath, changes_only: bool = False) -> DataFrame:
        """Read back one row per written record, including at least ``Person_Id``."""


@dataclass(frozen=True)
class CsvDelivery:
    """Flattened CSV output, with one row per person and combination of array elements."""

    name: str = "Employee"
    output_type: ClassVar[str] = "TEXT"

    def write(
        self, documents: DataFrame, folder: StoragePath, run_time: datetime
    ) -> StoragePath:
        """Write the flattened documents."""
        path = folder / f"{self.name}_{run_time:{_TIMESTAMP_FORMAT}}.csv"
        CSV.writer(shapes.flatten_documents(documents.drop("previous"))).save(str(path))
        return path

    def read(self, path: StoragePath, changes_only: bool = False) -> DataFrame:
        """Read back the written rows, with empty strings as null."""
        change_fields = make_struct(**{CHANGE_TYPE: TEXT}) if changes_only else []
        return CSV.reader(
            path.spark, StructType([*change_fields, *shapes.FLAT_ROW_SCHEMA])
        ).load(str(path))


@dataclass(frozen=True)
class XmlDelivery:
    """XML files of ``Person`` elements, plus a lookup table with one document per person.

    The lookup table is hash-partitioned into ``buckets`` folders, since writing one file per person
    would create too many small files.
    """

    name: str = "emp"
    buckets: int = 16
    output_type: ClassVar[str] = "XML"

    def write(
        self, documents: DataFrame, folder: StoragePath, run_time: datetime
    ) -> StoragePath:
        """Write the XML files and the per-person lookup table."""
        path = folder / f"{self.name}_{run_time:{_TIMESTAMP_FORMAT}}.xml"
        elements_df = shapes.to_xml_elements(documents.drop("previous"))
        _XML_FORMAT.writer(elements_df).save(str(path))
        # Spark's first task writes a file even with no rows, and an empty file is not valid XML.
        first_file = min(name for name in path.names() if name.endswith(".xml"))
        (path / first_file).fill_if_empty(f"<{_ROOT_TAG}/>\n")

        by_person_df = (
            elements_df.select(
                f"Person_Details.{PERSON_ID}", _to_xml_document(elements_df)
            )
            .withColumn("bucket", self._bucket(col(PERSON_ID)))
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", PERSON_ID)
        )
        PARQUET.writer(by_person_df).save(f"{path}.by_person", partitionBy="bucket")
        return path

    def read(self, path: StoragePath, changes_only: bool = False) -> DataFrame:
        """Parse the XML files and return each person's ``document`` with its block counts."""
        change_fields = make_struct(**{f"_{CHANGE_TYPE}": TEXT}) if changes_only else []
        schema = StructType([*change_fields, *shapes.XML_PERSON_SCHEMA])
        elements_df = _XML_FORMAT.reader(path.spark, schema).load(str(path))

        def count_blocks(blocks: Column | str) -> Column:
            return zeroifnull(array_size(blocks))

        return elements_df.select(
            f"Person_Details.{PERSON_ID}",
            *alias_columns(
                Person_Number=empty_to_null("Person_Details.Person_Number"),
                asg_count=count_blocks("Asg"),
                hire_count=count_blocks(flatten(array_compact("Asg.Hire"))),
                postal_count=count_blocks("Postal"),
                email_count=count_blocks("Email"),
                person_type_count=count_blocks("Person_type"),
            ),
            _to_xml_document(elements_df),
        )

    def fetch(self, path: StoragePath, person_id: int) -> str | None:
        """Look up a person's document, scanning only their bucket. Return None if not delivered."""
        documents = PARQUET.reader(path.spark, _PERSON_DOCUMENT_SCHEMA).load(
            f"{path}.by_person"
        )
        lookup_key = lit(person_id).cast(ID)
        bucket_df = documents.where(col("bucket") == self._bucket(lookup_key))
        row = bucket_df.where(col(PERSON_ID) == lookup_key).first()
        return row["document"] if row else None

    def _bucket(self, person_id: Column) -> Column:
        return pmod(F.hash(person_id), lit(self.buckets))


class FieldMode(StrEnum):
    """Which fields of a changed document a ``FieldDelivery`` writes."""

    CHANGED_FIELDS = "changed_fields"
    MARKED_WITH_OLD_VALUES = "marked_with_old_values"


@dataclass(frozen=True)
class FieldDelivery:
    """One CSV row per field of each changed document, for changes-only runs.

    ``CHANGED_FIELDS`` sends just the fields that differ, with their new values.
    ``MARKED_WITH_OLD_VALUES`` sends all fields, each marked, those that differ with the old value.
    """

    mode: FieldMode
    output_type: ClassVar[str] = "TEXT"

    @property
    def name(self) -> str:
        """Return the mode's value as the delivery name."""
        return self.mode.value

    def write(
        self, documents: DataFrame, folder: StoragePath, run_time: datetime
    ) -> StoragePath:
        """Write the fields of the changed documents."""
        if CHANGE_TYPE not in documents.columns:
            raise ValueError(
                "single fields can only be delivered by a changes-only run"
            )
        fields_df = field_changes(documents)
        is_changed = col("field_change") != UNCHANGED
        keep_old_value = is_changed & lit(self.mode == FieldMode.MARKED_WITH_OLD_VALUES)
        fields_df = fields_df.withColumn(
            "old_value", when(keep_old_value, col("old_value"))
        )
        if self.mode == FieldMode.CHANGED_FIELDS:
            fields_df = fields_df.where(is_changed)
        path = folder / f"{self.name}_{run_time:{_TIMESTAMP_FORMAT}}.csv"
        CSV_PRESERVING_EMPTY_STRINGS.writer(fields_df).save(str(path))
        return path

    def read(self, path: StoragePath, changes_only: bool = True) -> DataFrame:
        """Read back the written field-level rows."""
        return CSV_PRESERVING_EMPTY_STRINGS.reader(
            path.spark, FIELD_CHANGE_SCHEMA
        ).load(str(path))


STANDARD_DELIVERIES = (CsvDelivery(), XmlDelivery())


def _to_xml_document(elements_df: DataFrame) -> Column:
    return to_xml(struct(*elements_df.columns), dict(_XML_FORMAT.options)).alias(
        "document"
    )
