"""Convert person documents to downstream formats: parallel arrays, flat rows and XML elements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    inline_outer,
    regexp_replace,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from crewledger.plans.extract.layout import (
    DOCUMENT_SCHEMA,
    HIRE_SCHEMA,
    JOB_SCHEMA,
    PERSON_SCHEMA,
    VALUE_BLOCKS,
)
from crewledger.sources.schemas import TEXT, make_struct

_ALIGNED_JOB_LISTS = {
    "Asg": (
        "Business_Function",
        "Person_Assignment_Number",
        "Contact_Following_End_of_Employment",
        "Effective_Start_Date",
    ),
    "Asg_Units": (
        "Position_Name",
        "Department_Name",
        "Department_ID",
        "Location_Name",
        "Position_ID",
        "Location_ID",
    ),
    "Asg_Manager": (
        "Manager_Email_Address",
        "Manager_Name",
        "Manager_Number",
        "Manager_Assignment_Number",
    ),
}

# Each XML block wraps its fields in a record element. This maps value blocks to their record tags.
_XML_RECORDS = {
    "Postal": "Postal_code",
    "Email": "Email_address",
    "Person_type": "System_person",
}
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

FLAT_ROW_SCHEMA = StructType(
    [
        *PERSON_SCHEMA,
        *JOB_SCHEMA,
        *HIRE_SCHEMA,
        *make_struct(**dict.fromkeys(VALUE_BLOCKS.values(), TEXT)),
    ]
)

XML_PERSON_SCHEMA = make_struct(
    Person_Details=PERSON_SCHEMA,
    Asg=ArrayType(
        make_struct(
            Asg_details=JOB_SCHEMA, Hire=ArrayType(make_struct(Hire_Date=HIRE_SCHEMA))
        )
    ),
    **{
        block: ArrayType(
            make_struct(**{_XML_RECORDS[block]: make_struct(**{field: TEXT})})
        )
        for block, field in VALUE_BLOCKS.items()
    },
)


def with_aligned_jobs(documents: DataFrame) -> DataFrame:
    """Split ``Asg`` into four index-aligned arrays, for use as a SQL table."""

    def select_lowercase_fields(item: Column, fields: Sequence[str]) -> Column:
        return struct(*[item[field].alias(field.lower()) for field in fields])

    def project_array(items: Column | str, fields: Sequence[str]) -> Column:
        return transform(items, lambda item: select_lowercase_fields(item, fields))

    hires = transform(
        "Asg",
        lambda job: struct(project_array(job["Hire"], HIRE_SCHEMA.names).alias("hire")),
    )
    return documents.select(
        *_extra_columns(documents),
        *PERSON_SCHEMA.names,
        *[
            project_array("Asg", fields).alias(name)
            for name, fields in _ALIGNED_JOB_LISTS.items()
        ],
        hires.alias("Asg_Hire"),
        *VALUE_BLOCKS,
    )


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Flatten documents to ``FLAT_ROW_SCHEMA``, one row per person and combination of array items.

    Empty arrays produce nulls.
    """
    exploded = documents.select("*", inline_outer("Asg")).select(
        "*", inline_outer("Hire")
    )
    for block, field in VALUE_BLOCKS.items():
        exploded = exploded.withColumn(field, explode_outer(block))
    return exploded.select(*_extra_columns(documents), *FLAT_ROW_SCHEMA.names)


def to_xml_elements(documents: DataFrame) -> DataFrame:
    """Convert each document to ``XML_PERSON_SCHEMA``. Extra columns become XML attributes.

    Control characters that XML 1.0 forbids, even when escaped, are replaced with U+FFFD.
    """

    def sanitize_text(value: Column) -> Column:
        return regexp_replace(value, _INVALID_XML_CHARS_PATTERN, "\ufffd")

    def sanitize_struct(item: Column, schema: StructType) -> Column:
        return struct(
            *[
                (
                    sanitize_text(item[f.name])
                    if f.dataType == StringType()
                    else item[f.name]
                ).alias(f.name)
                for f in schema
            ]
        )

    def build_job_block(job: Column) -> Column:
        hires = transform(job["Hire"], lambda hire: struct(hire.alias("Hire_Date")))
        return struct(
            sanitize_struct(job, JOB_SCHEMA).alias("Asg_details"), hires.alias("Hire")
        )

    def build_value_blocks(block: str) -> Column:
        field = VALUE_BLOCKS[block]
        tag = _XML_RECORDS[block]
        return transform(
            block,
            lambda value: struct(struct(sanitize_text(value).alias(field)).alias(tag)),
        )

    return documents.select(
        *[col(name).alias(f"_{name}") for name in _extra_columns(documents)],
        sanitize_struct(struct(*PERSON_SCHEMA.names), PERSON_SCHEMA).alias(
            "Person_Details"
        ),
        transform("Asg", build_job_block).alias("Asg"),
        *[build_value_blocks(block).alias(block) for block in VALUE_BLOCKS],
    )


def _extra_columns(documents: DataFrame) -> list[str]:
    return [name for name in documents.columns if name not in DOCUMENT_SCHEMA.names]
