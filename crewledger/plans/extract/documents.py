"""Build one nested document per worker."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, size, struct, when

from crewledger.functions import alias_columns
from crewledger.operators.nesting import nest_children, sorted_list
from crewledger.operators.ranking import latest_per_key, top_per_key
from crewledger.operators.temporal import START, filter_unexpired
from crewledger.plans.extract.job_block import latest_jobs
from crewledger.plans.extract.layout import (
    DOCUMENT_SCHEMA,
    HIRE_SCHEMA,
    JOB_SCHEMA,
    PERSON_ID,
)
from crewledger.plans.extract.shapes import with_aligned_jobs
from crewledger.plans.staff import email_addresses, person_types
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables

# Employees, contingent workers, pending workers and former employees.
WORKER_TYPES = ("EMP", "CWK", "PWK", "EX_EMP")


def person_extract(
    spark: SparkSession, source: Source, effective_date: date = RUN_DATE
) -> DataFrame:
    """Extract all current, former and future workers with their job, postal code, emails and types."""
    return with_aligned_jobs(
        person_documents(open_tables(spark, source), effective_date)
    )


def person_documents(
    tables: Tables, effective_date: date, only: DataFrame | None = None
) -> DataFrame:
    """Build ``DOCUMENT_SCHEMA`` documents, optionally limited to the ``person_id`` values in ``only``.

    Anyone ever listed as a person's contact is excluded. All arrays are sorted, so documents
    with the same content compare equal.
    """

    def filter_to_selected_people(df: DataFrame) -> DataFrame:
        return df if only is None else df.join(only, "person_id", "semi")

    contacts = (
        tables.people.select(col("contact_person_id").alias("person_id"))
        .dropna()
        .distinct()
    )
    fields = alias_columns(
        Person_Number="person_number",
        Title="title",
        First_Name="first_name",
        Last_Name="last_name",
        Middle_Name="middle_name",
        Preferred_First_Name="nam_information15",
        Preferred_Surname="nam_information16",
        Email=sorted_list(email_addresses("W1")),
        Person_type=sorted_list(person_types(WORKER_TYPES, effective_date)),
    )
    documents = (
        top_per_key(
            filter_unexpired(filter_to_selected_people(tables.people), effective_date),
            ["person_id"],
            [START],
        )
        .where(size(person_types(WORKER_TYPES)) > 0)
        .select("person_id", *fields)
        .join(contacts, "person_id", "anti")
    )

    # Every service period has a hire date, so a null means the job matched no service period.
    hire_array = when(col("Hire_Date").isNotNull(), array(struct(*HIRE_SCHEMA.names)))
    job_struct = struct(*JOB_SCHEMA.names, sorted_list(hire_array).alias("Hire"))
    jobs = latest_jobs(
        tables, filter_to_selected_people(tables.assignments), effective_date
    )
    documents = nest_children(documents, jobs, ["person_id"], job_struct, "Asg")

    home_addresses = filter_to_selected_people(tables.addresses).where(
        col("address_type") == "HOME"
    )
    latest_addresses = latest_per_key(home_addresses, ["person_id"], "creation_date")
    documents = nest_children(
        documents, latest_addresses, ["person_id"], "postal_code", "Postal"
    )
    return documents.withColumnRenamed("person_id", PERSON_ID).select(
        DOCUMENT_SCHEMA.names
    )
