"""The job block of the extract: each person's latest main job, its manager and service dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat_ws,
    greatest,
    lit,
    when,
)

from crewledger.functions import alias_columns
from crewledger.operators.ranking import latest_then_filter
from crewledger.operators.skew import salted_lookup_join
from crewledger.operators.temporal import (
    END,
    START,
    to_spans,
    latest_valid_join,
    filter_unexpired,
)
from crewledger.plans.extract.layout import HIRE_SCHEMA, JOB_SCHEMA
from crewledger.plans.staff import (
    LEAVE_DATE,
    VERSION_KEY,
    email_addresses,
    latest_changes,
    main_versions,
    with_unit_names,
)
from crewledger.settings import RUN_DATE
from crewledger.sources.tables import Source, Tables, open_tables

# The assignment types of employees, contingent workers and pending workers.
WORKER_JOB_TYPES = ("E", "C", "P")


def extract_assignment_block(
    spark: SparkSession, source: Source, effective_date: date = RUN_DATE
) -> DataFrame:
    """Return each person's latest main job as flat rows, including future-dated jobs.

    All versions tied for the latest start date are kept. A person is excluded if their latest
    version has ended or does not have a worker assignment type.
    """
    tables = open_tables(spark, source)
    return latest_jobs(tables, tables.assignments, effective_date)


def latest_jobs(
    tables: Tables, assignments: DataFrame, effective_date: date
) -> DataFrame:
    """Build the job block for the people in ``assignments``, looking up managers in ``tables``."""
    job_columns = alias_columns(
        Business_Function="ass_attribute1",
        Department_ID="organization_id",
        Position_ID="position_id",
        Location_ID="location_id",
        Person_Assignment_Number="assignment_number",
    )
    foreign_keys = ("person_id", "period_of_service_id", "manager_assignment_id")
    in_scope = col("assignment_type").isin(*WORKER_JOB_TYPES) & (
        col(END) >= effective_date
    )
    jobs = (
        latest_then_filter(main_versions(assignments), ["person_id"], START, in_scope)
        .select(*VERSION_KEY, *foreign_keys, *job_columns)
        .distinct()
        .withColumn("day", greatest(START, lit(effective_date)))
    )
    jobs = with_unit_names(
        with_manager_details(jobs, tables, effective_date),
        tables.org_units,
        "day",
        tables.site.language,
        Position_Name="Position_ID",
        Department_Name="Department_ID",
        Location_Name="Location_ID",
    )
    service_periods = tables.service_periods.select(
        "period_of_service_id",
        *alias_columns(
            Contact_Following_End_of_Employment="attribute1",
            Hire_Date="date_start",
            Termination_Date=LEAVE_DATE,
            Last_day_in_the_office="last_working_date",
        ),
    )
    return (
        jobs.join(service_periods, "period_of_service_id", "left")
        .withColumnRenamed(START, "Effective_Start_Date")
        .select(
            "person_id",
            "assignment_id",
            "effective_sequence",
            *JOB_SCHEMA.names,
            *HIRE_SCHEMA.names,
        )
    )


def with_manager_details(jobs: DataFrame, tables: Tables, min_date: date) -> DataFrame:
    """Add direct manager details as of each job's ``day``, which must be on or after ``min_date``.

    Each manager is looked up once per date, regardless of their number of direct reports. The join
    is salted to avoid skew from managers with many reports and from jobs with no manager.
    """
    lookup_keys = ["manager_assignment_id", "day"]
    manager_jobs = to_spans(
        filter_unexpired(latest_changes(tables.assignments), min_date),
        "effective_sequence",
        *alias_columns(
            manager_assignment_id="assignment_id",
            manager_person_id="person_id",
            Manager_Assignment_Number="assignment_number",
        ),
    )
    has_name = coalesce("first_name", "last_name").isNotNull()
    manager_people = to_spans(
        filter_unexpired(tables.people, min_date),
        *alias_columns(
            manager_person_id="person_id",
            Manager_Number="person_number",
            Manager_Name=when(has_name, concat_ws(" ", "first_name", "last_name")),
            Manager_Email_Address=array_min(email_addresses("W1")),
        ),
    )

    def look_up_managers(manager_dates: DataFrame) -> DataFrame:
        with_job = latest_valid_join(
            manager_dates,
            lookup_keys,
            manager_jobs,
            lookup_keys[:1],
            "day",
            tie_break=["effective_sequence"],
        )
        return latest_valid_join(
            with_job, lookup_keys, manager_people, ["manager_person_id"], "day", "left"
        )

    return salted_lookup_join(jobs, lookup_keys, VERSION_KEY, look_up_managers, "left")
