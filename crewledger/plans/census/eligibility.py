"""Census eligibility rules and exclusion reasons."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when, zeroifnull

from crewledger.functions.labels import count_leading_true
from crewledger.operators.temporal import as_of_snapshot, is_valid_on
from crewledger.plans.staff import (
    LEAVE_DATE,
    SERVICE_KEY,
    fte_measures,
    is_active,
    latest_changes,
    person_types,
)
from crewledger.settings import RUN_DATE
from crewledger.sites import Site
from crewledger.sources.tables import Source, Tables, open_tables

EMPLOYEE_TYPES = ("EMP", "EX_EMP")

# Outcomes, indexed by the number of eligibility checks a person passes before any failure.
OUTCOMES = (
    "no_person_version",
    "not_employee",
    "no_assignment",
    "no_fte",
    "other_employer",
    "leaver_window",
    "included",
)


def leaver_window(run_date: date, site: Site) -> Column:
    """Check whether a job's status and leave date make it eligible for the census.

    An active job is eligible unless its leave date is after the site's window. Any other job needs
    a leave date within the window, so that each leaver is reported to the provider.
    """
    leave_date = col(LEAVE_DATE)
    window_start = run_date - timedelta(site.leaver_days_back)
    window_end = run_date + timedelta(site.leaver_days_ahead)
    return when(
        is_active(), leave_date.isNull() | (leave_date <= window_end)
    ).otherwise(leave_date.between(window_start, window_end))


def employee_jobs(tables: Tables, run_date: date) -> DataFrame:
    """Return primary employee assignments as of ``run_date``, joined to their service periods."""
    versions = as_of_snapshot(latest_changes(tables.assignments), run_date).where(
        (col("assignment_type") == "E") & (col("primary_assignment_flag") == "Y")
    )
    return versions.join(tables.service_periods, list(SERVICE_KEY), "left")


def employer_ids(tables: Tables, run_date: date) -> DataFrame:
    """Return each site employer's ``legal_entity_id``, once per language with a matching name."""
    is_employer = col("name").isin(*tables.site.employers)
    units = as_of_snapshot(tables.org_units, run_date).where(is_employer)
    return units.select(col("unit_id").alias("legal_entity_id"))


def census_jobs(tables: Tables, run_date: date) -> DataFrame:
    """Return the job versions that pass all census eligibility checks."""
    is_employee = size(person_types(EMPLOYEE_TYPES, run_date)) > 0
    return (
        employee_jobs(tables, run_date)
        .where(leaver_window(run_date, tables.site) & (size(fte_measures()) > 0))
        .join(employer_ids(tables, run_date), "legal_entity_id", "semi")
        .join(
            as_of_snapshot(tables.people, run_date).where(is_employee),
            "person_id",
            "semi",
        )
    )


def census_exclusions(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    employers: Sequence[str] | None = None,
) -> DataFrame:
    """Return each person's first failed eligibility check, or ``included`` if all pass."""
    tables = open_tables(spark, source, employers=employers)
    person_checks = [
        is_valid_on(run_date),
        size(person_types(EMPLOYEE_TYPES, run_date)) > 0,
    ]
    people = tables.people.groupBy("person_id").agg(
        _max_consecutive_checks_passed(person_checks).alias("as_person")
    )

    selected_employers = employer_ids(tables, run_date).withColumn("chosen", lit(True))
    in_window = leaver_window(run_date, tables.site)
    job_checks = [lit(True), size(fte_measures()) > 0, col("chosen"), in_window]
    jobs = (
        employee_jobs(tables, run_date)
        .join(selected_employers, "legal_entity_id", "left")
        .groupBy("person_id")
        .agg(_max_consecutive_checks_passed(job_checks).alias("in_job"))
    )

    person_pass_count = col("as_person")
    pass_count = person_pass_count + when(
        person_pass_count == len(person_checks), zeroifnull("in_job")
    ).otherwise(0)
    reason = lit(list(OUTCOMES))[pass_count]
    return people.join(jobs, "person_id", "left").select(
        "person_id", reason.alias("reason")
    )


def _max_consecutive_checks_passed(checks: Sequence[Column]) -> Column:
    """Aggregate to the maximum number of leading checks passed by any single row in the group."""
    return F.max(count_leading_true(checks))
