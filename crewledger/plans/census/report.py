"""Census report of current employees and recent leavers, with job, pay rate and address details."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, explode, explode_outer

from crewledger.functions import alias_columns
from crewledger.functions.dates import format_date
from crewledger.operators.lookups import decoded, in_language
from crewledger.operators.ranking import top_per_key
from crewledger.operators.temporal import START, as_of_snapshot, to_spans, temporal_join
from crewledger.plans.census.eligibility import (
    EMPLOYEE_TYPES,
    employee_jobs,
    employer_ids,
    leaver_window,
)
from crewledger.plans.census.job_terms import (
    RATE_INPUTS,
    UNIT_COLUMNS,
    label_columns,
    rate_columns,
)
from crewledger.plans.staff import (
    LEAVE_DATE,
    email_addresses,
    fte_measures,
    person_types,
)
from crewledger.settings import RUN_DATE
from crewledger.sites import Site
from crewledger.sources.tables import Source, Tables, open_tables

# Output columns, in the order required by the provider's file format.
CENSUS_COLUMNS = (
    "EmployeeNumber",
    "Title",
    "FirstName",
    "Surname",
    "PreferredName",
    "Email",
    "Gender",
    "Birthdate",
    "GroupStartDate",
    "StartDate",
    "JobTitle",
    "Company",
    "Location",
    "Department",
    "EmploymentType",
    "EmployeeStatus",
    "SalaryAmount",
    "ContractualHours",
    "DaysPerWeek",
    "AverageHoursPerDay",
    "HolidayCostPerDay",
    "FTESalary",
    "Address1",
    "Address2",
    "City",
    "County",
    "Country",
    "Postcode",
    "CountryIdentifier",
    "PMIBenefitsDay1",
    "DentalBenefitsDay1",
    "LeaveDate",
    "FTE",
)


def employee_census(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    employers: Sequence[str] | None = None,
    language: str | None = None,
) -> DataFrame:
    """Build the census as delivered to the provider.

    Each person has one row per combination of their current types, work emails, jobs, FTE measures,
    salaries, addresses and org unit name translations. ``employers`` and ``language`` default to
    the site settings.
    """
    tables = open_tables(spark, source, employers=employers, language=language)
    return _build_census_rows(tables.site, *_build_components(tables, run_date)).drop(
        "person_id"
    )


def employee_census_deduped(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    employers: Sequence[str] | None = None,
    language: str | None = None,
) -> DataFrame:
    """Build a single-language census with the first row per ``person_id`` in column sort order."""
    tables = open_tables(spark, source, employers=employers, language=language)
    tables = tables.replace(
        org_units=tables.org_units.where(in_language(tables.site.language))
    )
    people, jobs, salaries, addresses = _build_components(tables, run_date)
    # The components are independent, so deduplicating before the join gives the same first row
    # without the fan-out. Jobs are ranked after the join because their rates depend on the salary.
    components = (
        _first_row_per_person(people),
        jobs.distinct(),
        _first_row_per_person(salaries),
        _first_row_per_person(addresses),
    )
    return _first_row_per_person(_build_census_rows(tables.site, *components))


def census_repeats(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    employers: Sequence[str] | None = None,
) -> DataFrame:
    """Find people with multiple census rows and the components that cause the fan-out.

    ``census_rows`` is the product of the row counts for the person record (versions, types and work
    emails), jobs (FTE measures and unit names), salaries and addresses. Only counts are joined, so
    this check can run before building a census with a very large fan-out.
    """
    count_columns = ["person_rows", "job_rows", "salary_rows", "address_rows"]
    components = _build_components(
        open_tables(spark, source, employers=employers), run_date
    )
    people, jobs, salaries, addresses = (
        df.groupBy("person_id").agg(count("*").alias(count_column))
        for df, count_column in zip(components, count_columns)
    )
    counts = _join_components(people, jobs, salaries, addresses).fillna(
        1, count_columns
    )
    row_count = math.prod(map(col, count_columns))
    return counts.withColumn("census_rows", row_count).where(col("census_rows") > 1)


def _first_row_per_person(df: DataFrame) -> DataFrame:
    sort_columns = [
        asc_nulls_last(name) for name in CENSUS_COLUMNS if name in df.columns
    ]
    return top_per_key(df, ["person_id"], sort_columns)


def _build_census_rows(site: Site, *components: DataFrame) -> DataFrame:
    with_rates = _join_components(*components).select(
        "*", *rate_columns("SalaryAmount", site)
    )
    return with_rates.select("person_id", *CENSUS_COLUMNS)


def _join_components(
    people: DataFrame, jobs: DataFrame, salaries: DataFrame, addresses: DataFrame
) -> DataFrame:
    return (
        people.join(jobs, "person_id")
        .join(salaries, "person_id", "left")
        .join(addresses, "person_id", "left")
    )


def _build_components(
    tables: Tables, run_date: date
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    salaries = as_of_snapshot(tables.salaries, run_date, "date_from", "date_to")
    return (
        _select_people(tables, run_date),
        _select_jobs(tables, run_date),
        salaries.select("person_id", *alias_columns(SalaryAmount="salary_amount")),
        _select_addresses(tables, run_date),
    )


def _select_people(tables: Tables, run_date: date) -> DataFrame:
    columns = alias_columns(
        EmployeeNumber="person_number",
        Title="title",
        FirstName="first_name",
        Surname="last_name",
        PreferredName="nam_information15",
        Gender=decoded(
            "sex", tables.lookup_values, tables.site.sex_lookup, tables.site.language
        ),
        Birthdate=format_date("date_of_birth"),
    )
    return (
        as_of_snapshot(tables.people, run_date)
        .withColumn("person_type", explode(person_types(EMPLOYEE_TYPES, run_date)))
        .withColumn("Email", explode_outer(email_addresses("W1")))
        .select("person_id", "Email", *columns)
    )


def _select_jobs(tables: Tables, run_date: date) -> DataFrame:
    jobs = (
        employee_jobs(tables, run_date)
        .where(leaver_window(run_date, tables.site))
        .join(employer_ids(tables, run_date), "legal_entity_id")
        .withColumn("FTE", explode(fte_measures()))
    )
    for output_column, id_column in UNIT_COLUMNS.items():
        unit_names = to_spans(
            tables.org_units,
            *alias_columns(**{id_column: "unit_id", output_column: "name"})
        )
        jobs = temporal_join(jobs, unit_names, [id_column], START, "left")
    columns = alias_columns(
        GroupStartDate=format_date("date_start"),
        StartDate=format_date(START),
        LeaveDate=format_date(LEAVE_DATE),
        Department="ass_attribute1",
    )
    labels = label_columns(tables.site)
    return jobs.select(
        "person_id", "FTE", *UNIT_COLUMNS, *RATE_INPUTS, *columns, *labels
    )


def _select_addresses(tables: Tables, run_date: date) -> DataFrame:
    site = tables.site
    columns = alias_columns(
        Address1="address_line_1",
        Address2="address_line_2",
        City="town_or_city",
        County="region_2",
        Country=decoded(
            "country", tables.lookup_values, site.country_lookup, site.language
        ),
        Postcode="postal_code",
    )
    return as_of_snapshot(tables.addresses, run_date).select("person_id", *columns)
