"""Census pay rates and labels for job versions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, equal_null, lit, when

from crewledger.functions import alias_columns
from crewledger.functions.labels import case_label, flag_label, humanize_code
from crewledger.functions.rates import (
    contractual_hours,
    fte_salary,
    holiday_cost_per_day,
    hours_per_day,
)
from crewledger.operators.temporal import START
from crewledger.operators.timelines import as_of_join
from crewledger.plans.census.eligibility import census_jobs
from crewledger.plans.staff import (
    VERSION_KEY,
    latest_changes,
    salary_timeline,
    with_unit_names,
)
from crewledger.settings import RUN_DATE
from crewledger.sites import Site
from crewledger.sources.tables import Source, open_tables

# Maps provider column names to org unit ID columns. The provider's "Company" is a department.
UNIT_COLUMNS = {
    "JobTitle": "position_id",
    "Company": "organization_id",
    "Location": "location_id",
}

_HOURS = "normal_hours"
_DAYS = "ass_attribute_number1"
RATE_INPUTS = ("full_part_time", _HOURS, _DAYS)


def rate_columns(salary_column: str, site: Site) -> list[Column]:
    """Build the hours and pay rate columns. Daily figures are populated for part-time staff only."""
    is_part_time = col("full_part_time") == "PART_TIME"
    return alias_columns(
        ContractualHours=contractual_hours(_HOURS),
        DaysPerWeek=when(is_part_time, col(_DAYS)),
        AverageHoursPerDay=when(is_part_time, hours_per_day(_HOURS, _DAYS)),
        HolidayCostPerDay=when(
            is_part_time, holiday_cost_per_day(salary_column, _HOURS, _DAYS)
        ),
        FTESalary=fte_salary(salary_column, _HOURS, site.full_week_hours),
    )


def label_columns(site: Site) -> list[Column]:
    """Map a job version's codes to labels. Requires an existing ``Location`` column."""
    return alias_columns(
        EmploymentType=humanize_code("full_part_time"),
        EmployeeStatus=case_label(
            "assignment_status_type", {"ACTIVE": "Active"}, "Inactive"
        ),
        CountryIdentifier=case_label(
            "Location", site.office_countries, site.home_country
        ),
        PMIBenefitsDay1=flag_label("ass_attribute5"),
        DentalBenefitsDay1=flag_label("ass_attribute6"),
    )


def pay_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute hours and pay rates for each job version, using the salary as of its start date."""
    tables = open_tables(spark, source)
    versions = latest_changes(tables.assignments).select(
        *VERSION_KEY, "person_id", *RATE_INPUTS
    )
    salaries = salary_timeline(tables.salaries.dropna(subset=["salary_amount"]))
    with_salary = as_of_join(versions.distinct(), salaries, ["person_id"], START)
    rates = rate_columns("salary_amount", tables.site)
    return with_salary.select(
        *VERSION_KEY, *alias_columns(SalaryAmount="salary_amount"), *rates
    )


def assignment_labels(
    spark: SparkSession, source: Source, language: str | None = None
) -> DataFrame:
    """Return the labelled job history, with org unit names as of each version's start date."""
    tables = open_tables(spark, source)
    language = language or tables.site.language
    code_columns = (
        "full_part_time",
        "assignment_status_type",
        "ass_attribute5",
        "ass_attribute6",
    )
    versions = (
        latest_changes(tables.assignments)
        .select(*VERSION_KEY, *UNIT_COLUMNS.values(), *code_columns)
        .distinct()
    )
    with_names = with_unit_names(
        versions, tables.org_units, START, language, **UNIT_COLUMNS
    )
    return with_names.select(*VERSION_KEY, *UNIT_COLUMNS, *label_columns(tables.site))


def stale_unit_names(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    language: str | None = None,
) -> DataFrame:
    """Find org units with stale or missing names in the census and count the people affected.

    Names are resolved as of each job version's start date, so a renamed unit is reported to the
    provider under both names until every job in it has a new version.
    """
    tables = open_tables(spark, source)
    language = language or tables.site.language
    units = (
        census_jobs(tables, run_date)
        .select("person_id", START, *alias_columns(**UNIT_COLUMNS))
        .unpivot(["person_id", START], list(UNIT_COLUMNS), "census_column", "unit")
        .withColumn("today", lit(run_date))
    )
    units = with_unit_names(units, tables.org_units, START, language, shown_name="unit")
    units = with_unit_names(
        units, tables.org_units, "today", language, current_name="unit"
    )
    return (
        units.where(~equal_null("shown_name", "current_name"))
        .groupBy(
            "census_column", col("unit").alias("unit_id"), "shown_name", "current_name"
        )
        .agg(count_distinct("person_id").alias("people"))
    )
