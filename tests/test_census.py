"""Tests for census eligibility, report columns and storage."""

from datetime import date, timedelta
from decimal import Decimal

from crewledger.jobs.census import publish_census, upsert_census
from crewledger.plans.census.eligibility import census_exclusions
from crewledger.plans.census.report import employee_census, employee_census_deduped
from crewledger.settings import RUN_DATE
from crewledger.storage.incremental import KeyedTable
from tests.support.compare import assert_same_rows, values
from tests.support.rows import (
    address,
    email,
    job,
    person,
    person_type,
    salary,
    service,
    unit,
)


def test_leaver_window(spark, source):
    cases = [
        ("ACTIVE", None, True),
        ("ACTIVE", 180, True),
        ("ACTIVE", 181, False),
        ("ACTIVE", -400, True),
        ("INACTIVE", -30, True),
        ("INACTIVE", -31, False),
        ("SUSPENDED", 180, True),
        ("SUSPENDED", None, False),
    ]
    folder = source(
        people=[person(n) for n in range(len(cases))],
        assignments=[
            job(n, assignment_status_type=case[0]) for n, case in enumerate(cases)
        ],
        service_periods=[
            service(n, leaves=days and RUN_DATE + timedelta(days))
            for n, (_, days, _) in enumerate(cases)
        ],
        org_units=[unit()],
    )
    included = [str(n) for n, case in enumerate(cases) if case[2]]
    assert values(employee_census(spark, folder), "EmployeeNumber") == included


def test_each_eligibility_rule_has_an_exclusion_reason(spark, source):
    folder = source(
        people=[
            person(0, end=date(2024, 1, 1)),
            person(1, person_types=[person_type("CWK"), None]),
            *map(person, range(2, 7)),
        ],
        assignments=[
            job(2, primary_assignment_flag="N"),
            job(3, work_measures=None),
            job(4, legal_entity_id=None),
            job(5, assignment_status_type="INACTIVE"),
            job(6, primary_flag="N", work_measures=[{"unit": "FTE", "value": None}]),
        ],
        org_units=[unit()],
    )
    reasons = "no_person_version not_employee no_assignment no_fte other_employer leaver_window"
    assert values(census_exclusions(spark, folder)) == [
        *enumerate(reasons.split()),
        (6, "included"),
    ]
    assert values(employee_census(spark, folder), "EmployeeNumber", "Email") == [
        ("6", None)
    ]


def test_unit_names_resolve_as_of_assignment_version_start(spark, source):
    folder = source(
        people=[person()],
        assignments=[job(organization_id=1, location_id=2)],
        org_units=[
            unit(),
            unit(1, "Old name", end=date(2022, 1, 1)),
            unit(1, "New name", start=date(2022, 1, 2)),
            unit(2, "Dublin"),
        ],
    )
    actual = values(
        employee_census(spark, folder), "Company", "CountryIdentifier", "JobTitle"
    )
    assert actual == [("Old name", "IRL", None)]


def test_duplicate_join_keys_fan_out_unless_deduplicated(spark, source):
    folder = source(
        people=[person(emails=[email(None), email("b@example.org")])],
        assignments=[job(normal_hours=Decimal(25))],
        salaries=[salary(amount="30000"), salary(amount="20000")],
        addresses=[
            address(postal_code="A"),
            address(address_line_1="1 Road", postal_code="B"),
        ],
        org_units=[unit(), unit(language="F")],
    )
    assert employee_census(spark, folder).count() == 16
    deduped = values(
        employee_census_deduped(spark, folder), "Email", "FTESalary", "Postcode"
    )
    assert deduped == [("b@example.org", 30000, "B")]


def test_rerun_overwrites_only_its_date_partition(spark, source, output):
    def build_source(person_id):
        return source(
            people=[person(person_id)], assignments=[job(person_id)], org_units=[unit()]
        )

    yesterday = RUN_DATE - timedelta(1)
    for person_id, run_date in [(1, yesterday), (2, RUN_DATE), (3, RUN_DATE)]:
        publish_census(spark, build_source(person_id), output, run_date)
    stored_df = spark.read.parquet(str(output))
    assert values(stored_df, "run_date", "EmployeeNumber") == [
        (yesterday, "1"),
        (RUN_DATE, "3"),
    ]


def test_daily_upsert_stores_current_census_and_is_idempotent(spark, source, output):
    yesterday = RUN_DATE - timedelta(1)
    folder = source(
        people=[person(1), person(2), person(3), person(4)],
        assignments=[job(1, start=RUN_DATE), job(2, end=yesterday), job(3), job(4)],
        salaries=[salary(3, start=RUN_DATE)],
        org_units=[unit()],
    )
    assert values(upsert_census(spark, folder, output, RUN_DATE)) == [
        (1, "1", "added", ()),
        (2, "2", "removed", ()),
        (3, "3", "changed", ("SalaryAmount", "FTESalary")),
    ]
    assert upsert_census(spark, folder, output, RUN_DATE).isEmpty()
    census_df = employee_census_deduped(spark, folder)
    assert_same_rows(
        KeyedTable(output, census_df.schema, ["person_id"]).read(), census_df
    )
