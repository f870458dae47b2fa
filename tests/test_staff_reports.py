"""Test the workforce and data quality report rules against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crewledger.plans.benefits.bundles import benefit_bundles
from crewledger.plans.benefits.enrolments import benefit_uptake
from crewledger.plans.census.job_terms import stale_unit_names
from crewledger.plans.census.report import census_repeats
from crewledger.plans.quality import feeds, histories, links
from crewledger.plans.workforce import equity, headcount, history, managers
from crewledger.plans.workforce.service import (
    cohort_retention,
    continuous_service,
    tenure_survival,
)
from crewledger.settings import OPEN_END
from tests.support import rows
from tests.support.compare import values
from tests.support.rows import (
    HIRE_DATE,
    address,
    element_entry,
    job,
    lookup,
    person,
    salary,
    service,
    unit,
)

JULY_END = date(2025, 7, 31)
INACTIVE = {"assignment_status_type": "INACTIVE"}


def august(day):
    return date(2025, 8, day)


def test_version_ending_on_run_date_is_current_and_rehire_is_not_new_starter(
    spark, source
):
    jobs = [
        job(1, end=august(28)),
        job(2, end=august(27)),
        job(2, august(30)),
        job(3, august(29)),
    ]
    actual_df = history.current_and_future(spark, source(assignments=jobs))
    expected = [
        (1, "current", 0, False),
        (2, "future", 2, False),
        (3, "future", 1, True),
    ]
    assert (
        values(actual_df, "person_id", "timing", "days_until", "new_starter")
        == expected
    )


def test_timeline_splits_on_salary_change_or_gap_and_merges_unchanged_versions(
    spark, source
):
    folder = source(
        assignments=[
            job(end=august(1)),
            job(start=august(2), end=august(9)),
            job(1, august(11)),
        ],
        salaries=[salary(amount="10"), salary(1, "20", august(5), august(6))],
    )
    actual_df = history.job_salary_timeline(spark, folder)
    assert values(actual_df, "valid_from", "valid_to", "salary_amount") == [
        (HIRE_DATE, august(4), 10),
        (august(5), august(6), 20),
        (august(7), august(9), 10),
        (august(11), OPEN_END, 10),
    ]


def test_same_day_changes_are_audited(spark, source):
    backdated = {"creation_date": datetime(2020, 1, 2), "normal_hours": Decimal("0.5")}
    jobs = [
        job(),
        job(effective_sequence=2, position_id=7),
        job(effective_sequence=3, **backdated),
    ]
    actual_df = history.assignment_field_changes(spark, source(assignments=jobs * 2))
    assert values(actual_df.drop("assignment_id", "effective_start_date")) == [
        (2, "position_id", None, "7", False),
        (3, "normal_hours", "37.500", "0.500", True),
        (3, "position_id", "7", None, True),
    ]


def test_salary_change_cause_prefers_position_over_hours(spark, source):
    jobs = [
        job(start=august(2), end=august(3)),
        job(start=august(4), end=august(4), position_id=1, normal_hours=Decimal(1)),
        job(start=august(5), position_id=1),
    ]
    salaries = [salary(1, str(2**day), august(day)) for day in range(1, 6)]
    actual_df = history.salary_changes(
        spark, source(assignments=jobs, salaries=salaries)
    )
    causes = enumerate(["unknown", "review", "position", "hours"], start=2)
    expected = [(august(day), 1.0, cause) for day, cause in causes]
    assert values(actual_df, "date_from", "change_ratio", "cause") == expected


def test_monthly_reports_use_assignment_as_of_month_end(spark, source):
    measures = [{"unit": "FTE", "value": Decimal(value)} for value in ("0.25", "0.5")]
    folder = source(
        assignments=[
            job(1, JULY_END, august(30), organization_id=5, work_measures=measures),
            job(2, JULY_END, JULY_END, organization_id=5),
            job(2, august(1)),
            job(3, august(31), **INACTIVE),
        ],
        salaries=[salary(1, "10"), salary(1, "20"), salary(2, "0")],
        org_units=[unit(5, "Sales")],
    )
    snapshots_df = history.month_end_snapshots(spark, folder)
    assert values(snapshots_df, "month_end", "person_id", "fte", "salary_amount") == [
        (JULY_END, 1, 0.5, 20),
        (JULY_END, 2, 1, None),
        (august(31), 2, 1, None),
        (august(31), 3, 1, None),
    ]
    assert values(headcount.monthly_headcount(spark, folder)) == [
        (JULY_END, 5, "Sales", 2, 1.5, 20, 1),
        (august(31), None, None, 1, 1, 0, 1),
    ]
    assert values(headcount.workforce_movements(spark, folder)) == [
        (JULY_END, 5, 0, 2, 0, 0, 0, 2, None),
        (august(31), None, 0, 0, 1, 0, 0, 1, None),
        (august(31), 5, 2, 0, 0, 1, 1, 0, 6.0),
    ]


def test_daily_headcount_counts_person_with_overlapping_assignments_once(spark, source):
    jobs = [
        job(1, august(day), august(27), assignment_id=day, location_id=4)
        for day in (26, 27)
    ]
    actual = values(
        headcount.daily_headcount(spark, source(assignments=jobs)).drop("location_id")
    )
    assert actual[0] == (date(2005, 1, 1), 0, None)
    assert actual[-3:] == [(august(26), 1, 1), (august(27), 1, 0), (august(28), 0, -1)]


def test_continuous_service_merges_adjacent_periods_and_splits_on_one_day_gap(
    spark, source
):
    bounds = [(august(1), august(5)), (august(6), august(9)), (august(11), None)]
    periods = [
        service(1, *dates, period_of_service_id=n) for n, dates in enumerate(bounds)
    ]
    assert values(continuous_service(spark, source(service_periods=periods))) == [
        (1, 1, august(1), august(9), 2, 9, None),
        (1, 2, august(11), OPEN_END, 1, 18, 1),
    ]


def test_leap_day_hire_anniversary_is_february_28(spark, source):
    hires = [service(day, date(2024, 2, 29), date(2025, 2, day)) for day in (27, 28)]
    hires += [service(1, date(2024, 8, 28)), service(2, date(2024, 8, 29))]
    cohorts_df = cohort_retention(spark, source(service_periods=hires))
    assert values(cohorts_df) == [(2024, 1, 3, 2, 2 / 3)]


def test_tenure_survival_treats_current_employees_as_censored(spark, source):
    periods = [
        service(1, august(1), august(1)),
        service(2, august(28), august(29)),
        service(3, august(1), august(10)),
        service(4, august(1)),
    ]
    actual = values(tenure_survival(spark, source(service_periods=periods)))
    assert actual == [(1, 4, 1, pytest.approx(0.75)), (10, 2, 1, pytest.approx(0.375))]


def test_tied_salaries_share_rank_and_even_count_median_is_interpolated(spark, source):
    pay = {1: 1950, 2: 3900, 3: 7800, 4: 7800}
    folder = source(
        people=[person(n, sex=sex) for n, sex in zip(pay, "FFMm")],
        assignments=[job(n, position_id=1) for n in pay],
        salaries=[salary(n, str(amount)) for n, amount in pay.items()],
    )
    ranked = values(
        equity.salary_benchmarks(spark, folder), "person_id", "peer_median", "pay_rank"
    )
    assert ranked == [(1, 5850, 4), (2, 5850, 3), (3, 5850, 1), (4, 5850, 1)]
    metrics = (2, 1, 1.5, 4.0, 1.5, 4.0, 0.375, 0.375)
    expected = [("all", None, *metrics), ("employer", rows.EMPLOYER, *metrics)]
    assert values(equity.pay_gap(spark, folder)) == expected


def test_self_manager_is_flagged_as_cycle_and_inactive_manager_is_skipped(
    spark, source
):
    manager_ids = {1: None, 2: 1, 3: 2, 4: 4, 5: 4}
    jobs = [
        job(n, manager_assignment_id=manager_id)
        for n, manager_id in manager_ids.items()
    ]
    jobs[1] |= INACTIVE
    folder = source(assignments=jobs)
    assert values(managers.reporting_chains(spark, folder)) == [
        (1, 1, 0, (), None, False),
        (2, 1, 1, (1,), None, False),
        (3, 1, 2, (2, 1), None, False),
        (4, None, None, None, 4, True),
        (5, None, None, None, 4, False),
    ]
    expected = [(1, 0, 1, 1, 2), (2, 1, 1, 1, 1), (4, 1, 1, 1, 1)]
    assert values(managers.manager_rollup(spark, folder)) == expected
    acting_df = managers.acting_managers(spark, folder).drop("manager_assignment_id")
    assert (
        values(acting_df.dropna()) == [(3, 1, 1, 2), (5, 4, 4, 1)]
        and acting_df.count() == 4
    )


def test_benefit_uptake_deduplicates_entries(spark, source):
    folder = source(
        lookup_values=[lookup("BENEFIT_ITEM", "GYM", "Gym")],
        pay_inputs=[rows.pay_input(groups=["Benefit_GYM"])],
        element_entries=[
            element_entry(1, 1, JULY_END, august(30)),
            *[element_entry(2, 1, august(31))] * 2,
        ],
    )
    actual = values(benefit_uptake(spark, folder).drop("lookup_code"))
    assert len(actual) == 13
    assert actual[-3:] == [
        (date(2025, 6, 30), 0, 0, 0),
        (JULY_END, 1, 1, 0),
        (august(31), 1, 1, 1),
    ]


def test_benefit_bundles_require_minimum_support_of_three(spark, source):
    baskets = [(1, 2), (1, 2), (1, 2, 3), (2, 3), (3,), (3,)]
    folder = source(
        pay_inputs=[rows.pay_input(n, groups=["Benefit_X"]) for n in (1, 2, 3)],
        element_entries=[
            element_entry(n, item)
            for n, basket in enumerate(baskets)
            for item in basket
        ],
    )
    assert values(benefit_bundles(spark, folder)) == [
        ((1, 2), 3, 0.5, pytest.approx(1.5))
    ]


def test_duplicate_and_stale_name_reports_cover_only_census_rows(spark, source):
    folder = source(
        people=[person(1), person(2)],
        assignments=[job(1, organization_id=5), job(2, organization_id=5, **INACTIVE)],
        salaries=[salary(1), salary(1), salary(2), salary(2)],
        addresses=[address()] * 3,
        org_units=[unit(), unit(5, "Old", end=JULY_END), unit(5, "New", august(1))],
    )
    assert values(census_repeats(spark, folder)) == [(1, 1, 1, 2, 3, 6)]
    assert values(stale_unit_names(spark, folder)) == [("Company", 5, "Old", "New", 1)]


def test_gaps_and_overlaps_are_counted_up_to_run_date(spark, source):
    first = salary(start=august(1), end=august(9))
    others = [salary(start=august(12)), salary(start=august(26)), salary(end=None)]
    actual_df = histories.history_defects(
        spark, source(salaries=[first, first, *others])
    )
    assert values(actual_df) == [("salaries", 1, 1, 1, 2, 3)]


def test_orphan_references_are_counted_by_row_and_distinct_id(spark, source):
    jobs = [
        job(n, manager_assignment_id=manager)
        for n, manager in enumerate([None, 0, 9, 9])
    ]
    report_df = links.orphan_references(spark, source(assignments=jobs))
    actual = {foreign_key: counts for foreign_key, *counts in values(report_df)}
    assert len(actual) == 13 and actual["salaries.person_id"] == [0, 0, 0, 0]
    assert actual["assignments.manager_assignment_id"] == [4, 1, 2, 1]


def test_lookup_decode_returns_value_or_failure_reason(spark, source):
    folder = source(
        addresses=[
            address(country=code) for code in (None, "GB", "GB", "gb", "FR", "IE")
        ],
        lookup_values=[
            lookup("COUNTRY", "GB", "Britain"),
            lookup("COUNTRY", "FR", "France", enabled_flag="N"),
            *[
                lookup("COUNTRY", "IE", "Ireland", language=language)
                for language in ("US", "F")
            ],
        ],
    )
    assert values(links.lookup_decode(spark, folder).drop("lookup_type", "people")) == [
        (None, "no_code", None, 1),
        ("FR", "disabled", None, 1),
        ("GB", "decoded", "Britain", 2),
        ("IE", "ambiguous", None, 1),
        ("gb", "unknown", None, 1),
    ]


def test_feeds_are_reconciled_by_employee_number(spark, source):
    folder = source(
        people=[
            person(1, person_number=None, contact_person_id=2),
            person(2),
            person(3),
        ],
        assignments=[job(1), job(2, primary_flag="N"), job(3, legal_entity_id=None)],
        service_periods=[service(3)],
        addresses=[
            address(postal_code="A1"),
            address(postal_code="a1", address_type="MAIL"),
        ],
        org_units=[unit()],
        lookup_values=[lookup("BENEFIT_ITEM", "GYM", "Gym")],
        element_entries=[element_entry(3)],
        pay_inputs=[rows.pay_input(groups=["Benefit_GYM"])],
        pay_periods=[rows.period()],
        pay_actions=[rows.action(person_id=3)],
        pay_results=[rows.result()],
    )
    assert values(feeds.feed_reconciliation(spark, folder)) == [
        (None, "Postcode", ("A1", "a1"), ("A1",)),
        ("2", "census_without_costs", None, None),
        ("2", "census_without_extract", None, None),
        ("3", "cost_without_census", None, None),
    ]
