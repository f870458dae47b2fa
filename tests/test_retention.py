"""Tests for purging leavers and clearing references to them."""

from datetime import date, datetime

import pytest

from crewledger import Tables
from crewledger.jobs.retention import purge_leavers
from tests.support.compare import values
from tests.support.rows import action, job, person, result, service

BEFORE = date(2025, 2, 28)
CUT_OFF = date(2025, 3, 1)


def test_purge_removes_only_leavers_before_cut_off_and_is_idempotent(
    spark, source, output
):
    folder = source(
        people=[
            person(1),
            person(2, contact_person_id=1),
            person(3, contact_person_id=99),
        ],
        service_periods=[
            *[service(n, leaves=BEFORE) for n in (1, 3, 4)],
            service(2, leaves=CUT_OFF),
            service(4, period_of_service_id=5),
        ],
        assignments=[
            job(1),
            job(1, assignment_id=3, effective_sequence=2),
            job(2, manager_assignment_id=1),
            job(3, manager_assignment_id=3),
        ],
        pay_actions=[
            action(1, 1, creation_date=datetime(2025, 2, 28, 23, 59)),
            action(2, 3, creation_date=datetime(2025, 3, 1)),
        ],
        pay_results=[result(n, action_id=n) for n in (1, 2, 99)],
    )
    assert values(purge_leavers(spark, folder, output, CUT_OFF)) == [
        ("addresses", 0, 0, 0),
        ("assignments", 2, 2, 1),
        ("element_entries", 0, 0, 0),
        ("pay_actions", 1, 1, 0),
        ("pay_results", 2, 1, 0),
        ("people", 2, 1, 1),
        ("salaries", 0, 0, 0),
        ("service_periods", 4, 1, 0),
    ]
    purged = Tables.from_folder(spark, output)
    assert values(purged.people, "person_id", "contact_person_id") == [
        (2, None),
        (3, 99),
    ]
    assert values(purged.assignments, "person_id", "manager_assignment_id") == [
        (2, None),
        (3, 3),
    ]
    rerun_df = purge_leavers(spark, purged, cut_off=CUT_OFF)
    assert set(values(rerun_df, "rows_removed", "references_cleared")) == {(0, 0)}
    with pytest.raises(FileExistsError, match="not empty"):
        purge_leavers(spark, folder, output, date(2026, 1, 1))
