"""Tests for benefit costs: join fan-out, zero-filled rows and monthly partitions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crewledger.jobs.benefits import backfill_benefit_costs, publish_benefit_costs
from crewledger.plans.benefits.costs import benefit_costs
from crewledger.storage.versioned import PartitionedTable
from tests.support.compare import values
from tests.support.failures import stopped_at
from tests.support.rows import (
    action,
    element_entry,
    job,
    lookup,
    pay_input,
    period,
    person,
    result,
    service,
)

JULY, AUGUST = date(2025, 7, 1), date(2025, 8, 1)


@pytest.fixture
def scheme(source):
    """Return a source factory that accepts table overrides.

    By default, one employee pays 10 for the gym and has no dental cover.
    """
    defaults = {
        "people": [person()],
        "assignments": [job()],
        "service_periods": [service()],
        "element_entries": [element_entry()],
        "pay_periods": [period(7), period(8)],
        "pay_actions": [action()],
        "pay_results": [result()],
        "pay_inputs": [
            pay_input(1, "Gym", groups=["Benefit_GYM"]),
            pay_input(2, "Dental", groups=["Benefit_DENTAL"]),
        ],
        "lookup_values": [
            lookup("BENEFIT_ITEM", code, code.title()) for code in ("GYM", "DENTAL")
        ],
    }
    return lambda **overrides: source(**(defaults | overrides))


def costs(spark, folder, **options):
    return dict(
        values(
            benefit_costs(spark, folder, **options), "ItemExternalID", "EmployeeCost"
        )
    )


def test_person_versions_and_entries_fan_out_unless_deduplicated(spark, scheme):
    folder = scheme(
        people=[person(end=date(2022, 1, 1)), person(start=date(2022, 1, 2))],
        element_entries=[element_entry(), element_entry()],
    )
    assert costs(spark, folder) == {"GYM": "40", "DENTAL": "0"}
    assert costs(spark, folder, dedupe=True) == {"GYM": "10", "DENTAL": "0"}


def test_ineligible_result_produces_no_row(spark, scheme):
    july_leaver_folder = scheme(service_periods=[service(leaves=date(2025, 7, 31))])
    assert costs(spark, july_leaver_folder) == {"DENTAL": "0"}


def test_result_with_null_payroll_ids_matches_every_assignment_with_ids(spark, scheme):
    assignments = [
        job(),
        job(assignment_id=2, payroll_assignment_id=2),
        job(assignment_id=3, payroll_term_id=None),
    ]
    assert costs(spark, scheme(assignments=assignments))["GYM"] == "20"


def test_publish_sorts_lexicographically_and_quarantines_malformed_values(
    spark, scheme, output
):
    person_numbers = {1: "9", 2: None, 3: "10"}
    folder = scheme(
        people=[
            person(n, person_number=number) for n, number in person_numbers.items()
        ],
        assignments=[job(n) for n in person_numbers],
        # The second value is intentionally malformed.
        pay_results=[result(1), result(2, "1,250.00"), result(3, None)],
    )
    publish_benefit_costs(spark, folder, output)
    files = sorted(Path(str(output / "costs")).rglob("*.parquet"))
    written_numbers = [
        n
        for file in files
        for n in pq.ParquetFile(file).read()["EmployeeNumber"].to_pylist()
    ]
    assert written_numbers == ["10", "10", "9", "9", None, None]
    quarantine_df = PartitionedTable(output / "quarantine", "report_month").read()
    assert values(quarantine_df, "report_month", "result_value") == [
        (AUGUST, "1,250.00")
    ]


def test_backfill_resumes_and_rerun_overwrites_one_partition(spark, scheme, output):
    def build_source(value):
        results = [result(1, value), result(2, value, action_id=2)]
        return scheme(
            pay_actions=[action(1, month=7), action(2, month=8)], pay_results=results
        )

    def read_gym_costs():
        stored_df = spark.read.parquet(str(output / "costs"))
        return values(
            stored_df.where("ItemExternalID = 'GYM'"), "report_month", "EmployeeCost"
        )

    with stopped_at("costs/_log/00000001.json"):
        backfill_benefit_costs(
            spark, build_source("1"), output, JULY, AUGUST, months_per_pass=1
        )
    assert read_gym_costs() == [(JULY, "1")]
    backfill_benefit_costs(
        spark, build_source("2"), output, JULY, AUGUST, months_per_pass=1
    )
    assert read_gym_costs() == [(JULY, "1"), (AUGUST, "2")]
    publish_benefit_costs(spark, build_source("3"), output, JULY)
    assert read_gym_costs() == [(JULY, "3"), (AUGUST, "2")]
