"""Tests for physical plans on large tables, where only explicit broadcast hints apply."""

import re

import pytest

from crewledger.plans.benefits.costs import benefit_costs
from crewledger.plans.census.report import employee_census
from crewledger.plans.extract.documents import person_extract
from crewledger.plans.journal.controls import result_attribution
from crewledger.plans.journal.report import payroll_journal
from crewledger.plans.payroll.costs import cost_allocation_by_day
from crewledger.plans.payroll.registers import gross_to_net
from crewledger.plans.payroll.review import largest_payments
from crewledger.plans.workforce.headcount import daily_headcount, monthly_headcount
from tests.support.plans import get_physical_plan


@pytest.fixture
def plan(many_partitions, sample_data):
    return lambda report: get_physical_plan(
        report(many_partitions, sample_data / "sf0.001")
    )


def steps(plan_text: str, node_type: str) -> list[str]:
    """Return the description of each physical plan node of the given type."""
    return re.findall(
        rf"^\(\d+\) {node_type}\b.*?(?=\n\n)", plan_text, re.MULTILINE | re.DOTALL
    )


@pytest.mark.parametrize(
    "report",
    [
        employee_census,
        benefit_costs,
        payroll_journal,
        person_extract,
        result_attribution,
        cost_allocation_by_day,
        monthly_headcount,
        daily_headcount,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_python_udf_or_single_partition(
    plan, report
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|, SinglePartition", plan(report)
    )


def test_census_pushes_run_date_filter_down_to_scans(plan):
    scans = steps(plan(employee_census), "Scan parquet")
    for table in ("people", "assignments", "salaries", "addresses"):
        [scan] = [scan for scan in scans if f"/{table}.parquet" in scan]
        assert "2025-08-28" in scan and "creation_date" not in scan


def test_register_prunes_result_columns_and_broadcasts_only_reference_tables(plan):
    plan_text = plan(gross_to_net)
    [scan] = [
        scan
        for scan in steps(plan_text, "Scan parquet")
        if "/pay_results.parquet" in scan
    ]
    assert (
        "struct<input_value_id:bigint,payroll_rel_action_id:bigint,result_value:string>"
        in scan
    )
    assert len(steps(plan_text, "BroadcastExchange")) == 2
    assert not any("RLIKE" in node for node in steps(plan_text, "Filter"))
    assert not any(
        "result_value" in shuffle for shuffle in steps(plan_text, "Exchange")
    )


def test_largest_payments_applies_window_group_limit_before_shuffle(plan):
    assert any(
        "Partial" in node for node in steps(plan(largest_payments), "WindowGroupLimit")
    )


@pytest.mark.parametrize("report", [benefit_costs, payroll_journal])
def test_period_reports_do_not_rescan_full_payroll_tables(plan, report):
    plan_text = plan(report)
    assert not re.search("pay_results.parquet|pay_actions.parquet", plan_text)
    main_plan, _, _ = plan_text.partition("===== Subqueries")
    assert len(steps(main_plan, "Exchange")) <= 25
