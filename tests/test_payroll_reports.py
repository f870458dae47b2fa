"""Tests for payroll report and control business rules, using hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crewledger.plans.benefits.enrolments import enrolment_reconciliation
from crewledger.plans.benefits.unreported import unreported_benefit_costs
from crewledger.plans.journal import controls
from crewledger.plans.journal.report import journal_adjustments
from crewledger.plans.payroll import costs, reconciliations, registers, review
from tests.support import rows
from tests.support.compare import values
from tests.support.rows import (
    action,
    element_entry,
    job,
    lookup,
    pay_input,
    period,
    person,
    service,
)

BASIC, BONUS, TAX, CHARGE, NET, GYM = range(1, 7)
PAY_INPUTS = [
    pay_input(BASIC, "Basic Salary", feeds=["Due"]),
    pay_input(BONUS, "Bonus"),
    pay_input(TAX, "Tax", classification="Deductions"),
    pay_input(CHARGE, "Levy", classification="Employer Charges"),
    pay_input(NET, "Net", classification="Payments", input_name="Net Pay"),
    pay_input(GYM, "Gym", groups=["Benefit_GYM"], classification="Deductions"),
]
RETRO_FIELDS = {"retro_component_id": 1}
BASIC_ACCOUNT_LOOKUP = lookup(
    "LEDGER", "BASIC", "Basic Salary", description="6000|1", tag="+"
)
DUE_ACCOUNT_LOOKUP = lookup("LEDGER", "BAL_DUE", "Due", description="2000|2", tag="-")


def august(day):
    return date(2025, 8, day)


@pytest.fixture
def paying(source):
    """Source factory that writes one pay result per (action_id, input_id, value), IDs from 1."""

    def write_tables(*payments, **overrides):
        results = [
            rows.result(result_id, str(value), action_id, input_id)
            for result_id, (action_id, input_id, value) in enumerate(payments, start=1)
        ]
        defaults = {
            "pay_periods": [period(6), period(7), period(8)],
            "pay_inputs": PAY_INPUTS,
            "pay_actions": [
                action(n, person_id=n)
                for n in sorted({payment[0] for payment in payments})
            ],
            "pay_results": results,
        }
        return source(**(defaults | overrides))

    return write_tables


def test_payslip_balances_within_one_cent_per_action(spark, paying):
    source_dir = paying(
        *[(1, BASIC, 100), (1, TAX, 20), (1, CHARGE, 9), (1, NET, "79.99")],
        *[(2, BASIC, 100), (2, NET, "100.0101")],
    )
    assert values(registers.gross_to_net(spark, source_dir)) == [
        (1, 8, 1, 100, 20, 9, Decimal("79.99"), Decimal("0.01"), True),
        (2, 8, 1, 100, 0, 0, Decimal("100.0101"), Decimal("-0.0101"), False),
    ]


def test_payslip_lists_completed_actions_in_order_and_keeps_duplicate_lines(
    spark, paying
):
    actions = [
        action(1, action_sequence=9),
        action(2, **RETRO_FIELDS),
        action(3, action_status="E"),
    ]
    source_dir = paying(
        (1, NET, 5), (1, TAX, 1), (1, TAX, 1), (3, NET, 7), pay_actions=actions
    )
    lines = (("Deductions", "Tax", 1), ("Deductions", "Tax", 1), ("Payments", "Net", 5))
    expected = (1, 8, "2025-08", 5, ((2, True, ()), (1, False, lines)))
    assert values(registers.payslip_documents(spark, source_dir)) == [expected]


def test_running_ledger_is_ordered_by_action_sequence(spark, paying):
    actions = [action(1, action_sequence=9), action(2, person_id=2)]
    source_dir = paying(
        (1, BASIC, 5), (2, BASIC, -2), (2, BASIC, 0), (1, TAX, 1), pay_actions=actions
    )
    ledger_df = registers.element_running_ledger(spark, source_dir)
    expected = [(1, 3, 3), (2, 1, -2), (3, 2, -2), (4, 1, 1)]
    assert (
        values(ledger_df, "run_result_id", "line_number", "running_total") == expected
    )


def test_retro_pay_is_restated_by_delay_in_calendar_months(spark, paying):
    actions = [
        action(1, month=6),
        action(2, month=6, creation_date=datetime(2025, 7, 1), **RETRO_FIELDS),
        action(3, month=6, **RETRO_FIELDS),
    ]
    source_dir = paying(
        (1, BASIC, 100), (2, BASIC, 10), (3, BASIC, -1), pay_actions=actions
    )
    assert values(registers.retro_pay_by_delay(spark, source_dir)) == [
        ("2025-06", "Basic Salary", 1, 1, 10, 100, 110),
        ("2025-06", "Basic Salary", 2, 1, -1, 100, 109),
    ]


def test_cost_rollup_starts_fiscal_year_in_august_and_counts_distinct_people(
    spark, paying
):
    actions = [action(1, month=7), action(2, month=8)]
    source_dir = paying(
        (1, BASIC, 10), (2, CHARGE, 1), (2, TAX, 99), pay_actions=actions
    )
    totals_df = costs.payroll_cost_rollup(spark, source_dir).where("detail_level < 2")
    expected = [(None, 11, 1), (2024, 10, 1), (2025, 1, 1)]
    assert values(totals_df, "fiscal_year", "cost", "people") == expected


def test_rounding_remainder_goes_to_department_with_most_days_then_lowest_id(
    spark, paying
):
    jobs = [
        job(end=august(15), organization_id=20),
        job(start=august(16), end=august(30), organization_id=10),
    ]
    allocation_df = costs.cost_allocation_by_day(
        spark, paying((1, BASIC, "99.995"), assignments=jobs)
    )
    assert values(allocation_df, "organization_id", "days", "allocated") == [
        (None, 1, Decimal("3.22")),
        (10, 15, Decimal("48.40")),
        (20, 15, Decimal("48.38")),
    ]


def test_pay_variance_excludes_change_of_exactly_twenty_percent(spark, paying):
    actions = [action(1, 1, 7), action(2, 1, 8), action(3, 2, 7), action(4, 2, 8)]
    payments = [
        (1, BASIC, 100),
        (2, BASIC, 120),
        (3, BASIC, 100),
        (4, BASIC, "110.01"),
        (4, BONUS, 10),
    ]
    assert values(
        reconciliations.pay_variance(spark, paying(*payments, pay_actions=actions))
    ) == [
        (1, date(2025, 7, 1), 0, 100, "Basic Salary", 100),
        (2, date(2025, 7, 1), 0, 100, "Basic Salary", 100),
        (2, august(1), 100, Decimal("120.01"), "Basic Salary", Decimal("10.01")),
    ]


def test_reversal_offsets_one_duplicate_payment(spark, paying):
    payments = [
        (1, BASIC, "12.5"),
        (2, BASIC, "+12.5000"),
        (2, BASIC, "12.50"),
        (3, BASIC, "-12.5"),
    ]
    payments += [(1, BONUS, 5), (2, BONUS, 5), (3, BONUS, -5)]
    source_dir = paying(*payments, pay_actions=[action(1), action(2), action(3)])
    expected = (1, 8, BASIC, 12.5, 3, 1, 12.5, (1, 2))
    assert values(reconciliations.duplicate_payments(spark, source_dir)) == [expected]


def test_payments_after_leaving_excludes_periods_overlapping_service(spark, paying):
    service_periods = [
        service(1, leaves=date(2025, 7, 31)),
        service(2, leaves=august(1)),
        service(3, leaves=date(2025, 1, 1)),
        service(3, start=august(31), period_of_service_id=4),
    ]
    source_dir = paying(
        (1, NET, 5), (2, NET, 5), (3, NET, 5), service_periods=service_periods
    )
    result_df = reconciliations.payments_after_leaving(spark, source_dir)
    assert values(result_df) == [(1, 8, date(2025, 7, 31), 1, 5)]


def test_salary_reconciliation_prorates_by_day_with_tolerance_of_one(spark, paying):
    salaries = [rows.salary(n, "37200", start=august(22)) for n in (1, 2)]
    source_dir = paying((1, BASIC, 1001), (2, BASIC, "998.99"), salaries=salaries)
    result_df = reconciliations.salary_pay_reconciliation(spark, source_dir)
    assert values(result_df) == [(2, 8, 1000, Decimal("998.99"), Decimal("-1.01"))]


def test_top_ten_payments_rank_by_absolute_amount_then_id(spark, paying):
    source_dir = paying(*[(1, BASIC, 9)] * 11, (1, BASIC, -10))
    ranked = values(
        review.largest_payments(spark, source_dir),
        "size_rank",
        "run_result_id",
        "amount",
    )
    assert ranked == [(1, 12, -10), *[(n + 1, n, 9) for n in range(1, 10)]]


def test_audit_sample_selects_result_whose_running_total_reaches_sampling_point(
    spark, paying
):
    source_dir = paying(
        *[(1, BASIC, value) for value in ("24999.99", "0.01", 0, 1, -100_000)]
    )
    sampled = values(
        review.audit_sample(spark, source_dir), "run_result_id", "cumulative", "hits"
    )
    assert sampled == [(2, 25_000, 1), (5, 125_001, 2)]


def test_outliers_require_score_above_ten_and_min_group_size_of_twenty(spark, paying):
    inliers = [99] * 9 + [101] * 9
    payments = [(1, BASIC, value) for value in (*inliers, 90, "110.5")]
    source_dir = paying(*payments, *[(1, BONUS, value) for value in (*inliers, 5000)])
    outliers = values(
        review.pay_outliers(spark, source_dir),
        "amount",
        "median_amount",
        "spread",
        "score",
    )
    assert outliers == [(110.5, 100, 1, 10.5)]


def test_trial_balance_reports_double_counting_from_job_change(spark, paying):
    source_dir = paying(
        (1, BASIC, 100),
        people=[person()],
        assignments=[job(end=august(9)), job(start=august(10))],
        lookup_values=[BASIC_ACCOUNT_LOOKUP, DUE_ACCOUNT_LOOKUP],
    )
    assert values(
        controls.journal_trial_balance(spark, source_dir).drop("period_end")
    ) == [
        (None, True, 100, 200, -100, 0, -100),
        ("Basic Salary", False, 100, 0, 100, 100, 0),
        ("Due", False, 0, 200, -200, -100, -100),
    ]


def test_late_arriving_reversal_creates_adjustment(spark, paying):
    on_time_fields = {"creation_date": datetime(2025, 7, 31, 23, 59)}
    source_dir = paying(
        people=[person()],
        assignments=[job()],
        lookup_values=[BASIC_ACCOUNT_LOOKUP],
        pay_actions=[action(1, month=7, **on_time_fields), action(2, month=7)],
        pay_results=[
            rows.result(1, "100", 1, **on_time_fields),
            rows.result(2, "-30", 2, **on_time_fields),
        ],
    )
    adjustments = values(
        journal_adjustments(spark, source_dir), "Date", "Debit", "Credit"
    )
    assert adjustments == [("31/07/2025", None, "30.00")]


def test_unmapped_pay_excludes_mapped_balance_inputs_and_flags_misspelt_mappings(
    spark, paying
):
    mappings = [DUE_ACCOUNT_LOOKUP, lookup("LEDGER", "X", " BONUS", tag="+")]
    payments = [(1, BASIC, 1), (1, BONUS, 2), (1, BONUS, 3), (1, TAX, 4)]
    source_dir = paying(*payments, lookup_values=mappings)
    expected = [("2025-08", "Bonus", 2, 5, True), ("2025-08", "Tax", 1, 4, False)]
    assert values(controls.unmapped_pay(spark, source_dir)) == expected


def test_result_is_attributed_to_all_jobs_with_matching_keys(spark, paying):
    second_job = job(
        assignment_id=2, payroll_assignment_id=2, payroll_term_id=2, primary_flag="N"
    )
    results = [
        rows.result(1, "1"),
        rows.result(2, "2", payroll_term_id=2),
        rows.result(3, "3", payroll_assignment_id=9),
    ]
    source_dir = paying(
        assignments=[job(), job(), second_job],
        pay_actions=[action()],
        pay_results=results,
    )
    assert values(
        controls.result_attribution(spark, source_dir).drop("period_name")
    ) == [
        ("assignment", 0, 0, 1, 3),
        ("relationship", 2, 2, 1, 1),
        ("term", 1, 0, 1, 2),
    ]


def test_period_endpoints_miss_mid_period_jobs_and_double_count_job_changes(
    spark, paying
):
    jobs = [
        job(1),
        job(2, august(2), august(30)),
        job(3, end=august(1)),
        job(3, start=august(31)),
    ]
    source_dir = paying((1, NET, 0), (2, NET, 0), (3, NET, 0), assignments=jobs)
    expected = [(2, 2, "2025-08", 0, 1, 29), (3, 3, "2025-08", 2, 2, 2)]
    assert values(controls.period_endpoint_coverage(spark, source_dir)) == expected


def test_deductions_are_reconciled_with_entries_effective_on_pay_date(spark, paying):
    entries = [
        element_entry(1, GYM, end=august(24)),
        element_entry(2, GYM, end=august(25)),
    ]
    entries += [element_entry(3, GYM), element_entry(4, GYM), element_entry(4, GYM)]
    source_dir = paying(
        (1, GYM, 5), (2, GYM, 5), (3, NET, 5), (4, GYM, 5), element_entries=entries
    )
    assert values(enrolment_reconciliation(spark, source_dir)) == [
        (1, 8, GYM, 0, 5, "not_enrolled"),
        (3, 8, GYM, 1, None, "not_deducted"),
        (4, 8, GYM, 2, 5, "several_entries"),
    ]


def test_unreported_deduction_reason_is_first_failed_check(spark, paying):
    source_dir = paying(
        *[(n, GYM, 5) for n in range(1, 7)],
        lookup_values=[lookup("BENEFIT_ITEM", "GYM", "Gym")],
        assignments=[job(n) for n in range(2, 7)],
        people=[person(n) for n in range(3, 7)],
        service_periods=[service(4, leaves=date(2025, 7, 31)), service(5), service(6)],
        element_entries=[element_entry(6, GYM)],
    )
    reasons = "no_main_job unknown_person no_service_period leaver not_enrolled".split()
    actual = values(unreported_benefit_costs(spark, source_dir), "person_id", "reason")
    assert actual == list(enumerate(reasons, start=1))
