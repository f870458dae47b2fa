"""Tests for payroll journal join fan-out, rounding and storage."""

import csv
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from crewledger.jobs.journal import (
    backfill_journal,
    close_payroll,
    post_journal,
    store_balance_dimensions,
)
from crewledger.plans.journal import balances
from crewledger.plans.journal.lines import journal_element_lines
from crewledger.plans.journal.report import journal_adjustments, payroll_journal
from crewledger.settings import JOURNAL_PERIODS, RUN_DATE
from crewledger.sql_definitions import sql_definition
from crewledger.storage.versioned import SnapshotTable
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.failures import stopped_at
from tests.support.messy import generate_messy_tables
from tests.support.rows import (
    PAYMENT_TIME,
    action,
    job,
    lookup,
    pay_input,
    period,
    person,
    result,
)

ELEMENT_LOOKUP = lookup(
    "LEDGER", "BASIC", "Basic Salary", description="6000|1", tag="+"
)
BALANCE = lookup("LEDGER", "BAL_DUE", "Due", description="2000|2", tag="-")


@pytest.fixture
def payroll(source):
    """Source factory where one payment of 100 is debited as an element, credited as a balance."""
    defaults = {
        "people": [person(1), person(2)],
        "assignments": [job(1), job(2)],
        "pay_periods": [period(7), period(8)],
        "pay_actions": [action()],
        "pay_results": [result(value="100")],
        "pay_inputs": [pay_input(feeds=["Due"])],
        "lookup_values": [ELEMENT_LOOKUP, BALANCE],
    }
    return lambda **overrides: source(**(defaults | overrides))


def posted(spark, source_dir, **options):
    rows = payroll_journal(spark, source_dir, **options).collect()
    return {row.Header_Memo: row.Debit or row.Credit for row in rows}


@pytest.mark.parametrize(
    ("changed", "as_posted", "deduped"),
    [
        (
            {"assignments": [job(end=date(2025, 8, 9)), job(start=date(2025, 8, 10))]},
            200,
            100,
        ),
        (
            {
                "pay_actions": [action(1), action(2)],
                "pay_results": [result(1, "100"), result(2, "50", action_id=2)],
            },
            250,
            150,
        ),
        ({"lookup_values": [BALANCE, BALANCE | {"lookup_code": "BALANCE"}]}, 400, 200),
    ],
    ids=["job changes in the period", "second run", "two mappings with one name"],
)
def test_balances_fan_out_unless_deduplicated(
    spark, payroll, changed, as_posted, deduped
):
    source_dir = payroll(**changed)
    assert posted(spark, source_dir)["Due"] == f"{as_posted}.00"
    assert posted(spark, source_dir, dedupe=True)["Due"] == f"{deduped}.00"


def test_balances_are_rounded_before_summing_and_elements_after(spark, payroll):
    source_dir = payroll(
        pay_actions=[action(1, person_id=1), action(2, person_id=2)],
        pay_results=[result(1, "0.005"), result(2, "0.005", action_id=2)],
    )
    assert posted(spark, source_dir) == {"Basic Salary": "0.01", "Due": "0.02"}


def test_failed_actions_post_only_elements_and_retro_actions_only_balances(
    spark, payroll
):
    source_dir = payroll(
        pay_actions=[
            action(1, action_status="E"),
            action(2, person_id=2, retro_component_id=1),
        ],
        pay_results=[result(1, "1"), result(2, "2", action_id=2)],
    )
    assert posted(spark, source_dir) == {"Basic Salary": "1.00", "Due": "2.00"}


def test_duplicate_job_versions_fan_out_element_lines(spark, payroll):
    lines_df = journal_element_lines(spark, payroll(assignments=[job()] * 5000))
    assert values(lines_df.groupBy("account", "debit").count()) == [("6000", 100, 5000)]


def test_balances_match_sql_when_large_groups_are_split(
    many_partitions, messy, monkeypatch
):
    monkeypatch.setattr(balances, "has_large_group", lambda df, keys: True)
    split_df = balances.balance_dimensions(many_partitions, messy).drop(
        "time_period_id"
    )
    assert_same_rows(split_df, run_sql(messy, sql_definition("balance_dimensions")))


def test_balance_refresh_overwrites_only_selected_fiscal_years(spark, payroll, output):
    def refresh_ytd_balances(value, **options):
        results = [result(1, value), result(2, value, action_id=2)]
        source_dir = payroll(
            pay_actions=[action(1, month=7), action(2, month=8)], pay_results=results
        )
        stored_df = store_balance_dimensions(spark, source_dir, output, **options)
        return values(stored_df.where("dimension = '_REL_YTD'"), "balance_value")

    assert refresh_ytd_balances("1") == [1, 1]
    assert refresh_ytd_balances("5", fiscal_years=[2025]) == [1, 5]


def test_posted_journal_plus_adjustments_equals_current_journal(spark, source):
    def sum_net_amounts(journal):
        amounts = Counter()
        for line in journal.to_pylist():
            key = (
                line["Date"],
                line["Account"],
                line["Account_Internal_ID"],
                line["Header_Memo"],
            )
            amounts[key] += Decimal(line["Debit"] or 0) - Decimal(line["Credit"] or 0)
        return amounts

    tables = generate_messy_tables(seed=3)
    as_of_tables = {
        name: [
            row
            for row in rows
            if row.get("creation_date", PAYMENT_TIME).date() <= RUN_DATE
        ]
        for name, rows in tables.items()
    }
    current_dir = source(**tables)
    sql = sql_definition("payroll_journal")
    ledger = sum_net_amounts(run_sql(source(**as_of_tables), sql))
    adjustments = sum_net_amounts(
        journal_adjustments(spark, current_dir, JOURNAL_PERIODS, RUN_DATE).toArrow()
    )
    assert adjustments and all(adjustments.values())
    ledger.update(adjustments)
    assert ledger == sum_net_amounts(run_sql(current_dir, sql))


def test_journal_csv_is_sorted_keeps_fillers_and_is_overwritten_on_rerun(
    spark, payroll, output
):
    post_journal(spark, payroll(), output)
    # The second value is malformed on purpose.
    post_journal(
        spark, payroll(pay_results=[result(1, "-7"), result(2, "n/a")]), output
    )

    files = sorted(Path(str(output / "journal")).glob("*.csv"))
    rows = [
        row
        for file in files
        for row in list(csv.reader(file.read_text().splitlines()))[1:]
    ]
    prefix = ["01202599", "2", "31/08/2025", "GBP"]
    fillers = [" "] * 5
    assert rows == [
        [
            *prefix,
            "6000",
            "1",
            *fillers,
            "",
            "7.00",
            "Basic Salary",
            "Aug 25 UK Payroll",
        ],
        [*prefix, "2000", "2", *fillers, "7.00", "", "Due", "Aug 25 UK Payroll"],
    ]
    assert values(SnapshotTable(output / "quarantine").read(), "result_value") == [
        "n/a"
    ]


def test_backfill_resumes_and_reposts_single_periods(spark, payroll, output):
    def backfill_and_get_debits(value, **options):
        results = [result(1, value), result(2, value, action_id=2)]
        source_dir = payroll(
            pay_actions=[action(1, month=7), action(2, month=8)], pay_results=results
        )
        journal_df = backfill_journal(
            spark, source_dir, output, names_per_pass=1, **options
        )
        return values(journal_df.dropna(subset=["Debit"]), "period_name", "Debit")

    with stopped_at("journal/_log/00000001.json"):
        backfill_and_get_debits("1")
    assert backfill_and_get_debits("2") == [("2025-07", "1.00"), ("2025-08", "2.00")]
    assert backfill_and_get_debits("3", repost=["2025-07"]) == [
        ("2025-07", "3.00"),
        ("2025-08", "2.00"),
    ]


def test_many_balances_accumulate_independently(spark, payroll):
    names = [f"B{i:03d}" for i in range(500)]
    source_dir = payroll(
        pay_inputs=[pay_input(1, feeds=names[::2]), pay_input(2, feeds=names)],
        pay_actions=[action(1), action(2)],
    )
    second_run_df = balances.period_to_date_balance(spark, source_dir).where(
        "payroll_rel_action_id = 2"
    )
    expected = [(name, 0, 0 if i % 2 else 100) for i, name in enumerate(names)]
    assert values(second_run_df, "balance_name", "run_value", "ptd_value") == expected


def test_close_payroll_posts_supplied_balances_without_recomputing(
    spark, payroll, tmp_path, output
):
    source_dir = payroll(assignments=[job(), job()])
    result_columns = ("header_memo", "posted", "due", "difference")
    expected = [("Basic Salary", 200, 100, 100), ("Due", -200, -100, -100)]
    assert values(close_payroll(spark, source_dir, output), *result_columns) == expected

    balance_rows = [
        (1, "Due", "_REL_PTD", Decimal(7)),
        (1, "Due", "_REL_RUN", Decimal("0.005")),
    ]
    columns = ["payroll_rel_action_id", "balance_name", "dimension", "balance_value"]
    spark.createDataFrame(balance_rows, columns).write.parquet(
        str(tmp_path / "supplied")
    )
    close_payroll(spark, source_dir, output, balances=str(tmp_path / "supplied"))
    reconciliation_df = spark.read.parquet(str(output / "reconciliation"))
    expected[1] = ("Due", -14, Decimal("-0.01"), Decimal("-13.99"))
    assert values(reconciliation_df, *result_columns) == expected
    assert spark.read.csv(str(output / "journal"), header=True).count() == 2
