"""Tests that reports for selected periods shuffle and materialize only the required results."""

import pytest
from pyspark.sql.functions import xxhash64

from crewledger import Tables
from crewledger.jobs.journal import close_payroll
from crewledger.jobs.site_runs import run_irish_month_end
from crewledger.operators import joins
from crewledger.plans import pay
from crewledger.plans.benefits.costs import filter_to_run_months
from crewledger.plans.journal import lines, report
from crewledger.settings import RUN_DATE
from crewledger.sql_definitions import sql_definition
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.plans import get_physical_plan
from tests.support.rows import action, job, lookup, pay_input, period, person, result


def test_benefit_costs_keep_only_benefit_group_and_malformed_results(spark, source):
    folder = source(
        pay_periods=[period()],
        pay_actions=[action()],
        pay_inputs=[pay_input(1), pay_input(2, groups=["Benefit_GYM"])],
        # The malformed value is synthetic test data.
        pay_results=[
            result(1),
            result(2, "n/a"),
            result(3, input_id=2),
            result(4, None, 1, 2),
        ],
    )
    filtered_df = filter_to_run_months(
        Tables.from_folder(spark, folder), [RUN_DATE]
    ).pay_results
    assert values(filtered_df, "run_result_id") == [2, 3, 4]


def capture_stored_result_plans(monkeypatch) -> list[str]:
    """Disable broadcasting of pay actions and capture the plans of materialized pay results.

    A physical plan is appended to the returned list each time pay results are materialized.
    """
    plans, materialize = [], pay.materialize

    def materialize_spy(df):
        if "result_value" in df.columns:
            plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(pay, "_MAX_BROADCAST_ACTIONS", 0)
    monkeypatch.setattr(pay, "materialize", materialize_spy)
    return plans


@pytest.mark.parametrize(("words", "most"), [(1000, 1500), (10, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", words)
    df = spark.range(20_000).withColumn("key", xxhash64("id"))
    filtered_df = joins.bloom_prefilter(df, df.where("id % 20 = 0"), "key", 1000)
    assert filtered_df.where("id % 20 = 0").count() == 1000
    assert filtered_df.count() <= most


def test_journal_prefilters_results_before_shuffle(spark, messy, monkeypatch):
    plans = capture_stored_result_plans(monkeypatch)
    expected = run_sql(messy, sql_definition("payroll_journal"))
    assert_same_rows(report.payroll_journal(spark, messy), expected)
    assert ["bit_or" in plan for plan in plans] == [True]


def test_site_run_prefilters_results_for_both_payroll_feeds(spark, messy, monkeypatch):
    expected = values(run_irish_month_end(spark, messy))
    plans = capture_stored_result_plans(monkeypatch)
    assert values(run_irish_month_end(spark, messy)) == expected
    assert ["bit_or" in plan for plan in plans] == [True, True]


def test_payroll_close_materializes_period_results_but_not_full_year(
    spark, messy, monkeypatch
):
    plans = capture_stored_result_plans(monkeypatch)
    assert_same_rows(
        close_payroll(spark, messy), run_sql(messy, sql_definition("payroll_close"))
    )
    assert len(plans) == 1


def test_adjustments_prefilter_results_for_both_snapshots(spark, messy, monkeypatch):
    expected = values(report.journal_adjustments(spark, messy))
    plans = capture_stored_result_plans(monkeypatch)
    assert values(report.journal_adjustments(spark, messy)) == expected
    assert ["bit_or" in plan for plan in plans] == [True, True]


@pytest.fixture
def two_elements(source):
    """Source data for an employee with two pay elements: one mapped twice, the other unmapped."""
    return source(
        people=[person(1)],
        assignments=[job(1)],
        pay_periods=[period()],
        pay_actions=[action()],
        pay_inputs=[pay_input(1), pay_input(2, "Bonus")],
        pay_results=[result(1, "10"), result(2, "20", input_id=2)],
        lookup_values=[
            lookup("LEDGER", "BASIC_DR", "Basic Salary", description="6000|1", tag="+"),
            lookup("LEDGER", "BASIC_CR", "Basic Salary", description="2000|2", tag="-"),
        ],
    )


def test_only_mapped_amounts_are_shuffled_for_owner_join(
    spark, two_elements, monkeypatch
):
    shuffled_ids = []

    def join_spy(amounts_df, owners_df, join_keys):
        shuffled_ids.extend(values(amounts_df, "run_result_id"))
        return joins.null_safe_join(amounts_df, owners_df, join_keys)

    monkeypatch.setattr(lines, "null_safe_join", join_spy)
    lines_df = lines.journal_element_lines(spark, two_elements)
    assert shuffled_ids == [1]
    assert values(lines_df, "run_result_id", "account") == [(1, "2000"), (1, "6000")]


def test_adjustments_do_not_materialize_lineage_values(
    spark, two_elements, monkeypatch
):
    lineage, materialize = [], pay.materialize

    def materialize_spy(df):
        stored_df = materialize(df)
        if "result_value" in stored_df.columns:
            lineage.extend(
                values(stored_df, "run_result_id", "element_type_id", "creation_date")
            )
        return stored_df

    monkeypatch.setattr(pay, "materialize", materialize_spy)
    adjustments_df = report.journal_adjustments(spark, two_elements, ["2025-08"])
    assert lineage == [(None, None, None)] * 2
    assert values(adjustments_df, "Account", "Debit", "Credit") == [
        ("2000", None, "10.00"),
        ("6000", "10.00", None),
    ]
