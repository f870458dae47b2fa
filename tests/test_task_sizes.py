"""Test that in-memory stages scale their task count with input size without changing results."""

import re

import pytest

from crewledger import Tables
from crewledger.jobs import history
from crewledger.plans import pay
from crewledger.plans.benefits.enrolments import enrolment_reconciliation
from crewledger.plans.models import payslips
from crewledger.plans.payroll import estimates
from crewledger.plans.payroll.review import largest_payments
from crewledger.plans.quality.feeds import feed_reconciliation
from crewledger.plans.quality.histories import history_defects
from crewledger.plans.workforce.history import job_salary_timeline
from crewledger.settings import RUN_DATE, RUN_MONTH_START
from crewledger.sql_definitions import sql_definition
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.plans import get_physical_plan


@pytest.fixture
def small_tasks(spark):
    """Return a session with a task size so low that even small tables need multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.crewledger.taskBytes", "20000")
    return session


@pytest.fixture
def many_actions(monkeypatch):
    """Set the broadcast threshold for pay actions to zero so that any action exceeds it."""
    monkeypatch.setattr(pay, "_MAX_BROADCAST_ACTIONS", 0)


def get_explicitly_sized_shuffle_keys(df) -> set[str]:
    """Return the first partition key of each shuffle with an explicit partition count."""
    return set(
        re.findall(r"partitioning\((\w+)#.*REPARTITION_BY_NUM", get_physical_plan(df))
    )


def assert_shuffle_sized_and_matches_sql(session, folder, report, shuffle_key):
    report_df = report(session, folder)
    assert shuffle_key in get_explicitly_sized_shuffle_keys(report_df)
    assert_same_rows(report_df, run_sql(folder, sql_definition(report.__name__)))


def test_feed_reconciliation_sizes_shuffle(small_tasks, messy):
    assert_shuffle_sized_and_matches_sql(
        small_tasks, messy, feed_reconciliation, "report_month"
    )


def test_job_salary_timeline_sizes_shuffle(small_tasks, messy):
    assert_shuffle_sized_and_matches_sql(
        small_tasks, messy, job_salary_timeline, "person_id"
    )


def test_enrolment_reconciliation_sizes_shuffle(small_tasks, many_actions, messy):
    assert_shuffle_sized_and_matches_sql(
        small_tasks, messy, enrolment_reconciliation, "person_id"
    )


def test_history_defects_sizes_shuffle(small_tasks, messy):
    assert_shuffle_sized_and_matches_sql(
        small_tasks, messy, history_defects, "assignment_id"
    )


def test_payslip_lines_sizes_shuffle(spark, small_tasks, messy):
    sized_df, baseline_df = (
        payslips._build_payslip_lines(Tables.from_folder(session, messy), RUN_DATE)
        for session in (small_tasks, spark)
    )
    assert "person_id" in get_explicitly_sized_shuffle_keys(sized_df)
    assert values(sized_df) == values(baseline_df)


def test_largest_payments_sizes_shuffle_above_broadcast_limit(
    small_tasks, many_actions, messy
):
    assert_shuffle_sized_and_matches_sql(
        small_tasks, messy, largest_payments, pay.ACTION_ID
    )


def test_people_paid_sizes_shuffle_above_broadcast_limit(
    spark, small_tasks, many_actions, messy
):
    people_paid_df = estimates.approx_people_paid(small_tasks, messy)
    assert pay.ACTION_ID in get_explicitly_sized_shuffle_keys(people_paid_df)
    assert values(people_paid_df) == values(estimates.approx_people_paid(spark, messy))


def test_rolling_recipients_sizes_shuffle(spark, small_tasks, many_actions, messy):
    sized_df, baseline_df = (
        estimates.rolling_recipients(
            estimates.monthly_recipients(Tables.from_folder(session, messy))
        )
        for session in (small_tasks, spark)
    )
    assert pay.ACTION_ID in get_explicitly_sized_shuffle_keys(sized_df)
    assert values(sized_df) == values(baseline_df)


def test_largest_payments_sizes_shuffle_below_broadcast_limit(small_tasks, messy):
    assert_shuffle_sized_and_matches_sql(
        small_tasks, messy, largest_payments, pay.ACTION_ID
    )


def test_people_paid_sizes_shuffle_below_broadcast_limit(spark, small_tasks, messy):
    people_paid_df = estimates.approx_people_paid(small_tasks, messy)
    assert pay.ACTION_ID in get_explicitly_sized_shuffle_keys(people_paid_df)
    assert values(people_paid_df) == values(estimates.approx_people_paid(spark, messy))


def test_rolling_recipients_refresh_sizes_shuffle(
    spark, small_tasks, messy, monkeypatch
):
    summary_dfs = []

    def capture_monthly_recipients(tables):
        summary_dfs.append(estimates.monthly_recipients(tables))
        return summary_dfs[-1]

    monkeypatch.setattr(history, "monthly_recipients", capture_monthly_recipients)
    refreshed_df = history.approx_rolling_recipients(
        small_tasks, messy, refresh_from=RUN_DATE
    )
    assert [
        pay.ACTION_ID in get_explicitly_sized_shuffle_keys(df) for df in summary_dfs
    ] == [True]
    all_months_df = estimates.monthly_recipients(Tables.from_folder(spark, messy))
    recent_months_df = all_months_df.where(all_months_df.pay_month >= RUN_MONTH_START)
    expected = values(estimates.rolling_recipients(recent_months_df))
    assert expected and values(refreshed_df) == expected
